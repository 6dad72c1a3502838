"""Small hand-worked cases: retirements, corrected matches, checks before writing, late feed columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crease.operators.bowling import bowler_head_to_head
from crease.operators.matches import team_season_record, toss_decision_outcomes
from crease.operators.quality import ExpectationFailed, QualityLog, expect_all_or_drop
from crease.plans.bowling import bowler_dismissals, bowling_facts, death_overs_strike_rate
from crease.plans.cleaning import run_clean
from crease.sources.tables import write_table

MATCHES = "match_key long, season int, ground string, team_1 string, team_2 string, toss_winner_code string, toss_decision string, winner string"


def test_only_the_bowlers_own_dismissals_count(spark):
    modes = ["bowled", "Caught ", "retired hurt", "run-out", "obstructing the field", None]
    rows = [("b", "s", "s" if mode else None, mode, 1) for mode in modes]
    balls = spark.createDataFrame(rows, "bowler string, batsman string, player_out string, mode_of_dismissal string, runs_batsman int")
    found = bowler_head_to_head(balls).first()
    assert (found.balls, found.dismissals) == (6, 2)


def test_a_corrected_match_counts_once(spark):
    rows = [(1, 2020, "g", "a", "b", "a", "bat", "a"), (1, 2020, "g", "a", "b", "a", "field", "a"), (2, 2020, "g", "b", "a", "b", "bat", None)]
    matches = spark.createDataFrame(rows, MATCHES)
    assert {tuple(r) for r in team_season_record(matches).collect()} == {(2020, "a", 2, 1, 0, 1), (2020, "b", 2, 0, 1, 1)}
    outcomes = {r.toss_decision: (r.matches, r.toss_winner_wins) for r in toss_decision_outcomes(matches).collect()}
    assert outcomes == {"field": (1, 1), "bat": (1, 0)}


def test_a_broken_fail_rule_leaves_no_file(spark, small_dir, tmp_path):
    batting = spark.read.parquet(f"{small_dir}/batting.parquet")
    batting.withColumn("match_key", F.lit(None).cast("long")).write.parquet(f"{tmp_path}/in/batting.parquet")
    with pytest.raises(ExpectationFailed):
        run_clean(spark, f"{tmp_path}/in", "batting", f"{tmp_path}/out")
    assert not os.path.exists(f"{tmp_path}/out")


def test_counts_when_every_row_is_dropped(spark):
    log = QualityLog()
    kept = expect_all_or_drop(spark.range(3), {"none": "id > 9"}, log, "numbers").distinct()
    assert kept.count() == 0
    assert log.counts() == {"numbers": {"none": 3, "__rows__": 3}}


def test_player_filter_is_the_full_report_filtered(spark, small_dir):
    for report, column in ((bowler_dismissals, "bowler"), (death_overs_strike_rate, "batsman")):
        full = report(spark, small_dir)
        name = full.first()[column]
        assert report(spark, small_dir, player=name).collect() == full.filter(F.col(column) == name).collect()


def test_a_rewritten_table_follows_its_data(spark, tmp_path):
    rows = spark.range(6).withColumn("part", F.col("id") % 2)
    for frame, partition_by in ((rows, None), (rows.withColumn("new", F.lit("x")), None), (rows, ["part"]), (rows.filter("id > 1"), ["part"])):
        write_table(frame, "rewritten", str(tmp_path), partition_by=partition_by)
        table = spark.table("rewritten")
        assert set(table.columns) == set(frame.columns)
        assert table.count() == frame.count()


def test_the_gold_table_is_stored(spark, small_dir):
    facts = bowling_facts(spark, small_dir)
    assert spark.table("bowling_facts_gold").count() == facts.count() > 0
