"""Physical plans keep the properties the reports rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from crease.operators import bowling as operators
from crease.operators import chases, ratings, replacements
from crease.plans import inputs
from crease.plans import batting, bowling, cleaning, matches, seasons


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fact_table_is_one_scan_without_joins(spark, mid_dir):
    text = plan(operators.bowling_facts(inputs.deliveries(spark, mid_dir)))
    assert "Join" not in text
    assert sum(1 for line in text.splitlines() if re.match(r"^\(\d+\) Scan parquet", line)) == 1
    assert "GreaterThanOrEqual(bowling_over,1)" in text and "LessThanOrEqual(delivery,20)" in text
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "extras_type" not in read_schema and "playing_batsman_team" in read_schema


def test_single_metric_reads_only_its_columns(spark, mid_dir):
    text = plan(bowling.bowler_extras(spark, mid_dir))
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "player_out" not in read_schema and "mode_of_dismissal" not in read_schema


def test_season_top_k_limits_before_the_shuffle(spark, mid_dir):
    text = plan(batting.season_batting_leaderboard(spark, mid_dir))
    assert "WindowGroupLimit" in text


def test_global_top_k_is_bounded(spark, mid_dir):
    text = plan(batting.batting_points_leaderboard(spark, mid_dir))
    assert "TakeOrderedAndProject" in text


def test_share_of_all_matches_scans_the_match_list_once(spark, mid_dir):
    for report in (matches.toss_success, matches.toss_success_preserved):
        text = plan(report(spark, mid_dir))
        assert sum(1 for line in text.splitlines() if re.match(r"^\(\d+\) Scan parquet", line)) == 1
        assert "Subquery" not in text


@pytest.mark.parametrize(
    "report",
    [
        bowling.bowling_facts,
        bowling.bowler_best_figures,
        batting.batting_run_progression_all,
        batting.batting_career_card,
        matches.team_wins,
        seasons.approx_distinct_players_by_season,
        cleaning.expect_all_match_rules,
    ],
)
def test_reports_run_without_python_evaluation(spark, mid_dir, report):
    text = plan(report(spark, mid_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


@pytest.mark.parametrize(
    "report",
    [
        seasons.season_points_table,
    ],
)
def test_equal_balls_are_found_within_their_match(spark, small_dir, monkeypatch, report):
    plans = []
    for module in (chases, ratings, replacements):
        monkeypatch.setattr(module, "stored", lambda df, name: plans.append(plan(df)) or df)
    plans.append(plan(report(spark, small_dir)))
    keys = re.findall(r"hashpartitioning\((.*)", "\n".join(plans))
    assert keys and not any("extras_type" in key for key in keys)
