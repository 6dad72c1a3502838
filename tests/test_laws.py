"""Laws checked on generated inputs (hypothesis): compositions, parameters and partition independence."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crease.functions.names import normalize_columns
from crease.operators import batting as BT
from crease.operators import bowling as B
from crease.operators import cleaning
from crease.operators import matches as MA
from crease.schemas import BATTING, DELIVERIES, MATCHES

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Generated balls use a few made-up names, including near-duplicates that must stay distinct.
names = st.sampled_from(["A", "A ", "a", "Bé", None])
modes = st.sampled_from([None, None, None, "caught", "stumped", "bowled", "run out", "Caught", "caught "])
ball = st.tuples(
    st.integers(1, 3),  # match
    st.sampled_from([1, 2, None]),  # innings
    st.sampled_from([0, 1, 2, 16, 20, 21, None]),  # over
    st.sampled_from([1, 2, 6, 7, None]),  # ball
    names,
    st.sampled_from([0, 0, 1, 4, 6]),
    st.sampled_from([0, 0, 1]),
    modes,
)


def deliveries_df(spark, rows):
    data = [(m, i, "T", o, d, "bat", bw, "ns", rb, ex, rb + ex, None, mode, "bat" if mode else None)
            for (m, i, o, d, bw, rb, ex, mode) in rows]
    return spark.createDataFrame(data, DELIVERIES)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(st.lists(ball, min_size=1, max_size=40))
def test_fact_table_is_the_join_of_single_metrics(spark, rows):
    d = cleaning.silver_deliveries(deliveries_df(spark, rows))
    joined = (
        d.select("bowler").distinct()
        .join(B.bowler_extras(d), "bowler", "left")
        .join(B.bowler_dot_balls(d), "bowler", "left")
        .join(B.bowler_economy(d), "bowler", "left")
        .join(B.bowler_strike_rate(d), "bowler", "left")
        .join(B.bowler_best_figures(d), "bowler", "left")
        .join(B.bowler_maidens(d), "bowler", "left")
        .join(B.bowler_boundaries(d), "bowler", "left")
        .join(B.bowler_wickets(d), "bowler", "left")
        .join(B.bowler_average(d), "bowler", "left")
        .join(B.bowler_catches(d), "bowler", "left")
        .select(*B.FACT_COLUMNS)
    )
    assert bag(B.bowling_facts(d)) == bag(joined)


@SETTINGS
@given(st.lists(ball, min_size=1, max_size=40), st.integers(1, 5))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    d = cleaning.silver_deliveries(deliveries_df(spark, rows))
    assert bag(B.bowling_facts(d)) == bag(B.bowling_facts(d.repartition(parts)))


@SETTINGS
@given(st.lists(ball, min_size=1, max_size=40))
def test_parameter_laws(spark, rows):
    d = cleaning.silver_deliveries(deliveries_df(spark, rows))
    assert bag(B.bowler_maidens(d, min_balls=1)) == bag(B.bowler_maidens(d))
    assert bag(B.bowler_wickets_by_mode(d, ("caught", "stumped"))) == bag(B.bowler_wickets(d))
    assert bag(B.bowler_best_figures(d, with_ties=False)) == Counter(set(bag(B.bowler_best_figures(d))))


@SETTINGS
@given(st.lists(ball, min_size=1, max_size=40))
def test_fact_table_options_follow_single_metrics(spark, rows):
    d = cleaning.silver_deliveries(deliveries_df(spark, rows))
    modes = ("caught", "bowled", "Caught")
    facts = B.bowling_facts(d, fill_zero=True, wicket_modes=modes, min_balls=2, per_over=True)
    got = {r["bowler"]: (r["wickets_taken"], r["maiden_overs"], r["economy_rate"]) for r in facts.collect()}
    wickets = {r[0]: r[1] for r in B.bowler_wickets(d, modes).collect()}
    maidens = {r[0]: r[1] for r in B.bowler_maidens(d, min_balls=2).collect()}
    economy = {r[0]: r[1] for r in B.bowler_economy(d, per_over=True).collect()}
    assert got == {b: (wickets[b], maidens.get(b, 0), economy[b]) for b in wickets}


@SETTINGS
@given(st.lists(ball, min_size=1, max_size=40))
def test_drop_rules_keep_plus_drop_equals_input(spark, rows):
    raw = deliveries_df(spark, rows)
    kept = cleaning.silver_deliveries(raw)
    keep = " AND ".join(f"({c})" for c in cleaning.DELIVERIES_DROP_RULES.values())
    dropped = raw.where(f"NOT coalesce({keep}, false)")
    assert kept.count() + dropped.count() == raw.count()


innings = st.tuples(
    st.sampled_from(["P", "P ", "Q"]),
    st.sampled_from([dt.date(2020, 4, 1), dt.date(2021, 5, 2), dt.date(2021, 5, 3), None]),
    st.sampled_from([None, 0, 9, 10, 49, 50, 99, 100]),
    st.sampled_from(["not out", "b X", "Not Out", None]),
)


@SETTINGS
@given(st.lists(innings, min_size=1, max_size=30))
def test_yearly_totals_add_up_to_career(spark, rows):
    data = [(k, 1, date, p, status, r, None if r is None else r + 1, 0, 0) for k, (p, date, r, status) in enumerate(rows)]
    b = cleaning.silver_batting(spark.createDataFrame(data, BATTING))
    yearly = BT.batting_average_by_year(b).groupBy("batsmen").agg(
        F.sum("total_runs").alias("runs"), F.sum("total_matches").alias("n")
    )
    career = BT.batting_average_career(b).select("batsmen", "career_runs", "career_matches")
    assert bag(yearly) == bag(career)


teams = st.sampled_from(["T1", "T2", "T3", "T3 "])


@SETTINGS
@given(st.lists(st.tuples(teams, teams, st.sampled_from(["T1", "T2", "T3", "NONE"])), min_size=1, max_size=20))
def test_null_safe_wins_add_up(spark, rows):
    # The law holds for matches between two different teams.
    data = [(k, 2020, 1, dt.date(2020, 4, 1), "G", a, b, "NONE", None, w, "runs", 1, None)
            for k, (a, b, w) in enumerate(rows) if a != b]
    if not data:
        return
    m = cleaning.silver_matches(spark.createDataFrame(data, MATCHES))
    total = MA.team_wins(m, null_safe=True).agg(F.sum("total_wins")).first()[0] or 0
    expected = m.where((F.col("winner") == F.col("team_1")) | (F.col("winner") == F.col("team_2"))).count()
    assert total == expected


def test_normalizing_names_twice_equals_once(spark):
    # Made-up raw names with capitals and spaces.
    df = spark.createDataFrame([(1, 2)], "`Match ID` int, `Event Processed UTC Time` int")
    once = normalize_columns(df)
    assert once.columns == ["match_id", "event_processed_utc_time"]
    assert normalize_columns(once).columns == once.columns
