"""Season reports: sketch-based player counts within 5% of exact counts; per-season fact tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from crease.operators import bowling as B
from crease.plans import inputs
from crease.plans.seasons import (
    approx_distinct_players_by_season,
    bowler_form_by_match,
    ground_scoring_profile,
    season_bowling_facts,
)
from crease.plans.statements import statement
from tests.compare import assert_same
from tests.compare import duckdb_rows

EXACT = """
WITH s AS (SELECT DISTINCT match_key, season FROM match_info WHERE season IS NOT NULL),
b AS (SELECT season, count(DISTINCT batsmen) AS nb FROM batting JOIN s USING (match_key) GROUP BY season),
d AS (SELECT season, count(DISTINCT bowler) AS nd FROM deliveries JOIN s USING (match_key) GROUP BY season)
SELECT coalesce(b.season, d.season) AS season, coalesce(nb, 0), coalesce(nd, 0)
FROM b FULL OUTER JOIN d ON b.season = d.season
"""


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_estimates_within_five_percent(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {r[0]: (r[1], r[2]) for r in approx_distinct_players_by_season(spark, tables_dir).collect()}
    _, rows = duckdb_rows(EXACT, tables_dir)
    exact = {r[0]: (r[1], r[2]) for r in rows}
    assert set(got) == set(exact)
    for season, (nb, nd) in exact.items():
        gb, gd = got[season]
        assert abs(gb - nb) <= 0.05 * nb, (season, gb, nb)
        assert abs(gd - nd) <= 0.05 * nd, (season, gd, nd)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_season_facts_equal_facts_over_each_seasons_matches(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = season_bowling_facts(spark, tables_dir)
    assert got.columns == ["season", *B.FACT_COLUMNS]
    rows = got.collect()
    deliveries = inputs.deliveries(spark, tables_dir)
    matches = spark.read.parquet(f"{tables_dir}/match_info.parquet")
    seasons = sorted({r["season"] for r in matches.select("season").collect() if r["season"] is not None})
    for season in seasons:
        keys = matches.where(F.col("season") == season).select("match_key").distinct()
        expected = Counter(map(tuple, B.bowling_facts(deliveries.join(keys, "match_key", "left_semi")).collect()))
        assert Counter(tuple(r)[1:] for r in rows if r["season"] == season) == expected


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_ground_scoring_profile_matches_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same(ground_scoring_profile(spark, tables_dir), statement("ground_scoring_profile"), tables_dir)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_bowler_form_matches_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same(bowler_form_by_match(spark, tables_dir), statement("bowler_form_by_match"), tables_dir)
