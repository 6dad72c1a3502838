"""Player register, scorecard checks, league table and batting form."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease.functions.rolling import number_by_day, roll
from crease.operators.seasons import season_points_table
from crease.plans import batting
from crease.schemas import DELIVERIES, MATCHES


def made_up(spark, schema, *rows):
    """Made-up rows; columns that are not named are NULL."""
    return spark.createDataFrame([tuple(row.get(n) for n in schema.fieldNames()) for row in rows], schema)


def test_league_table_by_hand(spark):
    match = {"season": 2024, "team_1": "X", "team_2": "Y"}
    matches = made_up(
        spark, MATCHES, {**match, "match_key": 1, "winner": "X"}, {**match, "match_key": 1, "winner": "X"}, {**match, "match_key": 2, "winner": "NONE"}
    )
    balls = made_up(
        spark,
        DELIVERIES,
        {"match_key": 1, "playing_batsman_team": "X", "delivery": 1, "runs_total": 4},
        {"match_key": 1, "playing_batsman_team": "X", "delivery": 2, "runs_total": 1, "extras_type": "wides"},
        {"match_key": 1, "playing_batsman_team": "Y", "delivery": 1, "runs_total": 2},
    )
    got = sorted(map(tuple, season_points_table(balls, matches).collect()))
    assert got == [(2024, "X", 2, 1, 0, 1, 3, 18.0, 1), (2024, "Y", 2, 0, 1, 1, 1, -18.0, 2)]


def test_rolling_in_small_blocks_equals_one_window(spark):
    day = dt.date(2024, 4, 1)
    rows = [(None if i % 3 else "p", day + dt.timedelta(days=i // 4), i * 7 % 11, i) for i in range(60)]
    df = spark.createDataFrame(rows, "name string, day date, tie int, x int")
    numbered = number_by_day(df, "name", "day", ["tie", "x"], "n")
    rolled = roll(numbered, "name", "n", 5, lambda w: [F.sum("x").over(w).alias("total")], block=6)
    expected = []
    for name in (None, "p"):
        own = sorted((r for r in rows if r[0] == name), key=lambda r: r[1:])
        expected += [(*r, i + 1, sum(o[3] for o in own[max(0, i - 4) : i + 1])) for i, r in enumerate(own)]
    assert sorted(map(tuple, rolled.collect()), key=str) == sorted(expected, key=str)
