"""Edge cases on small made-up inputs: band boundaries, ties at the cut, empty and all-NULL inputs."""

from __future__ import annotations

import datetime as dt

from crease.operators import batting as BT
from crease.operators import bowling as B
from crease.operators import changes as C
from crease.operators import cleaning
from crease.schemas import BATTING, DELIVERIES

DAY = dt.date(2020, 4, 1)


def batting(spark, rows):
    data = [(k, 1, DAY, p, status, r, b, 0, 0) for k, (p, status, r, b) in enumerate(rows)]
    return cleaning.silver_batting(spark.createDataFrame(data, BATTING))


def test_point_bands_at_their_edges(spark):
    # Made-up innings chosen to land exactly on the band boundaries.
    rows = [
        ("A", "b X", 30, 60),        # average 30.0 -> 5, strike rate 50.0 -> 2
        ("B", "b X", 10, 10),        # average 10.0 -> 5, strike rate 100.0 -> 0
        ("C", "b X", 9, 10),         # average 9.0 -> -2, strike rate 90.0 -> 2, out below 10 -> -5
        ("D", "b X", 10001, 10000),  # a century -> 10, average > 30 -> 10, strike rate 100.01 -> 5
        ("E", "not out", 31, 31),    # no dismissal -> 0, strike rate 100.0 -> 0
    ]
    points = {r["player_name"]: r["total_points"] for r in BT.batting_points(BT.batting_career_card(batting(spark, rows))).collect()}
    assert points == {"A": 7, "B": 5, "C": -5, "D": 25, "E": 0}


def test_tie_across_tenth_place_keeps_ten_rows(spark):
    rows = [(f"P{i:02d}", "not out", 5, 10) for i in range(12)]
    board = BT.batting_points_leaderboard(batting(spark, rows)).collect()
    assert len(board) == 10 and {r["rank"] for r in board} == {1}


def test_empty_inputs_give_empty_results(spark):
    d = spark.createDataFrame([], DELIVERIES)
    assert B.bowling_facts(d).count() == 0
    assert B.bowler_best_figures(d).count() == 0
    assert BT.batting_points_leaderboard(cleaning.silver_batting(spark.createDataFrame([], BATTING))).count() == 0


def test_all_null_measures_stay_null(spark):
    # Made-up balls whose extras are all unknown.
    rows = [(1, 1, "T", 1, i, "P", "Z", "N", 1, None, 1, None, None, None) for i in range(1, 4)]
    facts = B.bowling_facts(spark.createDataFrame(rows, DELIVERIES)).collect()
    assert [(r["bowler"], r["total_extras"], r["economy_rate"]) for r in facts] == [("Z", None, 1.0)]
    card = BT.batting_average_by_year(batting(spark, [("Q", "not out", None, None)])).collect()
    assert [(r["total_runs"], r["total_matches"], r["batting_average"]) for r in card] == [(None, 1, None)]
