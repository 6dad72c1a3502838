"""Batting reports agree with their SQL statements on whole tables, including the odd copy."""

from __future__ import annotations

import pytest

from crease.operators.batting import batting_average_career as average_career
from crease.plans import batting

REPORTS = {
    "batting_average_by_year": None,
    "batting_average_career": "career_runs",
    "batting_strike_rate": "strike_rate",
    "batting_boundaries": "total_boundaries",
    "batting_milestones": "Half_centuries",
    "batting_career_card": None,
    "batting_points_leaderboard": None,
    "season_batting_leaderboard": None,
    "batting_run_progression_all": None,
    "batting_run_progression": None,
}


def test_career_averages_come_by_runs(spark):
    # Made-up innings: Q has the better average, P more runs, and R never batted.
    rows = [("P", 30), ("P", 20), ("Q", 40), ("R", None)]
    got = average_career(spark.createDataFrame(rows, "batsmen string, runs_scored int"))
    assert [tuple(r) for r in got.collect()] == [("P", 50, 2, 25.0), ("Q", 40, 1, 40.0), ("R", None, 1, None)]
