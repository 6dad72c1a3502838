"""Opposition-adjusted ratings against a direct solution of the same least-squares problem."""

from __future__ import annotations

import random

import numpy as np
import pytest

from crease.operators.ratings import next_season_projection, opposition_adjusted_ratings
from crease.plans import inputs


def direct_solution(balls, shrinkage=100):
    """All ratings at once, by solving the normal equations with dense matrices."""
    batsmen, bowlers = (sorted({b[i] for b in balls}) for i in (0, 1))
    index = {("batsman", p): i for i, p in enumerate(batsmen)} | {("bowler", p): len(batsmen) + i for i, p in enumerate(bowlers)}
    mean = sum(b[2] for b in balls) / len(balls)
    normal, right, raw = np.eye(len(index)) * shrinkage, np.zeros(len(index)), {key: [0, 0] for key in index}
    for batsman, bowler, runs in balls:
        own = [index["batsman", batsman], index["bowler", bowler]]
        normal[np.ix_(own, own)] += 1
        right[own] += runs - mean
        for key in (("batsman", batsman), ("bowler", bowler)):
            raw[key][0] += 1
            raw[key][1] += runs
    solved = np.linalg.solve(normal, right)
    return {key: (raw[key][0], 100 * raw[key][1] / raw[key][0], 100 * (mean + solved[i])) for key, i in index.items()}


def check(got, balls):
    expected = direct_solution(balls)
    rows = {(r.role, r.player): (r.balls, r.raw_runs_per_100, r.adjusted_runs_per_100) for r in got.collect()}
    assert rows.keys() == expected.keys()
    for key, (n, raw, adjusted) in expected.items():
        assert rows[key][0] == n
        assert rows[key][1:] == pytest.approx((raw, adjusted), rel=1e-4, abs=1e-2)


def test_groups_that_hardly_meet(spark):
    # Made-up balls: two groups of players linked by one ball, one player on a third of all balls, one who bats and bowls.
    draw = random.Random(2)
    balls = [(f"{g}{draw.randint(1, 5)}", f"{g}{draw.randint(5, 9)}", draw.choice([0, 1, 4]) + (g == "x")) for g in "xy" for _ in range(2000)]
    balls += [("hot", f"x{draw.randint(5, 9)}", 2) for _ in range(2000)] + [("x1", "y9", 6)]
    check(opposition_adjusted_ratings(spark.createDataFrame(balls, "batsman string, bowler string, runs_batsman int")), balls)


def test_no_balls(spark):
    assert opposition_adjusted_ratings(spark.createDataFrame([], "batsman string, bowler string, runs_batsman int")).collect() == []


def test_projection_without_balls(spark, small_dir):
    balls, matches = inputs.deliveries(spark, small_dir), spark.read.parquet(f"{small_dir}/match_info.parquet")
    assert next_season_projection(balls.limit(0), matches).collect() == []
