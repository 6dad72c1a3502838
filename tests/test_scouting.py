"""Scouting reports and chase chances against plain-Python readings and made-up matches."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from crease.operators.chases import chase_positions, chase_win_probability
from crease.plans import inputs

CREDITED = ("caught", "bowled", "lbw", "stumped", "caught and bowled", "hit wicket")


def most_frequent(texts):
    counts = Counter(texts)
    text = min(counts, key=lambda t: (-counts[t], t), default=None)
    return text, counts.get(text, 0)


def test_a_match_does_not_learn_from_its_own_result(spark, mid_dir):
    balls = inputs.deliveries(spark, mid_dir)
    lost = chase_positions(balls).where("NOT chase_won").agg(F.min("match_key")).first()[0]
    # The last ball of the match is made up to bring enough runs for the win.
    last = (F.col("match_key") == lost) & (F.col("innings_order") == 2) & (F.col("bowling_over") == 20)
    turned = balls.withColumn("runs_total", F.when(last, 500).otherwise(F.col("runs_total")))
    before, after = (
        {r.bowling_over: (r.chase_won, r.win_probability) for r in chase_win_probability(b).where((F.col("match_key") == lost) & (F.col("bowling_over") < 20)).collect()}
        for b in (balls, turned)
    )
    assert before and before.keys() == after.keys()
    for over, (won, chance) in after.items():
        assert won and not before[over][0]
        assert chance == pytest.approx(before[over][1], abs=1e-9)


def test_few_chases(spark):
    # Made-up balls: one chase of three runs, won in the second over.
    rows = [(1, 1, 1, 2, None), (1, 2, 1, 1, "P"), (1, 2, 2, 4, None)]
    balls = spark.createDataFrame(rows, "match_key long, innings_order int, bowling_over int, runs_total int, player_out string")
    assert [tuple(r) for r in chase_win_probability(balls).collect()] == [(1, 1, 2, 1, True, 0.5)]
    assert chase_win_probability(balls.limit(0)).collect() == []
    two = balls.union(balls.withColumn("match_key", F.lit(2))).union(balls.withColumn("match_key", F.lit(3)))
    assert all(0 <= r.win_probability <= 1 for r in chase_win_probability(two, folds=2).collect())
