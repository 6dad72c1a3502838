"""How likely the side batting second wins, from each position at the end of an over.

Past chases teach a logistic regression what a position is worth. Matches are dealt into folds
by their key, and the positions of a fold are judged by a model of the other folds, so no match
is scored by a model that saw its result.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.cleaning import distinct_balls
from crease.sources.tables import stored

FOLDS = 4
OVERS = 20
#: Pull towards equal chances for all positions; keeps models of few chases finite.
PENALTY = 1e-4

#: What the model sees of a position. Runs still to come spread with the square root of the overs
#: left, so runs and resources are measured on that scale.
_SCALE = f"sqrt({OVERS}.25D - bowling_over)"
FEATURES = (f"runs_needed / 10D / {_SCALE}", _SCALE, "wickets_lost / 10D", f"wickets_lost / 10D * {_SCALE}")


def chase_positions(deliveries: DataFrame) -> DataFrame:
    """One row per chase and over of its second innings, as long as runs are needed.

    Repeated rows count once. The target is one more than the first innings' runs.
    """
    overs = distinct_balls(deliveries.where("innings_order IN (1, 2)"))
    overs = overs.groupBy("match_key", "innings_order", "bowling_over").agg(
        F.sum("runs_total").alias("runs"), F.count("player_out").alias("wickets")
    )
    match, so_far = Window.partitionBy("match_key"), Window.partitionBy("match_key", "innings_order").orderBy("bowling_over")

    def innings_runs(innings: int) -> Column:
        return F.sum(F.when(F.col("innings_order") == innings, F.col("runs"))).over(match)

    target = innings_runs(1) + 1
    positions = overs.select(
        "match_key", "innings_order", "bowling_over", (target - F.sum("runs").over(so_far)).alias("runs_needed"),
        F.sum("wickets").over(so_far).alias("wickets_lost"), (innings_runs(2) >= target).alias("chase_won"),
    )
    return positions.where("innings_order = 2 AND runs_needed > 0").drop("innings_order")


def chase_win_probability(deliveries: DataFrame, folds: int = FOLDS) -> DataFrame:
    """The chance of a won chase at every position, by models that didn't learn from the match.

    Without other chases to learn from, the chance is one half.
    """
    fold = F.pmod(F.xxhash64("match_key"), F.lit(folds)).alias("fold")
    positions = stored(chase_positions(deliveries).select("*", fold), "chase-positions")
    examples = positions.select(
        "fold", F.col("chase_won").cast("double").alias("label"), array_to_vector(F.array(*map(F.expr, FEATURES))).alias("features")
    )
    known = {row.fold for row in positions.select("fold").distinct().collect()}
    chance = F.lit(0.5)
    for own in known if len(known) > 1 else ():
        model = LogisticRegression(regParam=PENALTY, maxIter=25).fit(examples.where(F.col("fold") != own))
        worth = sum((float(c) * F.expr(f) for c, f in zip(model.coefficients, FEATURES)), F.lit(float(model.intercept)))
        chance = F.when(F.col("fold") == own, 1 / (1 + F.exp(-worth))).otherwise(chance)
    return positions.select("match_key", "bowling_over", "runs_needed", "wickets_lost", "chase_won", chance.alias("win_probability"))
