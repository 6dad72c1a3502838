"""What each ball was worth: how it changed the total that the innings could expect.

A ball's state is its over, its number and the wickets that have fallen. A state is expected to bring
the mean of what innings went on to score from there. A ball is worth its runs plus what the next
state is expected to bring, less what its own was.

Balls are summed per player and state before they meet the expectations, so the join is small
however many balls there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.sources.tables import stored

INNINGS = ("match_key", "innings_order")
STATE = ("bowling_over", "delivery", "wickets")
#: Values nearer to zero than this are rounding errors.
NOTHING = 1e-6


def _states(deliveries: DataFrame) -> DataFrame:
    """Distinct balls with their state, the next ball's, and the runs still to come (their own included)."""
    # Equal rows share an innings, so this one shuffle serves both the comparison of rows and the windows.
    balls = deliveries.where("match_key IS NOT NULL").repartition(*INNINGS).distinct()
    innings = Window.partitionBy(*INNINGS)
    in_order = innings.orderBy("bowling_over", "delivery", *[c for c in balls.columns if c not in (*INNINGS, *STATE)])
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    to_come = F.sum("runs_total").over(innings) - F.coalesce(F.sum("runs_total").over(before), F.lit(0))
    found = balls.select("*", F.count("player_out").over(before).alias("wickets"), to_come.alias("to_come"))
    return found.select("batsman", "bowler", "runs_total", "to_come", F.struct(*STATE).alias("state"), F.lead(F.struct(*STATE)).over(in_order).alias("next"))


def player_run_value(deliveries: DataFrame) -> DataFrame:
    """Runs that each batsman added to, and each bowler took from, what innings could expect."""
    none = F.lit(0).cast("long")
    moves = F.array(
        F.struct("state", F.lit(1).cast("long").alias("balls"), F.lit(-1).cast("long").alias("weight"), F.col("runs_total").cast("long").alias("runs"), "to_come"),
        F.struct(F.col("next").alias("state"), none.alias("balls"), F.lit(1).cast("long").alias("weight"), none.alias("runs"), none.alias("to_come")),
    )
    roles = F.array(*(F.struct(F.lit(role).alias("role"), F.col(role).alias("player")) for role in ("batsman", "bowler")))
    rows = _states(deliveries).select(roles.alias("roles"), F.inline(moves)).where("state IS NOT NULL").select("*", F.inline("roles")).drop("roles")
    sums = stored(rows.groupBy("role", "player", "state").agg(*[F.sum(c).alias(c) for c in ("balls", "weight", "runs", "to_come")]), "state-sums")
    expected = sums.where("role = 'batsman'").groupBy("state").agg((F.sum("to_come") / F.sum("balls")).alias("expected"))
    players = sums.join(expected, "state").groupBy("role", "player").agg(
        F.sum("balls").alias("balls"), (F.sum("runs") + F.sum(F.col("weight") * F.col("expected"))).alias("gained")
    )
    value = F.when(F.abs("gained") <= NOTHING, 0.0).when(F.col("role") == "bowler", -F.col("gained")).otherwise(F.col("gained"))
    return players.select("role", "player", "balls", value.alias("run_value"), (100 * value / F.col("balls")).alias("run_value_per_100"))
