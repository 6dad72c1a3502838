"""Aggregate columns for ball-level bowling metrics.

Each metric is written once against :class:`crease.schemas.BallColumns`
roles, so the batch deliveries and the live feed share definitions. All of
them are built-in aggregates (sums and conditional counts), which Spark
evaluates with partial aggregation before the shuffle: a bowler who bowls a
large share of all balls is reduced to one row per map task before any data
moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.functions.numeric import percentage, ratio, round2
from crease.schemas import BallColumns

#: Dismissal modes the fact tables count as a bowler's wicket.
FACT_WICKET_MODES = ("caught", "stumped")

#: Dismissal modes credited to the bowler in the usual sense of the game.
BOWLER_CREDITED_MODES = ("caught", "bowled", "lbw", "stumped", "caught and bowled", "hit wicket")

#: Dismissal mode whose balls do not count towards best bowling figures.
RUN_OUT = "run out"

#: Dismissal mode counted as a catch.
CAUGHT = "caught"

#: Runs off the bat that make a boundary.
BOUNDARY_RUNS = (4, 6)


def balls(r: BallColumns) -> Column:
    """Every row is a ball, extras included."""
    return F.count(F.lit(1))


def counted_deliveries(r: BallColumns) -> Column:
    """Rows with a non-NULL ball number."""
    return F.count(F.col(r.ball))


def dot_balls(r: BallColumns) -> Column:
    """Balls with no runs at all."""
    return F.count_if(F.col(r.total_runs) == 0)


def extras(r: BallColumns) -> Column:
    return F.sum(F.col(r.extras))


def bat_runs(r: BallColumns) -> Column:
    return F.sum(F.col(r.bat_runs))


def total_runs(r: BallColumns) -> Column:
    return F.sum(F.col(r.total_runs))


def boundaries(r: BallColumns) -> Column:
    return F.count_if(F.col(r.bat_runs).isin(*BOUNDARY_RUNS))


def wickets_of(r: BallColumns, modes: Sequence[str] = FACT_WICKET_MODES) -> Column:
    """Rows whose dismissal mode is exactly one of ``modes``."""
    return F.count_if(F.col(r.dismissal).isin(*modes))


def any_dismissal(r: BallColumns) -> Column:
    """Rows with any non-NULL dismissal mode."""
    return F.count(F.col(r.dismissal))


def economy_from(bat: Column, deliveries: Column, per_over: bool = False) -> Column:
    """Runs off the bat per ball (or per six balls), rounded."""
    rate = ratio(bat, deliveries)
    return round2(rate * F.lit(6.0) if per_over else rate)


def strike_rate_from(n_balls: Column, wickets: Column) -> Column:
    """Balls per wicket as ``n / (6*W + 1e-6) * 6``; NULL without a wicket."""
    w = F.nullif(wickets, F.lit(0)).cast("double")
    return round2(n_balls.cast("double") / (F.lit(6.0) * w + F.lit(0.000001)) * F.lit(6.0))


def dot_percentage_from(dots: Column, n_balls: Column) -> Column:
    return percentage(dots, n_balls)
