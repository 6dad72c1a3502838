"""Batsmen who bat alike, as replacements for one another.

Six shares of the balls a batsman faced describe how they bat. Shares are standardised over all
batsmen, and the nearest ones by Euclidean distance are the most alike. Batsmen are compared in tiles
of bounded size, each of which keeps the few nearest of every batsman, so pairs are never stored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.cleaning import distinct_balls
from crease.sources.tables import stored

#: Fewest balls that say enough of a batsman.
MIN_BALLS = 100
NEAREST = 5
#: Batsmen on each side of a tile, on average, and how many of them are compared at once.
TILE = 4096
_AT_ONCE = 256
#: Distances have four decimal places.
_PLACES = 10_000

MEASURES = {
    "powerplay": "bowling_over <= 6",
    "death": "bowling_over >= 16",
    "dots": "runs_batsman = 0",
    "fours": "runs_batsman = 4",
    "sixes": "runs_batsman = 6",
    "dismissals": "mode_of_dismissal IS NOT NULL",
}


def batting_styles(deliveries: DataFrame, min_balls: int = MIN_BALLS) -> DataFrame:
    """Every batsman with enough balls and their standardised measures, as an array; equal rows count once."""
    faced = distinct_balls(deliveries).groupBy(F.lower(F.trim("batsman")).alias("batsman"))
    shares = [(F.count_if(F.expr(test)) / F.count("*")).alias(name) for name, test in MEASURES.items()]
    known = stored(faced.agg(F.count("*").alias("balls"), *shares).where(F.col("balls") >= min_balls), "batting-shares")
    spread = known.agg(*[f(m).alias(f"{m}_{n}") for m in MEASURES for n, f in (("mean", F.mean), ("dev", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()

    def standard(m: str):
        if spread[f"{m}_low"] == spread[f"{m}_high"]:  # also without any batsman
            return F.lit(0.0)
        return (F.col(m) - spread[f"{m}_mean"]) / spread[f"{m}_dev"]

    return known.select("batsman", F.array(*map(standard, MEASURES)).alias("style"))


def _nearest_in_tile(tile: pa.Table) -> pa.Table:
    """The nearest candidates of each seeker; of equally near ones, the first by name."""
    names, seeks = np.array(tile["batsman"].to_pylist(), object), tile["seeks"].to_numpy()
    styles = tile["style"].combine_chunks().flatten().to_numpy().reshape(-1, len(MEASURES))
    order = np.argsort(names, kind="stable")
    seekers, others = order[seeks[order]], order[~seeks[order]]
    found = []
    for low in range(0, len(seekers) if len(others) else 0, _AT_ONCE):
        own = seekers[low : low + _AT_ONCE]
        square = sum((styles[own, None, i] - styles[None, others, i]) ** 2 for i in range(len(MEASURES)))
        # Distance and place in the order of names in one number, so that all are different.
        key = np.floor(np.sqrt(square) * _PLACES + 0.5).astype(np.int64) * len(others) + np.arange(len(others))
        key[names[own, None] == names[None, others]] = np.iinfo(np.int64).max
        best = np.sort(np.partition(key, min(NEAREST, len(others)) - 1, axis=1)[:, :NEAREST], axis=1)
        row, column = np.nonzero(best < np.iinfo(np.int64).max)
        distance, place = np.divmod(best[row, column], len(others))
        found.append((names[own[row]], names[others[place]], distance / _PLACES))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()))], ["batsman", "replacement", "distance"])


def replacement_players(deliveries: DataFrame, min_balls: int = MIN_BALLS) -> DataFrame:
    """The five batsmen most like each one, nearest first."""
    styles = stored(batting_styles(deliveries, min_balls), "batting-styles")
    blocks = 1 + styles.count() // TILE
    block = F.pmod(F.xxhash64("batsman"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    seekers = styles.select("*", F.lit(True).alias("seeks"), block.alias("down"), every.alias("across"))
    others = styles.select("*", F.lit(False).alias("seeks"), every.alias("down"), block.alias("across"))
    near = seekers.unionByName(others).groupBy("down", "across").applyInArrow(_nearest_in_tile, "batsman string, replacement string, distance double")
    rank = F.row_number().over(Window.partitionBy("batsman").orderBy("distance", "replacement"))
    return near.select("batsman", rank.alias("rank"), "replacement", "distance").where(F.col("rank") <= NEAREST)
