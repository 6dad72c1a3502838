"""Row numbers and rolling windows that never gather one key's rows in a single task.

A window partitioned by player sorts a player's whole career in one task. Here rows are
numbered day by day, on top of the counts of earlier days, and rolled in blocks of
consecutive numbers; each block also gets the few rows before it that its windows reach.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: Consecutive rows of one key that are rolled in one window partition.
BLOCK_ROWS = 10_000


def number_by_day(df: DataFrame, key: str, day: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 1, 2, ... within ``key``, by ``day`` and then ``order`` (ascending, NULL first)."""
    earlier = Window.partitionBy("__key").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = df.groupBy(F.col(key).alias("__key"), F.col(day).alias("__day")).agg(F.count(F.lit(1)).alias("__rows"))
    days = days.select("__key", "__day", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    same = F.col(key).eqNullSafe(F.col("__key")) & F.col(day).eqNullSafe(F.col("__day"))
    within = F.row_number().over(Window.partitionBy(key, day).orderBy(*order))
    return df.withColumn("__within", within).join(days, same).select(*df.columns, (F.col("__before") + F.col("__within")).cast("int").alias(name))


def roll(
    df: DataFrame, key: str, number: str, size: int, columns: Callable[[WindowSpec], list[Column]], block: int = BLOCK_ROWS
) -> DataFrame:
    """``df`` with ``columns`` computed over each row and the ``size - 1`` rows before it.

    ``number`` counts the rows of each ``key`` from 1 without gaps.
    """
    place = F.col(number) - 1
    own = F.floor(place / block)
    reaches_next = place % block >= block - (size - 1)
    blocks = F.when(reaches_next, F.array(own, own + 1)).otherwise(F.array(own))
    last = Window.partitionBy(key, "__block").orderBy(number).rowsBetween(-(size - 1), Window.currentRow)
    rolled = df.withColumn("__block", F.explode(blocks)).select("*", *columns(last))
    return rolled.where(F.col("__block") == own).drop("__block")
