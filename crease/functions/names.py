"""Column-name and sentinel-value helpers for raw inputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text that match lists use for "no value" in the winner and toss columns.
SENTINEL_NONE = "NONE"


class ColumnNameCollision(ValueError):
    """Two raw column names normalise to the same name."""


def normalized_name(name: str) -> str:
    """Lower-case a column name and turn each space into an underscore; nothing else changes."""
    return name.lower().replace(" ", "_")


def normalized_names(names: Iterable[str]) -> list[str]:
    """Normalise a list of column names, refusing collisions."""
    names = list(names)
    out = [normalized_name(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, out):
        if new in seen:
            raise ColumnNameCollision(
                f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}"
            )
        seen[new] = raw
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name, keeping order, values and types.

    Works on batch and streaming DataFrames alike; it is a projection only.
    """
    new = normalized_names(df.columns)
    if new == df.columns:
        return df
    return df.toDF(*new)


def sentinel_to_null(column: str | Column, sentinel: str = SENTINEL_NONE) -> Column:
    """NULL where the value is exactly ``sentinel`` (case and spaces matter), else the value."""
    col = F.col(column) if isinstance(column, str) else column
    return F.nullif(col, F.lit(sentinel))
