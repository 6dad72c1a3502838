"""Keyed change-feed upserts: keep the latest row per key.

The latest row is found with ``max(struct(sequence, other columns...))``
per key. ``max`` is a built-in aggregate with partial (map-side) evaluation:
each task reduces its rows to one per key before the shuffle, so a key that
carries a large share of all events (one long match) costs no more shuffle
than any other key, unlike a ``row_number`` window that would sort all of
that key's events in one task. Ties on the sequence value are broken by the
remaining columns, which makes the result independent of arrival order and
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.schemas import FEED_BROKER_COLUMNS, FEED_SEQUENCE

#: Default key of the live feed upsert: one row per match, as the pipeline keys it.
MATCH_KEY = ("match_id",)

#: Key that keeps one row per ball instead.
BALL_KEY = ("match_id", "inning", "over_no", "ball")


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    drop: Sequence[str] = (),
    keep_sequence: bool = False,
) -> DataFrame:
    """One row per ``keys`` value: the row with the greatest ``sequence``.

    Rows with a NULL sequence lose to any row with one. Columns in ``drop``
    are removed from the result; ``keep_sequence`` keeps the sequence column
    (needed when results are merged again later). Column order is that of
    ``df``.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != sequence]
    packed = F.struct(F.col(sequence).alias("__seq"), *[F.col(c) for c in others])
    reduced = df.groupBy(*keys).agg(F.max(packed).alias("__latest"))
    out_cols = []
    for c in df.columns:
        if c in keys:
            out_cols.append(F.col(c))
        elif c == sequence:
            if keep_sequence:
                out_cols.append(F.col("__latest.__seq").alias(sequence))
        elif c not in drop:
            out_cols.append(F.col(f"__latest.`{c}`").alias(c))
    return reduced.select(*out_cols)


def latest_feed_events(
    feed: DataFrame, keys: Sequence[str] = MATCH_KEY, keep_sequence: bool = False
) -> DataFrame:
    """Silver feed: the latest clean event per key, broker columns removed.

    ``feed`` is the cleaned feed (:func:`crease.operators.cleaning.silver_feed`).
    The default key is the match id, as the live pipeline upserts; pass
    :data:`BALL_KEY` to keep every latest ball. ``_rescued_data`` is removed
    when present.
    """
    return latest_by_key(feed_changes(feed), keys, FEED_SEQUENCE, keep_sequence=keep_sequence)


def feed_changes(feed: DataFrame) -> DataFrame:
    """Cleaned feed rows reduced to the silver columns plus the sequence column.

    Broker bookkeeping (other than the sequence) and rescued data are
    removed before any reduction, so ties on the sequence are broken by the
    silver columns alone, the same way in batch and streaming upserts.
    """
    drop = [c for c in (*FEED_BROKER_COLUMNS, "_rescued_data") if c in feed.columns and c != FEED_SEQUENCE]
    return feed.drop(*drop)
