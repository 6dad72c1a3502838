"""Keyed upsert of the feed into silver, with the gold table brought up to date after every micro-batch.

Each micro-batch compares its events with the rows that the silver table has of their matches and
gets, for matches where something changed, the rows that counted before and those that count now:

* both (or only the latter, if the gold table doesn't need the others) are appended to the silver table under the number of the micro-batch. Of all rows that ever
  counted for a key, the one with the greatest sequence value is its latest
  (ties broken by the other columns), so older and replayed events change nothing;
* the gold table takes back what the earlier rows contributed and adds what the new
  ones do.

Apart from the previous gold table, a micro-batch reads only row groups whose range of match ids
overlaps with that of its events. No rows are held in memory between micro-batches.

Both tables are only ever appended to. A micro-batch that runs again appends the same rows once
more: readers take equal silver rows of a micro-batch once, and its last attempt at the gold table.
The tables belong to the checkpoint:
a stream that starts over with a new one needs new table folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from crease.functions.names import normalized_names
from crease.operators.changes import MATCH_KEY, feed_changes, latest_by_key
from crease.operators.cleaning import parse_feed_time, silver_feed
from crease.operators.live import DETAIL, updated_bowling_facts
from crease.schemas import FEED, FEED_SEQUENCE
from crease.streaming.ingest import read_bronze

#: Number of the micro-batch that appended a row, and whether the row counts since then or no longer.
BATCH, COUNTS = "_batch", "_counts"
#: How many times the micro-batch had begun to store the gold table before.
ATTEMPT = "_attempt"

#: Makes a gold table from the previous one (or None), the rows of changed matches, and the name of the column that tells which of them count now.
GoldUpdate = Callable[[DataFrame | None, DataFrame, str], DataFrame]


def clean_changes(batch: DataFrame) -> DataFrame:
    """The valid events of some bronze rows, with the silver columns and the sequence column."""
    return feed_changes(silver_feed(batch))


def changed_matches(
    events: DataFrame, before: DataFrame | None, keys: Sequence[str], sequence: str = FEED_SEQUENCE, with_earlier: bool = True
) -> DataFrame:
    """For every match in which ``events`` change a key, its latest rows before (``_counts`` false) and after (true).

    ``before`` has the columns of ``events`` and every row that ever counted, at least for the matches
    of the events. ``keys`` start with the match, by which rows are shuffled once for all steps.
    Without ``with_earlier`` only the rows after are returned.
    """
    row = F.struct(sequence, *[c for c in events.columns if c not in keys and c != sequence])
    rows = events.withColumn(COUNTS, F.lit(False))
    if before is not None:
        rows = rows.unionByName(before.withColumn(COUNTS, F.lit(True)))
    latest = rows.repartition(keys[0]).groupBy(*keys).agg(F.max(F.when(F.col(COUNTS), row)).alias("before"), F.max(row).alias("after"))
    if before is not None:  # else every match is new
        moved = F.max(~F.col("before").eqNullSafe(F.col("after"))).over(Window.partitionBy(keys[0]))
        latest = latest.withColumn("moved", moved).where("moved")
    if before is None or not with_earlier:
        changed = latest.select(*keys, F.col("after").alias("row"), F.lit(True).alias(COUNTS))
    else:
        both = F.array(*[F.struct(F.col(side).alias("row"), F.lit(side == "after").alias(COUNTS)) for side in ("before", "after")])
        changed = latest.select(*keys, F.inline(both)).where("row IS NOT NULL")
    return changed.select(*[c if c in keys else F.col(f"row.{c}") for c in events.columns], COUNTS)


def _read(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return None


def read_silver(spark: SparkSession, root: str, keys: Sequence[str] = MATCH_KEY, batch: int | None = None) -> DataFrame | None:
    """The silver feed table, now or after an earlier micro-batch; None before the first row."""
    stored = _read(spark, root)
    if stored is None:
        return None
    if batch is not None:
        stored = stored.where(F.col(BATCH) <= batch)
    return latest_by_key(stored.where(COUNTS).drop(COUNTS, BATCH), keys, FEED_SEQUENCE)


def _gold_rows(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    stored = _read(spark, root)
    if stored is None:
        return None
    earlier = stored if before is None else stored.where(F.col(BATCH) < before)
    last = earlier.groupBy(BATCH).agg(F.max(ATTEMPT)).orderBy(F.desc(BATCH)).first()
    return None if last is None else stored.where((F.col(BATCH) == last[0]) & (F.col(ATTEMPT) == last[1])).drop(BATCH, ATTEMPT)


def _attempts(spark: SparkSession, root: str, batch: int) -> int:
    stored = _read(spark, root)
    last = None if stored is None else stored.where(F.col(BATCH) == batch).agg(F.max(ATTEMPT)).first()[0]
    return 0 if last is None else last + 1


def read_gold(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame | None:
    """The gold table, now or after an earlier micro-batch; None before the first."""
    rows = _gold_rows(spark, root, None if batch is None else batch + 1)
    if rows is None:
        return None
    if DETAIL in rows.columns:
        rows = rows.where(~F.col(DETAIL))
    return rows.drop(*[c for c in rows.columns if c.startswith("_")])


def store_changes(changes: DataFrame, batch: int, silver_root: str, gold_root: str | None, update: GoldUpdate) -> None:
    """Append one micro-batch's changed matches to silver, then the gold table that follows from them."""
    spark = changes.sparkSession
    earlier = _read(spark, silver_root)
    again = earlier is not None and not earlier.where(F.col(BATCH) == batch).isEmpty()
    changes.withColumn(BATCH, F.lit(batch)).write.mode("append").partitionBy(BATCH).parquet(silver_root)
    silver = _read(spark, silver_root) if gold_root else None
    if silver is None:
        return
    changed = silver.where(F.col(BATCH) == batch).drop(BATCH)
    if again:
        changed = changed.dropDuplicates()
    if changed.isEmpty():
        return
    gold = update(_gold_rows(spark, gold_root, before=batch), changed, COUNTS)
    attempt = _attempts(spark, gold_root, batch)
    gold.withColumns({BATCH: F.lit(batch), ATTEMPT: F.lit(attempt)}).write.mode("append").partitionBy(BATCH, ATTEMPT).parquet(gold_root)


def bronze_stream(
    spark: SparkSession,
    bronze_dir: str,
    max_files_per_trigger: int | None = None,
    schema: T.StructType | None = None,
    declared: T.StructType = FEED,
) -> DataFrame:
    """A bronze table as a stream.

    ``schema`` is the table's; by default it is read from the table, or, before the first bronze
    file exists, the ``declared`` schema with normalised names is used.
    """
    if schema is None:
        try:
            schema = read_bronze(spark, bronze_dir).schema
        except AnalysisException:
            schema = T.StructType([T.StructField(n, f.dataType, True) for n, f in zip(normalized_names(declared.fieldNames()), declared.fields)])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(bronze_dir)


def start_upsert(
    events: DataFrame,
    silver_root: str,
    checkpoint_dir: str,
    keys: Sequence[str] = MATCH_KEY,
    gold_root: str | None = None,
    gold: GoldUpdate = updated_bowling_facts,
    available_now: bool = True,
    processing_time: str | None = None,
    with_earlier: bool = True,
) -> StreamingQuery:
    """Keep the latest of the streamed events per key in silver (and the gold table when ``gold_root`` is set).

    ``with_earlier`` tells whether ``gold`` needs the rows of changed matches that counted before.
    """

    def handle(arrived: DataFrame, batch: int) -> None:
        before = _read(arrived.sparkSession, silver_root)
        if before is not None:
            low, high = arrived.agg(F.min(keys[0]), F.max(keys[0])).first()
            before = before.where(F.col(COUNTS) & (F.col(BATCH) < batch) & F.col(keys[0]).between(low, high)).select(*arrived.columns)
        store_changes(changed_matches(arrived, before, keys, with_earlier=with_earlier), batch, silver_root, gold_root, gold)

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_cdc_upsert(
    spark: SparkSession,
    bronze_dir: str,
    silver_root: str,
    checkpoint_dir: str,
    keys: Sequence[str] = MATCH_KEY,
    gold_root: str | None = None,
    gold: GoldUpdate = updated_bowling_facts,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    schema: T.StructType | None = None,
    prepare: Callable[[DataFrame], DataFrame] = clean_changes,
    with_earlier: bool = True,
) -> StreamingQuery:
    """Stream the bronze feed table into the silver table (and the gold table when ``gold_root`` is set).

    ``prepare`` turns bronze rows into those that silver keeps the latest of. For ``schema`` see
    :func:`bronze_stream`, for ``with_earlier`` :func:`start_upsert`. The query's progress reports invalid events as the observed metrics ``feed``.
    """
    stream = bronze_stream(spark, bronze_dir, max_files_per_trigger, schema).observe(
        "feed",
        F.count_if(F.col("match_id").isNull()).alias("without_match_id"),
        F.count_if(parse_feed_time("match_date").isNull()).alias("without_valid_date"),
    )
    return start_upsert(prepare(stream), silver_root, checkpoint_dir, keys, gold_root, gold, available_now, processing_time, with_earlier)
