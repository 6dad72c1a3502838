"""Stream newly arriving feed files into a bronze table.

Column names are normalised (lower case, spaces to ``_``); two raw names
that normalise alike make the job fail before it starts. The schema is fixed
when the stream first starts and remembered below the checkpoint, so a restart
reads files the same way.

There are two ways to append. Both lose no file and append none twice, also
after a stop or a lost driver:

* by default Spark's file stream source feeds its Parquet file sink, and columns
  that are not in the remembered schema are left out;
* with ``rescue=True`` each micro-batch reads its new files by their own merged
  schema. Values of columns that the remembered schema lacks are kept as a JSON
  object in ``_rescued_data`` (NULL when all of them are NULL), also for columns
  that first appear while the query runs. Each row carries the file and place it
  came from, so a micro-batch that was cut off only adds the rows still missing.

Read the table with :func:`read_bronze`, which leaves the bookkeeping columns out.
A column whose type changes to one that cannot be converted is an error.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from crease.functions.names import normalize_columns, normalized_names

RESCUED = "_rescued_data"

#: Where a bronze row came from, and the micro-batch that appended it.
FILE, PLACE, BATCH = "_file", "_place", "_batch"


def _read_schema(spark: SparkSession, schema_location: str) -> T.StructType | None:
    try:
        row = spark.read.text(schema_location).first()
    except AnalysisException:
        return None
    return None if row is None else T.StructType.fromJson(json.loads(row[0]))


def current_file_schema(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> T.StructType:
    """Union of the schemas of all files now in ``source_dir`` (reads file footers only)."""
    return spark.read.format(fmt).option("mergeSchema", "true").load(source_dir).schema


def remembered_schema(
    spark: SparkSession,
    source_dir: str,
    schema_location: str,
    fmt: str = "parquet",
    default: T.StructType | None = None,
) -> T.StructType:
    """The schema fixed at the first start, inferring and storing it if this is the first start.

    When no file has arrived yet, ``default`` (if given) is stored instead.
    """
    known = _read_schema(spark, schema_location)
    if known is not None:
        return known
    try:
        schema = current_file_schema(spark, source_dir, fmt)
    except AnalysisException:
        if default is None:
            raise
        schema = default
    normalized_names(schema.fieldNames())
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.mode("errorifexists").text(
        schema_location
    )
    return schema


def bronze_schema(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    default: T.StructType | None = None,
) -> T.StructType:
    """Schema of the bronze table written by :func:`start_bronze_ingest` (without rescue)."""
    start = remembered_schema(spark, source_dir, f"{checkpoint_dir}/schema", fmt, default)
    names = normalized_names(start.fieldNames())
    return T.StructType([T.StructField(n, f.dataType, True) for n, f in zip(names, start.fields)])


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The bronze table with the feed's columns (and ``_rescued_data`` when rescuing)."""
    return spark.read.parquet(bronze_dir).drop(FILE, PLACE, BATCH)


def rescued_rows(spark: SparkSession, files: list[str], known: T.StructType) -> DataFrame:
    """All rows of some feed files: the known columns, and the values of all others as JSON."""
    raw = spark.read.option("mergeSchema", "true").parquet(*files)
    names = normalized_names(raw.columns)
    rows = raw.select(
        *[F.col(f"`{c}`").alias(n) for c, n in zip(raw.columns, names)], F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(PLACE)
    )
    late = [n for n in names if n not in known.fieldNames()]
    columns = [(F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in known]
    found = F.lit(False)
    for name in late:
        found = found | F.col(name).isNotNull()
    text = F.when(found, F.to_json(F.struct(*late))) if late else F.lit(None).cast("string")
    return rows.select(*columns, text.alias(RESCUED), FILE, PLACE)


def _append_rescued(bronze_dir: str, known: T.StructType) -> Callable[[DataFrame, int], None]:
    """Appends the files that each micro-batch names. Only the first one after a start can have run before."""
    started = False

    def append(files: DataFrame, batch: int) -> None:
        nonlocal started
        spark, paths = files.sparkSession, [row.path for row in files.collect()]
        if paths:
            rows = rescued_rows(spark, paths, known)
            if not started:
                rows = _still_missing(spark, rows, bronze_dir, batch)
            rows.withColumn(BATCH, F.lit(batch).cast("long")).write.mode("append").parquet(bronze_dir)
        started = True

    return append


def _still_missing(spark: SparkSession, rows: DataFrame, bronze_dir: str, batch: int) -> DataFrame:
    try:
        stored = spark.read.parquet(bronze_dir).where(F.col(BATCH) == batch)
    except AnalysisException:
        return rows
    return rows.join(stored.select(FILE, PLACE), [FILE, PLACE], "left_anti").select(*rows.columns)


def start_bronze_ingest(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    rescue: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    default_schema: T.StructType | None = None,
) -> StreamingQuery:
    """Start appending new files of ``source_dir`` to the Parquet table at ``bronze_dir``.

    ``available_now`` processes what is there and stops (batch-like runs,
    resumable); otherwise the query keeps running with ``processing_time``
    triggers. The schema store lives at ``<checkpoint_dir>/schema``;
    ``default_schema`` is remembered when no file has arrived at the first
    start.
    """
    if rescue and fmt != "parquet":
        raise ValueError("late columns can only be rescued from Parquet files")
    start = remembered_schema(spark, source_dir, f"{checkpoint_dir}/schema", fmt, default_schema)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if rescue:
        known = bronze_schema(spark, source_dir, checkpoint_dir)
        own = {RESCUED: T.StringType(), FILE: T.StringType(), PLACE: T.LongType(), BATCH: T.LongType()}
        columns = T.StructType([*known, *(T.StructField(name, kind) for name, kind in own.items())])
        spark.createDataFrame([], columns).write.mode("ignore").parquet(bronze_dir)  # readers find a table before the first row
        listing = reader.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
        writer = listing.load(source_dir).select("path").writeStream.foreachBatch(_append_rescued(bronze_dir, known))
    else:
        stream = normalize_columns(reader.format(fmt).schema(start).load(source_dir))
        writer = stream.writeStream.format("parquet").outputMode("append").option("path", bronze_dir)
    writer = writer.option("checkpointLocation", f"{checkpoint_dir}/query")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
