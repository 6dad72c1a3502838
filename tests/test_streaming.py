"""Streaming ingest and upsert on small made-up feed files."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from crease.functions.names import ColumnNameCollision, normalize_columns
from crease.operators import changes as C
from crease.plans.live_refresh import LiveLayout, live_gold, start_live_refresh
from crease.streaming import upsert
from crease.streaming.ingest import BATCH, _append_rescued, bronze_schema, read_bronze, start_bronze_ingest

FEED_DDL = (
    "`Match ID` bigint, match_date string, inning int, over_no int, ball int, bowler string, runs int, extras int, "
    "`Event Processed UTC Time` timestamp, partition_id int, event_enqueued_utc_time timestamp"
)


def events(first_id, n, base_second=0):
    """Made-up ball events with raw (un-normalised) column names."""
    t0 = dt.datetime(2024, 4, 1, 10, 0, 0)
    return [
        (first_id + i % 3, "2024-04-01 10:00:00", 1, 1 + i % 4, 1 + i % 6, f"B{i % 5}", i % 7, i % 2,
         t0 + dt.timedelta(seconds=base_second + i), i % 4, t0)
        for i in range(n)
    ]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_colliding_names_fail(spark, tmp_path):
    landing = str(tmp_path / "landing")
    # Made-up file whose two columns normalise to the same name.
    spark.createDataFrame([(1, 2)], "`Match ID` int, match_id int").write.parquet(landing)
    with pytest.raises((ColumnNameCollision, StreamingQueryException)):
        start_bronze_ingest(spark, landing, str(tmp_path / "bronze"), str(tmp_path / "ckpt")).awaitTermination()


def test_start_schema_is_remembered_and_late_columns_rescued(spark, tmp_path):
    landing, bronze, ckpt = str(tmp_path / "landing"), str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    spark.createDataFrame(events(1, 5), FEED_DDL).write.mode("append").parquet(landing)
    start_bronze_ingest(spark, landing, bronze, ckpt, rescue=True).awaitTermination()
    late = spark.createDataFrame([e + ("note",) for e in events(9, 3, 100)], FEED_DDL + ", `Umpire Note` string")
    late.write.mode("append").parquet(landing)
    start_bronze_ingest(spark, landing, bronze, ckpt, rescue=True).awaitTermination()
    out = read_bronze(spark, bronze)
    assert out.columns[-1] == "_rescued_data" and "umpire_note" not in out.columns
    notes = [r["_rescued_data"] for r in out.collect()]
    assert sorted(n for n in notes if n) == ['{"umpire_note":"note"}'] * 3
    assert out.count() == 8


def test_always_on_refresh_starts_before_any_file(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "live")
    landing.mkdir()
    ingest, upsert = start_live_refresh(spark, str(landing), root, processing_time="1 second")
    try:
        schema = (
            "match_id bigint, match_date string, inning int, over_no int, ball int, bowler string, runs int, "
            "extras int, event_processed_utc_time timestamp, partition_id int, event_enqueued_utc_time timestamp, "
            "umpire_note string"
        )
        t0 = dt.datetime(2024, 4, 1, 10, 0, 0)
        # Made-up first event, arriving after the job started.
        first = spark.createDataFrame([(1, "2024-04-01 10:00:00", 1, 1, 1, "B", 4, 0, t0, 0, t0, None)], schema)
        first.write.mode("append").parquet(str(landing))
        ingest.processAllAvailable()
        upsert.processAllAvailable()
    finally:
        ingest.stop()
        upsert.stop()
    assert [tuple(r) for r in live_gold(spark, LiveLayout(root)).collect()] == [("B", None, 1, 4.0, 0, None, None, None)]


def test_columns_that_appear_while_the_stream_runs_are_rescued(spark, tmp_path):
    landing, bronze = str(tmp_path / "landing"), str(tmp_path / "bronze")
    spark.createDataFrame(events(1, 5), FEED_DDL).write.mode("append").parquet(landing)
    query = start_bronze_ingest(
        spark, landing, bronze, str(tmp_path / "ckpt"), rescue=True, available_now=False, processing_time="1 second"
    )
    try:
        query.processAllAvailable()
        # Made-up late column with a missing value, and one that isn't text.
        late = [e + (note, 3) for e, note in zip(events(9, 2, 100), ("wet ball", None))]
        spark.createDataFrame(late, FEED_DDL + ", `Umpire Note` string, review int").write.mode("append").parquet(landing)
        query.processAllAvailable()
    finally:
        query.stop()
    out = read_bronze(spark, bronze)
    assert out.count() == 7
    rescued = sorted(r[0] for r in out.select("_rescued_data").collect() if r[0])
    assert rescued == ['{"review":3}', '{"umpire_note":"wet ball","review":3}']
    expected = bag(spark.createDataFrame(events(1, 5) + events(9, 2, 100), FEED_DDL))
    assert bag(out.drop("_rescued_data")) == expected


def upsert_files(spark, tmp_path, batches, keys=C.MATCH_KEY):
    """Each list of events arrives as a bronze file; the stream runs, stops, and starts again after each."""
    bronze, silver, gold = (str(tmp_path / name) for name in ("bronze", "silver", "gold"))
    for rows in batches:
        normalize_columns(spark.createDataFrame(rows, FEED_DDL)).coalesce(1).write.mode("append").parquet(bronze)
        upsert.start_cdc_upsert(spark, bronze, silver, str(tmp_path / "ckpt"), keys, gold).awaitTermination()
    return silver, gold


def test_no_rows_are_held_between_micro_batches(spark, tmp_path):
    normalize_columns(spark.createDataFrame(events(1, 20), FEED_DDL)).write.parquet(str(tmp_path / "bronze"))
    query = upsert.start_cdc_upsert(spark, *(str(tmp_path / name) for name in ("bronze", "silver", "ckpt")))
    query.awaitTermination()
    assert query.recentProgress and not any(progress["stateOperators"] for progress in query.recentProgress)


def test_cut_off_micro_batch_is_completed(spark, tmp_path):
    landing, bronze, ckpt = str(tmp_path / "landing"), str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    rows = events(1, 10) * 2  # made-up events that repeat exactly
    spark.createDataFrame(rows, FEED_DDL).coalesce(1).write.parquet(landing)
    start_bronze_ingest(spark, landing, bronze, ckpt, rescue=True).awaitTermination()
    part, files = str(tmp_path / "part"), spark.read.format("binaryFile").load(landing).select("path")
    spark.read.parquet(bronze).limit(7).write.parquet(part)  # as if the driver was lost while the rows were stored
    for _ in range(2):
        _append_rescued(part, bronze_schema(spark, landing, ckpt))(files, 0)
        assert bag(read_bronze(spark, part)) == bag(read_bronze(spark, bronze)) and len(rows) == spark.read.parquet(part).where(f"{BATCH} = 0").count()
