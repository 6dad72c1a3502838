"""Catalog tables: versioned writes, replacement, comment and properties, failed writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.sources import tables
from crease.sources.csv import header_layouts, read_csv_folder, write_csv_folder
from crease.sources.tables import scan_table, table_comment, table_properties, write_table


def test_overwrite_replaces_and_failed_write_keeps_old_content(spark, tmp_path):
    root = str(tmp_path / "t")
    first = spark.range(5).withColumnRenamed("id", "x")
    write_table(first, "probe_versions", root, comment="first", properties={"quality": "silver"})
    write_table(spark.range(3).withColumnRenamed("id", "x"), "probe_versions", root, comment="second")
    assert sorted(r[0] for r in spark.table("probe_versions").collect()) == [0, 1, 2]
    assert table_comment(spark, "probe_versions") == "second"
    assert table_properties(spark, "probe_versions")["quality"] == "silver"
    # A write whose job fails part-way must leave the current version in place.
    broken = spark.range(10).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("boom"))).alias("x"))
    with pytest.raises(Exception):
        write_table(broken, "probe_versions", root)
    spark.catalog.refreshTable("probe_versions")
    assert sorted(r[0] for r in spark.table("probe_versions").collect()) == [0, 1, 2]


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up text: empty string, NULL, spaces, quotes, commas, a line break and non-ASCII letters.
    rows = [(1, "", None), (2, "  a, b ", 'q"q'), (3, "line\r\nbreak", "Ünïcødé"), (4, None, "")]
    df = spark.createDataFrame(rows, "id bigint, s string, t string")
    path = str(tmp_path / "csv")
    write_csv_folder(df.repartition(2), path)
    back = read_csv_folder(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


def test_csv_columns_matched_by_header_name(spark, tmp_path):
    path = str(tmp_path / "csv")
    write_csv_folder(spark.createDataFrame([("x", 7)], "name string, id bigint"), path)
    back = read_csv_folder(spark, path, spark.createDataFrame([], "id bigint, name string, extra int").schema)
    assert back.columns == ["id", "name", "extra"]
    assert [tuple(r) for r in back.collect()] == [(7, "x", None)]


def test_csv_files_with_other_headers(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_text("a,b\n1,2\n3,4\n")
    (folder / "b.csv").write_text("b,a\n7,2\n")
    (folder / "c.csv").write_text("a,note\n5,late\n")
    (folder / "empty.csv").write_text("")
    back = read_csv_folder(spark, str(folder), spark.createDataFrame([], "a int, b int").schema)
    assert back.columns == ["a", "b", "note"]
    assert sorted(map(tuple, back.collect())) == [(1, 2, None), (2, 7, None), (3, 4, None), (5, None, "late")]


def test_csv_tasks_grow_with_the_rows(spark, tmp_path):
    df = spark.range(0, 1000, 1, 1)
    for rows, files in ((1000, 1), (100, 10)):
        path = str(tmp_path / str(rows))
        write_csv_folder(df, path, rows_per_file=rows)
        back = read_csv_folder(spark, path, df.schema)
        assert len(back.inputFiles()) == files and back.count() == 1000


def test_scan_reads_one_version(spark, tmp_path):
    root = str(tmp_path / "t2")
    path = write_table(spark.range(4), "probe_scan", root)
    write_table(spark.range(2), "probe_scan", root)
    assert scan_table(spark, path).count() == 4


def test_failed_change_of_columns_keeps_the_old_table(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "t3")
    write_table(spark.range(4), "probe_columns", root, comment="old")
    rename = tables._rename

    def fails_on_the_new_entry(session, name, new_name):
        if "__new_" in name:
            raise RuntimeError("catalog lost")
        rename(session, name, new_name)

    other = spark.range(3).select(F.col("id").cast("string").alias("text"), (F.col("id") % 2).alias("part"))
    with monkeypatch.context() as patched:
        patched.setattr(tables, "_rename", fails_on_the_new_entry)
        with pytest.raises(RuntimeError, match="catalog lost"):
            write_table(other, "probe_columns", root, comment="new")
    assert spark.table("probe_columns").count() == 4 and table_comment(spark, "probe_columns") == "old"
    for rows in (other, other.limit(2)):
        write_table(rows, "probe_columns", root, comment="new", partition_by=["part"])
        assert sorted(r.text for r in spark.table("probe_columns").collect()) == sorted(r.text for r in rows.collect())
    assert table_comment(spark, "probe_columns") == "new"
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("probe_columns__")]


def test_headers_are_read_without_one_plan_over_many_files(spark, tmp_path, monkeypatch):
    for name in ("a", "b", "a"):
        write_csv_folder(spark.range(2).withColumnRenamed("id", name).coalesce(1), str(tmp_path), mode="append")
    monkeypatch.setattr("pyspark.sql.DataFrame.union", None)
    assert sorted(map(len, header_layouts(spark, str(tmp_path)))) == [1, 2]
