"""Helpers comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("deliveries", "batting", "match_info", "ball_feed", "player_feed")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(df: DataFrame, sql: str, tables_dir: str, ordered_by: str | None = None) -> None:
    """Same column names and the same multiset of rows (doubles to 9 places)."""
    cols, expected = duckdb_rows(sql, tables_dir)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols, (df.columns, cols)
    g, e = normalized(got), normalized(expected)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(expected)}; missing {missing}; unexpected {extra}")
    if ordered_by:
        values = [r[cols.index(ordered_by)] for r in got]
        cleaned = [v for v in values if v is not None]
        assert cleaned == sorted(cleaned, reverse=True), f"not ordered by {ordered_by} descending"
