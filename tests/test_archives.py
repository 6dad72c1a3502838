"""Archive unpacking and the batch refresh, checked against a plain-Python reading of the same ZIPs."""

from __future__ import annotations

import csv
import io
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crease.operators import bowling, cleaning
from crease.plans import refresh
from crease.schemas import DELIVERIES
from crease.sources.archives import member_records, split_records, unsafe_member_name


def _python_members(spark, tables_dir):
    """(path, member) -> list of parsed data rows, by the csv module."""
    out = {}
    for row in spark.read.parquet(f"{tables_dir}/raw_archives.parquet").select("path", "content").collect():
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
        except zipfile.BadZipFile:
            continue
        for name in archive.namelist():
            if not name.endswith(".csv") or unsafe_member_name(name):
                continue
            text = archive.read(name).decode("utf-8-sig")
            rows = list(csv.reader(io.StringIO(text, newline="")))
            while rows and rows[-1] == []:
                rows.pop()
            out.setdefault((row["path"], name), []).extend([rows[0], rows[1:]])
    return out


def test_split_records_handles_quotes_and_line_ends():
    # Made-up CSV text with a quoted comma, a quoted CRLF and trailing blank lines.
    text = 'h1,h2\r\n1,"a,b"\r\n2,"x\r\ny"\n3,z\n\n'
    lines = io.StringIO(text, newline="\n")
    assert list(split_records(iter(lines))) == ["h1,h2", '1,"a,b"', '2,"x\r\ny"', "3,z", ""]
    raw = io.BytesIO(("\ufeff" + text).encode("utf-8"))
    got = list(member_records(raw))
    assert [g[1:] for g in got] == [(1, '1,"a,b"'), (2, '2,"x\r\ny"'), (3, "3,z")]
    assert got[0][0] == "h1,h2"


def test_unsafe_names():
    assert unsafe_member_name("../outside/matches.csv")
    assert unsafe_member_name("/abs/matches.csv")
    assert unsafe_member_name("a/../../b.csv")
    assert not unsafe_member_name("dump/extra/late/deliveries.csv")
    assert not unsafe_member_name("dump/..hidden/deliveries.csv")


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_zip_ingest_matches_python_csv(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = refresh.zip_ingest(spark, tables_dir)
    assert got.columns == ["path", "member", "record_no", "record"]
    rows = got.collect()
    expected = _python_members(spark, tables_dir)
    counts = Counter((r["path"], r["member"]) for r in rows)
    repeats = Counter(
        r[0] for r in spark.read.parquet(f"{tables_dir}/raw_archives.parquet").select("path").collect()
    )
    assert set(counts) == set(expected)
    for key, (header, data) in expected.items():
        assert counts[key] == len(data) * repeats[key[0]], key
    for r in rows:
        header, data = expected[(r["path"], r["member"])]
        assert next(csv.reader([r["record"]])) == data[r["record_no"] - 1]


def _python_deliveries(spark, tables_dir):
    """Deliveries rows of all archives, typed by plain Python from the csv module."""
    members = _python_members(spark, tables_dir)
    names = [f.name for f in DELIVERIES.fields]
    ints = {f.name for f in DELIVERIES.fields if f.dataType.typeName() in ("integer", "long")}
    out = []
    for (path, member), (header, data) in members.items():
        if member.split("/")[-1] != "deliveries.csv":
            continue
        for rec in data:
            value = dict(zip(header, rec))
            row = []
            for n in names:
                v = value.get(n)
                if v == "" or v is None:
                    row.append(None)
                elif n in ints:
                    try:
                        row.append(int(v))
                    except ValueError:
                        row.append(None)
                else:
                    row.append(v)
            out.append(tuple(row))
    return spark.createDataFrame(out, DELIVERIES)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_batch_refresh_equals_facts_over_python_parse(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    gold = refresh.batch_refresh(spark, tables_dir)
    expected = bowling.bowling_facts(cleaning.silver_deliveries(_python_deliveries(spark, tables_dir)))
    assert gold.columns == expected.columns
    assert Counter(map(tuple, gold.collect())) == Counter(map(tuple, expected.collect()))
    assert gold.where(F.col("bowler").isNull()).count() == 0
