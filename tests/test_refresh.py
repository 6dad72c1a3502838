"""Batch refresh on made-up archives: nested and unsafe members, corrupt archives, failure before publishing."""

from __future__ import annotations

import io
import zipfile

import pytest

from crease.operators.quality import ExpectationFailed
from crease.plans.refresh import run_batch_refresh
from crease.sources.archives import archive_issues, archive_records, parse_records, unpack_archives

DELIVERIES_HEADER = (
    "match_key,innings_order,playing_batsman_team,bowling_over,delivery,batsman,bowler,non_striker,"
    "runs_batsman,runs_extras,runs_total,extras_type,mode_of_dismissal,player_out"
)
BATTING = "match_key,match_no,match_date,batsmen,wicket_status,R,B,fours,sixes\n1,1,2020-04-01,P,not out,5,4,1,0\n"
MATCHES = (
    "match_key,season,match_no,match_date,ground,team_1,team_2,toss_winner_code,toss_decision,winner,win_mode,"
    "win_margin,player_of_match\n1,2020,1,2020-04-01,\"G, Town\",T1,T2,T1,bat,T1,runs,5,P\n"
)


def make_zip(members: dict[str, str]) -> bytes:
    """A made-up ZIP archive with the given text members."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


def archives(spark, blobs):
    return spark.createDataFrame([(f"/landing/a{i}.zip", b) for i, b in enumerate(blobs)], "path string, content binary")


def good_dump(match_key="1"):
    # Made-up balls: BOM and CRLF in the main member, one more ball in a nested member.
    main = "\ufeff" + DELIVERIES_HEADER + "\r\n" + f"{match_key},1,T1,1,1,P,B \"X\",Q,4,0,4,,,\r\n".replace('B "X"', '"B ""X"""')
    late = DELIVERIES_HEADER + "\n1,1,T1,1,2,P,\"B \"\"X\"\"\",Q,0,0,0,,caught,P\n"
    return make_zip({"dump/deliveries.csv": main, "dump/extra/late/deliveries.csv": late,
                     "dump/batting.csv": BATTING, "dump/matches.csv": MATCHES, "dump/README.txt": "notes",
                     "../outside/matches.csv": MATCHES})


def test_unpack_reports_unsafe_and_corrupt(spark):
    unpacked = unpack_archives(archives(spark, [good_dump(), b"not a zip at all"]))
    issues = {(r["path"], r["member"]) for r in archive_issues(unpacked).collect()}
    assert issues == {("/landing/a0.zip", "../outside/matches.csv"), ("/landing/a1.zip", None)}
    members = {r["member"] for r in archive_records(unpacked).collect()}
    assert members == {"dump/deliveries.csv", "dump/extra/late/deliveries.csv", "dump/batting.csv", "dump/matches.csv"}


def test_refresh_loads_nested_members_and_fails_before_publishing(spark, tmp_path):
    root = str(tmp_path / "wh")
    first = run_batch_refresh(spark, archives(spark, [good_dump(), b"broken"]), root, table_prefix="probe_")
    gold = {r["bowler"]: r for r in spark.table("probe_bowling_facts_batch").collect()}
    assert list(gold) == ['B "X"']
    assert gold['B "X"']["total_balls_count"] == 2 and gold['B "X"']["dot_balls_count"] == 1
    assert gold['B "X"']["wickets_taken"] == 1
    assert first.issues == 2
    assert spark.table("probe_matches_silver").first()["ground"] == "G, Town"
    untouched = tmp_path / "untouched"
    with pytest.raises(ExpectationFailed, match="valid_id.*deliveries: 1 "):
        run_batch_refresh(spark, archives(spark, [good_dump(match_key="")]), str(untouched), table_prefix="probe_")
    assert not untouched.exists()
    spark.catalog.refreshTable("probe_deliveries_silver")
    assert spark.table("probe_deliveries_silver").count() == 2
    assert spark.table("probe_bowling_facts_batch").count() == 1


def test_records_of_all_layouts_are_parsed_together(spark):
    # Made-up records: quotes, commas and line breaks in fields, empty first and last fields, other column orders.
    rows = [
        ("a,b,n", '"x, ""y""\n",,7'), ("n,b,a", '08,"",z'), ("b,extra", ",e"), ('"a","n"', "short"), ("a,b,n", ""), ("a,b,n", ' s ,"""",1.5'),
        ("a,b,n", '"' + '""' * 50_000 + '",b,1'),
    ]
    schema = spark.createDataFrame([], "a string, b string, n int").schema
    got = [tuple(r) for r in parse_records(spark.createDataFrame(rows, "header string, record string"), schema).collect()]
    assert got == [('x, "y"\n', None, 7), ("z", None, 8), (None, None, None), ("short", None, None), (" s ", '"', None), ('"' * 50_000, "b", 1)]
