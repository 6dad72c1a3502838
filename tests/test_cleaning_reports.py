"""Cleaning and data-quality reports agree with their SQL statements; rule counts and failures behave."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.operators import cleaning
from crease.operators.quality import ExpectationFailed, QualityLog, expect_all_or_drop, expect_or_fail
from crease.plans import cleaning as plans
from crease.plans.statements import statement
from crease.sources.tables import table_comment, table_properties
from tests.compare import assert_same

REPORTS = {
    "clean_batting": plans.clean_batting,
    "clean_deliveries": plans.clean_deliveries,
    "clean_matches": plans.clean_matches,
    "expect_or_drop": plans.expect_or_drop_match_no,
    "expect_all_or_drop": plans.expect_all_match_rules,
    "expect_or_fail": plans.expect_match_key_or_fail,
    "sentinel_to_null": plans.sentinel_to_null_matches,
    "distinct_rows": plans.distinct_match_rows,
    "distinct_values": plans.distinct_bowlers,
    "optional_filter": plans.filter_batting,
    "table_write": plans.store_deliveries_bronze,
    "data_quality_report": plans.data_quality_report,
}


FAIL_RULE_INPUT = {
    "clean_batting": "batting",
    "clean_deliveries": "deliveries",
    "clean_matches": "match_info",
    "expect_or_fail": "deliveries",
}


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_report_matches_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    table = FAIL_RULE_INPUT.get(name)
    if table and spark.read.parquet(f"{tables_dir}/{table}.parquet").where("match_key IS NULL").count():
        with pytest.raises(ExpectationFailed):
            REPORTS[name](spark, tables_dir)
        return
    assert_same(REPORTS[name](spark, tables_dir), statement(name), tables_dir)


def test_drop_counts_add_up(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/match_info.parquet")
    log = QualityLog()
    kept = expect_all_or_drop(raw, cleaning.MATCHES_DROP_RULES, log=log, dataset="matches")
    n_kept = kept.count()
    counts = log.counts()["matches"]
    assert counts["__rows__"] == raw.count()
    dropped = raw.count() - n_kept
    assert dropped <= sum(v for k, v in counts.items() if k != "__rows__")
    assert counts["valid_ground"] == raw.where(F.col("ground").isNull()).count()


def test_fail_rule_names_rule_and_count(spark):
    # Made-up rows: two of three have no match key.
    df = spark.createDataFrame([(None, 1), (None, 2), (5, 3)], "match_key bigint, x int")
    with pytest.raises(ExpectationFailed) as err:
        expect_or_fail(df, "valid_id", "match_key IS NOT NULL")
    assert err.value.rule == "valid_id" and err.value.violations == 2


def test_fail_rule_sees_rows_a_drop_rule_removes(spark):
    # Made-up row that breaks both the fail rule and a drop rule.
    df = spark.createDataFrame([(None, None)], "match_key bigint, match_no int")
    with pytest.raises(ExpectationFailed):
        cleaning.clean_batting(df.withColumns({"R": F.lit(1), "B": F.lit(1)}))


def test_table_write_keeps_comment_properties_and_replaces(spark, small_dir):
    first = plans.store_deliveries_bronze(spark, small_dir, name="bronze_probe")
    n = first.count()
    again = plans.store_deliveries_bronze(spark, small_dir, name="bronze_probe")
    assert again.count() == n
    assert table_properties(spark, "bronze_probe")["quality"] == "bronze"
    assert table_comment(spark, "bronze_probe") == "Raw ball-by-ball deliveries as loaded"


def test_optional_filter_partitions_by_player(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/batting.parquet")
    players = [r[0] for r in raw.select("batsmen").distinct().collect()]
    total = sum(plans.filter_batting(spark, small_dir, player=p).count() for p in players[:5])
    expected = raw.where(F.col("batsmen").isin(players[:5])).count()
    assert total == expected
    year = plans.filter_batting(spark, small_dir, year=2020)
    assert year.where(F.year("match_date") != 2020).count() == 0


def test_failed_clean_keeps_the_published_silver(spark, mid_dir, odd_dir):
    first, counts = plans.run_clean(spark, mid_dir, "batting")
    n = first.count()
    assert counts["valid_match_no"] == spark.read.parquet(f"{mid_dir}/batting.parquet").where(
        "match_no IS NULL"
    ).count()
    if spark.read.parquet(f"{odd_dir}/batting.parquet").where("match_key IS NULL").count():
        with pytest.raises(ExpectationFailed):
            plans.run_clean(spark, odd_dir, "batting")
        spark.catalog.refreshTable("batting_silver")
        assert spark.table("batting_silver").count() == n


@pytest.mark.parametrize(
    "report, table, rule, dropped",
    [
        (plans.expect_or_drop_match_no, "batting", "valid_match_no", "match_no IS NULL"),
        (plans.expect_all_match_rules, "matches", "valid_teams", "team_1 IS NULL OR team_2 IS NULL"),
    ],
)
def test_rule_counts_can_be_read_back(spark, odd_dir, report, table, rule, dropped):
    report(spark, odd_dir)
    source = {"matches": "match_info", "feed": "ball_feed"}.get(table, table)
    raw = spark.read.parquet(f"{odd_dir}/{source}.parquet")
    stored = {r["rule"]: r for r in spark.table(f"{table}_rule_counts").collect()}
    assert stored[rule]["rows_failed"] == raw.where(dropped).count()
    assert stored[rule]["rows_checked"] == raw.count()
