"""Bronze-to-silver steps and data-quality rules as runnable reports.

The ``clean_*`` reports check the fail rule, write and publish a new silver
version, and read it back. Every report that drops rows stores how many broke each rule in
the table ``<dataset>_rule_counts`` (see :func:`store_rule_report`).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from crease.functions.filters import ALL, optional_filter
from crease.functions.names import sentinel_to_null
from crease.operators import bowling as B
from crease.operators import cleaning
from crease.operators.quality import expect_all_or_drop, expect_all_or_fail, expect_or_drop, expect_or_fail, rule_report
from crease.session import work_dir
from crease.sources.tables import read_table, register_table, scan_table, write_table, write_version

log = logging.getLogger(__name__)


def store_rule_report(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    """Store a :func:`crease.operators.quality.rule_report` as table ``name`` and read it back."""
    path = write_table(
        report.coalesce(1), name, work_dir(spark, name), comment="Rows that break each data-quality rule"
    )
    return scan_table(spark, path)


_CLEANERS = {
    "batting": (cleaning.silver_batting, cleaning.BATTING_FAIL_RULES, cleaning.BATTING_DROP_RULES, "batting"),
    "deliveries": (cleaning.silver_deliveries, cleaning.DELIVERIES_FAIL_RULES, cleaning.DELIVERIES_DROP_RULES, "deliveries"),
    "matches": (cleaning.silver_matches, cleaning.MATCHES_FAIL_RULES, cleaning.MATCHES_DROP_RULES, "match_info"),
}


def run_clean(
    spark: SparkSession, tables_dir: str, dataset: str, target_root: str | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Clean one bronze dataset into a stored silver table.

    The fail rule is counted first, in a scan of its one column and over all
    rows, also those that a drop rule removes. If a row breaks it,
    :class:`ExpectationFailed` is raised before anything is written.

    Returns the stored silver table (read back from storage) and, per rule, the
    rows that broke it.
    """
    silver_of, fail_rules, drop_rules, table = _CLEANERS[dataset]
    raw = expect_all_or_fail(read_table(spark, tables_dir, table), fail_rules, dataset)
    root = target_root or work_dir(spark, f"{dataset}_silver")
    path = write_version(silver_of(raw), root)
    report = store_rule_report(spark, rule_report(raw, table, {}, drop_rules), f"{dataset}_rule_counts").collect()
    counts = {r["rule"]: r["rows_failed"] for r in report}
    register_table(
        spark,
        f"{dataset}_silver",
        path,
        comment=f"Cleaned {dataset}: rows breaking a validity rule removed",
        properties={"quality": "silver"},
    )
    log.info("silver %s written to %s; rule counts %s", dataset, path, counts)
    return scan_table(spark, path), counts


def clean_batting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_clean(spark, tables_dir, "batting")[0]


def clean_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_clean(spark, tables_dir, "deliveries")[0]


def clean_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_clean(spark, tables_dir, "matches")[0]


def expect_or_drop_match_no(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batting rows keeping rule ``valid_match_no``; the drop count goes to ``batting_rule_counts``."""
    raw = read_table(spark, tables_dir, "batting")
    store_rule_report(spark, rule_report(raw, "batting", {}, cleaning.BATTING_DROP_RULES), "batting_rule_counts")
    return expect_or_drop(raw, "valid_match_no", cleaning.BATTING_DROP_RULES["valid_match_no"])


def expect_all_match_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rows keeping the three match rules; counts per rule go to ``matches_rule_counts``."""
    raw = read_table(spark, tables_dir, "match_info")
    store_rule_report(spark, rule_report(raw, "match_info", {}, cleaning.MATCHES_DROP_RULES), "matches_rule_counts")
    return expect_all_or_drop(raw, cleaning.MATCHES_DROP_RULES)


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of each landing table each rule rejects, stored as table ``data_quality_report``."""
    tables = {name: read_table(spark, tables_dir, name) for name in ("deliveries", "batting", "match_info", "ball_feed")}
    tables["ball_feed"] = cleaning.parsed_feed(tables["ball_feed"])
    rules = {
        "deliveries": (cleaning.DELIVERIES_FAIL_RULES, cleaning.DELIVERIES_DROP_RULES),
        "batting": (cleaning.BATTING_FAIL_RULES, cleaning.BATTING_DROP_RULES),
        "match_info": (cleaning.MATCHES_FAIL_RULES, cleaning.MATCHES_DROP_RULES),
        "ball_feed": ({}, cleaning.FEED_DROP_RULES),
    }
    reports = [rule_report(df, name, *rules[name]) for name, df in tables.items()]
    return store_rule_report(spark, reduce(DataFrame.union, reports), "data_quality_report")


def expect_match_key_or_fail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries unchanged after checking rule ``valid_id`` on every row (raises on a violation)."""
    return expect_or_fail(read_table(spark, tables_dir, "deliveries"), "valid_id", "match_key IS NOT NULL", "deliveries")


def sentinel_to_null_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rows with exact ``'NONE'`` winners and toss winners turned into NULL."""
    m = read_table(spark, tables_dir, "match_info")
    return m.withColumns(
        {"winner": sentinel_to_null("winner"), "toss_winner_code": sentinel_to_null("toss_winner_code")}
    )


def distinct_match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rows with whole-row duplicates removed."""
    return read_table(spark, tables_dir, "match_info").dropDuplicates()


def distinct_bowlers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bowler value of the raw deliveries once."""
    return B.distinct_bowlers(read_table(spark, tables_dir, "deliveries"))


def filter_batting(spark: SparkSession, tables_dir: str, player=ALL, year=ALL) -> DataFrame:
    """Batting rows of one player and/or one calendar year (``"all"`` skips a filter)."""
    return optional_filter(read_table(spark, tables_dir, "batting"), player=player, year=year)


def store_deliveries_bronze(spark: SparkSession, tables_dir: str, name: str = "deliveries_bronze") -> DataFrame:
    """Store raw deliveries as a catalog table with a comment and ``quality = bronze``, read back by name."""
    write_table(
        read_table(spark, tables_dir, "deliveries"),
        name,
        work_dir(spark, name),
        comment="Raw ball-by-ball deliveries as loaded",
        properties={"quality": "bronze"},
    )
    return spark.table(name)
