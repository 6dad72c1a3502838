"""Batch refresh job: archived CSV dumps -> bronze -> silver -> gold bowling facts.

Steps, each a Spark job over the whole input:

1. open every archive and check the fail rules on its records; if any is
   broken, stop before anything is written, so earlier tables stay current;
2. unpack the archives into raw records and write them to the landing area
   (issues - unreadable archives, refused member names - are kept there too);
3. parse ``deliveries.csv``, ``batting.csv`` and ``matches.csv`` members (at
   any depth) by their headers into typed bronze rows;
4. clean to silver (drop rules counted per rule);
5. build the gold bowling fact table from the stored silver deliveries, then
   publish all tables together.

The first step costs a second reading of the archives, and no storage.
Every stage reads the previous stage back from storage, which cuts lineage
and lets a lost executor recompute only the current stage.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.operators import bowling, cleaning
from crease.operators.quality import ExpectationFailed, QualityLog, violation_counts
from crease.schemas import ARCHIVE_MEMBERS, ARCHIVE_SCHEMAS
from crease.session import work_dir
from crease.sources import archives as A
from crease.sources.tables import read_table, register_table, scan_table, write_version

log = logging.getLogger(__name__)

_FAIL_RULES = {
    "deliveries": cleaning.DELIVERIES_FAIL_RULES,
    "batting": cleaning.BATTING_FAIL_RULES,
    "matches": cleaning.MATCHES_FAIL_RULES,
}

_SILVER = {
    "deliveries": cleaning.silver_deliveries,
    "batting": cleaning.silver_batting,
    "matches": cleaning.silver_matches,
}


@dataclass
class RefreshResult:
    """Where each table version was written, and what the quality rules removed."""

    landing: str
    bronze: dict[str, str] = field(default_factory=dict)
    silver: dict[str, str] = field(default_factory=dict)
    gold: str | None = None
    drop_counts: dict[str, dict[str, int]] = field(default_factory=dict)
    issues: int = 0
    issue_table: str | None = None


#: Archives handed to Python per Arrow batch while unpacking. Each row holds a
#: whole archive, so batches are kept small to bound Python worker memory.
ARCHIVES_PER_BATCH = 1

_ARROW_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def _archives_per_batch(spark: SparkSession, number: int) -> Iterator[None]:
    """While this lasts, Arrow batches to Python carry at most ``number`` rows."""
    previous = spark.conf.get(_ARROW_BATCH, None)
    spark.conf.set(_ARROW_BATCH, str(number))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_ARROW_BATCH)
        else:
            spark.conf.set(_ARROW_BATCH, previous)


def load_landing(
    spark: SparkSession,
    archives: DataFrame,
    landing_root: str,
    partitions: int | None = None,
    archives_per_batch: int = ARCHIVES_PER_BATCH,
) -> str:
    """Unpack archives and write all records and issues as a new landing version."""
    with _archives_per_batch(spark, archives_per_batch):
        return write_version(A.unpack_archives(archives, partitions), landing_root)


def _belongs_to(table: str) -> Column:
    return F.col("issue").isNull() & (A.member_base_name(F.col("member")) == F.lit(ARCHIVE_MEMBERS[table]))


def bronze_from_landing(landing: DataFrame, table: str) -> DataFrame:
    """Typed bronze rows of one table from the landed records of its members."""
    return A.parse_records(landing.where(_belongs_to(table)), ARCHIVE_SCHEMAS[table])


def check_archives(spark: SparkSession, archives: DataFrame, partitions: int | None = None) -> None:
    """Raise :class:`ExpectationFailed` if a record of any archive breaks a fail rule of its table.

    One aggregate over all archives, which are read but not stored.
    """
    columns = {f.name: f for schema in ARCHIVE_SCHEMAS.values() for f in schema.fields}
    rows = A.parse_records(A.unpack_archives(archives, partitions), T.StructType([*columns.values()]), keep=("member", "issue"))
    rules = {
        (table, name): ~F.coalesce(_belongs_to(table), F.lit(False)) | F.expr(condition)
        for table, found in _FAIL_RULES.items()
        for name, condition in found.items()
    }
    with _archives_per_batch(spark, ARCHIVES_PER_BATCH):
        broken = violation_counts(rows, {f"{table}.{name}": rule for (table, name), rule in rules.items()})
    for table, name in rules:
        if broken[f"{table}.{name}"]:
            raise ExpectationFailed(name, broken[f"{table}.{name}"], table)


def run_batch_refresh(
    spark: SparkSession,
    archives: DataFrame,
    root: str,
    partitions: int | None = None,
    table_prefix: str = "",
) -> RefreshResult:
    """Run the whole batch refresh into folders under ``root``; see the module description.

    Tables are registered as ``<prefix><table>_<tier>`` (for example
    ``deliveries_silver``). Raises :class:`ExpectationFailed` when a fail
    rule is broken; nothing is written in that case.
    """
    check_archives(spark, archives, partitions)
    result = RefreshResult(landing=load_landing(spark, archives, f"{root}/landing", partitions))
    landing = scan_table(spark, result.landing)
    issues = A.archive_issues(landing)
    result.issues = issues.count()
    result.issue_table = write_version(issues, f"{root}/archive_issues")
    if result.issues:
        log.warning("%d archive issues, listed in %s", result.issues, result.issue_table)

    for table in ARCHIVE_MEMBERS:
        result.bronze[table] = write_version(bronze_from_landing(landing, table), f"{root}/bronze/{table}")

    quality = QualityLog()
    for table, path in result.bronze.items():
        silver = _SILVER[table](scan_table(spark, path), quality)
        result.silver[table] = write_version(silver, f"{root}/silver/{table}")
    result.drop_counts = quality.counts()

    gold = bowling.bowling_facts(scan_table(spark, result.silver["deliveries"]))
    result.gold = write_version(gold, f"{root}/gold/bowling_facts")

    # Everything is written: publish all tables together.
    for table in ARCHIVE_MEMBERS:
        register_table(spark, f"{table_prefix}{table}_bronze", result.bronze[table], f"Raw {table} from archived dumps",
                       {"quality": "bronze"})
        register_table(spark, f"{table_prefix}{table}_silver", result.silver[table], f"Cleaned {table}", {"quality": "silver"})
    register_table(spark, f"{table_prefix}bowling_facts_batch", result.gold,
                   "Per-bowler bowling metrics", {"quality": "gold"})
    log.info("batch refresh done: %s", result)
    return result


def batch_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch refresh over ``<tables_dir>/raw_archives.parquet``; return the stored gold table."""
    archives = read_table(spark, tables_dir, "raw_archives")
    result = run_batch_refresh(spark, archives, work_dir(spark, "batch_refresh"))
    return scan_table(spark, result.gold)


def zip_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack ``<tables_dir>/raw_archives.parquet`` into the landing area; return its records."""
    archives = read_table(spark, tables_dir, "raw_archives")
    landed = scan_table(spark, load_landing(spark, archives, f"{work_dir(spark, 'zip_ingest')}/landing"))
    issues = write_version(A.archive_issues(landed), work_dir(spark, "archive_issues"))
    if count := scan_table(spark, issues).count():
        log.warning("%d archive issues, listed in %s", count, issues)
    return A.archive_records(landed)
