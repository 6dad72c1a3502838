"""Silver views of the input tables in a folder, as the reports read them.

Each function returns a lazy plan over ``<tables_dir>/<name>.parquet``; the
cleaning predicates reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import cleaning
from crease.operators.quality import QualityLog
from crease.sources.tables import read_table


def deliveries(spark: SparkSession, tables_dir: str, log: QualityLog | None = None) -> DataFrame:
    return cleaning.silver_deliveries(read_table(spark, tables_dir, "deliveries"), log)


def batting(spark: SparkSession, tables_dir: str, log: QualityLog | None = None) -> DataFrame:
    return cleaning.silver_batting(read_table(spark, tables_dir, "batting"), log)


def matches(
    spark: SparkSession, tables_dir: str, log: QualityLog | None = None, preserve_toss_winner: bool = False
) -> DataFrame:
    return cleaning.silver_matches(
        read_table(spark, tables_dir, "match_info"), log, preserve_toss_winner=preserve_toss_winner
    )


def feed(spark: SparkSession, tables_dir: str, log: QualityLog | None = None) -> DataFrame:
    return cleaning.silver_feed(read_table(spark, tables_dir, "ball_feed"), log)
