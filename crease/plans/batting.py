"""Batting reports over a folder of input tables (silver batting, silver matches)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.filters import ALL
from crease.operators import batting as BT
from crease.plans import inputs
from crease.sources.tables import read_table


def batting_average_by_year(spark: SparkSession, tables_dir: str, player=ALL, year=ALL) -> DataFrame:
    return BT.batting_average_by_year(inputs.batting(spark, tables_dir), player, year)


def batting_average_career(spark: SparkSession, tables_dir: str, player=ALL) -> DataFrame:
    return BT.batting_average_career(inputs.batting(spark, tables_dir), player)


def batting_strike_rate(spark: SparkSession, tables_dir: str, player=ALL, year=ALL) -> DataFrame:
    return BT.batting_strike_rate(inputs.batting(spark, tables_dir), player, year)


def batting_boundaries(spark: SparkSession, tables_dir: str, player=ALL, year=ALL) -> DataFrame:
    return BT.batting_boundaries(inputs.batting(spark, tables_dir), player, year)


def batting_milestones(spark: SparkSession, tables_dir: str, player=ALL) -> DataFrame:
    return BT.batting_milestones(inputs.batting(spark, tables_dir), player)


def batting_career_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BT.batting_career_card(inputs.batting(spark, tables_dir))


def batting_points_leaderboard(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return BT.batting_points_leaderboard(inputs.batting(spark, tables_dir), k)


def season_batting_leaderboard(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return BT.season_batting_leaderboard(inputs.batting(spark, tables_dir), k)


def batting_run_progression_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BT.batting_run_progression_all(inputs.batting(spark, tables_dir), inputs.matches(spark, tables_dir))


def most_active_batsman(spark: SparkSession, tables_dir: str) -> str | None:
    """The player with the most silver innings (ties to the first name): a default report subject."""
    row = (
        inputs.batting(spark, tables_dir)
        .where(F.col("batsmen").isNotNull())
        .groupBy("batsmen")
        .count()
        .orderBy(F.col("count").desc(), F.col("batsmen"))
        .select("batsmen")
        .first()
    )
    return None if row is None else row[0]


def batting_run_progression(spark: SparkSession, tables_dir: str, batsman_name: str | None = None) -> DataFrame:
    """One player's progression through the registered ``runs_summary`` SQL table function.

    Without ``batsman_name`` the most active batsman is reported.
    """
    if batsman_name is None:
        batsman_name = most_active_batsman(spark, tables_dir) or ""
    inputs.batting(spark, tables_dir).createOrReplaceTempView("crease_silver_batting")
    inputs.matches(spark, tables_dir).createOrReplaceTempView("crease_silver_matches")
    fn = BT.register_run_progression_function(spark, "crease_silver_batting", "crease_silver_matches")
    return spark.sql(f"SELECT * FROM {fn}(:name)", args={"name": batsman_name})


def batting_form_by_innings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling five-innings form over raw scorecards."""
    return BT.batting_form_by_innings(read_table(spark, tables_dir, "batting"))
