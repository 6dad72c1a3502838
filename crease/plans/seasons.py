"""Season-level reports over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import cleaning
from crease.operators.seasons import approx_distinct_players_by_season as _approx
from crease.operators.seasons import bowler_form_by_match as _form
from crease.operators.seasons import ground_scoring_profile as _ground_profile
from crease.operators.seasons import season_bowling_facts as _season_facts
from crease.operators.seasons import season_points_table as _points_table
from crease.plans import inputs
from crease.sources.tables import read_table


def approx_distinct_players_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct batsmen and bowlers per season over the raw dumps."""
    return _approx(
        read_table(spark, tables_dir, "batting"),
        read_table(spark, tables_dir, "deliveries"),
        read_table(spark, tables_dir, "match_info"),
    )


def season_bowling_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bowling fact table per season over silver deliveries and the raw match list."""
    return _season_facts(inputs.deliveries(spark, tables_dir), read_table(spark, tables_dir, "match_info"))


def ground_scoring_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-innings totals and run rate per ground and season over silver deliveries and silver matches."""
    return _ground_profile(inputs.deliveries(spark, tables_dir), inputs.matches(spark, tables_dir))


def bowler_form_by_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling five-match wickets and economy per bowler over silver deliveries and silver matches."""
    return _form(inputs.deliveries(spark, tables_dir), inputs.matches(spark, tables_dir))


def season_points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League table per season over silver deliveries and valid match rows."""
    raw = read_table(spark, tables_dir, "match_info").where("match_key IS NOT NULL")
    return _points_table(inputs.deliveries(spark, tables_dir), cleaning.silver_matches(raw, resolve_sentinels=False))
