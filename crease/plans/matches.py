"""Match-list reports over a folder of input tables (silver matches)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import matches as MA
from crease.plans import inputs


def matches_by_ground(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MA.matches_by_ground(inputs.matches(spark, tables_dir))


def matches_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MA.matches_by_month(inputs.matches(spark, tables_dir))


def matches_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MA.matches_by_weekday(inputs.matches(spark, tables_dir))


def win_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MA.win_modes(inputs.matches(spark, tables_dir))


def win_modes_by_winner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MA.win_modes_by_winner(inputs.matches(spark, tables_dir))


def team_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MA.team_wins(inputs.matches(spark, tables_dir))


def team_wins_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MA.team_wins(inputs.matches(spark, tables_dir), null_safe=True)


def toss_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MA.toss_success(inputs.matches(spark, tables_dir))


def toss_success_preserved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MA.toss_success(inputs.matches(spark, tables_dir, preserve_toss_winner=True))


def toss_success_over_tosses_won(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MA.toss_success(inputs.matches(spark, tables_dir, preserve_toss_winner=True), denominator="tosses_won")


def team_season_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MA.team_season_record(inputs.matches(spark, tables_dir))


def toss_decision_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MA.toss_decision_outcomes(inputs.matches(spark, tables_dir, preserve_toss_winner=True))
