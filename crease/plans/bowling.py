"""Bowling reports over a folder of input tables (silver deliveries)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.functions.filters import ALL, optional_filter
from crease.functions.metrics import BOWLER_CREDITED_MODES
from crease.operators import bowling as B
from crease.plans import inputs
from crease.session import work_dir
from crease.sources.tables import scan_table, write_table


def bowler_extras(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bowler_extras(inputs.deliveries(spark, tables_dir))


def bowler_dot_balls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bowler_dot_balls(inputs.deliveries(spark, tables_dir))


def bowler_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bowler_economy(inputs.deliveries(spark, tables_dir))


def bowler_economy_per_over(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bowler_economy(inputs.deliveries(spark, tables_dir), per_over=True)


def bowler_strike_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bowler_strike_rate(inputs.deliveries(spark, tables_dir))


def bowler_best_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bowler_best_figures(inputs.deliveries(spark, tables_dir))


def bowler_best_figures_no_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bowler_best_figures(inputs.deliveries(spark, tables_dir), with_ties=False)


def bowler_maidens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bowler_maidens(inputs.deliveries(spark, tables_dir))


def bowler_maidens_complete_overs(spark: SparkSession, tables_dir: str, min_balls: int = 6) -> DataFrame:
    return B.bowler_maidens(inputs.deliveries(spark, tables_dir), min_balls=min_balls)


def bowler_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bowler_boundaries(inputs.deliveries(spark, tables_dir))


def bowler_wickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bowler_wickets(inputs.deliveries(spark, tables_dir))


def bowler_wickets_by_mode(
    spark: SparkSession, tables_dir: str, wicket_modes: tuple[str, ...] = BOWLER_CREDITED_MODES
) -> DataFrame:
    return B.bowler_wickets_by_mode(inputs.deliveries(spark, tables_dir), wicket_modes)


def bowler_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bowler_average(inputs.deliveries(spark, tables_dir))


def bowler_catches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bowler_catches(inputs.deliveries(spark, tables_dir))


def bowling_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the gold table ``bowling_facts_gold`` and read it back."""
    facts = B.bowling_facts(inputs.deliveries(spark, tables_dir))
    root = work_dir(spark, "bowling_facts")
    path = write_table(facts, "bowling_facts_gold", root, comment="Per-bowler bowling metrics", properties={"quality": "gold"})
    return scan_table(spark, path)


def bowling_facts_fill_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bowling_facts(inputs.deliveries(spark, tables_dir), fill_zero=True)


def bowler_runs_scaled(spark: SparkSession, tables_dir: str, player: str = ALL) -> DataFrame:
    return B.bowler_runs_scaled(optional_filter(inputs.deliveries(spark, tables_dir), player, player_col="bowler"))


def bowler_balls_per_dismissal(spark: SparkSession, tables_dir: str, player: str = ALL) -> DataFrame:
    return B.bowler_balls_per_dismissal(optional_filter(inputs.deliveries(spark, tables_dir), player, player_col="bowler"))


def dismissal_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.dismissal_modes(inputs.deliveries(spark, tables_dir))


def bowler_dismissals(spark: SparkSession, tables_dir: str, player: str = ALL) -> DataFrame:
    return B.bowler_dismissals(optional_filter(inputs.deliveries(spark, tables_dir), player, player_col="bowler"))


def death_overs_strike_rate(spark: SparkSession, tables_dir: str, lo: int = 16, hi: int = 20, player: str = ALL) -> DataFrame:
    return B.death_overs_strike_rate(optional_filter(inputs.deliveries(spark, tables_dir), player, player_col="batsman"), lo, hi)


def bowler_phase_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bowler_phase_economy(inputs.deliveries(spark, tables_dir))


def batting_partnerships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.batting_partnerships(inputs.deliveries(spark, tables_dir))


def bowler_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bowler_head_to_head(inputs.deliveries(spark, tables_dir))
