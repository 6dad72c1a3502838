"""Match-list analyses on silver matches.

Input is silver matches (:func:`crease.operators.cleaning.silver_matches`):
validated, whole-row duplicates removed, ``'NONE'`` turned into NULL and,
by default, the toss column overwritten with the winner (the established
silver table). Rows of one match that differ elsewhere all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.numeric import ratio


def _count_desc(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("count").desc(), F.col(key))


def matches_by_ground(m: DataFrame) -> DataFrame:
    """Rows per exact ground text, busiest grounds first."""
    return _count_desc(m, "ground")


def matches_by_month(m: DataFrame) -> DataFrame:
    """Rows per full English month name, all years pooled."""
    return m.groupBy(F.date_format("match_date", "MMMM").alias("month")).agg(F.count(F.lit(1)).alias("count"))


def matches_by_weekday(m: DataFrame) -> DataFrame:
    """Rows per day of the week, 1 being Sunday."""
    return m.groupBy(F.dayofweek("match_date").alias("day_of_week")).agg(F.count(F.lit(1)).alias("count"))


def win_modes(m: DataFrame, team_col: str = "team_1") -> DataFrame:
    """Rows per (team column, win mode). The default groups by the first-named team, whoever won."""
    return m.groupBy(team_col, "win_mode").agg(F.count(F.lit(1)).alias("win_mode_count"))


def win_modes_by_winner(m: DataFrame) -> DataFrame:
    """Rows per (winner, win mode) among matches with a winner."""
    return win_modes(m.where(F.col("winner").isNotNull()), team_col="winner")


def _team_sides(m: DataFrame) -> DataFrame:
    """Each match row twice, once per side: (team, side, won)."""
    sides = F.array(
        F.struct(F.col("team_1").alias("team"), F.lit(1).alias("side"), (F.col("winner") == F.col("team_1")).alias("won")),
        F.struct(F.col("team_2").alias("team"), F.lit(2).alias("side"), (F.col("winner") == F.col("team_2")).alias("won")),
    )
    return m.select(F.inline(sides))


def team_wins(m: DataFrame, null_safe: bool = False) -> DataFrame:
    """Total wins per team over both team columns.

    One aggregate over both sides of each match replaces two aggregates and
    a full outer join. By default the established gold figures are kept: a
    team seen only as ``team_1`` gets a NULL total, and one seen only as
    ``team_2`` gets a NULL name and total. ``null_safe`` names every team and
    counts missing sides as 0.
    """
    per_team = _team_sides(m).groupBy("team").agg(
        F.count_if(F.col("won") & (F.col("side") == 1)).alias("w1"),
        F.count_if(F.col("won") & (F.col("side") == 2)).alias("w2"),
        F.max(F.col("side") == 1).alias("as_1"),
        F.max(F.col("side") == 2).alias("as_2"),
    )
    if null_safe:
        out = per_team.select(F.col("team").alias("team_name"), (F.col("w1") + F.col("w2")).alias("total_wins"))
        return out.orderBy(F.col("total_wins").desc(), F.col("team_name"))
    both = F.col("as_1") & F.col("as_2")
    out = per_team.select(
        F.when(F.col("as_1"), F.col("team")).alias("team_name"),
        F.when(both, F.col("w1") + F.col("w2")).alias("total_wins"),
    )
    return out.orderBy(F.col("total_wins").desc(), F.col("team_name"))


def toss_success(m: DataFrame, denominator: str = "all_matches") -> DataFrame:
    """Matches where the toss column equals the winner, per team, as a share.

    ``denominator="all_matches"`` (the pipeline's definition) divides by all
    rows of ``m``; ``"tosses_won"`` divides by the team's tosses won and adds
    a ``tosses_won`` column (teams without a converted toss get 0).
    """
    won = F.col("toss_winner_code") == F.col("winner")
    if denominator == "all_matches":
        per_team = m.groupBy("toss_winner_code").agg(F.count(F.lit(1)).alias("rows"), F.count_if(won).alias("count"))
        all_rows = F.sum("rows").over(Window.partitionBy())  # over one row per team
        rate = ratio(F.col("count"), all_rows) * F.lit(100.0)
        return per_team.withColumn("success_rate", rate).where("count > 0").drop("rows")
    if denominator == "tosses_won":
        per_team = m.where(F.col("toss_winner_code").isNotNull()).groupBy("toss_winner_code").agg(
            F.count(F.lit(1)).alias("tosses_won"), F.count_if(won).alias("count")
        )
        return per_team.withColumn("success_rate", ratio(F.col("count"), F.col("tosses_won")) * F.lit(100.0))
    raise ValueError(f"unknown denominator {denominator!r}")


def _one_row_per_match(m: DataFrame, *columns: str) -> DataFrame:
    """The named columns with a corrected match counted once: of its rows the greatest, column by column.

    Rows without a match key are matches of their own.
    """
    keyed = m.where(F.col("match_key").isNotNull()).groupBy("match_key").agg(F.max(F.struct(*columns)).alias("m"))
    return keyed.select("m.*").unionByName(m.where(F.col("match_key").isNull()).select(*columns))


def team_season_record(m: DataFrame) -> DataFrame:
    """Matches, wins, losses and matches without a winner per team and season.

    Each match counts once for each of its two teams; a loss is a match
    the other team won. One aggregate over both sides of every match.
    """
    sides = F.array(
        F.struct(F.col("team_1").alias("team"), F.col("team_2").alias("opponent")),
        F.struct(F.col("team_2").alias("team"), F.col("team_1").alias("opponent")),
    )
    matches = _one_row_per_match(m, "season", "team_1", "team_2", "winner")
    rows = matches.select("season", "winner", F.inline(sides))
    return rows.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == F.col("team")).alias("wins"),
        F.count_if(F.col("winner") == F.col("opponent")).alias("losses"),
        F.count_if(F.col("winner").isNull()).alias("no_result"),
    )


def toss_decision_outcomes(m: DataFrame) -> DataFrame:
    """Per ground and toss decision: matches, wins by the toss winner and their share.

    Needs the real toss winner (silver matches built with
    ``preserve_toss_winner=True``). Matches without a toss winner or decision
    are left out; the share is unrounded.
    """
    tossed = m.where(F.col("toss_winner_code").isNotNull() & F.col("toss_decision").isNotNull())
    tossed = _one_row_per_match(tossed, "toss_decision", "ground", "toss_winner_code", "winner")
    agg = tossed.groupBy("ground", "toss_decision").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == F.col("toss_winner_code")).alias("toss_winner_wins"),
    )
    return agg.withColumn("toss_winner_win_share", ratio(F.col("toss_winner_wins"), F.col("matches")) * F.lit(100.0))
