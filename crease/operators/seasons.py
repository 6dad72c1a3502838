"""Season-level player counts from mergeable sketches.

Distinct players per season are estimated with one HyperLogLog sketch per season.
Rows are first reduced to the players of each match, so few sketches are open in a
task at a time. Sketches are small and can be stored and merged again later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.metrics import BOWLER_CREDITED_MODES
from crease.functions.numeric import ratio, round2
from crease.functions.rolling import number_by_day, roll
from crease.operators.bowling import facts_from_overs, over_level_facts
from crease.operators.cleaning import distinct_balls

#: log2 of the sketch size; 14 gives a relative standard error near 0.8%.
DEFAULT_LG_K = 14


def _season_sketches(rows: DataFrame, name_col: str, seasons: DataFrame, lg_k: int) -> DataFrame:
    players = rows.select("match_key", name_col).distinct().join(seasons, "match_key", "inner")
    return players.groupBy("season").agg(F.hll_sketch_agg(F.col(name_col), lg_k).alias("sketch"))


def approx_distinct_players_by_season(
    batting: DataFrame, deliveries: DataFrame, matches: DataFrame, lg_k: int = DEFAULT_LG_K
) -> DataFrame:
    """Estimated distinct batsmen and bowlers per season.

    A match key belongs to every non-NULL season on its match rows. Seasons
    with rows of only one kind get 0 for the other.
    """
    seasons = match_seasons(matches)
    bat = _season_sketches(batting.select("match_key", "batsmen"), "batsmen", seasons, lg_k)
    bowl = _season_sketches(deliveries.select("match_key", "bowler"), "bowler", seasons, lg_k)
    both = bat.withColumnRenamed("sketch", "b").join(bowl.withColumnRenamed("sketch", "d"), "season", "full")

    def estimate(col: str):
        return F.coalesce(F.hll_sketch_estimate(F.col(col)), F.lit(0)).cast("bigint")

    return both.select("season", estimate("b").alias("batsmen_estimate"), estimate("d").alias("bowlers_estimate"))


def match_seasons(matches: DataFrame) -> DataFrame:
    """(match_key, season) pairs: a match belongs to every non-NULL season on its rows."""
    return matches.where(F.col("season").isNotNull()).select("match_key", "season").distinct()


def season_bowling_facts(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """The bowling fact table per season, for season-on-season comparison.

    Balls are first reduced to over-level partial counts; only those rows
    are tagged with their match's season (an equi-join on ``match_key`` with
    one row per match and season) before the remaining fact-table steps run
    keyed by season. Balls of matches without a season are left out.
    """
    overs = over_level_facts(deliveries).join(match_seasons(matches), "match_key", "inner")
    return facts_from_overs(overs, by=("season",))


def ground_scoring_profile(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """First-innings totals and run rate per ground and season, for setting targets at a venue.

    Balls are reduced to one row per match first (first-innings runs and
    balls, a partially aggregated ``groupBy``), so the join with the match
    list carries one row per match. A match counts at every distinct (ground,
    season) on its match rows; matches without first-innings balls are left
    out.
    """
    first = deliveries.where(F.col("innings_order") == 1).groupBy("match_key").agg(
        F.sum("runs_total").alias("runs"), F.count(F.lit(1)).alias("balls")
    )
    venues = matches.where(F.col("season").isNotNull()).select("match_key", "ground", "season").distinct()
    per_ground = first.join(venues, "match_key", "inner").groupBy("ground", "season").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("runs").alias("runs"), F.sum("balls").alias("balls")
    )
    return per_ground.select(
        "ground",
        "season",
        "matches",
        round2(ratio(F.col("runs"), F.col("matches"))).alias("avg_first_innings_total"),
        round2(ratio(F.col("runs"), F.col("balls")) * F.lit(6.0)).alias("first_innings_run_rate"),
    )


#: Matches in the rolling form window.
FORM_MATCHES = 5


def bowler_form_by_match(
    deliveries: DataFrame, matches: DataFrame, window: int = FORM_MATCHES
) -> DataFrame:
    """Rolling wickets and economy over each bowler's last ``window`` matches, match by match.

    Balls are reduced to one row per (bowler, match) first; a match is dated
    by the earliest date on its silver match rows. Wickets count all dismissals
    credited to the bowler; the rolling economy is runs conceded per six balls.
    """
    per_match = deliveries.groupBy("bowler", "match_key").agg(
        F.count(F.lit(1)).alias("balls"),
        F.sum("runs_total").alias("runs"),
        F.count_if(F.lower(F.trim("mode_of_dismissal")).isin(*BOWLER_CREDITED_MODES)).alias("wickets"),
    )
    dates = matches.groupBy("match_key").agg(F.min("match_date").alias("match_date"))
    dated = number_by_day(per_match.join(dates, "match_key", "inner"), "bowler", "match_date", ["match_key"], "match_no")

    def form(last):
        economy = round2(ratio(F.sum("runs").over(last), F.sum("balls").over(last)) * F.lit(6.0))
        return [F.sum("wickets").over(last).alias("rolling_wickets"), economy.alias("rolling_economy")]

    rolled = roll(dated, "bowler", "match_no", window, form)
    return rolled.select("bowler", "match_key", "match_date", "wickets", "rolling_wickets", "rolling_economy")


#: Extras that are not balls of the over.
NOT_BOWLED = ("wides", "noballs")


def season_points_table(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """League table: results, points (two for a win, one without a result), net run rate and rank.

    ``matches`` are the valid match rows with ``winner`` as text; a match counts once however
    often its row repeats. ``deliveries`` are the valid balls, repeated rows counted once; they
    are summed per match and side before they meet the match list. The net run rate is the
    team's runs per six legal balls minus those of its opponents, NULL if either faced none.
    """
    played = matches.select("match_key", "season", "team_1", "team_2", "winner").distinct()
    sides = played.select("match_key", "season", "winner", F.explode(F.array_distinct(F.array("team_1", "team_2"))).alias("team"))
    won, no_result = F.col("winner").eqNullSafe(F.col("team")), F.col("winner").eqNullSafe(F.lit("NONE"))
    results = sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(won).alias("won"),
        F.count_if(~won & ~no_result).alias("lost"),
        F.count_if(no_result).alias("no_result"),
    )
    innings = distinct_balls(deliveries).groupBy("match_key", F.col("playing_batsman_team").alias("side")).agg(
        F.sum("runs_total").alias("runs"),
        F.count_if(~F.coalesce(F.col("extras_type").isin(*NOT_BOWLED), F.lit(False))).alias("balls"),
    )
    own = F.col("side") == F.col("team")

    def run_rate(of):
        return ratio(F.sum(F.when(of, F.col("runs"))) * 6, F.sum(F.when(of, F.col("balls"))))

    rates = sides.select("match_key", "season", "team").distinct().join(innings, "match_key")
    rates = rates.groupBy(F.col("season").alias("s"), F.col("team").alias("t")).agg((run_rate(own) - run_rate(~own)).alias("net_run_rate"))
    table = results.join(rates, F.col("season").eqNullSafe(F.col("s")) & (F.col("team") == F.col("t")), "left")
    points = (2 * F.col("won") + F.col("no_result")).alias("points")
    best_first = Window.partitionBy("season").orderBy(F.desc("points"), F.desc_nulls_last("net_run_rate"))
    return table.select("season", "team", "played", "won", "lost", "no_result", points, "net_run_rate").withColumn("rank", F.rank().over(best_first))
