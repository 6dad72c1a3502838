"""Batting analyses on silver batting scorecards.

Input is silver batting (:func:`crease.operators.cleaning.silver_batting`):
one row per player innings with ``runs_scored`` and ``balls_faced``.
Repeated rows count again. Player names are compared exactly.

Two families of figures exist:

* innings figures (``batting_average_by_year`` ...) divide runs by innings
  rows and round the double quotient;
* the career card divides runs by dismissals and rounds the exact decimal
  quotient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.filters import ALL, optional_filter
from crease.functions.numeric import exact_ratio2, percentage, ratio, round2
from crease.functions.rolling import number_by_day, roll

PLAYER = "batsmen"
RUNS = "runs_scored"
BALLS = "balls_faced"

#: Strike rate at or above which a player is labelled aggressive.
AGGRESSIVE_STRIKE_RATE = 150.0

#: Text in ``wicket_status`` marking an innings that ended not out.
NOT_OUT_TEXT = "not out"


def _year() -> Column:
    return F.year(F.col("match_date")).alias("Year")


def _desc(df: DataFrame, metric: str, *keys: str) -> DataFrame:
    return df.orderBy(F.col(metric).desc(), *[F.col(k).asc() for k in keys])


# ------------------------------------------------------- innings figures
def batting_average_by_year(b: DataFrame, player=ALL, year=ALL) -> DataFrame:
    """Runs, innings and runs per innings per player and calendar year."""
    b = optional_filter(b, player=player, year=year)
    agg = b.groupBy(PLAYER, _year()).agg(
        F.sum(RUNS).alias("total_runs"), F.count(F.lit(1)).alias("total_matches")
    )
    return agg.withColumn("batting_average", round2(ratio(F.col("total_runs"), F.col("total_matches"))))


def batting_average_career(b: DataFrame, player=ALL) -> DataFrame:
    """Career runs, innings and runs per innings per player; most runs first."""
    b = optional_filter(b, player=player)
    agg = b.groupBy(PLAYER).agg(F.sum(RUNS).alias("career_runs"), F.count(F.lit(1)).alias("career_matches"))
    agg = agg.withColumn(
        "career_batting_average", round2(ratio(F.col("career_runs"), F.col("career_matches")))
    )
    return _desc(agg, "career_runs", PLAYER)


def batting_strike_rate(b: DataFrame, player=ALL, year=ALL) -> DataFrame:
    """Yearly runs, balls, innings, average and strike rate with an aggressive/defensive label.

    The label compares the rounded strike rate with 150; a NULL rate is
    defensive. The eight columns are returned whatever filter is applied.
    """
    b = optional_filter(b, player=player, year=year)
    agg = b.groupBy(PLAYER, _year()).agg(
        F.sum(RUNS).alias("total_runs"),
        F.sum(BALLS).alias("total_balls_faced"),
        F.count(F.lit(1)).alias("total_matches"),
    )
    sr = percentage(F.col("total_runs"), F.nullif(F.col("total_balls_faced"), F.lit(0)))
    out = agg.select(
        PLAYER,
        "Year",
        "total_runs",
        "total_balls_faced",
        "total_matches",
        round2(ratio(F.col("total_runs"), F.col("total_matches"))).alias("batting_average"),
        sr.alias("strike_rate"),
    ).withColumn(
        "player_category",
        F.when(F.col("strike_rate") >= F.lit(AGGRESSIVE_STRIKE_RATE), F.lit("Aggressive")).otherwise(
            F.lit("Defensive")
        ),
    )
    return _desc(out, "strike_rate", PLAYER, "Year")


def batting_boundaries(b: DataFrame, player=ALL, year=ALL) -> DataFrame:
    """Fours plus sixes per player and year (each summed separately first); most first."""
    b = optional_filter(b, player=player, year=year)
    agg = b.groupBy(PLAYER, _year()).agg((F.sum("fours") + F.sum("sixes")).alias("total_boundaries"))
    return _desc(agg, "total_boundaries", PLAYER, "Year")


def batting_milestones(b: DataFrame, player=ALL) -> DataFrame:
    """Innings of 50 to 99 and of 100 or more per player; most half-centuries first."""
    b = optional_filter(b, player=player)
    r = F.col(RUNS)
    agg = b.groupBy(PLAYER).agg(
        F.count_if(r.between(50, 99)).alias("Half_centuries"), F.count_if(r >= 100).alias("Centuries")
    )
    return _desc(agg, "Half_centuries", PLAYER)


# ---------------------------------------------------------- career card
def is_out() -> Column:
    """An innings is out unless its status contains ``'not out'`` (case-sensitive); NULL is not out."""
    return F.coalesce(~F.col("wicket_status").contains(NOT_OUT_TEXT), F.lit(False))


CARD_COLUMNS = (
    "player_name",
    "matches_played",
    "total_runs_scored",
    "Half_centuries",
    "Centuries",
    "Fours",
    "Sixes",
    "Batting_average",
    "strike_rate",
    "Times_dismissed_below_10",
)


def batting_career_card(b: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Ten career columns per player (per ``by`` groups and player).

    Distinct matches are counted by aggregating to (player, match) first and
    then counting rows, so every step is a partially aggregated sum - no
    expanded distinct aggregation.
    """
    r = F.col(RUNS)
    out = is_out()
    keys = [*by, PLAYER]
    per_match = b.groupBy(*keys, "match_key").agg(
        F.sum(RUNS).alias("runs"),
        F.sum(BALLS).alias("balls"),
        F.count_if(r.between(50, 99)).alias("hc"),
        F.count_if(r >= 100).alias("c"),
        F.sum("fours").alias("fours"),
        F.sum("sixes").alias("sixes"),
        F.count_if(out).alias("outs"),
        F.count_if(out & (r < 10)).alias("low"),
    )
    card = per_match.groupBy(*keys).agg(
        F.count("match_key").alias("matches_played"),
        F.sum("runs").alias("total_runs_scored"),
        F.sum("hc").alias("Half_centuries"),
        F.sum("c").alias("Centuries"),
        F.sum("fours").alias("Fours"),
        F.sum("sixes").alias("Sixes"),
        F.sum("outs").alias("outs"),
        F.sum("balls").alias("balls"),
        F.sum("low").alias("Times_dismissed_below_10"),
    )
    balls = F.col("balls")
    return card.select(
        *by,
        F.col(PLAYER).alias("player_name"),
        "matches_played",
        "total_runs_scored",
        "Half_centuries",
        "Centuries",
        "Fours",
        "Sixes",
        exact_ratio2(F.col("total_runs_scored"), F.col("outs")).alias("Batting_average"),
        F.when(balls > 0, exact_ratio2(F.col("total_runs_scored"), balls, scale_by=100)).alias("strike_rate"),
        "Times_dismissed_below_10",
    ).select(*by, *CARD_COLUMNS)


def batting_points(card: DataFrame) -> DataFrame:
    """Add ``total_points`` to career-card rows (bands test the rounded ratios)."""
    avg, sr = F.col("Batting_average"), F.col("strike_rate")
    avg_points = (
        F.when(avg > 30, 10).when(avg.between(10, 30), 5).when(avg < 10, -2).otherwise(0)
    )
    sr_points = F.when(sr < 50, -2).when(sr.between(50, 90), 2).when(sr > 100, 5).otherwise(0)
    points = (
        F.lit(5) * F.col("half_centuries")
        + F.lit(10) * F.col("centuries")
        + F.lit(2) * F.col("fours")
        + F.lit(4) * F.col("sixes")
        + avg_points
        - F.lit(5) * F.col("Times_dismissed_below_10")
        + sr_points
    )
    renamed = card.withColumnsRenamed(
        {"Half_centuries": "half_centuries", "Centuries": "centuries", "Fours": "fours", "Sixes": "sixes"}
    )
    return renamed.withColumn("total_points", points.cast("bigint"))


def _top_ranked(scored: DataFrame, k: int, by: tuple[str, ...]) -> DataFrame:
    """The ``k`` best-scored rows per ``by`` group with gapped ranks over the whole group.

    Selecting first and ranking second is exact: every row with more points
    than a selected row is itself selected. Selection uses ``row_number``
    alone, which Spark turns into a per-partition limit before the shuffle,
    so a group never gathers all its players in one task.
    """
    order = [F.col("total_points").desc_nulls_last(), F.col("player_name").asc()]
    if by:
        pick = Window.partitionBy(*by).orderBy(*order)
        top = scored.withColumn("_rn", F.row_number().over(pick)).where(F.col("_rn") <= k).drop("_rn")
        rank_w = Window.partitionBy(*by).orderBy(F.col("total_points").desc_nulls_last())
    else:
        top = scored.orderBy(*order).limit(k)
        rank_w = Window.orderBy(F.col("total_points").desc_nulls_last())
    return top.withColumn("rank", F.rank().over(rank_w))


def batting_points_leaderboard(b: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` players by points built from the career card, with gapped ranks."""
    ranked = _top_ranked(batting_points(batting_career_card(b)), k, ())
    return ranked.orderBy("rank", "player_name")


def season_batting_leaderboard(b: DataFrame, k: int = 10) -> DataFrame:
    """Per calendar year, the top ``k`` players by points from that year's innings only."""
    dated = b.where(F.col("match_date").isNotNull()).withColumn("Year", F.year("match_date"))
    ranked = _top_ranked(batting_points(batting_career_card(dated, by=("Year",))), k, ("Year",))
    return ranked.orderBy("Year", "rank", "player_name")


# ------------------------------------------------------- run progression
PROGRESSION_COLUMNS = ("id", "match_key", "match_date", "location_match", "R", "cumulative_runs")


def _innings_with_grounds(b: DataFrame, m: DataFrame) -> DataFrame:
    """Each silver innings paired with every silver match row of its key (repeats multiply)."""
    matches = m.select("match_key", F.col("match_date").alias("m_date"), F.col("ground").alias("location_match"))
    return b.select(PLAYER, "match_key", RUNS).join(matches, "match_key", "inner")


def batting_run_progression_all(b: DataFrame, m: DataFrame) -> DataFrame:
    """Every player's innings in match-date order with ground and running total.

    Identical innings rows are interchangeable, so rows are first reduced to
    distinct (player, date, match, runs, ground) combinations with a
    multiplicity (a partially aggregated ``groupBy``). Running totals are
    computed on one row per (player, date) - bounded by the calendar - and
    positions within a date on the combinations of that player and date, so
    no window ever sorts raw rows of a hot player or a hot date. Each
    combination is then expanded back to its rows, numbered consecutively.
    ``cumulative_runs`` includes every innings on or before the date.
    """
    rows = _innings_with_grounds(b.where(F.col(PLAYER).isNotNull()), m)
    combos = rows.groupBy(PLAYER, "m_date", "match_key", RUNS, "location_match").agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_day = combos.groupBy(PLAYER, "m_date").agg(
        F.sum(F.col(RUNS) * F.col("copies")).alias("day_runs"), F.sum("copies").alias("day_innings")
    )
    running = Window.partitionBy(PLAYER).orderBy("m_date").rowsBetween(Window.unboundedPreceding, 0)
    per_day = per_day.select(
        PLAYER,
        "m_date",
        F.sum("day_runs").over(running).alias("cumulative_runs"),
        (F.sum("day_innings").over(running) - F.col("day_innings")).alias("before"),
    )
    within_day = (
        Window.partitionBy(PLAYER, "m_date")
        .orderBy("match_key", RUNS, "location_match")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    combos = combos.withColumn("offset", F.coalesce(F.sum("copies").over(within_day), F.lit(0)))
    joined = combos.join(per_day, [PLAYER, "m_date"], "inner")
    expanded = joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return expanded.select(
        PLAYER,
        (F.col("before") + F.col("offset") + F.col("copy")).cast("int").alias("id"),
        F.col("match_key").cast("string").alias("match_key"),
        F.col("m_date").alias("match_date"),
        "location_match",
        F.col(RUNS).alias("R"),
        F.col("cumulative_runs").cast("bigint").alias("cumulative_runs"),
    )


def batting_run_progression(b: DataFrame, m: DataFrame, batsman_name: str) -> DataFrame:
    """One player's innings in match-date order, numbered, with ground and running total."""
    one = b.where(F.col(PLAYER) == F.lit(batsman_name))
    out = batting_run_progression_all(one, m)
    return out.select(
        *[c for c in PROGRESSION_COLUMNS if c != "cumulative_runs"],
        F.col("cumulative_runs").cast("int").alias("cumulative_runs"),
    ).orderBy("id")


#: SQL body of the ``runs_summary`` table function (one player's progression).
#: As in :func:`batting_run_progression_all`, windows run on distinct innings
#: combinations and per-date rows only, never on raw rows.
RUN_PROGRESSION_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(batsman_name STRING)
RETURNS TABLE (id INT, match_key STRING, match_date DATE, location_match STRING, R INT, cumulative_runs INT)
RETURN
  WITH combos AS (
    SELECT m.match_date, b.match_key, b.runs_scored, m.ground, COUNT(*) AS copies
    FROM {batting} b
    JOIN {matches} m ON b.match_key = m.match_key
    WHERE b.batsmen = batsman_name
    GROUP BY m.match_date, b.match_key, b.runs_scored, m.ground
  ),
  per_day AS (
    SELECT match_date,
      SUM(day_runs) OVER (ORDER BY match_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_runs,
      SUM(day_innings) OVER (ORDER BY match_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - day_innings AS before
    FROM (SELECT match_date, SUM(runs_scored * copies) AS day_runs, SUM(copies) AS day_innings
          FROM combos GROUP BY match_date)
  ),
  placed AS (
    SELECT c.*, d.before, d.cumulative_runs,
      COALESCE(SUM(c.copies) OVER (PARTITION BY c.match_date ORDER BY c.match_key, c.runs_scored, c.ground
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset
    FROM combos c JOIN per_day d ON c.match_date = d.match_date
  )
  SELECT
    before + offset + copy AS id,
    CAST(match_key AS STRING) AS match_key,
    match_date,
    ground AS location_match,
    runs_scored AS R,
    cumulative_runs
  FROM placed
  LATERAL VIEW explode(sequence(1, CAST(copies AS INT))) AS copy
"""


def register_run_progression_function(
    spark, batting_view: str, matches_view: str, name: str = "runs_summary"
) -> str:
    """Register ``name(batsman_name)`` as a SQL table function over two silver views.

    ``SELECT * FROM runs_summary('Some Player')`` then returns that player's
    progression. The views must hold silver batting (with ``runs_scored``)
    and silver matches.
    """
    spark.sql(RUN_PROGRESSION_FUNCTION_SQL.format(name=name, batting=batting_view, matches=matches_view))
    return name


def batting_form_by_innings(batting: DataFrame, window: int = 5) -> DataFrame:
    """Runs and strike rate over each batsman's last ``window`` innings, innings by innings.

    ``batting`` holds raw scorecard rows; those without a match number, a date or runs (did not
    bat) are left out, and repeated rows count once. The strike rate takes innings with a known
    number of balls.
    """
    innings = batting.where("match_no IS NOT NULL AND match_date IS NOT NULL AND R IS NOT NULL").distinct()
    numbered = number_by_day(innings, "batsmen", "match_date", ["match_key", "R", "B"], "innings_no")

    def form(last):
        known_runs = F.sum(F.when(F.col("B").isNotNull(), F.col("R"))).over(last)
        return [
            F.count(F.lit(1)).over(last).cast("int").alias("innings_counted"),
            F.sum("R").over(last).alias("rolling_runs"),
            exact_ratio2(known_runs, F.sum("B").over(last), 100).alias("rolling_strike_rate"),
        ]

    own = ["batsmen", "innings_no", "match_key", "match_date", "R", "B"]
    return roll(numbered, "batsmen", "innings_no", window, form).select(*own, "innings_counted", "rolling_runs", "rolling_strike_rate")
