"""Reports on live balls from two feeds: the broker's ball feed and the scorer's player feed.

The ball feed says who bowled and what was scored, the player feed who batted and who got out. Their
events travel as one stream with the columns of both; ``from_scorer`` tells them apart. The streaming
upsert keeps the latest event of each feed per ball, and the reports here are made from these rows.

A report by match is brought up to date by replacing the rows of the matches that changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.metrics import CAUGHT, FACT_WICKET_MODES, RUN_OUT, strike_rate_from
from crease.functions.numeric import ratio, round2
from crease.operators.changes import BALL_KEY
from crease.operators.cleaning import silver_feed
from crease.operators.live import DETAIL
from crease.schemas import FEED_SEQUENCE

FROM_SCORER = "from_scorer"

#: Key of the two feeds' latest events.
FEED_BALL = (*BALL_KEY, FROM_SCORER)

#: Key of a ball's versions: of events processed at the same time one counts.
BALL_VERSION = (*BALL_KEY, FEED_SEQUENCE)

_WHOLE_KEY = " AND ".join(f"{c} IS NOT NULL" for c in BALL_KEY)
#: What each feed says of a ball, in the order that breaks ties between its events.
_BOWLED = ("event_enqueued_utc_time", "runs", "extras", "bowler")
_BATTED = ("mode_of_dismissal", "player_out", "batsman", "non_striker")

#: Highest number of an over, and of a ball in it, that can be right.
MOST_OVERS = MOST_BALLS = 20
BALLS_OF_AN_OVER = 6


def bowled_events(bronze: DataFrame) -> DataFrame:
    """Valid events of the ball feed, from bronze rows."""
    return silver_feed(bronze).where(_WHOLE_KEY).select(*BALL_KEY, FEED_SEQUENCE, *_BOWLED)


def events_of_both(balls: DataFrame, players: DataFrame) -> DataFrame:
    """Valid events of both feeds, from bronze rows; columns that a feed lacks are NULL."""
    scored = players.where(_WHOLE_KEY).select(*BALL_KEY, F.lit(True).alias(FROM_SCORER), FEED_SEQUENCE, *_BATTED)
    bowled = bowled_events(balls).withColumn(FROM_SCORER, F.lit(False))
    return bowled.unionByName(scored, allowMissingColumns=True).select(*FEED_BALL, FEED_SEQUENCE, *_BOWLED, *_BATTED)


def _complete_balls(latest: DataFrame) -> DataFrame:
    """Balls that both feeds have, with the columns of both. Rows are shuffled once, by match, also for later steps."""
    bowled = F.max(F.when(~F.col(FROM_SCORER), F.struct("bowler", "runs", "extras"))).alias("bowled")
    batted = F.max(F.when(F.col(FROM_SCORER), F.struct("batsman", "mode_of_dismissal", "player_out"))).alias("batted")
    return latest.repartition("match_id").groupBy(*BALL_KEY).agg(bowled, batted).where("bowled IS NOT NULL AND batted IS NOT NULL").select(*BALL_KEY, "bowled.*", "batted.*")


def live_batting_card(latest: DataFrame) -> DataFrame:
    """Runs, balls, boundaries and dismissal of every batsman per match and innings.

    Each ball counts once for its batsman and once for the player who got out, who may be the other one.
    """
    runs = F.coalesce("runs", F.lit(0))
    ends = F.array(
        F.struct(F.col("batsman"), F.lit(True).alias("faced"), runs.alias("made"), F.lit(None).cast("string").alias("how")),
        F.struct(F.col("player_out").alias("batsman"), F.lit(False).alias("faced"), F.lit(0).alias("made"), F.col("mode_of_dismissal").alias("how")),
    )
    rows = _complete_balls(latest).select("match_id", "inning", "over_no", "ball", F.inline(ends)).where("batsman IS NOT NULL")
    out_at = F.when(~F.col("faced"), F.struct("over_no", "ball"))
    card = rows.groupBy("match_id", "inning", "batsman").agg(
        F.sum("made").alias("runs"),
        F.count_if("faced").alias("balls"),
        F.count_if(F.col("made") == 4).alias("fours"),
        F.count_if(F.col("made") == 6).alias("sixes"),
        F.max_by("how", out_at).alias("how_out"),
    )
    return card.where("balls > 0")


def live_feed_gaps(latest: DataFrame) -> DataFrame:
    """Balls that at least one feed lacks, in overs of which either feed has a ball.

    An over has the balls up to the highest that is known, and at least six if a later over was begun.
    """
    sent = latest.where(F.col("over_no").between(1, MOST_OVERS) & F.col("ball").between(1, MOST_BALLS))
    overs = sent.groupBy("match_id", "inning", "over_no").agg(
        F.max("ball").alias("last"),
        F.collect_set(F.when(~F.col(FROM_SCORER), F.col("ball"))).alias("bowled"),
        F.collect_set(F.when(F.col(FROM_SCORER), F.col("ball"))).alias("scored"),
    )
    over = F.max("over_no").over(Window.partitionBy("match_id", "inning")) > F.col("over_no")
    due = overs.withColumn("last", F.greatest("last", F.when(over, F.lit(BALLS_OF_AN_OVER))))
    balls = due.select("*", F.explode(F.sequence(F.lit(1), "last")).alias("ball"))
    found = balls.select(
        *BALL_KEY,
        F.array_contains("bowled", F.col("ball")).alias("in_ball_feed"),
        F.array_contains("scored", F.col("ball")).alias("in_player_feed"),
    )
    return found.where("NOT (in_ball_feed AND in_player_feed)")


def ball_correction_history(events: DataFrame) -> DataFrame:
    """Every version of each ball with the time from which and until which it held.

    ``events`` has one row per ball and processing time. A version begins where bowler, runs or extras
    differ from the event before.
    """
    in_order = Window.partitionBy(*BALL_KEY).orderBy(FEED_SEQUENCE)
    said = F.struct("bowler", "runs", "extras")
    changed = events.withColumn("_new", ~said.eqNullSafe(F.lag(said).over(in_order))).where("_new")
    return changed.select(
        *BALL_KEY,
        F.row_number().over(in_order).alias("version"),
        "bowler",
        "runs",
        "extras",
        F.col(FEED_SEQUENCE).alias("valid_from"),
        F.lead(FEED_SEQUENCE).over(in_order).alias("valid_to"),
    )


def replaced_by_match(report: Callable[[DataFrame], DataFrame]):
    """An update of a stored ``report`` by match: the rows of changed matches are replaced.

    Each match also has a detail row, so that a report which has become empty is stored too.
    """

    def update(previous: DataFrame | None, changed: DataFrame, counts: str) -> DataFrame:
        matches = changed.select("match_id").distinct()
        current = report(changed.where(counts)).withColumn(DETAIL, F.lit(False))
        current = current.unionByName(matches.withColumn(DETAIL, F.lit(True)), allowMissingColumns=True)
        return current if previous is None else previous.join(matches, "match_id", "left_anti").unionByName(current)

    return update


def _match_figures(latest: DataFrame) -> DataFrame:
    """What each bowler did in each match; balls with a run-out don't count towards best figures."""
    counted = ~F.col("mode_of_dismissal").eqNullSafe(RUN_OUT)
    runs, extras = F.coalesce("runs", F.lit(0)), F.coalesce("extras", F.lit(0))
    return _complete_balls(latest).where("bowler IS NOT NULL").groupBy("bowler", F.col("match_id").alias("_match_id")).agg(
        F.count("*").alias("_balls"),
        F.count_if(F.col("mode_of_dismissal").isin(*FACT_WICKET_MODES)).alias("_wickets"),
        F.count_if(F.col("mode_of_dismissal") == CAUGHT).alias("_catches"),
        F.sum(runs + extras).alias("_conceded"),
        F.count(F.when(counted, F.col("player_out"))).alias("_figure_wickets"),
        F.sum(F.when(counted, runs)).alias("_figure_runs"),
    )


def _wicket_facts(figures: DataFrame) -> DataFrame:
    wickets = F.sum("_wickets")
    best = F.max(F.when(F.col("_figure_runs").isNotNull(), F.struct("_figure_wickets", (-F.col("_figure_runs")).alias("saved"))))
    return figures.groupBy("bowler").agg(
        wickets.alias("wickets_taken"),
        F.nullif(F.sum("_catches"), F.lit(0)).alias("wickets_by_catches"),
        strike_rate_from(F.sum("_balls"), wickets).alias("strike_rate"),
        round2(ratio(F.sum("_conceded"), wickets)).alias("bowling_average"),
        F.concat_ws("/", best["_figure_wickets"], -best["saved"]).alias("best_bowling_figure"),
    ).withColumn("best_bowling_figure", F.nullif("best_bowling_figure", F.lit("")))


def live_wicket_facts(latest: DataFrame) -> DataFrame:
    """Wickets, strike rate, average and best figures of every bowler on the live balls."""
    return _wicket_facts(_match_figures(latest))


def updated_wicket_facts(previous: DataFrame | None, changed: DataFrame, counts: str) -> DataFrame:
    """The stored wicket facts with some matches replaced; detail rows hold each bowler's figures by match.

    A match without figures keeps a detail row without a bowler.
    """
    matches = changed.select(F.col("match_id").alias("_match_id")).distinct()
    figures = _match_figures(changed.where(counts)).unionByName(matches, allowMissingColumns=True)
    if previous is not None:
        figures = previous.where(DETAIL).select(*figures.columns).join(matches, "_match_id", "left_anti").unionByName(figures)
    facts = _wicket_facts(figures.where("bowler IS NOT NULL")).withColumn(DETAIL, F.lit(False))
    return facts.unionByName(figures.withColumn(DETAIL, F.lit(True)), allowMissingColumns=True)
