"""Per-bowler metrics on silver deliveries, and the gold bowling fact table.

Every function takes silver deliveries (see
:func:`crease.operators.cleaning.silver_deliveries`) and returns one row per
bowler unless noted. Single metrics are one ``groupBy("bowler")`` with
built-in aggregates, so Spark pre-aggregates on the map side and a bowler
holding a large share of all balls never lands in one task as raw rows.

:func:`bowling_facts` computes all ten metrics from one scan in layers of
ever smaller aggregates (over -> bowler and match -> bowler and figure ->
bowler) instead of joining ten separate aggregates.

"Sparse" metrics have no row (or NULL in the fact table) when the count is
zero, as the established fact table shows them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import metrics as M
from crease.functions.numeric import ratio, round2
from crease.schemas import DELIVERY_COLUMNS as R

BOWLER = "bowler"

FACT_COLUMNS = (
    "bowler",
    "total_extras",
    "dot_balls_count",
    "total_balls_count",
    "dot_ball_percentage",
    "economy_rate",
    "strike_rate",
    "best_bowling_figure",
    "maiden_overs",
    "boundaries_conceded",
    "wickets_taken",
    "bowling_average",
    "wickets_by_catches",
)


def _desc(df: DataFrame, metric: str, key: str = BOWLER) -> DataFrame:
    """Order by ``metric`` descending, the key breaking ties."""
    return df.orderBy(F.col(metric).desc(), F.col(key).asc())


# ------------------------------------------------------------ single metrics
def bowler_extras(d: DataFrame) -> DataFrame:
    """``total_extras`` = sum of extras per bowler, largest first."""
    return _desc(d.groupBy(BOWLER).agg(M.extras(R).cast("bigint").alias("total_extras")), "total_extras")


def bowler_dot_balls(d: DataFrame) -> DataFrame:
    """Dot balls, balls bowled and dot-ball percentage, for bowlers with a dot ball."""
    agg = d.groupBy(BOWLER).agg(M.dot_balls(R).alias("dot_balls_count"), M.balls(R).alias("total_balls_count"))
    return agg.where(F.col("dot_balls_count") > 0).select(
        BOWLER,
        "dot_balls_count",
        "total_balls_count",
        M.dot_percentage_from(F.col("dot_balls_count"), F.col("total_balls_count")).alias("dot_ball_percentage"),
    )


def bowler_economy(d: DataFrame, per_over: bool = False) -> DataFrame:
    """Runs off the bat per ball (the pipeline's definition), or per six balls with ``per_over``."""
    return d.groupBy(BOWLER).agg(
        M.economy_from(M.bat_runs(R), M.counted_deliveries(R), per_over=per_over).alias("economy_rate")
    )


def bowler_strike_rate(d: DataFrame, wicket_modes: Sequence[str] = M.FACT_WICKET_MODES) -> DataFrame:
    """``n / (6*W + 1e-6) * 6`` with ``W`` the caught or stumped wickets; NULL without one."""
    return d.groupBy(BOWLER).agg(M.strike_rate_from(M.balls(R), M.wickets_of(R, wicket_modes)).alias("strike_rate"))


def bowler_wickets(d: DataFrame, wicket_modes: Sequence[str] = M.FACT_WICKET_MODES) -> DataFrame:
    """Rows whose dismissal mode is exactly one of ``wicket_modes``; 0 when none."""
    return d.groupBy(BOWLER).agg(M.wickets_of(R, wicket_modes).alias("wickets_taken"))


def bowler_wickets_by_mode(d: DataFrame, wicket_modes: Sequence[str] = M.BOWLER_CREDITED_MODES) -> DataFrame:
    """Wickets counting a chosen set of modes, by default those credited to the bowler."""
    return bowler_wickets(d, wicket_modes)


def bowler_average(d: DataFrame, wicket_modes: Sequence[str] = M.FACT_WICKET_MODES) -> DataFrame:
    """Total runs conceded per caught or stumped wicket; NULL without one."""
    return d.groupBy(BOWLER).agg(
        round2(ratio(M.total_runs(R), F.nullif(M.wickets_of(R, wicket_modes), F.lit(0)))).alias("bowling_average")
    )


def bowler_catches(d: DataFrame) -> DataFrame:
    """Rows dismissed exactly ``'caught'``, for bowlers with at least one."""
    agg = d.groupBy(BOWLER).agg(M.wickets_of(R, (M.CAUGHT,)).alias("wickets_by_catches"))
    return agg.where(F.col("wickets_by_catches") > 0)


def bowler_boundaries(d: DataFrame) -> DataFrame:
    """Balls hit for 4 or 6, for bowlers with at least one; most first."""
    agg = d.groupBy(BOWLER).agg(M.boundaries(R).alias("boundaries_conceded"))
    return _desc(agg.where(F.col("boundaries_conceded") > 0), "boundaries_conceded")


def _over_runs(d: DataFrame) -> DataFrame:
    """One row per (match, innings, over, bowler) with its runs and ball count."""
    return d.groupBy(R.match, R.innings, R.over, BOWLER).agg(
        M.total_runs(R).alias("over_runs"), M.balls(R).alias("over_balls")
    )


def bowler_maidens(d: DataFrame, min_balls: int = 1) -> DataFrame:
    """Over groups with no runs conceded and at least ``min_balls`` balls; most first.

    With the default ``min_balls=1`` any over group counts, complete or not;
    ``min_balls=6`` counts complete overs only.
    """
    overs = _over_runs(d)
    maiden = (F.col("over_runs") == 0) & (F.col("over_balls") >= F.lit(min_balls))
    agg = overs.groupBy(BOWLER).agg(F.count_if(maiden).alias("maiden_overs"))
    return _desc(agg.where(F.col("maiden_overs") > 0), "maiden_overs")


# ------------------------------------------------------------ best figures
def _figure_columns() -> dict[str, Column]:
    """Per-row contributions to best-figure wickets and runs; run-out balls are excluded."""
    keep = F.coalesce(F.col(R.dismissal) != F.lit(M.RUN_OUT), F.lit(True))
    return {
        "fig_wickets": F.count(F.when(keep, F.col(R.player_out))),
        "fig_runs": F.sum(F.when(keep, F.col(R.bat_runs))),
        "fig_balls": F.count_if(keep),
    }


def _figure_text(wickets: Column, runs: Column) -> Column:
    return F.concat_ws("/", wickets.cast("string"), runs.cast("string"))


def _best_of_figures(
    per_match: DataFrame, extra: dict[str, Column] | None = None, by: tuple[str, ...] = ()
) -> DataFrame:
    """Reduce per (bowler, match) figures to the best per bowler, with its number of tied matches.

    Two partially aggregated steps: count matches per (bowler, wickets,
    runs), then keep, per bowler, the figure with most wickets and fewest
    runs. No window is needed, so a bowler with very many matches is still
    reduced map-side. ``extra`` aggregates ride along in the final step.
    """
    extra = extra or {}
    has_fig = F.col("fig_balls") > 0
    per_figure = per_match.groupBy(
        *by, BOWLER, "fig_wickets", "fig_runs", has_fig.alias("has_fig")
    ).agg(F.count(F.lit(1)).alias("tied_matches"), *[F.sum(c).alias(c) for c in extra])
    rank_key = F.when(F.col("has_fig"), F.struct(F.col("fig_wickets"), -F.col("fig_runs")))
    best = F.max_by(F.struct("fig_wickets", "fig_runs", "tied_matches"), rank_key)
    return per_figure.groupBy(*by, BOWLER).agg(best.alias("best"), *[F.sum(c).alias(c) for c in extra])


def bowler_best_figures(d: DataFrame, with_ties: bool = True) -> DataFrame:
    """Best figures ``wickets/runs``: most wickets in a match, then fewest runs.

    Run-out balls (and their runs) are left out; wickets count non-NULL
    ``player_out``. With ``with_ties`` (the pipeline's behaviour) a bowler
    whose best figure occurs in k matches gets k identical rows; otherwise
    one row. Bowlers whose every ball was a run out have no row.
    """
    per_match = d.groupBy(BOWLER, R.match).agg(*[c.alias(n) for n, c in _figure_columns().items()])
    best = _best_of_figures(per_match).where(F.col("best").isNotNull())
    text = _figure_text(F.col("best.fig_wickets"), F.col("best.fig_runs"))
    if with_ties:
        best = best.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("best.tied_matches").cast("int"))))
    out = best.select(BOWLER, text.alias("best_bowling_figure"))
    return out.orderBy(F.col("best_bowling_figure").desc(), F.col(BOWLER))


# ------------------------------------------------------------ fact table
def over_level_facts(
    d: DataFrame, wicket_modes: Sequence[str] = M.FACT_WICKET_MODES, by: tuple[str, ...] = ()
) -> DataFrame:
    """First step of :func:`bowling_facts`: partial counts per (bowler, match, innings, over).

    Every fact metric is a sum of these counts, so callers may tag the rows
    (for example with the match's season) before :func:`facts_from_overs`.
    """
    return d.groupBy(*by, BOWLER, R.match, R.innings, R.over).agg(
        M.balls(R).alias("n"),
        M.counted_deliveries(R).alias("nd"),
        M.extras(R).alias("ext"),
        M.dot_balls(R).alias("dots"),
        M.bat_runs(R).alias("bat"),
        M.total_runs(R).alias("tot"),
        M.wickets_of(R, wicket_modes).alias("w"),
        M.boundaries(R).alias("bnd"),
        M.wickets_of(R, (M.CAUGHT,)).alias("ct"),
        *[c.alias(n) for n, c in _figure_columns().items()],
    )


def bowling_facts(
    d: DataFrame,
    fill_zero: bool = False,
    wicket_modes: Sequence[str] = M.FACT_WICKET_MODES,
    min_balls: int = 1,
    per_over: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Gold fact table: every bowler with the ten metrics above.

    ``by`` adds leading grouping columns (for example ``("season",)``): the
    table then has one block of bowler rows per group.

    ``wicket_modes``, ``min_balls`` and ``per_over`` mean what they mean for
    :func:`bowler_wickets`, :func:`bowler_maidens` and :func:`bowler_economy`.

    Default (the pipeline's table): sparse metrics are NULL when zero - no
    dot ball makes all three dot columns NULL - and a bowler with k tied
    best-figure matches appears in k identical rows. ``fill_zero`` shows
    zero counts as 0, always fills ``total_balls_count``, and keeps one row
    per bowler.

    Plan: one scan; aggregate to over groups (maidens need them), then to
    (bowler, match) (best figures need them), then to (bowler, figure), then
    to bowler. Every step sums the previous one's partial counts, so the
    shuffles shrink at each level and no join is needed.
    """
    over_level = over_level_facts(d, wicket_modes, by)
    return facts_from_overs(over_level, fill_zero=fill_zero, min_balls=min_balls, per_over=per_over, by=by)


def facts_from_overs(
    over_level: DataFrame,
    fill_zero: bool = False,
    min_balls: int = 1,
    per_over: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """The fact table from :func:`over_level_facts` rows (grouped by ``by`` and bowler)."""
    sums = ["n", "nd", "ext", "dots", "bat", "tot", "w", "bnd", "ct"]
    match_level = over_level.groupBy(*by, BOWLER, R.match).agg(
        *[F.sum(c).alias(c) for c in sums],
        F.count_if((F.col("tot") == 0) & (F.col("n") >= F.lit(min_balls))).alias("maidens"),
        F.sum("fig_wickets").alias("fig_wickets"),
        F.sum("fig_runs").alias("fig_runs"),
        F.sum("fig_balls").alias("fig_balls"),
    )
    per_bowler = _best_of_figures(match_level, extra={c: F.col(c) for c in sums + ["maidens"]}, by=by)

    n, dots, w = F.col("n"), F.col("dots"), F.col("w")
    has_dot = dots > 0
    best_text = F.when(
        F.col("best").isNotNull(), _figure_text(F.col("best.fig_wickets"), F.col("best.fig_runs"))
    )

    def sparse(c: str) -> Column:
        return F.col(c) if fill_zero else F.nullif(F.col(c), F.lit(0))

    facts = per_bowler.select(
        *by,
        BOWLER,
        F.col("ext").cast("bigint").alias("total_extras"),
        sparse("dots").alias("dot_balls_count"),
        (n if fill_zero else F.when(has_dot, n)).alias("total_balls_count"),
        (
            M.dot_percentage_from(dots, n)
            if fill_zero
            else F.when(has_dot, M.dot_percentage_from(dots, n))
        ).alias("dot_ball_percentage"),
        M.economy_from(F.col("bat"), F.col("nd"), per_over=per_over).alias("economy_rate"),
        M.strike_rate_from(n, w).alias("strike_rate"),
        best_text.alias("best_bowling_figure"),
        sparse("maidens").alias("maiden_overs"),
        sparse("bnd").alias("boundaries_conceded"),
        w.alias("wickets_taken"),
        round2(ratio(F.col("tot"), F.nullif(w, F.lit(0)))).alias("bowling_average"),
        sparse("ct").alias("wickets_by_catches"),
        F.col("best.tied_matches").alias("_ties"),
    )
    if not fill_zero:
        copies = F.array_repeat(F.lit(1), F.coalesce(F.col("_ties"), F.lit(1)).cast("int"))
        facts = facts.withColumn("_copy", F.explode(copies))
    return facts.select(*by, *FACT_COLUMNS)


# ---------------------------------------------------- ball-level analyses
def bowler_runs_scaled(d: DataFrame) -> DataFrame:
    """``Bowling_average`` = total runs conceded / 10, unrounded (an established dashboard figure)."""
    return d.groupBy(BOWLER).agg((M.total_runs(R).cast("double") / F.lit(10.0)).alias("Bowling_average"))


def _dismissals(wicket_modes: Sequence[str] | None) -> Column:
    return M.any_dismissal(R) if wicket_modes is None else M.wickets_of(R, wicket_modes)


def bowler_balls_per_dismissal(d: DataFrame, wicket_modes: Sequence[str] | None = None) -> DataFrame:
    """Balls bowled, dismissals (of any mode unless ``wicket_modes`` is given), and balls per dismissal."""
    agg = d.groupBy(BOWLER).agg(
        M.counted_deliveries(R).alias("deliveries"), _dismissals(wicket_modes).alias("wickets")
    )
    return agg.withColumn("strike_rate", round2(ratio(F.col("deliveries"), F.nullif(F.col("wickets"), F.lit(0)))))


def dismissal_modes(d: DataFrame) -> DataFrame:
    """Balls per exact dismissal mode; the NULL group is relabelled ``'not out'`` after grouping."""
    agg = d.groupBy(R.dismissal).agg(F.count(F.lit(1)).alias("dismissal_count"))
    return agg.select(
        F.coalesce(F.col(R.dismissal), F.lit("not out")).alias("mode_of_dismissal"), "dismissal_count"
    )


def bowler_dismissals(d: DataFrame, wicket_modes: Sequence[str] | None = None) -> DataFrame:
    """Dismissals on each bowler's balls (any mode unless ``wicket_modes`` is given), for bowlers with one."""
    agg = d.groupBy(BOWLER).agg(_dismissals(wicket_modes).alias("wickets_taken"))
    return _desc(agg.where(F.col("wickets_taken") > 0), "wickets_taken")


def distinct_values(df: DataFrame, column: str | Column) -> DataFrame:
    """Each distinct value of one column once (NULL included), as a table, for report pickers.

    Serves the player, bowler and season choice lists of the reports; the
    list stays a DataFrame (a partially aggregated distinct), never a
    driver-side collection.
    """
    return df.select(column).distinct()


def distinct_bowlers(d: DataFrame) -> DataFrame:
    """Each distinct bowler value once (NULL included)."""
    return distinct_values(d, BOWLER)


#: Overs treated as the death overs by default.
DEATH_OVERS = (16, 20)


def death_overs_strike_rate(d: DataFrame, lo: int = DEATH_OVERS[0], hi: int = DEATH_OVERS[1]) -> DataFrame:
    """Batting strike rate per batsman on balls of overs ``lo`` to ``hi``; highest first.

    Every ball counts, wides included. The over filter is a plain range
    predicate, pushed into the Parquet scan.
    """
    death = d.where(F.col(R.over).between(lo, hi))
    agg = death.groupBy("batsman").agg(M.bat_runs(R).alias("_runs"), M.counted_deliveries(R).alias("_balls"))
    out = agg.select("batsman", M.dot_percentage_from(F.col("_runs"), F.col("_balls")).alias("death_over_strike_rate"))
    return _desc(out, "death_over_strike_rate", "batsman")


#: Phases of a T20 innings by over number: powerplay, middle overs, death overs.
PHASES = (("powerplay", 1, 6), ("middle", 7, 15), ("death", 16, 20))


def _phase() -> Column:
    over = F.col(R.over)
    phase = None
    for name, lo, hi in PHASES:
        phase = (F.when if phase is None else phase.when)(over.between(lo, hi), F.lit(name))
    return phase


def bowler_phase_economy(d: DataFrame) -> DataFrame:
    """Balls, runs conceded, runs per over and dot-ball share per bowler and innings phase.

    Runs conceded are total runs (extras included) and the rate is per six
    balls, the usual figure for choosing who bowls the powerplay, middle and
    death overs. One aggregate over (bowler, phase).
    """
    agg = d.groupBy(BOWLER, _phase().alias("phase")).agg(
        M.balls(R).alias("balls"), M.total_runs(R).alias("runs_conceded"), M.dot_balls(R).alias("dots")
    )
    return agg.select(
        BOWLER,
        "phase",
        "balls",
        "runs_conceded",
        round2(ratio(F.col("runs_conceded"), F.col("balls")) * F.lit(6.0)).alias("runs_per_over"),
        M.dot_percentage_from(F.col("dots"), F.col("balls")).alias("dot_ball_percentage"),
    )


def batting_partnerships(d: DataFrame) -> DataFrame:
    """Runs and balls per batting pair and innings.

    A pair is the two batsmen at the crease (striker and non-striker, in
    either order); runs are total runs, extras included, as partnerships are
    usually counted. One aggregate over (match, innings, pair).
    """
    a, b = F.col("batsman"), F.col("non_striker")
    agg = d.groupBy(
        R.match, R.innings, F.least(a, b).alias("batsman_1"), F.greatest(a, b).alias("batsman_2")
    ).agg(M.total_runs(R).alias("partnership_runs"), M.balls(R).alias("balls"))
    return agg


def bowler_head_to_head(d: DataFrame) -> DataFrame:
    """Balls, runs off the bat, dismissals and strike rate for every (bowler, batsman) match-up.

    A dismissal is a ball on which the striker is out by a mode that is
    credited to the bowler. One partially aggregated ``groupBy`` over the pair.
    """
    credited = F.lower(F.trim(F.col(R.dismissal))).isin(*M.BOWLER_CREDITED_MODES)
    out_to_bowler = (F.col(R.player_out) == F.col("batsman")) & credited
    agg = d.groupBy(BOWLER, "batsman").agg(
        M.balls(R).alias("balls"), M.bat_runs(R).alias("runs"), F.count_if(out_to_bowler).alias("dismissals")
    )
    return agg.withColumn("strike_rate", M.dot_percentage_from(F.col("runs"), F.col("balls")))
