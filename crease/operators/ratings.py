"""Ratings of batsmen and bowlers that allow for the opposition they met, and projections of their next season.

For the ratings, each batsman has a number ``a`` and each bowler a number ``b``, so that a ball is expected to
bring ``mean + a + b`` runs. They minimise the squared error over all balls plus a penalty
that pulls players with few balls towards the mean.

Balls are summed per pair of players first. The batsmen's numbers follow from the bowlers',
which leaves one linear system over the bowlers. It is solved by conjugate gradients: each
turn sends a vector from bowlers to batsmen and back through the pairs, in two joins and two
aggregates. Only sums over all players reach Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.cleaning import distinct_balls
from crease.sources.tables import stored

#: Weight of the penalty, as a number of balls.
SHRINKAGE = 100
#: Bound on the error of any player's runs per ball.
ACCURACY = 1e-4
MOST_TURNS = 500


def _through_batsmen(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Send each bowler's ``value`` to the batsmen, take their weighted means, and send those back as ``sent``."""
    faced = pairs.join(values.select("bowler", "value"), "bowler")
    met = faced.groupBy("batsman").agg((F.sum(F.col("n") * F.col("value")) / F.first("size")).alias("met"))
    return pairs.join(met, "batsman").groupBy("bowler").agg(F.sum(F.col("n") * F.col("met")).alias("sent"))


def _dot(left: str, right: str) -> Column:
    return F.sum(F.col(left) * F.col(right) / F.col("size"))


def _solve(pairs: DataFrame, system: DataFrame, accuracy: float, shrinkage: float) -> DataFrame:
    """``bowler`` and ``b`` with ``size * b - sent(b) = rest``, by preconditioned conjugate gradients.

    The system's smallest eigenvalue is at least ``shrinkage``, so the length of the remaining
    ``rest`` divided by it bounds the error of every ``b``.
    """
    state = system.withColumns({"b": F.lit(0.0), "value": F.col("rest") / F.col("size")})
    for turn in range(MOST_TURNS):
        sent = _through_batsmen(pairs, state)
        state = stored(state.join(sent, "bowler").withColumn("moved", F.col("size") * F.col("value") - F.col("sent")).drop("sent"), f"ratings-{turn}")
        left, power, old, cross, new = state.agg(
            F.sum(F.col("rest") * F.col("rest")), F.sum(F.col("value") * F.col("moved")), _dot("rest", "rest"), _dot("rest", "moved"), _dot("moved", "moved")
        ).first()
        if left**0.5 <= accuracy * shrinkage:
            return state.select("bowler", "b")
        step = old / power
        onward = (old - 2 * step * cross + step * step * new) / old
        rest = F.col("rest") - step * F.col("moved")
        state = state.select(
            "bowler", "size", rest.alias("rest"), (F.col("b") + step * F.col("value")).alias("b"), (rest / F.col("size") + onward * F.col("value")).alias("value")
        )
    raise RuntimeError(f"ratings did not reach an accuracy of {accuracy} in {MOST_TURNS} turns")


def opposition_adjusted_ratings(deliveries: DataFrame, shrinkage: float = SHRINKAGE, accuracy: float = ACCURACY) -> DataFrame:
    """Raw and adjusted runs per 100 balls, a row for each batsman and each bowler.

    Every row of ``deliveries`` counts, names are compared exactly.
    """
    sums = stored(deliveries.groupBy("batsman", "bowler").agg(F.count("*").alias("n"), F.sum("runs_batsman").alias("runs")), "rating-pairs")
    balls, runs = sums.agg(F.sum("n"), F.sum("runs")).first()
    mean = runs / balls if balls else 0.0
    above = (F.sum("runs") - F.sum("n") * mean).alias("above")
    batsmen, bowlers = (
        sums.groupBy(role).agg(F.sum("n").alias("balls"), F.sum("runs").alias("runs"), (F.sum("n") + shrinkage).alias("size"), above)
        for role in ("batsman", "bowler")
    )
    pairs = stored(sums.join(batsmen.select("batsman", "size", (F.col("above") / F.col("size")).alias("alone")), "batsman").drop("runs"), "rating-weights")
    if balls:
        explained = pairs.groupBy("bowler").agg(F.sum(F.col("n") * F.col("alone")).alias("explained"))
        system = bowlers.join(explained, "bowler").select("bowler", "size", (F.col("above") - F.col("explained")).alias("rest"))
        found = _solve(pairs, system, accuracy, shrinkage)
    else:
        found = bowlers.select("bowler", F.lit(0.0).alias("b"))
    against = pairs.join(found, "bowler").groupBy("batsman").agg((F.first("alone") - F.sum(F.col("n") * F.col("b")) / F.first("size")).alias("a"))

    def report(role: str, players: DataFrame, own: DataFrame, rating: str) -> DataFrame:
        return players.join(own, role).select(
            F.lit(role).alias("role"), F.col(role).alias("player"), "balls", (100 * F.col("runs") / F.col("balls")).alias("raw_runs_per_100"),
            (100 * (mean + F.col(rating))).alias("adjusted_runs_per_100"),
        )

    return report("batsman", batsmen, against, "a").unionByName(report("bowler", bowlers, found, "b"))


#: What a ball of the latest season, the one before and the one before that weighs in a projection.
SEASON_WEIGHTS = (5, 4, 3)
#: Weight of average play that is mixed into every player's record.
AVERAGE_PLAY = 1200


def next_season_projection(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs and dismissals per 100 balls that each batsman and bowler can be expected to have next season.

    Recent seasons weigh more, and records are pulled towards the average, the more so the fewer balls they
    have. Equal rows count once; a match belongs to its greatest season. Only balls of the seasons that weigh
    something are sorted and summed; the sums of each season are all that reaches Spark's driver.
    """
    played = deliveries.select("match_key").distinct()
    dated = matches.groupBy("match_key").agg(F.max("season").alias("season")).where("season IS NOT NULL")
    last = dated.join(played, "match_key", "left_semi").agg(F.max("season")).first()[0] or 0
    weights = {last - i: weight for i, weight in enumerate(SEASON_WEIGHTS)}

    # A hash join needs no sort, so balls of other seasons are gone before rows are sorted.
    recent = deliveries.join(dated.where(F.col("season").isin(*weights)).hint("shuffle_hash"), "match_key")
    names = [F.lower(F.trim(c)).alias("player") for c in ("batsman", "bowler")]
    roles = F.array(*(F.struct(F.lit(role).alias("role"), name) for role, name in zip(("batsman", "bowler"), names)))
    balls = distinct_balls(recent).select("season", "runs_batsman", "mode_of_dismissal", F.inline(roles))
    records = stored(
        balls.groupBy("role", "player", "season").agg(
            F.count("*").alias("balls"), F.sum("runs_batsman").alias("runs"), F.count("mode_of_dismissal").alias("dismissals")
        ),
        "season-records",
    )

    sums = [F.sum(c).alias(c) for c in ("balls", "runs", "dismissals")]
    seasons = {row.season: row for row in records.where("role = 'batsman'").groupBy("season").agg(*sums).collect()}
    total = {c: sum(weights[s] * row[c] for s, row in seasons.items()) for c in ("balls", "runs", "dismissals")}
    weight = F.coalesce(*(F.when(F.col("season") == s, F.lit(w)) for s, w in weights.items()))

    def projected(column: str):
        average = total[column] / max(total["balls"], 1)
        return 100 * (F.sum(weight * F.col(column)) + AVERAGE_PLAY * average) / (F.sum(weight * F.col("balls")) + AVERAGE_PLAY)

    return records.groupBy("role", "player").agg(
        F.lit(last + 1).cast("int").alias("season"), F.sum("balls").alias("balls"), projected("runs").alias("projected_runs_per_100"),
        projected("dismissals").alias("projected_dismissals_per_100"),
    )
