"""Bronze to silver: validation rules and light reshaping for each input.

Two forms are offered per dataset:

* ``silver_*`` - the lazy cleaning plan only (drop rules, renames, dedup).
  Reports use it directly over bronze data; Catalyst pushes the rule
  predicates into the Parquet scan.
* ``clean_*`` - the same plan preceded by the dataset's fail rule, checked
  with one aggregate job before anything downstream is written.

Values are never trimmed or case-folded: ``'X'`` and ``'X '`` stay distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.names import normalize_columns, sentinel_to_null
from crease.operators.quality import QualityLog, expect_all_or_drop, expect_or_fail

# Rule names and conditions of each dataset, as the pipeline reports them.
BATTING_FAIL_RULES = {"valid_match_key": "match_key IS NOT NULL"}
BATTING_DROP_RULES = {"valid_match_no": "match_no IS NOT NULL"}

DELIVERIES_FAIL_RULES = {"valid_id": "match_key IS NOT NULL"}
DELIVERIES_DROP_RULES = {
    "valid_innings_order": "innings_order IS NOT NULL",
    "valid_playing_team": "playing_batsman_team IS NOT NULL",
    "valid_bowling": "bowling_over BETWEEN 1 AND 20",
    "valid_delivery": "delivery BETWEEN 1 AND 20",
    "valid_batsman": "batsman IS NOT NULL",
    "valid_bowler": "bowler IS NOT NULL",
    "Valid_non_striker": "non_striker IS NOT NULL",
}

MATCHES_FAIL_RULES = {"valid_match_key": "match_key IS NOT NULL"}
MATCHES_DROP_RULES = {
    "valid_match_date": "match_date IS NOT NULL",
    "valid_ground": "ground IS NOT NULL",
    "valid_teams": "team_1 IS NOT NULL AND team_2 IS NOT NULL",
}

FEED_DROP_RULES = {
    "valid_Match_ID": "match_id IS NOT NULL",
    "valid_match_date": "match_date IS NOT NULL",
}

#: Exact text layout of the feed's match start time.
FEED_DATE_PATTERN = "yyyy-MM-dd HH:mm:ss"

#: Renames applied to batting scorecards.
BATTING_RENAMES = {"R": "runs_scored", "B": "balls_faced"}


# ---------------------------------------------------------------- batting
def silver_batting(df: DataFrame, log: QualityLog | None = None) -> DataFrame:
    """Drop rows without a match number; rename ``R``/``B`` to ``runs_scored``/``balls_faced``."""
    kept = expect_all_or_drop(df, BATTING_DROP_RULES, log=log, dataset="batting")
    return kept.withColumnsRenamed(BATTING_RENAMES)


def clean_batting(df: DataFrame, log: QualityLog | None = None) -> DataFrame:
    """Fail on a NULL ``match_key`` (rule ``valid_match_key``), then :func:`silver_batting`."""
    expect_or_fail(df, *next(iter(BATTING_FAIL_RULES.items())), dataset="batting")
    return silver_batting(df, log)


# ------------------------------------------------------------- deliveries
def silver_deliveries(df: DataFrame, log: QualityLog | None = None) -> DataFrame:
    """Drop balls breaking any of the seven validity rules; rows stay whole, repeats stay."""
    return expect_all_or_drop(df, DELIVERIES_DROP_RULES, log=log, dataset="deliveries")


def distinct_balls(deliveries: DataFrame) -> DataFrame:
    """The balls of known matches, equal rows once.

    Equal rows share a match, so rows are shuffled by match alone and sorted as they were bowled; then
    equal ones are neighbours with the same rank. A match's rows stay together, which compresses well,
    and later steps by match or innings need no other shuffle or sort.
    """
    order = [c for c in ("innings_order", "bowling_over", "delivery") if c in deliveries.columns]
    in_order = Window.partitionBy("match_key").orderBy(*order, *[c for c in deliveries.columns if c not in ("match_key", *order)])
    first = F.row_number().over(in_order) == F.rank().over(in_order)
    return deliveries.where("match_key IS NOT NULL").withColumn("_first", first).where("_first").drop("_first")


def clean_deliveries(df: DataFrame, log: QualityLog | None = None) -> DataFrame:
    """Fail on a NULL ``match_key`` (rule ``valid_id``), then :func:`silver_deliveries`."""
    expect_or_fail(df, *next(iter(DELIVERIES_FAIL_RULES.items())), dataset="deliveries")
    return silver_deliveries(df, log)


# ---------------------------------------------------------------- matches
def silver_matches(
    df: DataFrame,
    log: QualityLog | None = None,
    preserve_toss_winner: bool = False,
    resolve_sentinels: bool = True,
) -> DataFrame:
    """Validate, deduplicate whole rows, and clean the winner and toss columns.

    Steps, in order: drop rows breaking the three rules; keep one of each set
    of rows equal in every column; ``winner`` ``'NONE'`` becomes NULL;
    ``toss_winner_code`` becomes NULL where it was ``'NONE'`` and otherwise
    takes the cleaned winner (the established silver table). With
    ``preserve_toss_winner`` the toss column keeps the real toss winner
    (``'NONE'`` still becomes NULL). With ``resolve_sentinels=False`` both
    columns are left as text.
    """
    kept = expect_all_or_drop(df, MATCHES_DROP_RULES, log=log, dataset="matches").dropDuplicates()
    if not resolve_sentinels:
        return kept
    winner = sentinel_to_null("winner")
    if preserve_toss_winner:
        toss = sentinel_to_null("toss_winner_code")
    else:
        toss = F.when(F.col("toss_winner_code") == F.lit("NONE"), F.lit(None).cast("string")).otherwise(winner)
    # Both new values are computed from the same input row.
    return kept.withColumns({"winner": winner, "toss_winner_code": toss})


def clean_matches(df: DataFrame, log: QualityLog | None = None, preserve_toss_winner: bool = False) -> DataFrame:
    """Fail on a NULL ``match_key`` (rule ``valid_match_key``), then :func:`silver_matches`."""
    expect_or_fail(df, *next(iter(MATCHES_FAIL_RULES.items())), dataset="matches")
    return silver_matches(df, log, preserve_toss_winner=preserve_toss_winner)


# ------------------------------------------------------------------- feed
def parse_feed_time(column: str = "match_date"):
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC wall-clock time; anything else gives NULL.

    The text must match in full. The explicit ``+00:00`` offset makes the
    instant independent of the session time zone.
    """
    text = F.col(column).cast("string")
    return F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(FEED_DATE_PATTERN + " XXX"))


def parsed_feed(df: DataFrame) -> DataFrame:
    """The feed with normalised names and ``match_date`` as a time, before any rule."""
    return normalize_columns(df).withColumn("match_date", parse_feed_time("match_date"))


def silver_feed(df: DataFrame, log: QualityLog | None = None) -> DataFrame:
    """Normalise names, parse ``match_date``, drop events without a match id or a valid date.

    A pure projection and filter, so it serves batch reads and streams alike.
    Replayed events are kept; deduplication is the upsert's job.
    """
    return expect_all_or_drop(parsed_feed(df), FEED_DROP_RULES, log=log, dataset="feed")


clean_feed = silver_feed
