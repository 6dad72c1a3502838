"""Schemas of the raw inputs and the column roles shared by batch and live data.

Batch dumps arrive as CSV; these declared schemas let every load skip the
extra type-inference scan that ``inferSchema`` costs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "DOUBLE": T.DoubleType(),
}


def _schema(ddl: str) -> T.StructType:
    """Build a nullable ``StructType`` from ``"name TYPE, ..."`` without a running session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()], True))
    return T.StructType(fields)

#: Ball-by-ball dump, one row per ball bowled.
DELIVERIES = _schema(
    "match_key BIGINT, innings_order INT, playing_batsman_team STRING, "
    "bowling_over INT, delivery INT, batsman STRING, bowler STRING, "
    "non_striker STRING, runs_batsman INT, runs_extras INT, runs_total INT, "
    "extras_type STRING, mode_of_dismissal STRING, player_out STRING"
)

#: Batting scorecard dump, one row per player innings.
BATTING = _schema(
    "match_key BIGINT, match_no INT, match_date DATE, batsmen STRING, "
    "wicket_status STRING, R INT, B INT, fours INT, sixes INT"
)

#: Match list, one row per match (corrections may add a second row).
MATCHES = _schema(
    "match_key BIGINT, season INT, match_no INT, match_date DATE, ground STRING, "
    "team_1 STRING, team_2 STRING, toss_winner_code STRING, toss_decision STRING, "
    "winner STRING, win_mode STRING, win_margin INT, player_of_match STRING"
)

#: Live ball-event feed as it lands from the event broker.
FEED = _schema(
    "match_id BIGINT, match_date STRING, inning INT, over_no INT, ball INT, "
    "bowler STRING, runs INT, extras INT, event_processed_utc_time TIMESTAMP, "
    "partition_id INT, event_enqueued_utc_time TIMESTAMP, umpire_note STRING"
)

#: Scorer's feed on the same live balls: who batted and who got out.
PLAYER_FEED = _schema(
    "match_id BIGINT, inning INT, over_no INT, ball INT, batsman STRING, non_striker STRING, "
    "mode_of_dismissal STRING, player_out STRING, event_processed_utc_time TIMESTAMP"
)

#: Broker bookkeeping columns that the silver feed does not keep.
FEED_BROKER_COLUMNS = ("event_processed_utc_time", "partition_id", "event_enqueued_utc_time")

#: Sequence column of the change feed: the later processing time wins.
FEED_SEQUENCE = "event_processed_utc_time"

#: Base names of the CSV members inside archived dumps, by bronze table.
ARCHIVE_MEMBERS = {"deliveries": "deliveries.csv", "batting": "batting.csv", "matches": "matches.csv"}

#: Declared schema of each archived table.
ARCHIVE_SCHEMAS = {"deliveries": DELIVERIES, "batting": BATTING, "matches": MATCHES}


@dataclass(frozen=True)
class BallColumns:
    """Which column plays which role in a ball-level table.

    The batch dump and the live feed name the same facts differently, and the
    feed has a single ``runs`` column standing for both runs off the bat and
    total runs. Metric definitions are written once against these roles.
    """

    match: str
    innings: str
    over: str
    ball: str
    bowler: str
    bat_runs: str
    total_runs: str
    extras: str
    dismissal: str | None = None
    player_out: str | None = None


DELIVERY_COLUMNS = BallColumns(
    match="match_key",
    innings="innings_order",
    over="bowling_over",
    ball="delivery",
    bowler="bowler",
    bat_runs="runs_batsman",
    total_runs="runs_total",
    extras="runs_extras",
    dismissal="mode_of_dismissal",
    player_out="player_out",
)

FEED_COLUMNS = BallColumns(
    match="match_id",
    innings="inning",
    over="over_no",
    ball="ball",
    bowler="bowler",
    bat_runs="runs",
    total_runs="runs",
    extras="extras",
)
