"""Live refresh job: feed files -> bronze -> silver (keyed upsert) -> gold, as streams.

Two streaming queries run back to back (``run_live_refresh``, for scheduled
runs that process whatever has arrived and stop) or side by side
(``start_live_refresh``, for an always-on job):

1. file ingest into the bronze table (exactly-once file sink);
2. keyed upsert of bronze into silver, with the gold table brought up to date after each micro-batch.

Both resume from their checkpoints, so stopping and restarting at any point
gives the same final tables as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crease.operators.changes import MATCH_KEY
from crease.operators.live import SCORED_BALL, scored_events, updated_bowling_facts, updated_scoreboard
from crease.operators.live_balls import (
    BALL_VERSION,
    FEED_BALL,
    ball_correction_history,
    bowled_events,
    events_of_both,
    live_batting_card,
    live_feed_gaps,
    replaced_by_match,
    updated_wicket_facts,
)
from crease.schemas import FEED, PLAYER_FEED
from crease.streaming.ingest import bronze_schema, start_bronze_ingest
from crease.streaming.upsert import GoldUpdate, bronze_stream, clean_changes, read_gold, read_silver, start_cdc_upsert, start_upsert


@dataclass(frozen=True)
class LiveLayout:
    """Folders of one live pipeline under a root folder."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/feed"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/feed"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/bowling_facts_streamdata"

    @property
    def players(self) -> str:
        return f"{self.root}/bronze/player_feed"

    @property
    def ingest_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/ingest"

    @property
    def players_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/ingest_players"

    @property
    def upsert_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/upsert"


def run_live_refresh(
    spark: SparkSession,
    source_dir: str,
    root: str,
    keys: Sequence[str] = MATCH_KEY,
    max_files_per_trigger: int | None = None,
    gold: GoldUpdate | None = updated_bowling_facts,
    prepare: Callable[[DataFrame], DataFrame] = clean_changes,
    with_earlier: bool = True,
) -> LiveLayout:
    """Process every feed file that has arrived, then stop; safe to call again later.

    ``gold`` brings the gold table up to date (None: no gold table);
    ``prepare`` makes the silver rows from bronze ones; ``with_earlier`` tells whether ``gold``
    needs the rows of changed matches that counted before.
    """
    layout = LiveLayout(root)
    ingest = start_bronze_ingest(
        spark,
        source_dir,
        layout.bronze,
        layout.ingest_checkpoint,
        max_files_per_trigger=max_files_per_trigger,
        default_schema=FEED,
        rescue=True,
    )
    ingest.awaitTermination()
    upsert = start_cdc_upsert(
        spark,
        layout.bronze,
        layout.silver,
        layout.upsert_checkpoint,
        keys=keys,
        gold_root=layout.gold if gold else None,
        gold=gold or updated_bowling_facts,
        max_files_per_trigger=max_files_per_trigger,
        prepare=prepare,
        with_earlier=with_earlier,
    )
    upsert.awaitTermination()
    return layout


def run_scoreboard(spark: SparkSession, source_dir: str, root: str, **options) -> LiveLayout:
    """Bring the stored scoreboard (the gold table of ``root``) up to date with the feed files, then stop."""
    return run_live_refresh(
        spark, source_dir, root, keys=SCORED_BALL, gold=updated_scoreboard, prepare=scored_events, **options
    )


def run_ball_history(spark: SparkSession, source_dir: str, root: str, **options) -> LiveLayout:
    """Bring the stored history of ball corrections up to date with the feed files, then stop."""
    history = replaced_by_match(ball_correction_history)
    return run_live_refresh(spark, source_dir, root, keys=BALL_VERSION, gold=history, prepare=bowled_events, with_earlier=False, **options)


#: Reports on the balls of both live feeds, by name, as stored tables that are brought up to date.
TWO_FEED_REPORTS: dict[str, GoldUpdate] = {
    "live_batting_card": replaced_by_match(live_batting_card),
    "live_feed_gaps": replaced_by_match(live_feed_gaps),
    "live_wicket_facts": updated_wicket_facts,
}


def run_two_feed_report(
    spark: SparkSession, report: str, ball_dir: str, player_dir: str, root: str, max_files_per_trigger: int | None = None
) -> LiveLayout:
    """Process the files that have arrived of both live feeds, then stop; safe to call again later.

    Both feeds are appended to bronze tables. One stream reads these, so a ball counts as soon as
    both feeds have it, whichever comes first. Each report needs a ``root`` of its own.
    """
    layout = LiveLayout(root)
    feeds = ((ball_dir, layout.bronze, layout.ingest_checkpoint, FEED), (player_dir, layout.players, layout.players_checkpoint, PLAYER_FEED))
    for source, bronze, checkpoint, schema in feeds:
        start_bronze_ingest(
            spark, source, bronze, checkpoint, max_files_per_trigger=max_files_per_trigger, default_schema=schema, rescue=True
        ).awaitTermination()
    balls, players = (bronze_stream(spark, bronze, max_files_per_trigger, declared=schema) for _, bronze, _, schema in feeds)
    start_upsert(
        events_of_both(balls, players), layout.silver, layout.upsert_checkpoint, FEED_BALL, layout.gold, TWO_FEED_REPORTS[report], with_earlier=False
    ).awaitTermination()
    return layout


def start_live_refresh(
    spark: SparkSession,
    source_dir: str,
    root: str,
    keys: Sequence[str] = MATCH_KEY,
    processing_time: str = "1 minute",
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both queries as always-on streams.

    If no feed file has arrived yet, the declared feed schema is used.
    """
    layout = LiveLayout(root)
    ingest = start_bronze_ingest(
        spark,
        source_dir,
        layout.bronze,
        layout.ingest_checkpoint,
        available_now=False,
        processing_time=processing_time,
        default_schema=FEED,
        rescue=True,
    )
    upsert = start_cdc_upsert(
        spark,
        layout.bronze,
        layout.silver,
        layout.upsert_checkpoint,
        keys=keys,
        gold_root=layout.gold,
        available_now=False,
        processing_time=processing_time,
        schema=bronze_schema(spark, source_dir, layout.ingest_checkpoint, default=FEED),
    )
    return ingest, upsert


def live_silver(spark: SparkSession, layout: LiveLayout, keys: Sequence[str] = MATCH_KEY) -> DataFrame | None:
    return read_silver(spark, layout.silver, keys)


def live_gold(spark: SparkSession, layout: LiveLayout) -> DataFrame | None:
    return read_gold(spark, layout.gold)
