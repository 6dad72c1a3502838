"""Reports on live balls from two feeds, on small made-up files that arrive in several waves."""

from __future__ import annotations

import datetime as dt

import pytest

from crease.operators import live_balls
from crease.plans.live_refresh import live_gold, run_ball_history, run_two_feed_report
from crease.schemas import FEED, PLAYER_FEED

START = "2024-04-01 19:30:00"


def at(second):
    return dt.datetime(2024, 4, 1, 20, 0, second)


def bowled(match, over, ball, bowler, runs, second=0, extras=0, date=START):
    return (match, date, 1, over, ball, bowler, runs, extras, at(second), 0, at(second), None)


def batted(match, over, ball, batsman, how=None, out=None, second=0):
    return (match, 1, over, ball, batsman, "N", how, out, at(second))


def waves(spark, tmp_path, report, arrivals):
    """The report's rows after each wave of (ball events, player events)."""
    folders = [str(tmp_path / name) for name in ("balls", "players")]
    seen = []
    for rows in arrivals:
        for events, folder, schema in zip(rows, folders, (FEED, PLAYER_FEED)):
            spark.createDataFrame(events, schema).coalesce(1).write.mode("append").parquet(folder)
        layout = run_two_feed_report(spark, report, *folders, str(tmp_path / "live"))
        gold = live_gold(spark, layout)
        seen.append(sorted(map(tuple, gold.collect())))
    return seen


def test_batting_card_waits_for_both_feeds_and_follows_corrections(spark, tmp_path):
    first = [bowled(1, 1, 1, "B", 4), bowled(1, 1, 2, "B", 1), bowled(1, 1, 3, "B", 6, date="TBD")], [batted(1, 1, 1, "X"), batted(1, 1, 3, "X")]
    second = [bowled(1, 1, 1, "B", 6, second=5)], [batted(1, 1, 2, "Y", "run out", "X")]
    third = [bowled(1, 1, 1, "B", 0, second=2)], [batted(1, 1, 2, "Y", second=9)]  # an old event and an overturned dismissal
    assert waves(spark, tmp_path, "live_batting_card", [first, second, third]) == [
        [(1, 1, "X", 4, 1, 1, 0, None)],
        [(1, 1, "X", 6, 1, 0, 1, "run out"), (1, 1, "Y", 1, 1, 0, 0, None)],
        [(1, 1, "X", 6, 1, 0, 1, None), (1, 1, "Y", 1, 1, 0, 0, None)],
    ]


def test_gaps_are_withdrawn_when_the_event_arrives(spark, tmp_path):
    complete = [bowled(1, 1, n, "B", 0) for n in (1, 2, 3, 4, 6)], [batted(1, 1, n, "X") for n in (1, 2, 3, 4)]
    later = [bowled(1, 2, 1, "C", 0), bowled(1, 1, 5, "B", 0)], [batted(1, 2, 1, "X"), batted(1, 1, 6, "X"), batted(1, 21, 1, "X")]
    last = [], [batted(1, 1, 5, "X")]
    assert waves(spark, tmp_path, "live_feed_gaps", [complete, later, last]) == [
        [(1, 1, 1, 5, False, False), (1, 1, 1, 6, True, False)],
        [(1, 1, 1, 5, True, False)],
        [],
    ]


def test_wicket_facts_take_back_best_figures(spark, tmp_path):
    first = (
        [bowled(1, 1, 1, "B", 0), bowled(1, 1, 2, "B", 3, extras=1), bowled(2, 1, 1, "B", 1), bowled(2, 1, 2, "C", 2)],
        [batted(1, 1, 1, "X", "caught", "X"), batted(1, 1, 2, "Y", "bowled", "Y"), batted(2, 1, 1, "X", "stumped", "X"), batted(2, 1, 2, "Y", "run out", "Y")],
    )
    overturned = [], [batted(1, 1, 1, "X", second=3), batted(1, 1, 2, "Y", second=3)]
    assert waves(spark, tmp_path, "live_wicket_facts", [first, overturned]) == [
        [("B", 2, 1, 1.5, 2.5, "2/3"), ("C", 0, None, None, None, None)],
        [("B", 1, None, 3.0, 5.0, "1/1"), ("C", 0, None, None, None, None)],
    ]


def test_late_events_find_their_place_in_the_history(spark, tmp_path):
    source, root = str(tmp_path / "balls"), str(tmp_path / "live")
    arrivals = [
        [bowled(1, 1, 1, "B", 4, second=10), bowled(1, 1, 1, "B", 4, second=20), bowled(1, 1, 1, None, 4, second=30)],
        [bowled(1, 1, 1, "B", 1, second=15), bowled(1, 1, 1, None, 4, second=30)],
    ]
    seen = []
    for events in arrivals:
        spark.createDataFrame(events, FEED).coalesce(1).write.mode("append").parquet(source)
        gold = live_gold(spark, run_ball_history(spark, source, root))
        seen.append([tuple(r)[4:] for r in gold.orderBy("version").collect()])
    assert seen == [
        [(1, "B", 4, 0, at(10), at(30)), (2, None, 4, 0, at(30), None)],
        [(1, "B", 4, 0, at(10), at(15)), (2, "B", 1, 0, at(15), at(20)), (3, "B", 4, 0, at(20), at(30)), (4, None, 4, 0, at(30), None)],
    ]


def test_only_rows_that_count_are_stored(spark, tmp_path):
    first, corrected = ([bowled(1, 1, 1, "B", 4)], [batted(1, 1, 1, "X")]), ([bowled(1, 1, 1, "B", 6, second=5)], [])
    waves(spark, tmp_path, "live_batting_card", [first, corrected])
    silver = spark.read.parquet(str(tmp_path / "live" / "silver"))
    assert silver.where("_batch = 1").count() == 2 and silver.where("NOT _counts").isEmpty()


@pytest.mark.parametrize(("report", "shuffles"), [("live_batting_card", 1), ("live_wicket_facts", 2)])
def test_balls_are_shuffled_once_by_match(spark, report, shuffles):
    columns = "match_id long, inning int, over_no int, ball int, from_scorer boolean, bowler string, runs int, extras int"
    latest = spark.createDataFrame([], columns + ", batsman string, mode_of_dismissal string, player_out string")
    plan = getattr(live_balls, report)(latest)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_stored_history_is_read_without_a_shuffle(spark, tmp_path):
    spark.createDataFrame([bowled(1, 1, 1, "B", 4)], FEED).write.parquet(str(tmp_path / "balls"))
    gold = live_gold(spark, run_ball_history(spark, str(tmp_path / "balls"), str(tmp_path / "live")))
    assert gold.count() == 1 and "Exchange" not in gold._jdf.queryExecution().executedPlan().toString()
