"""Hand-worked cases: small made-up inputs whose results were computed by hand from the definitions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from crease.operators import batting as BT
from crease.operators import bowling as B
from crease.operators import changes as C
from crease.operators import cleaning
from crease.operators import matches as MA
from crease.schemas import BATTING, DELIVERIES, MATCHES


def bag(df):
    return Counter(tuple(r) for r in df.collect())


# Made-up balls: (match, innings, over, ball, batsman, bowler, bat runs, extras, total, mode, player out).
BALLS = [
    (1, 1, 1, 1, "X", "A", 0, 0, 0, None, None),
    (1, 1, 1, 2, "X", "A", 0, 0, 0, "caught", "X"),
    (1, 1, 16, 1, "Y", "A", 4, 0, 4, None, None),
    (2, 1, 17, 1, "Y", "A", 4, 0, 4, None, None),
    (2, 1, 17, 2, "Y", "A", 0, 1, 1, None, None),
    (2, 1, 17, 3, "Y", "A", 0, 0, 0, "bowled", "Y"),
    (1, 2, 15, 1, "Z", "B", 1, 0, 1, "run out", "Z"),
    (1, 2, 20, 1, "W", "B", 2, 0, 2, None, None),
    (2, 2, 3, 1, "Z", "C", 0, 0, 0, "run out", "Z"),
]


def deliveries(spark):
    rows = [(m, i, "T1", o, d, bat, bowl, "NS", rb, re, rt, None, mode, out)
            for (m, i, o, d, bat, bowl, rb, re, rt, mode, out) in BALLS]
    return cleaning.silver_deliveries(spark.createDataFrame(rows, DELIVERIES))


def test_bowling_facts_by_hand(spark):
    a = ("A", 1, 3, 6, 50.0, 1.33, 6.0, "1/4", 1, 2, 1, 9.0, 1)
    expected = Counter([a, a,
                        ("B", 0, None, None, None, 1.5, None, "0/2", None, None, 0, None, None),
                        ("C", 0, 1, 1, 100.0, 0.0, None, None, 1, None, 0, None, None)])
    assert bag(B.bowling_facts(deliveries(spark))) == expected


def test_bowling_facts_fill_zero_by_hand(spark):
    expected = Counter([("A", 1, 3, 6, 50.0, 1.33, 6.0, "1/4", 1, 2, 1, 9.0, 1),
                        ("B", 0, 0, 2, 0.0, 1.5, None, "0/2", 0, 0, 0, None, 0),
                        ("C", 0, 1, 1, 100.0, 0.0, None, None, 1, 0, 0, None, 0)])
    assert bag(B.bowling_facts(deliveries(spark), fill_zero=True)) == expected


def test_ball_level_analyses_by_hand(spark):
    d = deliveries(spark)
    assert bag(B.bowler_runs_scaled(d)) == Counter([("A", 0.9), ("B", 0.3), ("C", 0.0)])
    assert {r[0]: r[3] for r in B.bowler_balls_per_dismissal(d).collect()} == {"A": 3.0, "B": 2.0, "C": 1.0}
    assert bag(B.dismissal_modes(d)) == Counter([("not out", 5), ("run out", 2), ("caught", 1), ("bowled", 1)])
    assert bag(B.bowler_dismissals(d)) == Counter([("A", 2), ("B", 1), ("C", 1)])
    assert bag(B.death_overs_strike_rate(d)) == Counter([("W", 200.0), ("Y", 200.0)])
    assert bag(B.bowler_best_figures(d, with_ties=False)) == Counter([("A", "1/4"), ("B", "0/2")])


def test_rounding_edges(spark):
    # Made-up: 97 balls with 8 caught wickets; 23 bat runs off 40 balls.
    rows = [(1, 1, "T", 1, 1, "P", "S", "N", 0, 0, 0, None, "caught" if i < 8 else None, None) for i in range(97)]
    d = spark.createDataFrame(rows, DELIVERIES)
    assert B.bowler_strike_rate(d).first()["strike_rate"] == 12.12
    rows = [(1, 1, "T", 1, 1, "P", "E", "N", 1 if i < 23 else 0, 0, 0, None, None, None) for i in range(40)]
    assert B.bowler_economy(spark.createDataFrame(rows, DELIVERIES)).first()["economy_rate"] == 0.58


# Made-up scorecards.
CARDS = [
    (1, 1, dt.date(2020, 4, 1), "W", "c A b B", 50, 25, 4, 2),
    (2, 2, dt.date(2020, 4, 1), "W", "not out", 100, 75, 10, 3),
    (3, 3, dt.date(2021, 5, 2), "W", "b A", 9, 20, 1, 0),
    (1, 1, dt.date(2020, 4, 1), "X", "lbw b A", 19, 20, 0, 0),
    (1, 1, dt.date(2020, 4, 1), "Y", "not out", 0, 0, 0, 0),
    (2, 2, dt.date(2020, 4, 1), "Z", None, 5, 20, 0, 0),
]

# Made-up match list: a repeated row, NONE sentinels and a row without a date.
MATCH_ROWS = [
    (1, 2020, 1, dt.date(2020, 4, 1), "G1", "T1", "T2", "T2", "bat", "T1", "runs", 5, "W"),
    (1, 2020, 1, dt.date(2020, 4, 1), "G1", "T1", "T2", "T2", "bat", "T1", "runs", 5, "W"),
    (2, 2020, 2, dt.date(2020, 4, 1), "G1", "T2", "T1", "NONE", None, "T1", "wickets", 3, "X"),
    (3, 2021, 3, dt.date(2021, 5, 2), "G2", "T3", "T4", "T3", "field", "NONE", "no result", None, None),
    (4, 2021, 4, None, "G2", "T1", "T2", "T2", "bat", "T2", "runs", 1, "Y"),
]


def test_career_card_and_points_by_hand(spark):
    b = cleaning.silver_batting(spark.createDataFrame(CARDS, BATTING))
    card = {r["player_name"]: (r["Batting_average"], r["strike_rate"]) for r in BT.batting_career_card(b).collect()}
    assert card == {"W": (79.5, 132.5), "X": (19.0, 95.0), "Y": (None, None), "Z": (None, 25.0)}
    board = {r["player_name"]: (r["total_points"], r["rank"]) for r in BT.batting_points_leaderboard(b).collect()}
    assert board == {"W": (75, 1), "X": (5, 2), "Y": (0, 3), "Z": (-2, 4)}
    career = {r[0]: r[3] for r in BT.batting_average_career(b).collect()}
    assert career == {"W": 53.0, "X": 19.0, "Y": 0.0, "Z": 5.0}
    rates = {(r[0], r[1]): (r[6], r[7]) for r in BT.batting_strike_rate(b).collect()}
    assert rates[("W", 2020)] == (150.0, "Aggressive")
    assert rates[("Y", 2020)] == (None, "Defensive")


def test_run_progression_by_hand(spark):
    b = cleaning.silver_batting(spark.createDataFrame(CARDS, BATTING))
    m = cleaning.silver_matches(spark.createDataFrame(MATCH_ROWS, MATCHES))
    rows = BT.batting_run_progression(b, m, "W").collect()
    assert [r["cumulative_runs"] for r in rows] == [150, 150, 159]
    assert [r["id"] for r in rows] == [1, 2, 3]


def test_match_analyses_by_hand(spark):
    m = cleaning.silver_matches(spark.createDataFrame(MATCH_ROWS, MATCHES))
    assert sorted((r[0], r[7]) for r in m.collect()) == [(1, "T1"), (2, None), (3, None)]
    assert bag(MA.matches_by_ground(m)) == Counter([("G1", 2), ("G2", 1)])
    assert bag(MA.team_wins(m)) == Counter([("T1", 2), ("T2", 0), ("T3", None), (None, None)])
    assert bag(MA.team_wins(m, null_safe=True)) == Counter([("T1", 2), ("T2", 0), ("T3", 0), ("T4", 0)])
    assert bag(MA.matches_by_month(m)) == Counter([("April", 2), ("May", 1)])
    assert bag(MA.matches_by_weekday(m)) == Counter([(4, 2), (1, 1)])
    toss = MA.toss_success(m).collect()
    assert [(r[0], r[1]) for r in toss] == [("T1", 1)] and abs(toss[0][2] - 100 / 3) < 1e-9


# Made-up feed events: (arrival file, sequence second, match, inning, over, ball, bowler, runs, extras).
EVENTS = [
    (1, 10, 1, 1, 1, 1, "A", 0, 0),
    (1, 12, 1, 1, 1, 2, "A", 4, 0),
    (2, 11, 1, 1, 1, 2, "A", 1, 0),
    (2, 13, 2, 1, 1, 1, "B", 0, 1),
    (2, 14, None, 1, 1, 1, "B", 6, 0),
]


def feed(spark):
    t0 = dt.datetime(2024, 4, 1, 10, 0, 0)
    rows = [(m, "2024-04-01 10:00:00", i, o, b, bw, r, e, t0 + dt.timedelta(seconds=s), 0,
             t0 + dt.timedelta(seconds=s), None) for (_, s, m, i, o, b, bw, r, e) in EVENTS]
    schema = ("match_id bigint, match_date string, inning int, over_no int, ball int, bowler string, runs int, "
              "extras int, event_processed_utc_time timestamp, partition_id int, event_enqueued_utc_time timestamp, "
              "umpire_note string")
    return cleaning.silver_feed(spark.createDataFrame(rows, schema))


def test_latest_by_key_ignores_order_and_partitioning(spark):
    f = feed(spark)
    expected = bag(C.latest_feed_events(f))
    assert bag(C.latest_feed_events(f.repartition(3))) == expected
    assert bag(C.latest_feed_events(f.orderBy("event_processed_utc_time", ascending=False).coalesce(1))) == expected
