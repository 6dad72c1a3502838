"""Run values and replacements against plain Python over the same balls, and hand-worked cases."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import pytest

from crease.operators import replacements
from crease.schemas import DELIVERIES


def balls(spark, folder):
    """Distinct valid balls, as tuples of the table's columns."""
    rows = {tuple(r) for r in spark.read.parquet(f"{folder}/deliveries.parquet").select(*DELIVERIES.fieldNames()).collect()}
    return [r for r in rows if None not in (*r[:3], *r[5:8]) and all(n is not None and 1 <= n <= 20 for n in r[3:5])]


def run_values(rows, columns):
    innings = defaultdict(list)
    for r in rows:
        innings[r[:2]].append(dict(zip(DELIVERIES.fieldNames(), r)))
    seen, chains = defaultdict(list), []
    for chain in innings.values():
        chain.sort(key=lambda b: [(b[c] is not None, b[c]) for c in ("bowling_over", "delivery", *columns)])
        wickets, left = 0, sum(b["runs_total"] for b in chain)
        for b in chain:
            b["state"] = b["bowling_over"], b["delivery"], wickets
            seen[b["state"]].append(left)
            wickets, left = wickets + (b["player_out"] is not None), left - b["runs_total"]
        chains.append(chain)
    mean = {state: sum(v) / len(v) for state, v in seen.items()}
    out = defaultdict(lambda: [0, 0.0])
    for chain in chains:
        for b, following in zip(chain, [*chain[1:], None]):
            value = b["runs_total"] + (mean[following["state"]] if following else 0) - mean[b["state"]]
            for role, sign in (("batsman", 1), ("bowler", -1)):
                out[role, b[role]][0] += 1
                out[role, b[role]][1] += sign * value
    return out


def nearest(rows, min_balls):
    faced = defaultdict(list)
    for r in rows:
        b = dict(zip(DELIVERIES.fieldNames(), r))
        faced[b["batsman"].strip(" ").lower()].append(b)
    tests = [
        lambda b: b["bowling_over"] <= 6, lambda b: b["bowling_over"] >= 16, *(lambda b, n=n: b["runs_batsman"] == n for n in (0, 4, 6)),
        lambda b: b["mode_of_dismissal"] is not None,
    ]
    shares = {p: [sum(map(t, own)) / len(own) for t in tests] for p, own in faced.items() if len(own) >= min_balls}
    columns = list(zip(*shares.values()))
    means, spreads = [statistics.fmean(c) for c in columns], [statistics.pstdev(c) for c in columns]
    style = {p: [(x - m) / s if s else 0 for x, m, s in zip(own, means, spreads)] for p, own in shares.items()}
    out = {}
    for p in style:
        found = sorted((math.floor(math.dist(style[p], style[q]) * 10_000 + 0.5) / 10_000, q) for q in style if q != p)[:5]
        out |= {(p, i): (q, distance) for i, (distance, q) in enumerate(found, 1)}
    return out


def test_few_batsmen(spark):
    # Made-up balls: two batsmen who bat alike but for ties in every measure, and nobody else.
    rows = [(1, 1, "T", 1, d, name, "B", "N", 0, 0, 0, None, None, None) for d in range(1, 4) for name in ("Ann", "bea ")]
    frame = spark.createDataFrame(rows, DELIVERIES)
    assert {tuple(r) for r in replacements.replacement_players(frame, 3).collect()} == {("ann", 1, "bea", 0.0), ("bea", 1, "ann", 0.0)}
    assert replacements.replacement_players(frame, 4).count() == 0
