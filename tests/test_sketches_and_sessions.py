"""Approximate aggregates within their error bounds; sessions rebuilt from gaps against a brute force."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from session_analytics.operators import sketches as SK
from session_analytics.operators.sessions import inactivity_sessions
from session_analytics.sources.tables import landed_events, offered_events


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_estimates_within_bound(spark, scale):
    events = landed_events(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    exact = events.groupBy(F.to_date("event_time").alias("event_date")).agg(F.count_distinct("player_id").alias("n"))
    approx = SK.approx_daily_active_players(events)
    for r in approx.join(exact, "event_date").collect():
        assert abs(r.approx_players - r.n) <= max(0.05 * r.n, 1)
    ex = events.groupBy("player_id", F.to_date("event_time").alias("event_date")).agg(
        F.count_distinct("session_id").alias("n"))
    for r in SK.approx_sessions_per_player_day(events).join(ex, ["player_id", "event_date"]).collect():
        assert abs(r.approx_sessions - r.n) <= max(0.05 * r.n, 1)


def test_percentiles_are_group_values_at_near_ranks(spark, sf001):
    events = landed_events(spark, sf001)
    est = {(r.game_id, r.event_date): r for r in SK.approx_stake_percentiles(events).collect()}
    pdf = events.select("game_id", F.to_date("event_time").alias("event_date"), "stake_amount").toPandas()
    for (g, d), grp in pdf.groupby(["game_id", "event_date"]):
        vals = sorted(v for v in grp.stake_amount if not math.isnan(v))
        r = est[(g, d)]
        assert r.stakes == len(vals)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            if not vals:
                assert got is None
                continue
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            target = math.ceil(q * len(vals))
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(vals) + 1


def test_heavy_hitters_exact_share(spark, sf001):
    offers = offered_events(spark, sf001).where(F.col("player_id").isNotNull())
    total = offers.count()
    got = {r.player_id: r.row_share for r in SK.heavy_hitter_players(offered_events(spark, sf001)).collect()}
    counts = {r.player_id: r["count"] / total for r in offers.groupBy("player_id").count().collect()}
    assert got == {p: s for p, s in counts.items() if s >= 0.01}


def _brute_force(pdf: pd.DataFrame, gap_s: int) -> set:
    out = set()
    for player, grp in pdf.sort_values("event_time").groupby("player_id"):
        times, sessions = list(grp.event_time), list(grp.session_id)
        start, members = 0, [0]
        for i in range(1, len(times) + 1):
            if i == len(times) or (times[i] - times[i - 1]).total_seconds() > gap_s:
                seg = range(start, i)
                out.add((player, times[start], times[i - 1], len(seg), len({sessions[j] for j in seg})))
                start = i
    return out


def test_inactivity_sessions_brute_force(spark):
    t0 = dt.datetime(2025, 10, 6, 23, 40)
    # Made-up events: equal times, a gap of exactly 30 minutes, one of 30 minutes and a second,
    # and a session crossing midnight and an hour boundary.
    rows = [
        ("p", "s1", t0), ("p", "s1", t0), ("p", "s2", t0 + dt.timedelta(minutes=30)),
        ("p", "s2", t0 + dt.timedelta(minutes=60, seconds=1)), ("p", "s3", t0 + dt.timedelta(minutes=75)),
        ("q", "s9", t0 + dt.timedelta(hours=5)),
    ]
    df = spark.createDataFrame(rows, "player_id string, session_id string, event_time timestamp")
    got = {tuple(r) for r in inactivity_sessions(df, 30).collect()}
    want = _brute_force(df.toPandas(), 1800)
    assert {(a, b.replace(tzinfo=None), c.replace(tzinfo=None), d, e) for a, b, c, d, e in got} == want
    assert len(want) == 3


def test_inactivity_sessions_on_landed_table(spark, odd):
    events = landed_events(spark, odd).where(F.col("player_id").isNotNull() & F.col("event_time").isNotNull())
    got = {tuple(r) for r in inactivity_sessions(events, 30).collect()}
    want = _brute_force(events.select("player_id", "session_id", "event_time").toPandas(), 1800)
    assert len(got) == len(want)
    assert {(a, b.replace(tzinfo=None), c.replace(tzinfo=None), d, e) for a, b, c, d, e in got} == {
        (a, pd.Timestamp(b).to_pydatetime().replace(tzinfo=None), pd.Timestamp(c).to_pydatetime().replace(tzinfo=None), d, e)
        for a, b, c, d, e in want
    }
