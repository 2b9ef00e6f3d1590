"""Curation, daily metrics and next-day flags on small tables, in both ANSI modes."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from session_analytics.operators.curate import curate
from session_analytics.operators.metrics import daily_metrics, flag_next_day_return, retention_table
from session_analytics.operators.retention import weekly_player_lifecycle
from session_analytics.schema import DAILY_COLUMNS, RETENTION_COLUMNS
from tests.rows import edge_cases, one_player_two_days


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_one_player_two_days(spark, ansi):
    out = retention_table(curate(one_player_two_days(spark))).orderBy("event_date").collect()
    assert [tuple(r) for r in out] == [
        ("p1", dt.date(2026, 1, 1), 2, 15.0, 7.5, 50.0, True),
        ("p1", dt.date(2026, 1, 2), 1, 7.0, 7.5, 20.0, False),
    ]


def test_column_orders(spark):
    curated = curate(one_player_two_days(spark))
    assert daily_metrics(curated).columns == DAILY_COLUMNS
    assert flag_next_day_return(daily_metrics(curated)).columns == RETENTION_COLUMNS


def test_edge_cases(spark, ansi):
    curated = curate(edge_cases(spark))
    assert curated.count() == 5
    rows = {(r.player_id, r.event_date): r for r in retention_table(curated).collect()}
    assert set(rows) == {
        ("a", dt.date(2024, 2, 28)), ("a", dt.date(2024, 2, 29)), ("a", dt.date(2024, 3, 2)),
        ("b", dt.date(2024, 3, 1)),
    }
    first = rows[("a", dt.date(2024, 2, 28))]
    assert (first.sessions, first.total_session_minutes, first.avg_stake_amount) == (1, 2.5, 2.0)
    assert first.deposit_amount_total == 10.0 and first.returned_next_day is True
    leap = rows[("a", dt.date(2024, 2, 29))]
    assert (leap.avg_stake_amount, leap.deposit_amount_total, leap.returned_next_day) == (4.0, 0.0, False)
    idle_after = rows[("a", dt.date(2024, 3, 2))]
    assert idle_after.avg_stake_amount is None and idle_after.deposit_amount_total is None
    b = rows[("b", dt.date(2024, 3, 1))]
    assert b.total_session_minutes is None and math.isnan(b.avg_stake_amount) and b.deposit_amount_total == 5.0


def test_null_players_never_match(spark):
    rows = [(None, dt.date(2024, 1, 1)), (None, dt.date(2024, 1, 2)), ("p", dt.date(2024, 1, 1))]
    daily = spark.createDataFrame(rows, "player_id string, event_date date")
    for c, v in [("sessions", 1), ("avg_stake_amount", 1.0), ("deposit_amount_total", 0.0),
                 ("total_session_minutes", 1.0)]:
        from pyspark.sql import functions as F

        daily = daily.withColumn(c, F.lit(v))
    flags = {(r.player_id, r.event_date): r.returned_next_day for r in flag_next_day_return(daily).collect()}
    assert flags[(None, dt.date(2024, 1, 1))] is False
    assert flags[("p", dt.date(2024, 1, 1))] is False


def test_flag_window_equals_left_join(spark, sf001):
    from pyspark.sql import functions as F

    from session_analytics.sources.tables import landed_events

    daily = daily_metrics(curate(landed_events(spark, sf001)))
    window = flag_next_day_return(daily)
    d1, d2 = daily.alias("d1"), daily.alias("d2")
    joined = d1.join(
        d2, (F.col("d1.player_id") == F.col("d2.player_id")) & (F.date_add("d1.event_date", 1) == F.col("d2.event_date")),
        "left",
    ).select("d1.player_id", "d1.event_date", F.col("d2.player_id").isNotNull().alias("returned_next_day"))
    a = window.select("player_id", "event_date", "returned_next_day")
    assert a.exceptAll(joined).count() == 0 and joined.exceptAll(a).count() == 0


def test_weekly_lifecycle_with_an_idle_week(spark):
    days = [("a", "2024-01-01"), ("a", "2024-01-07"), ("a", "2024-01-08"), ("b", "2024-01-03"), ("b", "2024-01-24"), ("c", "2024-01-28"), (None, "2024-02-20"), ("a", None)]
    events = spark.createDataFrame(days + days[:2], "player_id string, at string").selectExpr("player_id", "cast(at as timestamp) as event_time")
    got = sorted(tuple(r) for r in weekly_player_lifecycle(events).collect())
    week = lambda day: dt.date(2024, 1, day)
    assert got == [(week(1), 2, 2, 0, 0, 0), (week(8), 1, 0, 1, 0, 1), (week(15), 0, 0, 0, 0, 1), (week(22), 2, 1, 0, 1, 0)]
    assert weekly_player_lifecycle(events.limit(0)).count() == 0
