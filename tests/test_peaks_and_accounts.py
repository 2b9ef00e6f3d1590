"""Concurrent sessions, 24-hour deposits and linked accounts on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from session_analytics.operators.accounts import linked_player_accounts
from session_analytics.operators.audit import landing_table_audit
from session_analytics.operators.landing import rows_to_land
from session_analytics.operators.peaks import peak_24h_deposits, peak_concurrent_sessions
from session_analytics.schema import EVENT_SCHEMA
from tests.rows import good_offer, offered


def at(text):
    return F.to_timestamp(F.lit(text)) if text is None else dt.datetime.fromisoformat(f"{text}+00:00")


def events(spark, rows, columns):
    return spark.createDataFrame([(at(t), *rest) for t, *rest in rows], f"event_time timestamp, {columns}")


def shown(rows):
    return [tuple(v.isoformat(" ") if isinstance(v, dt.datetime) else str(v) if isinstance(v, dt.date) else v for v in r) for r in sorted(rows)]


def test_sessions_open_at_once(spark):
    rows = [
        ("2025-10-06 10:00:00", "a"), ("2025-10-06 11:00:00", "a"),
        ("2025-10-06 11:00:00", "b"), ("2025-10-06 11:00:00", "b"),  # touches a's last moment
        ("2025-10-06 23:59:59.999999", "c"), ("2025-10-09 00:00:00", "c"),  # open all day on the 7th and 8th
        ("2025-10-07 12:00:00", "d"),
    ]
    found = peak_concurrent_sessions(events(spark, rows, "session_id string")).withColumn("peak_time", F.col("peak_time").cast("string")).collect()
    assert shown(found) == [
        ("2025-10-06", 2, "2025-10-06 11:00:00"), ("2025-10-07", 2, "2025-10-07 12:00:00"),
        ("2025-10-08", 1, "2025-10-08 00:00:00"), ("2025-10-09", 1, "2025-10-09 00:00:00"),
    ]
    assert peak_concurrent_sessions(events(spark, [], "session_id string")).isEmpty()


def test_heaviest_24_hours(spark):
    nan = float("nan")
    rows = [
        ("2025-10-06 10:00:00", "p", True, 10.0), ("2025-10-07 09:59:59", "p", True, 5.0), ("2025-10-07 10:00:00", "p", True, 5.0),
        ("2025-10-07 10:00:00", "p", True, nan), ("2025-10-07 10:00:00", "p", False, 99.0),
        ("2025-10-09 10:00:00", "p", True, 15.0), ("2025-10-06 10:00:00", "q", True, 0.0), ("2025-10-06 10:00:00", "r", False, 3.0),
    ]
    found = peak_24h_deposits(events(spark, rows, "player_id string, is_deposit boolean, deposit_amount double"))
    found = found.withColumn("peak_end", F.col("peak_end").cast("string")).collect()
    assert shown(found) == [("p", 15.0, "2025-10-07 09:59:59", 2), ("q", 0.0, "2025-10-06 10:00:00", 1)]


def test_accounts_linked_through_others(spark):
    pairs = [(f"s{k}", f"p{j:02d}") for k in range(12) for j in (k, k + 1)] + [("alone", "x"), ("alone", "x"), ("two", "P00"), ("two", "Q"), (None, "x"), (None, "y")]
    found = linked_player_accounts(spark.createDataFrame(pairs, "session_id string, player_id string")).collect()
    assert {r.player_id: (r.group_id, r.accounts) for r in found} == {f"p{j:02d}": ("p00", 13) for j in range(13)} | {"P00": ("P00", 2), "Q": ("P00", 2)}


def test_audit_tells_missing_unexplained_and_altered_apart(spark):
    offers = offered(spark, [good_offer(1, 0, "a"), good_offer(1, 1, "b", "NaN"), good_offer(2, 0, "c"), good_offer(2, 1, "a", "9"), good_offer(3, 0, "d")])
    manifest = spark.createDataFrame([(1, "committed"), (2, "committed"), (3, "failed")], "batch_id long, status string")
    landed = rows_to_land(offers, spark.createDataFrame([], EVENT_SCHEMA)).select(*EVENT_SCHEMA.names)
    assert {(r.event_id, r.finding, r.batch_id) for r in landing_table_audit(offers, manifest, landed).collect()} == {("d", "unexplained", None)}
    landed = landed.where("event_id != 'c'").withColumn("stake_amount", F.when(F.col("event_id") == "a", 9.0).otherwise(F.col("stake_amount")))
    found = {(r.event_id, r.finding, r.batch_id) for r in landing_table_audit(offers, manifest, landed).collect()}
    assert found == {("d", "unexplained", None), ("c", "missing", 2), ("a", "altered", 1)}
