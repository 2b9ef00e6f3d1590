"""Session views: labelled sessions, sessions crossing midnight, session ids
shared by players, and sessions rebuilt from idle gaps.

Rebuilding sessions from gaps needs each player's events in time order. A
single window per player would put a house account holding a large share of
all rows into one task, so :func:`inactivity_sessions` works in two levels:
first inside (player, hour) slices, which split any player across the
calendar, then across the few boundary segments of each player, whose number
is bounded by the hours of the calendar rather than by events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from session_analytics.functions import aggregates as A
from session_analytics.functions.calendar import utc_date

HOUR_MICROS = 3_600_000_000


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session id: its (smallest) player, span, events, days touched, stakes."""
    return (
        events.withColumn("event_date", utc_date("event_time"))
        .groupBy("session_id")
        .agg(
            F.min("player_id").alias("player_id"),
            A.rows().alias("events"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            A.distinct_count("event_date").cast("int").alias("dates"),
            A.stake_total().alias("stake_total"),
            F.max("session_duration_seconds").alias("max_duration_seconds"),
        )
    )


def cross_midnight_sessions(events: DataFrame) -> DataFrame:
    """Sessions whose events fall on two or more UTC dates."""
    return (
        events.withColumn("event_date", utc_date("event_time"))
        .groupBy("session_id")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            A.distinct_count("event_date").cast("int").alias("dates"),
            A.rows().alias("events"),
        )
        .where(F.col("dates") >= 2)
    )


def shared_session_ids(events: DataFrame) -> DataFrame:
    """Session ids seen under two or more player ids (exact text)."""
    return (
        events.groupBy("session_id")
        .agg(
            A.distinct_count("player_id").alias("players"),
            A.rows().alias("events"),
            F.min("player_id").alias("first_player_id"),
        )
        .where(F.col("players") >= 2)
    )


def inactivity_sessions(events: DataFrame, gap_minutes: int = 30, slice_micros: int = HOUR_MICROS) -> DataFrame:
    """Sessions rebuilt per player from event times, split where the player is idle
    more than ``gap_minutes`` (a gap of exactly ``gap_minutes`` stays together).

    Returns player_id, session_start, session_end, events and labelled_sessions
    (distinct session ids among the rebuilt session's events).
    """
    gap = gap_minutes * 60_000_000
    ev = events.where(F.col("player_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "player_id",
        "session_id",
        F.unix_micros("event_time").alias("t"),
    ).withColumn("slice", F.floor(F.col("t") / F.lit(slice_micros)))

    # Level 1: segments inside each (player, slice); the events are shuffled once, here.
    in_slice = Window.partitionBy("player_id", "slice").orderBy("t")
    seg_start = F.coalesce((F.col("t") - F.lag("t").over(in_slice)) > gap, F.lit(True))
    ev = ev.withColumn("new_seg", seg_start.cast("int")).withColumn(
        "seg", F.sum("new_seg").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))
    )
    # Reduce the events to one row per (segment, labelled session): everything later
    # works on these partials, never on the events again.
    partials = ev.groupBy("player_id", "slice", "seg", "session_id").agg(
        F.min("t").alias("first_us"), F.max("t").alias("last_us"), A.rows().alias("events")
    )
    # Level 2: chain segments of a player whose gaps are at most ``gap``, over the
    # partial rows themselves (no self-join). The first row of each segment decides
    # whether the segment opens a session: every row before it in player order
    # belongs to an earlier segment.
    in_seg = Window.partitionBy("player_id", "slice", "seg")
    by_player = Window.partitionBy("player_id").orderBy("seg_start", "slice", "seg", "first_us", "session_id")
    prev_end = F.max("last_us").over(by_player.rowsBetween(Window.unboundedPreceding, -1))
    first_in_seg = F.row_number().over(in_seg.orderBy("first_us", "session_id")) == 1
    chained = (
        partials.withColumn("seg_start", F.min("first_us").over(in_seg))
        .withColumn("first_in_seg", first_in_seg)
        .withColumn(
            "opens",
            F.col("first_in_seg") & F.coalesce((F.col("seg_start") - prev_end) > gap, F.lit(True)),
        )
        .withColumn(
            "session_start_us",
            F.last(F.when(F.col("opens"), F.col("seg_start")), ignorenulls=True).over(
                by_player.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    # Level 3: aggregate the partials per rebuilt session.
    return (
        chained.groupBy("player_id", "session_start_us")
        .agg(
            F.max("last_us").alias("end_us"),
            F.sum("events").alias("events"),
            A.distinct_count("session_id").alias("labelled_sessions"),
        )
        .select(
            "player_id",
            F.timestamp_micros("session_start_us").alias("session_start"),
            F.timestamp_micros("end_us").alias("session_end"),
            "events",
            "labelled_sessions",
        )
    )
