"""Daily player metrics and the next-day return flag.

``daily_metrics`` is one hash aggregate by (player, UTC day): Spark combines
partial sums map-side, so a house account holding a large share of all rows
is reduced per task before the shuffle. ``flag_next_day_return`` looks one day
ahead inside each player's daily rows with a range frame, which needs no join
and keeps exactly one output row per daily row. A player's daily rows are at
most one per calendar day, so the per-player window is bounded by the span of
the calendar, never by the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from session_analytics.functions import aggregates as A
from session_analytics.functions.calendar import utc_date
from session_analytics.schema import DAILY_COLUMNS, RETENTION_COLUMNS


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", utc_date("event_time"))


def daily_metrics(curated: DataFrame) -> DataFrame:
    """One row per player and active UTC day.

    sessions: distinct session ids (a session crossing midnight counts on both
    days); total_session_minutes: seconds summed over events / 60;
    avg_stake_amount: mean stake (NaN propagates); deposit_amount_total:
    amounts of deposit events only. Idle days get no row.
    """
    return (
        with_event_date(curated)
        .groupBy("player_id", "event_date")
        .agg(
            A.distinct_count("session_id").alias("sessions"),
            A.mean_stake().alias("avg_stake_amount"),
            A.deposit_total().alias("deposit_amount_total"),
            A.minutes(A.session_seconds()).alias("total_session_minutes"),
        )
        .select(*DAILY_COLUMNS)
    )


def next_day_active(player: str = "player_id", day: str = "event_date") -> Column:
    """True when the same player has a row on the next calendar day.

    Null players and null days never match, not even each other.
    """
    w = Window.partitionBy(player).orderBy(F.unix_date(F.col(day))).rangeBetween(1, 1)
    found = F.count(F.lit(1)).over(w) > 0
    return F.when(F.col(player).isNotNull() & F.col(day).isNotNull() & found, True).otherwise(False)


def flag_next_day_return(daily: DataFrame) -> DataFrame:
    """Daily rows plus ``returned_next_day``, in the retention column order.

    The newest day of the data is always false: its outcome is not known yet.
    """
    return daily.withColumn("returned_next_day", next_day_active()).select(*RETENTION_COLUMNS)


def retention_table(curated: DataFrame) -> DataFrame:
    return flag_next_day_return(daily_metrics(curated))


def player_days(events: DataFrame) -> DataFrame:
    """Distinct (player_id, event_date) pairs with any event."""
    return with_event_date(events).select("player_id", "event_date").distinct()
