"""Aggregate expressions shared by the metric jobs.

Each is a built-in, combinable aggregate, so Spark computes a partial result
on the map side before the shuffle and a hot key never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rows() -> Column:
    return F.count(F.lit(1))


def distinct_count(c: str) -> Column:
    """Exact distinct non-null values."""
    return F.count_distinct(F.col(c))


def stake_total() -> Column:
    """Sum of stakes; NaN as soon as one stake is NaN."""
    return F.sum("stake_amount")


def mean_stake() -> Column:
    """Mean stake per event; NaN propagates, nulls are skipped."""
    return F.avg("stake_amount")


def deposit_total() -> Column:
    """Sum of deposit amounts over deposit events; other events add 0.0.

    A row whose flag is false or null adds zero whatever its amount, so the
    total is null only when every row is a deposit with a null amount.
    """
    return F.sum(F.when(F.col("is_deposit"), F.col("deposit_amount")).otherwise(F.lit(0.0)))


def deposit_events() -> Column:
    return F.count_if(F.col("is_deposit"))


def session_seconds() -> Column:
    """Seconds played, summed over events (a session repeats on each of its events)."""
    return F.sum(F.col("session_duration_seconds").cast("long"))


def minutes(seconds: Column) -> Column:
    return seconds.cast("double") / F.lit(60.0)
