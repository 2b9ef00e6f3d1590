"""Repeated payloads in the landing table.

A rerun of an ingest can land the same event again under a new event id. Two
landed rows are copies when their ten columns other than the key are equal
(text exactly; Spark's grouping and join keys treat every NaN as equal).
Copy groups are found by a combinable aggregate, so even one group holding a
large share of all rows is reduced per task before the shuffle; rows are
matched back to their group with an equi-join whose skewed partitions the
adaptive executor splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from session_analytics.schema import EVENT_COLUMNS, KEY

PAYLOAD = [c for c in EVENT_COLUMNS if c != KEY]


def dedup_landed_events(events: DataFrame) -> DataFrame:
    """One row per copy group: its smallest event id with the shared payload."""
    return events.groupBy(*PAYLOAD).agg(F.min(KEY).alias(KEY)).select(*EVENT_COLUMNS)


def duplicate_landed_events(events: DataFrame) -> DataFrame:
    """Every event id in a copy group of two or more, with the kept id and group size."""
    groups = (
        events.groupBy(*PAYLOAD)
        .agg(F.min(KEY).alias("kept_event_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
    e, g = events.alias("e"), groups.alias("g")
    cond = [F.col(f"e.{c}").eqNullSafe(F.col(f"g.{c}")) for c in PAYLOAD]
    return e.join(g, cond, "inner").select(F.col(f"e.{KEY}").alias(KEY), "g.kept_event_id", "g.copies")
