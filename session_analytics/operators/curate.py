"""Curation: fixed columns, landing types, and no row without an event time.

``curate`` accepts either the typed landing table or delivered text; text is
converted by the rules in :mod:`session_analytics.functions.conversions` and a
value that does not convert becomes null. Only rows whose event time is
missing or unreadable are dropped: no dedup, trimming, case folding or range
check happens here, so the curated table keeps every other oddity of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from session_analytics.functions.conversions import typed_event_column
from session_analytics.schema import EVENT_COLUMNS


def typed_events(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The eleven landing columns in landing types, preceded by ``keep`` columns as given."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in EVENT_COLUMNS if c not in types]
    if missing:
        raise ValueError(f"input lacks event columns: {missing}")
    cols = [F.col(c) for c in (keep or [])]
    cols += [typed_event_column(c, types[c]) for c in EVENT_COLUMNS]
    return df.select(*cols)


def curate(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed curated events: extra columns dropped, rows without an event time removed."""
    return typed_events(df, keep).where(F.col("event_time").isNotNull())


def curate_offered(offered: DataFrame) -> DataFrame:
    """Offered text rows as typed curated rows, keeping their batch position."""
    return curate(offered, keep=["batch_id", "batch_seq"])
