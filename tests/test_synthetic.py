"""The synthetic event generator: shape, ranges, reproducibility and idempotent chunked landing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from session_analytics.sources import landing_store as LS
from session_analytics.sources.synthetic import (
    CURRENCIES, GAME_IDS, PLATFORMS, ingest_synthetic, synthetic_events,
)

ANCHOR = dt.date(2025, 11, 30)


def test_generator_shape(spark):
    rows = synthetic_events(spark, players=2, days=1, per_day=3, seed=1, anchor=ANCHOR).drop("_row").collect()
    assert len(rows) == 6
    assert rows[0].player_id.startswith("player_") and rows[0].session_duration_seconds >= 60


def test_ranges(spark):
    df = synthetic_events(spark, 7, 5, 4, seed=3, anchor=ANCHOR)
    bad = df.where(
        ~F.col("stake_amount").between(0.5, 50.0)
        | ~F.col("session_duration_seconds").between(60, 7200)
        | (F.col("is_deposit") & ~F.col("deposit_amount").between(5.0, 200.0))
        | (~F.col("is_deposit") & (F.col("deposit_amount") != 0.0))
        | ~F.col("game_id").isin(GAME_IDS) | ~F.col("platform").isin(PLATFORMS) | ~F.col("currency").isin(CURRENCIES)
        | (F.to_date("event_time") > F.lit(ANCHOR)) | (F.to_date("event_time") < F.lit(ANCHOR - dt.timedelta(days=4)))
    )
    assert bad.count() == 0
    assert df.select("event_id").distinct().count() == 140


def test_same_rows_under_any_partitioning(spark):
    one = synthetic_events(spark, 5, 3, 2, seed=9, anchor=ANCHOR, partitions=1).drop("_row")
    eight = synthetic_events(spark, 5, 3, 2, seed=9, anchor=ANCHOR, partitions=8).drop("_row")
    assert one.exceptAll(eight).count() == 0 and eight.exceptAll(one).count() == 0


def test_no_rows_for_non_positive_counts(spark):
    assert synthetic_events(spark, 0, 3, 2, anchor=ANCHOR).count() == 0
    assert synthetic_events(spark, 3, -1, 2, anchor=ANCHOR).count() == 0


def test_rerun_inserts_nothing(spark, scratch):
    path = f"{scratch}/landing"
    first = ingest_synthetic(spark, path, 3, 2, 5, seed=4, anchor=ANCHOR, rows_per_commit=7)
    assert sum(o for o, _ in first) == 30 and sum(i for _, i in first) == 30 and len(first) == 5
    second = ingest_synthetic(spark, path, 3, 2, 5, seed=4, anchor=ANCHOR, rows_per_commit=7)
    assert sum(i for _, i in second) == 0
    assert LS.read_landing(spark, path).count() == 30


def test_append_refuses_nulls_and_unknown_columns(spark, scratch):
    from session_analytics.sources.landing_store import append_new_in_chunks, read_landing
    from tests.rows import one_player_two_days

    rows = one_player_two_days(spark).withColumn("chunk", F.lit(0))
    for bad in (rows.withColumn("game_id", F.lit(None).cast("string")), rows.withColumn("colour", F.lit("red"))):
        with pytest.raises(ValueError):
            append_new_in_chunks(spark, bad, "chunk", f"{scratch}/landing")
    assert append_new_in_chunks(spark, rows, "chunk", f"{scratch}/landing") == [(0, 3, 3)]
    assert read_landing(spark, f"{scratch}/landing").count() == 3
