"""Idempotent landing of offered batches (first copy wins, whole-batch rejection, replay)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from session_analytics.operators.landing import batch_ingest_counts, quarantine, rows_to_land
from session_analytics.schema import EVENT_SCHEMA
from session_analytics.sources import landing_store as LS
from tests.rows import good_offer, offered


def _landing(spark, path, rows=()):
    spark.createDataFrame(list(rows), EVENT_SCHEMA).write.mode("overwrite").parquet(path)
    return path


def test_two_rows_inserted_twice_leave_two(spark, scratch):
    path = f"{scratch}/landing"
    batch = offered(spark, [good_offer(1, 0, "a"), good_offer(1, 1, "b")])
    first = LS.ingest_offered(spark, batch, path)
    assert first.totals() == (2, 2)
    again = LS.ingest_offered(spark, batch.withColumn("batch_id", F.lit(2).cast("long")), path)
    assert again.totals() == (2, 0)
    assert LS.read_landing(spark, path).count() == 2


def test_variants(spark, scratch):
    path = f"{scratch}/landing"
    LS.ingest_offered(spark, offered(spark, [good_offer(1, 0, "a", stake="1.00")]), path)
    rows = [
        good_offer(2, 0, "a", stake="9.99", day="2025-10-09"),  # landed id, other payload: unchanged
        good_offer(2, 1, "n", stake="2.00"),  # new id twice: the first by batch_seq wins
        good_offer(2, 2, "n", stake="3.00"),
        good_offer(2, 3, "m", stake="NaN"),  # NaN stake is a valid amount
        good_offer(3, 0, "ok"),  # valid row in a batch with a null: the batch is rejected
        (3, 1, "bad", None, "s", "2025-10-06T10:00:00Z", "g", "web", "USD", "1", "60", "true", "5"),
    ]
    result = LS.ingest_offered(spark, offered(spark, rows), path)
    table = {r.event_id: r for r in LS.read_landing(spark, path).collect()}
    assert set(table) == {"a", "n", "m"}
    assert table["a"].stake_amount == 1.0 and table["a"].event_time.date() == dt.date(2025, 10, 6)
    assert table["n"].stake_amount == 2.0
    assert table["m"].stake_amount != table["m"].stake_amount
    report = {r.batch_id: r for r in result.report.collect()}
    assert (report[2].accepted, report[2].inserted_rows) == (True, 2)
    assert (report[3].accepted, report[3].inserted_rows) == (False, 0)


def test_commits_follow_rows_and_hold_whole_batches(spark, scratch):
    # made-up batches: 12 small ones, then one larger than a commit
    rows = [good_offer(b, k, f"e{b}-{k}") for b in range(1, 14) for k in range(12 if b == 13 else 2)]
    by_rows = LS.ingest_offered(spark, offered(spark, rows), f"{scratch}/rows", None, None, rows_per_commit=8)
    assert by_rows.commits == 4 and by_rows.totals() == (36, 36)
    assert LS.ingest_offered(spark, offered(spark, rows), f"{scratch}/batches", None, 5).commits == 3
    assert LS.read_landing(spark, f"{scratch}/rows").exceptAll(LS.read_landing(spark, f"{scratch}/batches")).isEmpty()


def test_columns_matched_by_name(spark, scratch):
    path = _landing(spark, f"{scratch}/landing")
    batch = offered(spark, [good_offer(1, 0, "r")])
    reordered = batch.select(*reversed(batch.columns))
    LS.ingest_offered(spark, reordered, path)
    assert [r.event_id for r in LS.read_landing(spark, path).collect()] == ["r"]


def test_empty_batch_changes_nothing(spark, scratch):
    path = f"{scratch}/landing"
    LS.ingest_offered(spark, offered(spark, [good_offer(1, 0, "a")]), path)
    result = LS.ingest_offered(spark, offered(spark, []), path)
    assert result.totals() == (0, 0) and LS.read_landing(spark, path).count() == 1


def test_commits_per_batch_and_manifest_resume(spark, scratch):
    path, manifest = f"{scratch}/landing", f"{scratch}/manifest"
    rows = [good_offer(b, s, f"e{b}-{s}") for b in (1, 2, 3) for s in range(3)]
    result = LS.ingest_offered(spark, offered(spark, rows), path, manifest)
    assert result.commits == 3
    m = spark.read.parquet(manifest)
    assert sorted(r.batch_id for r in m.where("status = 'committed'").collect()) == [1, 2, 3]
    again = LS.ingest_offered(spark, offered(spark, rows), path, manifest)
    assert again.totals() == (0, 0) and LS.read_landing(spark, path).count() == 9


def test_replay_of_any_batch_changes_nothing(spark, sf001, scratch):
    from session_analytics.sources.tables import landed_events, offered_events

    path = f"{scratch}/landing"
    landed_events(spark, sf001).write.parquet(path)
    offers = offered_events(spark, sf001)
    LS.ingest_offered(spark, offers, path)
    before = LS.read_landing(spark, path)
    n = before.count()
    assert rows_to_land(offers, before).count() == 0
    LS.ingest_offered(spark, offers.withColumn("batch_id", F.col("batch_id") + 1_000_000), path)
    assert LS.read_landing(spark, path).count() == n


def test_counts_agree_with_landing(spark, sf001, scratch):
    from session_analytics.sources.tables import landed_events, offered_events

    counts = batch_ingest_counts(offered_events(spark, sf001), landed_events(spark, sf001))
    inserted = counts.agg(F.sum("inserted_rows")).first()[0]
    path = f"{scratch}/landing"
    landed_events(spark, sf001).write.parquet(path)
    result = LS.ingest_offered(spark, offered_events(spark, sf001), path)
    assert result.totals()[1] == inserted
    assert LS.read_landing(spark, path).count() == landed_events(spark, sf001).count() + inserted


def test_quarantine_names_first_bad_column(spark):
    rows = [(1, 0, "q", None, "s", "junk", "g", "web", "USD", "12,50", "1h", "maybe", "5")]
    out = quarantine(offered(spark, rows)).collect()
    assert [(r.bad_column, r.bad_columns) for r in out] == [("player_id", 5)]
