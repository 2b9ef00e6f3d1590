"""The landing contract and the choice of rows to land.

Offered batches arrive as text. A batch is accepted only if every row passes
the landing contract: no null among the eleven payload columns and every
event time, amount, duration and flag converts. From accepted batches, taken
in ascending ``batch_id``, a row lands when its event id is not landed yet,
the smallest ``batch_seq`` winning among copies; landed rows never change.

Applying batches one by one in id order gives the same table as one set
operation: for every event id not yet landed, keep the first row, by
(batch_id, batch_seq), among all accepted batches. That is how every job here
computes it: an aggregate per batch (the decisions), a semi join with the
accepted batches, an anti join with the landed keys and a ``min`` per event
id, all combinable and all distributed. The landed side contributes its key
column only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from session_analytics.functions.calendar import MICROS_PER_HOUR, utc_date
from session_analytics.functions.conversions import typed_event_column
from session_analytics.schema import CONVERTED_COLUMNS, EVENT_COLUMNS, KEY

PAYLOAD_AFTER_KEY = [c for c in EVENT_COLUMNS if c != KEY]


def _bad(name: str) -> str:
    return f"bad_{name}"


def check_offers(offered: DataFrame) -> DataFrame:
    """Offered rows with their typed values and one ``bad_<column>`` flag per payload column.

    A value is bad when it is null, or when it is text of a converted column
    that does not convert. NaN is a valid amount.
    """
    types = {f.name: f.dataType for f in offered.schema.fields}
    typed = [typed_event_column(c, types[c]).alias(f"typed_{c}") for c in EVENT_COLUMNS]
    flags = []
    for c in EVENT_COLUMNS:
        bad: Column = F.col(c).isNull()
        if c in CONVERTED_COLUMNS:
            bad = bad | F.col(f"typed_{c}").isNull()
        flags.append(bad.alias(_bad(c)))
    keep = [c for c in ("batch_id", "batch_seq", "received_at") if c in types]
    return offered.select(*keep, *EVENT_COLUMNS, *typed).select(
        *keep, *EVENT_COLUMNS, *[f"typed_{c}" for c in EVENT_COLUMNS], *flags
    )


def any_bad(columns: list[str] = EVENT_COLUMNS) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | F.col(_bad(c))
    return out


def typed_payload(prefix: str = "typed_") -> list[Column]:
    return [F.col(f"{prefix}{c}").alias(c) for c in EVENT_COLUMNS]


def batch_acceptance(offered: DataFrame) -> DataFrame:
    """Per batch: rows offered, rows with a bad value, and whether the batch is accepted."""
    return (
        check_offers(offered)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("offered_rows"), F.count_if(any_bad()).alias("violating_rows"))
        .withColumn("accepted", F.col("violating_rows") == 0)
    )


def violations_by_column(offered: DataFrame) -> DataFrame:
    """Per batch and payload column: rows whose value there is bad (only counts above zero).

    Counts are summed per batch first; only that small table is unpivoted.
    """
    per_batch = check_offers(offered).groupBy("batch_id").agg(
        *[F.count_if(F.col(_bad(c))).alias(c) for c in EVENT_COLUMNS]
    )
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_rows")) for c in EVENT_COLUMNS])
    return per_batch.select("batch_id", F.inline(entries)).where(F.col("bad_rows") > 0)


def quarantine(offered: DataFrame) -> DataFrame:
    """Rows breaking the contract, with the first bad column (payload order) and how many are bad."""
    first_bad = F.coalesce(*[F.when(F.col(_bad(c)), F.lit(c)) for c in EVENT_COLUMNS])
    bad_count = sum((F.col(_bad(c)).cast("int") for c in EVENT_COLUMNS), F.lit(0))
    return (
        check_offers(offered)
        .where(any_bad())
        .select("batch_id", "batch_seq", KEY, first_bad.alias("bad_column"), bad_count.alias("bad_columns"))
    )


def quarantined_rows(offered: DataFrame) -> DataFrame:
    """The rows set aside, as delivered, with their reason beside them."""
    first_bad = F.coalesce(*[F.when(F.col(_bad(c)), F.lit(c)) for c in EVENT_COLUMNS])
    bad_count = sum((F.col(_bad(c)).cast("int") for c in EVENT_COLUMNS), F.lit(0))
    keep = [c for c in ("batch_id", "batch_seq", "received_at") if c in offered.columns]
    return (
        check_offers(offered)
        .where(any_bad())
        .select(*keep, *EVENT_COLUMNS, first_bad.alias("bad_column"), bad_count.alias("bad_columns"))
    )


def new_offered_rows(offered: DataFrame, landed: DataFrame) -> DataFrame:
    """Offered rows whose event id is not landed (null ids kept, every copy kept)."""
    return offered.select("batch_id", "batch_seq", KEY).join(landed.select(KEY), KEY, "left_anti").select(
        "batch_id", "batch_seq", KEY
    )


def first_offer_per_event(offered: DataFrame) -> DataFrame:
    """Within each batch, the first delivery position of each event id and its copies."""
    return (
        offered.where(F.col(KEY).isNotNull())
        .groupBy("batch_id", KEY)
        .agg(F.min("batch_seq").alias("batch_seq"), F.count(F.lit(1)).alias("copies"))
    )


def accepted_offers(offered: DataFrame, decisions: DataFrame | None = None) -> DataFrame:
    """Typed rows of accepted batches, with their batch position."""
    decisions = decisions if decisions is not None else batch_acceptance(offered)
    accepted = decisions.where(F.col("accepted")).select("batch_id")
    return (
        check_offers(offered)
        .join(accepted, "batch_id", "left_semi")
        .select("batch_id", "batch_seq", *typed_payload())
    )


def rows_to_land(offered: DataFrame, landed: DataFrame, decisions: DataFrame | None = None) -> DataFrame:
    """The rows that applying ``offered`` in batch order adds to ``landed``.

    One row per event id not yet landed: its first copy by (batch_id,
    batch_seq) among accepted batches, with the batch it lands from.
    """
    payload = [c for c in EVENT_COLUMNS if c != KEY]
    fresh = accepted_offers(offered, decisions).join(landed.select(KEY), KEY, "left_anti")
    first = F.min(F.struct("batch_id", "batch_seq", *payload)).alias("w")
    return fresh.groupBy(KEY).agg(first).select(
        "w.batch_id", "w.batch_seq", KEY, *[F.col(f"w.{c}").alias(c) for c in payload]
    )


def batch_ingest_counts(offered: DataFrame, landed: DataFrame) -> DataFrame:
    """Per batch: rows offered, whether it is accepted, and rows it inserts."""
    decisions = batch_acceptance(offered)
    inserted = rows_to_land(offered, landed, decisions).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("inserted_rows")
    )
    return decisions.join(inserted, "batch_id", "left").select(
        "batch_id",
        "offered_rows",
        "accepted",
        F.coalesce("inserted_rows", F.lit(0)).cast("long").alias("inserted_rows"),
    )


def conflicting_replays(offered: DataFrame) -> DataFrame:
    """Event ids offered more than once whose converted copies disagree.

    Only rows whose ten payload values after the key are all present and
    convertible count; copies are compared after conversion (NaN equals NaN).
    """
    clean = check_offers(offered).where(F.col(KEY).isNotNull() & ~any_bad(PAYLOAD_AFTER_KEY))
    payload = F.struct(*[F.col(f"typed_{c}") for c in PAYLOAD_AFTER_KEY])
    return (
        clean.groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("offers"),
            F.count_distinct(payload).alias("distinct_payloads"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .where(F.col("distinct_payloads") >= 2)
    )


def late_arrival_summary(offered: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per UTC arrival date: rows, rows over ``late_after_hours`` late, early rows, worst lateness."""
    checked = check_offers(offered).where(F.col("typed_event_time").isNotNull())
    lateness = F.unix_micros("received_at") - F.unix_micros("typed_event_time")
    return (
        checked.select(utc_date("received_at").alias("arrival_date"), lateness.alias("late_us"))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("late_us") > late_after_hours * MICROS_PER_HOUR).alias("late_rows"),
            F.count_if(F.col("late_us") < 0).alias("early_rows"),
            (F.max("late_us") / F.lit(float(MICROS_PER_HOUR))).alias("max_lateness_hours"),
        )
    )
