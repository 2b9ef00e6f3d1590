"""Reproducible synthetic player events, generated as a Spark job.

Row ``i`` of ``players * days * per_day`` rows is player ``(i div per_day)
mod players`` on day ``i div (players * per_day)`` counted back from the
anchor date, in slot ``i mod per_day``. Every random draw is a uniform value
in [0, 1) taken from the first 32 bits of an MD5 of (seed, field, calendar
date, player, slot), so the rows depend only on their identity: the same
seed and anchor give the same rows under any partitioning, and a later run
with a later anchor produces new event ids instead of repeating today's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from session_analytics.schema import EVENT_COLUMNS, EVENT_TYPES

# Value lists of the event source (games, platforms and currencies it emits).
GAME_IDS = ["slots_sunburst", "blackjack_ace", "roulette_classic"]
PLATFORMS = ["web", "mobile_ios", "mobile_android"]
CURRENCIES = ["USD", "CAD"]
# Value ranges of the event source.
STAKE_RANGE = (0.50, 50.00)
DURATION_RANGE = (60, 7200)
DEPOSIT_PROBABILITY = 0.35
DEPOSIT_RANGE = (5.00, 200.00)


def _digest(seed: int, name: str) -> Column:
    return F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(name), F.col("_date").cast("string"),
                             F.col("_player").cast("string"), F.col("_slot").cast("string")))


def _uniform(seed: int, name: str) -> Column:
    """Uniform value in [0, 1) from the first 8 hex digits of the field's digest."""
    return F.conv(F.substring(_digest(seed, name), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def _uuid(seed: int, name: str) -> Column:
    h = _digest(seed, name)
    parts = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
             F.substring(h, 21, 12)]
    return F.concat_ws("-", *parts)


def _amount(u: Column, lo: float, hi: float) -> Column:
    return F.bround(F.lit(lo) + u * F.lit(hi - lo), 2)


def _pick(u: Column, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))


def synthetic_events(
    spark: SparkSession,
    players: int,
    days: int,
    per_day: int,
    seed: int = 42,
    anchor: dt.date | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``players * days * per_day`` typed events for players ``player_0`` .. ``player_{n-1}``,
    ``per_day`` per player on each UTC date from ``anchor - days + 1`` to ``anchor``.

    Any count of zero or less gives no rows. ``anchor`` defaults to today's UTC date.
    """
    total = max(players, 0) * max(days, 0) * max(per_day, 0)
    anchor = anchor or dt.datetime.now(dt.timezone.utc).date()
    anchor_day = (anchor - dt.date(1970, 1, 1)).days
    base = spark.range(0, total, numPartitions=partitions) if partitions else spark.range(0, total)
    if total == 0:
        base = spark.range(0, 0)
    per_player_day = max(per_day, 1)
    per_calendar_day = max(players * per_day, 1)
    rows = base.select(
        "id",
        (F.lit(anchor_day) - F.expr(f"id div {per_calendar_day}")).cast("int").alias("_day"),
        F.pmod(F.expr(f"id div {per_player_day}"), F.lit(max(players, 1))).alias("_player"),
        F.pmod(F.col("id"), F.lit(per_player_day)).alias("_slot"),
    ).withColumn("_date", F.date_from_unix_date("_day"))
    second = F.floor(_uniform(seed, "second") * 86400).cast("long")
    is_deposit = _uniform(seed, "deposit") < F.lit(DEPOSIT_PROBABILITY)
    lo_d, hi_d = DURATION_RANGE
    out = rows.select(
        _uuid(seed, "event").alias("event_id"),
        F.concat(F.lit("player_"), F.col("_player").cast("string")).alias("player_id"),
        _uuid(seed, "session").alias("session_id"),
        F.timestamp_seconds(F.col("_day").cast("long") * 86400 + second).alias("event_time"),
        _pick(_uniform(seed, "game"), GAME_IDS).alias("game_id"),
        _pick(_uniform(seed, "platform"), PLATFORMS).alias("platform"),
        _pick(_uniform(seed, "currency"), CURRENCIES).alias("currency"),
        _amount(_uniform(seed, "stake"), *STAKE_RANGE).alias("stake_amount"),
        (F.lit(lo_d) + F.floor(_uniform(seed, "duration") * (hi_d - lo_d + 1))).cast("int").alias(
            "session_duration_seconds"
        ),
        is_deposit.alias("is_deposit"),
        F.when(is_deposit, _amount(_uniform(seed, "deposit_amount"), *DEPOSIT_RANGE)).otherwise(F.lit(0.0)).alias(
            "deposit_amount"
        ),
        F.col("id").alias("_row"),
    )
    return out.select(*[F.col(c).cast(EVENT_TYPES[c]).alias(c) for c in EVENT_COLUMNS], "_row")


def ingest_synthetic(
    spark: SparkSession,
    landing_path: str,
    players: int,
    days: int,
    per_day: int,
    seed: int = 42,
    anchor: dt.date | None = None,
    rows_per_commit: int = 500,
) -> list[tuple[int, int]]:
    """Generate events and append the new ones to the landing table in committed chunks.

    Chunks are consecutive ranges of ``rows_per_commit`` generated rows; the
    new rows are found once for all chunks, then each chunk is one append job,
    so a failure keeps earlier chunks and a rerun adds nothing already landed.
    Returns (rows offered, rows inserted) per chunk.
    """
    from session_analytics.sources.landing_store import append_new_in_chunks

    if rows_per_commit < 1:
        raise ValueError("rows_per_commit must be at least 1")
    events = synthetic_events(spark, players, days, per_day, seed, anchor)
    chunked = events.withColumn("_chunk", F.expr(f"_row div {rows_per_commit}")).drop("_row")
    return [(o, i) for _, o, i in append_new_in_chunks(spark, chunked, "_chunk", landing_path)]
