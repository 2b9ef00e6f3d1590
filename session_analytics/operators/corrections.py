"""Taking events back out of a landing table: faulty batches, copies left by a rerun, and players to erase.

Each correction can be repeated: done again it changes nothing, and after a
stop it finishes what is left. Published tables follow through
:func:`session_analytics.operators.publish.publish_changes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from session_analytics.functions import aggregates as A
from session_analytics.functions.calendar import utc_date
from session_analytics.operators.duplicates import PAYLOAD, duplicate_landed_events
from session_analytics.operators.landing import accepted_offers
from session_analytics.schema import EVENT_COLUMNS, KEY
from session_analytics.session import staged
from session_analytics.sources.landing_store import committed_batches
from session_analytics.sources.landing_table import LandingTable, player_digest


def withdraw_batches(table: LandingTable, batches: DataFrame, offered: DataFrame, manifest: DataFrame) -> int:
    """Take out the events that came from the given batches (``batch_id``); returns how many landed events changed.

    An event came from the first committed and valid batch that offers it. If such a batch that isn't
    withdrawn offers it too, the event lands again with the values of its first copy there. The batches
    are noted first, so no later ingest lands them.
    """
    batches = staged(batches.select("batch_id").distinct(), "batches-to-withdraw")
    known = table.withdrawn.read()
    earlier = known.join(batches, "batch_id", "left_anti")
    fresh = batches.join(known, "batch_id", "left_anti")
    if not fresh.isEmpty():
        table.withdrawn.append(fresh)

    sources = offered.join(committed_batches(manifest), "batch_id", "left_semi").join(earlier, "batch_id", "left_anti")
    offers = accepted_offers(sources).join(batches.withColumn("faulty", F.lit(True)), "batch_id", "left")
    offers = offers.join(offers.where("faulty").select(KEY).distinct(), KEY, "left_semi")
    copy = F.struct("batch_id", "batch_seq", *PAYLOAD)
    first = offers.groupBy(KEY).agg(F.min(F.struct("batch_id", "faulty")).alias("source"), F.min(F.when(F.col("faulty").isNull(), copy)).alias("good"))
    first = first.where("source.faulty").select(KEY, "good")
    landed = table.events.read().select(KEY, F.struct(*PAYLOAD).alias("landed")).join(first, KEY)
    same = F.col("good").isNotNull()
    for c in PAYLOAD:
        same = same & F.col(f"landed.{c}").eqNullSafe(F.col(f"good.{c}"))
    wrong = staged(landed.where(~same).select(KEY, "good"), "events-to-withdraw")
    number = wrong.count()
    if number:
        again = wrong.where("good is not null").select(KEY, *[F.col(f"good.{c}").alias(c) for c in PAYLOAD])
        table.change(wrong.select(KEY), again.select(*EVENT_COLUMNS))
    return number


def remove_rerun_copies(table: LandingTable) -> DataFrame:
    """Remove events that are in the table under another, smaller id too; returns the player-days that lost any.

    For each: how many events went, and its minutes, mean stake and deposits before and after.
    """
    events = table.events.read()
    gone = staged(duplicate_landed_events(events).where(F.col(KEY) != F.col("kept_event_id")).select(KEY), "rerun-copies")
    # What the removal changes is kept before anything goes.
    report = staged(removal_effect(events, gone), "removal-effect")
    if not gone.isEmpty():
        table.change(gone)
    return report


def removal_effect(events: DataFrame, gone: DataFrame) -> DataFrame:
    """Metrics of the player-days that lose events, with all their events and without those in ``gone``."""
    dated = events.withColumn("event_date", utc_date("event_time"))
    days = dated.join(gone, KEY, "left_semi").select("player_id", "event_date").distinct()
    rows = dated.join(days, ["player_id", "event_date"], "left_semi").join(gone.withColumn("goes", F.lit(True)), KEY, "left")
    stays = F.col("goes").isNull()
    deposit = F.when(F.col("is_deposit"), F.col("deposit_amount")).otherwise(0.0)
    seconds = F.col("session_duration_seconds").cast("long")
    return rows.groupBy("player_id", "event_date").agg(
        F.count("goes").alias("removed_events"),
        A.minutes(F.sum(seconds)).alias("minutes_before"),
        A.minutes(F.sum(F.when(stays, seconds))).alias("minutes_after"),
        F.avg("stake_amount").alias("avg_stake_before"),
        F.avg(F.when(stays, F.col("stake_amount"))).alias("avg_stake_after"),
        F.sum(deposit).alias("deposit_total_before"),
        F.sum(F.when(stays, deposit)).alias("deposit_total_after"),
    )


def erase_players(table: LandingTable, players: DataFrame) -> DataFrame:
    """Remove the players (``player_id``) from the table's files and keep them out; returns their digests.

    Case and outer spaces of an id don't count. Rows set aside and notes of their player-days go too.
    Published tables are cleared by :func:`session_analytics.operators.publish.remove_players`.
    """
    digests = staged(players.where("player_id is not null").select(player_digest().alias("digest")).distinct(), "players-to-erase")
    fresh = digests.join(table.erased.read(), "digest", "left_anti")
    if not fresh.isEmpty():
        table.erased.append(fresh)
    for part in (table.events, table.quarantine, table.changed):
        spelt = part.read().select("player_id").distinct().join(digests, player_digest() == F.col("digest"), "left_semi")
        part.replace(staged(spelt, "spellings-of-players"))
    return digests
