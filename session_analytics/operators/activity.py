"""Activity summaries over landed events: by day, game, platform, currency,
hour, week and player.

All are single hash aggregates with combinable functions, so each task reduces
its rows before the shuffle. Text keys are grouped exactly as delivered
(``usd`` and ``USD`` are separate currencies, ``Web`` and ``web`` separate
platforms); amounts are never converted between currencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from session_analytics.functions import aggregates as A
from session_analytics.functions.calendar import truncate_micros, utc_hour_of_day, week_start
from session_analytics.operators.metrics import with_event_date

HOUR_MICROS = 3_600_000_000


def daily_active_summary(events: DataFrame) -> DataFrame:
    """Per UTC day: distinct players, events, distinct sessions, stake and deposit totals."""
    return (
        with_event_date(events)
        .groupBy("event_date")
        .agg(
            A.distinct_count("player_id").alias("active_players"),
            A.rows().alias("events"),
            A.distinct_count("session_id").alias("sessions"),
            A.stake_total().alias("stake_total"),
            A.deposit_total().alias("deposit_total"),
        )
    )


def _by_key_and_day(events: DataFrame, key: str, sessions: bool = True) -> DataFrame:
    aggs = [A.rows().alias("events"), A.distinct_count("player_id").alias("players")]
    if sessions:
        aggs.append(A.distinct_count("session_id").alias("sessions"))
    aggs += [A.stake_total().alias("stake_total"), A.deposit_total().alias("deposit_total")]
    return with_event_date(events).groupBy(key, "event_date").agg(*aggs)


def game_daily_summary(events: DataFrame) -> DataFrame:
    """Per game id (exact text) and UTC day."""
    return _by_key_and_day(events, "game_id")


def platform_daily_summary(events: DataFrame) -> DataFrame:
    """Per platform (exact text) and UTC day."""
    return _by_key_and_day(events, "platform")


def currency_daily_totals(events: DataFrame) -> DataFrame:
    """Per currency code (exact text) and UTC day; amounts stay in their own currency."""
    return _by_key_and_day(events, "currency", sessions=False).select(
        "currency", "event_date", "events", "players", "stake_total", "deposit_total"
    )


def deposit_conversion_daily(events: DataFrame) -> DataFrame:
    """Per UTC day: active players, players with a deposit event, and their share."""
    return (
        with_event_date(events)
        .groupBy("event_date")
        .agg(
            A.distinct_count("player_id").alias("active_players"),
            F.count_distinct(F.when(F.col("is_deposit"), F.col("player_id"))).alias("depositing_players"),
        )
        .withColumn("deposit_rate", F.col("depositing_players") / F.col("active_players"))
    )


def hour_of_day_profile(events: DataFrame) -> DataFrame:
    """Per UTC hour of day over all dates: events, distinct players, stake total."""
    return (
        events.withColumn("hour_of_day", utc_hour_of_day("event_time"))
        .groupBy("hour_of_day")
        .agg(A.rows().alias("events"), A.distinct_count("player_id").alias("players"), A.stake_total().alias("stake_total"))
    )


def hourly_game_activity(events: DataFrame) -> DataFrame:
    """Per game and UTC clock hour [h, h+1)."""
    return (
        events.withColumn("window_start", truncate_micros("event_time", HOUR_MICROS))
        .groupBy("game_id", "window_start")
        .agg(A.rows().alias("events"), A.distinct_count("player_id").alias("players"), A.stake_total().alias("stake_total"))
    )


def sliding_hour_stake_totals(events: DataFrame, length: str = "60 minutes", slide: str = "15 minutes") -> DataFrame:
    """Per game, windows of ``length`` starting every ``slide`` (UTC aligned): events and stake total."""
    return (
        events.groupBy("game_id", F.window("event_time", length, slide).alias("w"))
        .agg(A.rows().alias("events"), A.stake_total().alias("stake_total"))
        .select("game_id", F.col("w.start").alias("window_start"), "events", "stake_total")
    )


def weekly_player_metrics(events: DataFrame) -> DataFrame:
    """Per player and ISO week (Monday start, UTC)."""
    return (
        with_event_date(events)
        .withColumn("week_start", week_start("event_date"))
        .groupBy("player_id", "week_start")
        .agg(
            A.distinct_count("event_date").cast("int").alias("active_days"),
            A.distinct_count("session_id").alias("sessions"),
            A.rows().alias("events"),
            A.minutes(A.session_seconds()).alias("total_session_minutes"),
            A.mean_stake().alias("avg_stake_amount"),
            A.deposit_total().alias("deposit_amount_total"),
        )
    )


def player_lifetime_summary(events: DataFrame) -> DataFrame:
    """One row per player over their whole history."""
    return (
        with_event_date(events)
        .groupBy("player_id")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            A.distinct_count("event_date").cast("int").alias("active_days"),
            A.rows().alias("events"),
            A.distinct_count("session_id").alias("sessions"),
            A.stake_total().alias("stake_total"),
            A.deposit_total().alias("deposit_total"),
            A.deposit_events().alias("deposit_events"),
        )
    )


def first_deposit_per_player(events: DataFrame) -> DataFrame:
    """Each player's earliest deposit event (ties by smallest event id)."""
    first = F.min(F.struct("event_time", "event_id", "deposit_amount")).alias("d")
    return (
        events.where(F.col("is_deposit"))
        .groupBy("player_id")
        .agg(first)
        .select("player_id", "d.event_id", "d.event_time", "d.deposit_amount")
    )


def top_players_by_daily_stake(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` players with the highest stake total per UTC day (NaN stakes skipped).

    The rank filter lets Spark cut each task's candidates to ``k`` per day before
    the shuffle, so a day with many players never reaches one task whole.
    """
    clean = F.when(F.isnan("stake_amount"), F.lit(0.0)).otherwise(F.col("stake_amount"))
    per_player = (
        with_event_date(events)
        .groupBy("event_date", "player_id")
        .agg(F.coalesce(F.sum(clean), F.lit(0.0)).alias("stake_total"))
    )
    # Sums of doubles differ in their last digits with the order of rows; rounding makes ties of equal totals.
    w = Window.partitionBy("event_date").orderBy(F.round("stake_total", 6).desc(), F.asc("player_id"))
    return (
        per_player.withColumn("stake_rank", F.row_number().over(w))
        .where(F.col("stake_rank") <= k)
        .select("event_date", F.col("stake_rank").cast("int"), "player_id", "stake_total")
    )


def _main_value(events: DataFrame, key: str, count_name: str) -> DataFrame:
    """Per player: distinct values of ``key``, total rows, and the most frequent value (ties by smallest)."""
    per_value = events.groupBy("player_id", key).agg(A.rows().alias("n"))
    return per_value.groupBy("player_id").agg(
        F.count(F.col(key)).alias(count_name),
        F.sum("n").alias("events"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col(key).alias("value"))).alias("top"),
    )


def mixed_currency_players(events: DataFrame) -> DataFrame:
    """Players whose events carry two or more currency codes (exact text)."""
    return (
        _main_value(events.where(F.col("currency").isNotNull()), "currency", "currencies")
        .where(F.col("currencies") >= 2)
        .select("player_id", "currencies", "events", F.col("top.value").alias("main_currency"))
    )


def player_game_mix(events: DataFrame) -> DataFrame:
    """Per player: distinct games, the game with most events (ties by smallest id), and totals."""
    return _main_value(events, "game_id", "games").select(
        "player_id",
        "games",
        F.col("top.value").alias("top_game"),
        (-F.col("top.neg_n")).alias("top_game_events"),
        "events",
    )


def out_of_range_events(
    events: DataFrame,
    stake_range: tuple[float, float] = (0.50, 50.00),
    duration_range: tuple[int, int] = (60, 7200),
    deposit_range: tuple[float, float] = (5.00, 200.00),
) -> DataFrame:
    """Events whose stake, duration or deposit falls outside the generator's ranges (inclusive)."""
    stake, dur, dep = F.col("stake_amount"), F.col("session_duration_seconds"), F.col("deposit_amount")
    stake_out = F.isnan(stake) | ~stake.between(*stake_range)
    duration_out = ~dur.between(*duration_range)
    deposit_out = F.when(
        F.col("is_deposit"), F.isnan(dep) | ~dep.between(*deposit_range)
    ).otherwise(F.isnan(dep) | (dep != 0))
    return (
        events.select(
            "event_id",
            F.coalesce(stake_out, F.lit(True)).alias("stake_out"),
            F.coalesce(duration_out, F.lit(True)).alias("duration_out"),
            F.coalesce(deposit_out, F.lit(True)).alias("deposit_out"),
        )
        .where(F.col("stake_out") | F.col("duration_out") | F.col("deposit_out"))
    )


def daily_player_currency_metrics(events: DataFrame) -> DataFrame:
    """Daily player metrics kept apart per currency code, so no amount is added across currencies."""
    return (
        with_event_date(events)
        .groupBy("player_id", "event_date", "currency")
        .agg(
            A.distinct_count("session_id").alias("sessions"),
            A.rows().alias("events"),
            A.stake_total().alias("stake_total"),
            A.mean_stake().alias("avg_stake_amount"),
            A.deposit_total().alias("deposit_amount_total"),
        )
    )


def inconsistent_session_durations(events: DataFrame) -> DataFrame:
    """Sessions whose events disagree on the session length they repeat."""
    return (
        events.groupBy("session_id")
        .agg(
            A.rows().alias("events"),
            A.distinct_count("session_duration_seconds").alias("durations"),
            F.min("session_duration_seconds").alias("min_duration_seconds"),
            F.max("session_duration_seconds").alias("max_duration_seconds"),
        )
        .where(F.col("durations") >= 2)
    )
