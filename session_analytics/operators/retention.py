"""Retention, streaks and calendars built on player-days.

Everything here first reduces events to distinct (player, UTC day) pairs. A
player has at most one such row per calendar day, so windows partitioned by
player are bounded by the span of the calendar however many events a hot
player produces. Global quantities (first and last day of the data) enter as
scalar subqueries, never through a join with every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from session_analytics.functions.calendar import week_start
from session_analytics.operators.metrics import next_day_active, player_days, with_event_date


def _by_player(order: str = "event_date") -> Window:
    return Window.partitionBy("player_id").orderBy(F.unix_date(F.col(order)))


def daily_retention_rate(events: DataFrame) -> DataFrame:
    """Per UTC day: active players, those also active the next day, and their share."""
    flagged = player_days(events).withColumn("back", next_day_active())
    return (
        flagged.groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("active_players"), F.count_if("back").alias("returned_players"))
        .withColumn("retention_rate", F.col("returned_players") / F.col("active_players"))
    )


def cohort_retention_matrix(events: DataFrame) -> DataFrame:
    """Players grouped by first active day; how many are active N days later.

    Offsets run from 0 to the last day of the data, including offsets with
    nobody active.
    """
    days = player_days(events).where(F.col("player_id").isNotNull())
    with_cohort = days.withColumn(
        "cohort_date", F.min("event_date").over(Window.partitionBy("player_id"))
    ).withColumn("day_offset", F.datediff("event_date", "cohort_date"))
    active = with_cohort.groupBy("cohort_date", "day_offset").agg(F.count(F.lit(1)).alias("active_players"))
    last_day = days.select(F.max("event_date")).scalar()
    cohorts = active.where(F.col("day_offset") == 0).select(
        "cohort_date", F.col("active_players").alias("cohort_players")
    )
    grid = cohorts.select(
        "cohort_date",
        "cohort_players",
        F.explode(F.sequence(F.lit(0), F.datediff(last_day, F.col("cohort_date")))).alias("day_offset"),
    )
    return (
        grid.join(active, ["cohort_date", "day_offset"], "left")
        .select(
            "cohort_date",
            F.col("day_offset").cast("int"),
            "cohort_players",
            F.coalesce("active_players", F.lit(0)).cast("long").alias("active_players"),
        )
        .withColumn("retention_rate", F.col("active_players") / F.col("cohort_players"))
    )


def calendar(days: DataFrame) -> DataFrame:
    """Every calendar date from the first to the last ``event_date`` of ``days``."""
    bounds = days.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("event_date")).where(
        F.col("event_date").isNotNull()
    )


def rolling_7day_active_players(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Per calendar day (idle days included): players active that day and in the
    ``window_days`` days ending that day.

    A player active on day d counts for days d .. d+window_days-1. Instead of
    exploding every player-day into ``window_days`` rows, each player-day adds
    the part of that interval not already covered by the player's previous
    active day (the intervals are disjoint), as +1/-1 marks summed along the
    calendar: the work is one row per player-day whatever the window length.
    """
    days = player_days(events).where(F.col("player_id").isNotNull())
    prev = F.lag("event_date").over(_by_player())
    marks = (
        days.withColumn("prev", prev)
        .withColumn(
            "cover_from",
            F.when(F.col("prev").isNull(), F.col("event_date")).otherwise(
                F.greatest(F.col("event_date"), F.date_add("prev", window_days))
            ),
        )
        .withColumn("cover_to", F.date_add("event_date", window_days))
        .where(F.col("cover_from") < F.col("cover_to"))
        .select(
            F.explode(
                F.array(
                    F.struct(F.col("cover_from").alias("event_date"), F.lit(1).alias("delta")),
                    F.struct(F.col("cover_to").alias("event_date"), F.lit(-1).alias("delta")),
                )
            ).alias("m")
        )
        .groupBy(F.col("m.event_date").alias("event_date"))
        .agg(F.sum("m.delta").alias("delta"))
    )
    daily = days.groupBy("event_date").agg(F.count(F.lit(1)).alias("daily_players"))
    # One row per calendar day: the running sum runs over the calendar, not over events.
    running = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar(days)
        .join(daily, "event_date", "left")
        .join(marks, "event_date", "left")
        .select(
            "event_date",
            F.coalesce("daily_players", F.lit(0)).cast("long").alias("daily_players"),
            F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("weekly_players"),
        )
    )


def days_since_previous_visit(events: DataFrame) -> DataFrame:
    """Per player and active day: the previous active day and the gap in days."""
    return (
        player_days(events)
        .withColumn("previous_date", F.lag("event_date").over(_by_player()))
        .withColumn("gap_days", F.datediff("event_date", "previous_date").cast("int"))
    )


def return_within_days(events: DataFrame, horizon: int = 7) -> DataFrame:
    """Per player and active day: back within ``horizon`` days, and after how many."""
    nxt = F.lead("event_date").over(_by_player())
    gap = F.datediff(F.col("next_date"), F.col("event_date"))
    return (
        player_days(events)
        .withColumn("next_date", nxt)
        .withColumn("days_to_return", F.when(gap <= horizon, gap).cast("int"))
        .select(
            "player_id",
            "event_date",
            F.col("days_to_return").isNotNull().alias(f"returned_within_{horizon}_days"),
            "days_to_return",
        )
    )


def active_day_streaks(events: DataFrame) -> DataFrame:
    """Each player's maximal runs of consecutive active days."""
    island = F.unix_date("event_date") - F.row_number().over(_by_player())
    return (
        player_days(events)
        .withColumn("island", island)
        .groupBy("player_id", "island")
        .agg(
            F.min("event_date").alias("streak_start"),
            F.max("event_date").alias("streak_end"),
            F.count(F.lit(1)).cast("int").alias("days"),
        )
        .drop("island")
    )


def longest_streak_per_player(events: DataFrame) -> DataFrame:
    """Per player: the longest streak (earliest on ties) and the number of streaks."""
    best = F.min(F.struct((-F.col("days")).alias("neg_days"), F.col("streak_start"))).alias("best")
    return (
        active_day_streaks(events)
        .groupBy("player_id")
        .agg(best, F.count(F.lit(1)).cast("int").alias("streaks"))
        .select(
            "player_id",
            (-F.col("best.neg_days")).cast("int").alias("longest_days"),
            F.col("best.streak_start").alias("streak_start"),
            "streaks",
        )
    )


def dense_player_calendar(events: DataFrame) -> DataFrame:
    """Every day from each player's first to last active day; idle days are zero."""
    per_day = (
        with_event_date(events)
        .groupBy("player_id", "event_date")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions"))
    )
    spans = per_day.groupBy("player_id").agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    grid = spans.select("player_id", F.explode(F.sequence("lo", "hi")).alias("event_date"))
    return grid.join(per_day, ["player_id", "event_date"], "left").select(
        "player_id",
        "event_date",
        F.col("events").isNotNull().alias("active"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
    )


def weekly_retention_rate(events: DataFrame) -> DataFrame:
    """Per ISO week (Monday start): active players and those active again the following week."""
    weeks = (
        player_days(events)
        .where(F.col("player_id").isNotNull())
        .select("player_id", week_start("event_date").alias("week_start"))
        .distinct()
    )
    w = Window.partitionBy("player_id").orderBy(F.unix_date("week_start")).rangeBetween(7, 7)
    return (
        weeks.withColumn("back", F.count(F.lit(1)).over(w) > 0)
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("active_players"), F.count_if("back").alias("returned_players"))
        .withColumn("retention_rate", F.col("returned_players") / F.col("active_players"))
    )


def weekly_player_lifecycle(events: DataFrame) -> DataFrame:
    """Each week's active players as new, kept from the week before or returned after a break, and those lost since the week before.

    Weeks start on Monday. Every week from the first to the last has a row, idle ones too. Rows without a player or a time don't count.
    """
    weeks = (
        player_days(events)
        .where("player_id is not null and event_date is not null")
        .select("player_id", week_start("event_date").alias("week_start"))
        .distinct()
    )
    w = Window.partitionBy("player_id").orderBy("week_start")
    gap = F.date_diff("week_start", F.lag("week_start").over(w))
    leaves = ~F.date_diff(F.lead("week_start").over(w), "week_start").eqNullSafe(7)
    marked = weeks.select("week_start", gap.alias("gap"), leaves.alias("leaves"))
    counts = marked.groupBy("week_start").agg(
        F.count("*").alias("active_players"),
        F.count_if(F.col("gap").isNull()).alias("new_players"),
        F.count_if(F.col("gap") == 7).alias("kept_players"),
        F.count_if(F.col("gap") > 7).alias("returned_players"),
        F.count_if("leaves").alias("leaving"),
    )
    # From here on there is one row for each week. Players who leave after a week are lost in the next one.
    span = counts.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week_start"))
    lost = counts.select(F.date_add("week_start", 7).alias("week_start"), F.col("leaving").alias("lost_players"))
    return calendar.join(counts.drop("leaving"), "week_start", "left").join(lost, "week_start", "left").fillna(0)
