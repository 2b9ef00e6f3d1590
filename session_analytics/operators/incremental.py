"""What landing new rows changes in the published player-day tables.

Only player-days touched by new events can change their metrics, and only the
day before each can change its next-day flag. These helpers find those days
from the new rows and the landed table, using distinct player-day keys on
both sides so the joins move one small row per player-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from session_analytics.operators.metrics import player_days


def changed_player_days(new_rows: DataFrame, landed: DataFrame) -> DataFrame:
    """Player-days of new rows, marked ``new`` when the landed table had no event there."""
    before = player_days(landed).withColumn("seen", F.lit(True))
    return (
        player_days(new_rows)
        .join(before, ["player_id", "event_date"], "left")
        .select(
            "player_id",
            "event_date",
            F.when(F.col("seen"), F.lit("changed")).otherwise(F.lit("new")).alias("change"),
        )
    )


def flipped_retention_flags(new_rows: DataFrame, landed: DataFrame) -> DataFrame:
    """Landed player-days whose next-day flag turns true once ``new_rows`` land.

    A day flips when the player had no activity the next day before, and the
    new rows bring some.
    """
    before = player_days(landed)
    new_days = player_days(new_rows).join(before, ["player_id", "event_date"], "left_anti")
    candidates = new_days.select("player_id", F.date_sub("event_date", 1).alias("event_date"))
    return candidates.join(before, ["player_id", "event_date"], "left_semi")


def affected_player_days(new_rows: DataFrame) -> DataFrame:
    """Player-days whose published rows may change: each new day and the day before it."""
    days = player_days(new_rows)
    return days.union(days.select("player_id", F.date_sub("event_date", 1).alias("event_date"))).distinct()
