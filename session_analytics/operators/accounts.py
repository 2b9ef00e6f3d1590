"""Player accounts linked by shared session ids, directly or through other accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from session_analytics.operators.components import components


def linked_player_accounts(events: DataFrame) -> DataFrame:
    """Per player linked to another: the smallest player id of the group, and how many accounts it has.

    Each account of a session is linked to the session's smallest one only, so a session shared by
    many accounts gives one link for each, not one for each pair.
    """
    seen = events.where("session_id is not null and player_id is not null").select("session_id", "player_id").distinct()
    shared = seen.groupBy("session_id").agg(F.min("player_id").alias("first"), F.max("player_id").alias("last")).where("first != last")
    links = seen.join(shared, "session_id").where("player_id != first").select(F.col("player_id").alias("a"), F.col("first").alias("b"))
    groups = components(links)
    sizes = groups.groupBy("root").agg(F.count("*").alias("accounts"))
    return groups.join(sizes, "root").select(F.col("node").alias("player_id"), F.col("root").alias("group_id"), "accounts")
