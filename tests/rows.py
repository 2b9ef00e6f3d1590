"""Small input tables built by the tests (all values are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from session_analytics.schema import EVENT_COLUMNS

TEXT_EVENT_DDL = ", ".join(f"{c} string" for c in EVENT_COLUMNS)


def one_player_two_days(spark: SparkSession) -> DataFrame:
    """Three events of one player over two days; the time is text, the rest typed."""
    rows = [
        ("e1", "p1", "s1", "2026-01-01T10:00:00Z", "slots_sunburst", "web", "USD", 10.0, 600, True, 50.0),
        ("e2", "p1", "s2", "2026-01-01T12:00:00Z", "slots_sunburst", "web", "USD", 5.0, 300, False, 0.0),
        ("e3", "p1", "s3", "2026-01-02T09:00:00Z", "slots_sunburst", "web", "USD", 7.5, 420, True, 20.0),
    ]
    schema = (
        "event_id string, player_id string, session_id string, event_time string, game_id string, "
        "platform string, currency string, stake_amount double, session_duration_seconds bigint, "
        "is_deposit boolean, deposit_amount double"
    )
    return spark.createDataFrame(rows, schema)


def edge_cases(spark: SparkSession) -> DataFrame:
    """Every column as text; deliberately unreadable values are made up for the test."""
    rows = [
        ("x1", "a", "s1", "2024-02-28T23:59:59Z", "g", "web", "USD", "1.0", "60", "true", "10.0"),
        ("x2", "a", "s1", "2024-02-28T08:00:00Z", "g", "web", "CAD", "3.0", "90", "false", "99.0"),
        ("x3", "a", "s1", "2024-02-28T19:30:00-05:00", "g", "web", "USD", "4.0", "120", "maybe", "7.0"),
        ("x4", "a", "s2", "2024-03-02T00:00:00Z", "g", "web", "USD", "abc", "30", "true", None),
        ("x5", "b", "s3", "junk", "g", "web", "USD", "1.0", "60", "false", "0.0"),
        ("x6", "b", "s4", "2024-03-01T12:00:00Z", "g", "web", "USD", "NaN", "12.7", "yes", "5.0"),
    ]
    return spark.createDataFrame(rows, TEXT_EVENT_DDL)


def offered(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Offered text rows: (batch_id, batch_seq, then the eleven payload values as text)."""
    ddl = "batch_id bigint, batch_seq int, " + TEXT_EVENT_DDL
    df = spark.createDataFrame(rows, ddl)
    from pyspark.sql import functions as F

    return df.select("batch_id", "batch_seq", F.current_timestamp().alias("received_at"), *EVENT_COLUMNS)


def good_offer(batch_id: int, seq: int, event_id: str, stake: str = "1.50", day: str = "2025-10-06",
               player: str = "player_1") -> tuple:
    return (batch_id, seq, event_id, player, f"s-{event_id}", f"{day}T10:00:00Z", "slots_neon_vault", "web",
            "USD", stake, "600", "false", "0")
