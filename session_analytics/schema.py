"""Table layouts shared by every job.

The landing table, the curated table and the offered batches all carry the
same eleven event columns in the same order; everything here is derived from
that one list so the column order is written down exactly once.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven event columns, in landing order, with their typed form.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_id", T.StringType()),
    ("player_id", T.StringType()),
    ("session_id", T.StringType()),
    ("event_time", T.TimestampType()),
    ("game_id", T.StringType()),
    ("platform", T.StringType()),
    ("currency", T.StringType()),
    ("stake_amount", T.DoubleType()),
    ("session_duration_seconds", T.IntegerType()),
    ("is_deposit", T.BooleanType()),
    ("deposit_amount", T.DoubleType()),
]

EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_FIELDS]
EVENT_TYPES: dict[str, T.DataType] = dict(EVENT_FIELDS)

# Landing table: every column is required and event_id is the key.
EVENT_SCHEMA = T.StructType([T.StructField(n, t, nullable=False) for n, t in EVENT_FIELDS])

KEY = "event_id"
# Payload columns delivered as text that must convert to a typed value.
CONVERTED_COLUMNS = ["event_time", "stake_amount", "session_duration_seconds", "is_deposit", "deposit_amount"]

# Offered batch rows: delivery position plus the eleven payload columns as text.
OFFERED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("batch_seq", T.IntegerType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
    + [T.StructField(n, T.StringType(), True) for n in EVENT_COLUMNS]
)

# One row per processing attempt of a batch file.
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("attempt", T.IntegerType(), False),
        T.StructField("source_uri", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), True),
    ]
)

# Manifest status values.
COMMITTED, FAILED, STARTED, PENDING = "committed", "failed", "started", "pending"

# Published table layouts: the daily and retention tables order their columns differently.
DAILY_COLUMNS = [
    "player_id",
    "event_date",
    "sessions",
    "avg_stake_amount",
    "deposit_amount_total",
    "total_session_minutes",
]
RETENTION_COLUMNS = [
    "player_id",
    "event_date",
    "sessions",
    "total_session_minutes",
    "avg_stake_amount",
    "deposit_amount_total",
    "returned_next_day",
]

# Default names of the three published tables.
CURATED_TABLE = "curated_player_sessions"
DAILY_TABLE = "agg_player_daily_metrics"
RETENTION_TABLE = "cohort_retention_flags"

# Typed layout of the retention table (also the published daily rows plus the flag).
RETENTION_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("total_session_minutes", T.DoubleType()),
        T.StructField("avg_stake_amount", T.DoubleType()),
        T.StructField("deposit_amount_total", T.DoubleType()),
        T.StructField("returned_next_day", T.BooleanType()),
    ]
)
DAILY_SCHEMA = T.StructType([RETENTION_SCHEMA[c] for c in DAILY_COLUMNS])
