"""Jobs that correct what has landed, and the published tables with it.

Each works on its own copy of the folder's landing table, held as a table that
can take rows back, with the daily and retention tables published from it. It
returns what its description says, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from session_analytics.operators import corrections as C
from session_analytics.operators import publish as P
from session_analytics.operators.curate import curate
from session_analytics.operators.metrics import retention_table, with_event_date
from session_analytics.schema import DAILY_COLUMNS, DAILY_SCHEMA, EVENT_SCHEMA, RETENTION_SCHEMA
from session_analytics.session import prepare, work_path
from session_analytics.sources.landing_table import LandingTable
from session_analytics.sources.tables import landed_events, manifest, offered_events
from session_analytics.sources.warehouse import write_partitions


def landing_table(spark: SparkSession, folder: str) -> LandingTable:
    """A copy of the folder's landing table that can take rows back."""
    table = LandingTable(spark, work_path(spark, "landing-table"))
    table.events.append(landed_events(spark, folder))
    return table


def published_from(table: LandingTable) -> tuple[str, str]:
    """Folders of a daily and a retention table with all that the landing table holds."""
    daily, retention = work_path(table.spark, "published-daily"), work_path(table.spark, "published-retention")
    write_partitions(retention_table(curate(table.events.read())), retention, "event_date")
    write_partitions(P.read_published(table.spark, retention).select(*DAILY_COLUMNS), daily, "event_date")
    return daily, retention


def withdraw_faulty_batches(spark: SparkSession, folder: str, faulty: str = "batch_id % 10 = 0") -> DataFrame:
    """Withdraw the batches that meet a condition, land later good copies instead, and correct the published tables; returns the landing table."""
    prepare(spark)
    table, offered = landing_table(spark, folder), offered_events(spark, folder)
    daily, retention = published_from(table)
    C.withdraw_batches(table, offered.where(faulty), offered, manifest(spark, folder))
    P.publish_changes(table, daily, retention)
    return table.events.read()


def repair_rerun_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Remove events that a rerun landed again under new ids and correct the published tables; returns the player-days this changes."""
    prepare(spark)
    table = landing_table(spark, folder)
    daily, retention = published_from(table)
    report = C.remove_rerun_copies(table)
    P.publish_changes(table, daily, retention)
    return report


def erase_players(spark: SparkSession, folder: str, players: tuple[str, ...] = ("player_7",)) -> DataFrame:
    """Erase players from the landing table and all published tables and keep them out; returns the landing table."""
    prepare(spark)
    table = landing_table(spark, folder)
    daily, retention = published_from(table)
    curated = work_path(spark, "published-curated")
    write_partitions(with_event_date(curate(table.events.read())), curated, "event_date")
    digests = C.erase_players(table, spark.createDataFrame([(p,) for p in players], "player_id string"))
    dated = StructType([*EVENT_SCHEMA, DAILY_SCHEMA["event_date"]])
    for path, schema in ((curated, dated), (daily, DAILY_SCHEMA), (retention, RETENTION_SCHEMA)):
        P.remove_players(spark, path, schema, digests)
    return table.events.read()
