"""Jobs that land, write and publish tables.

Each job works on its own copy of the tables it changes, under a fresh folder
in the shared checkpoint folder, and returns what the target holds afterwards
(read back from storage, not the DataFrame it wrote).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from session_analytics.functions.calendar import utc_date
from session_analytics.operators import curate as C
from session_analytics.operators import metrics as M
from session_analytics.operators import publish as P
from session_analytics.schema import CURATED_TABLE, DAILY_COLUMNS, DAILY_TABLE, EVENT_COLUMNS, RETENTION_TABLE
from session_analytics.session import prepare, work_path
from session_analytics.sources import landing_store as LS
from session_analytics.sources.synthetic import ingest_synthetic
from session_analytics.sources.tables import LANDED, landed_events, manifest, offered_events, table_path
from session_analytics.sources.warehouse import Target, read_target, write_partitions, write_table

# Whole-table jobs commit whole batches of about this many rows at once; a failure costs at most the work on these.
ROWS_PER_COMMIT = 500_000


def _copy(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def landing_copy(spark: SparkSession, folder: str) -> str:
    """A writable copy of the landing table to run a job against."""
    return _copy(landed_events(spark, folder), work_path(spark, "landing"))


def ensure_landing_table(spark: SparkSession, folder: str) -> DataFrame:
    """Make sure the landing table exists; an existing one is left exactly as it is."""
    prepare(spark)
    return LS.ensure_landing_table(spark, table_path(folder, LANDED))


def overwrite_warehouse_table(spark: SparkSession, folder: str, target: Target | None = None) -> DataFrame:
    """Daily metrics written twice in overwrite mode; the target holds them once."""
    prepare(spark)
    target = target or Target(path=work_path(spark, "warehouse-daily"))
    target.validate()
    daily = M.daily_metrics(C.curate(landed_events(spark, folder)))
    write_table(daily, target, "overwrite")
    write_table(daily, target, "overwrite")
    return read_target(spark, target).select(*DAILY_COLUMNS)


def append_warehouse_table(spark: SparkSession, folder: str, target: Target | None = None) -> DataFrame:
    """Curated events appended twice to an empty target; both copies stay."""
    prepare(spark)
    target = target or Target(path=work_path(spark, "warehouse-curated"))
    target.validate()
    curated = C.curate(landed_events(spark, folder))
    write_table(curated, target, "append")
    write_table(curated, target, "append")
    return read_target(spark, target).select(*EVENT_COLUMNS)


def write_daily_partitions(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Curated events in a folder table partitioned by UTC event date.

    Writes every row, then rewrites the latest seven dates from the source (as
    a late-data rerun does): only those partitions are replaced.
    """
    prepare(spark)
    path = path or work_path(spark, "daily-partitions")
    curated = C.curate(landed_events(spark, folder)).withColumn("event_date", utc_date("event_time"))
    write_partitions(curated, path, "event_date")
    last = curated.select(F.max("event_date")).first()[0]
    if last is not None:
        recent = curated.where(F.col("event_date") > F.lit(last - dt.timedelta(days=7)))
        write_partitions(recent, path, "event_date")
    return spark.read.parquet(path).select(*EVENT_COLUMNS, "event_date")


def publish_player_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Gate and publish curated events, daily metrics and retention flags; returns the retention table."""
    prepare(spark)
    root = root or work_path(spark, "published")
    targets = P.PublishTargets(
        curated=Target(path=f"{root}/{CURATED_TABLE}"),
        daily=Target(path=f"{root}/{DAILY_TABLE}"),
        retention=Target(path=f"{root}/{RETENTION_TABLE}"),
    )
    return P.publish_player_tables(spark, landed_events(spark, folder), targets)


def _published_copy(spark: SparkSession, events: DataFrame) -> tuple[str, str]:
    """Folders of a daily and a retention table, partitioned by date, built in full from the events."""
    daily, published = work_path(spark, "published-daily"), work_path(spark, "published-retention")
    write_partitions(M.retention_table(C.curate(events)), published, "event_date")
    write_partitions(P.read_published(spark, published).select(*DAILY_COLUMNS), daily, "event_date")
    return daily, published


def backfill_date_range(
    spark: SparkSession, folder: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Recompute the player-days of a date range and replace them in the published daily and retention tables.

    Without explicit dates the range is the data's middle: from a week after
    its first date to a week before its last (the whole span when shorter).
    The published tables are built in full first, then the range is replaced.
    """
    prepare(spark)
    events = landed_events(spark, folder)
    if first is None or last is None:
        bounds = events.select(F.min(utc_date("event_time")), F.max(utc_date("event_time"))).first()
        lo, hi = bounds[0], bounds[1]
        if lo is None:
            return M.retention_table(C.curate(events)).limit(0)
        first, last = lo + dt.timedelta(days=7), hi - dt.timedelta(days=7)
        if last < first:
            first, last = lo, hi
    daily, published = _published_copy(spark, events)
    return P.backfill_dates(spark, events, first, last, published, daily)


def ingest_offered_batches(
    spark: SparkSession, folder: str, batches_per_commit: int | None = None, landing_path: str | None = None
) -> DataFrame:
    """Apply every offered batch, in id order, to the landing table at ``landing_path``; returns the table.

    Without that path the job is a trial run on a copy of the folder's landing table. Commits follow
    the number of rows, unless a number of batches for each is given.
    """
    prepare(spark)
    landing = landing_path or landing_copy(spark, folder)
    LS.ingest_offered(spark, offered_events(spark, folder), landing, None, batches_per_commit, rows_per_commit=ROWS_PER_COMMIT)
    return LS.read_landing(spark, landing)


def resume_ingest_after_stop(
    spark: SparkSession, folder: str, batches_per_commit: int | None = None,
    landing_path: str | None = None, manifest_path: str | None = None,
) -> DataFrame:
    """Restart the ingest: skip batches the manifest marks committed, land the rest in order.

    Works on the landing table and manifest at the given paths, or on copies of the folder's own.
    """
    prepare(spark)
    landing = landing_path or landing_copy(spark, folder)
    manifest_path = manifest_path or _copy(manifest(spark, folder), work_path(spark, "manifest"))
    LS.ingest_offered(spark, offered_events(spark, folder), landing, manifest_path, batches_per_commit, rows_per_commit=ROWS_PER_COMMIT)
    return LS.read_landing(spark, landing)


def ingest_synthetic_events(
    spark: SparkSession, folder: str, days: int = 7, per_day: int = 5, seed: int = 42, rows_per_commit: int = 100_000
) -> DataFrame:
    """Generate events for as many players as the landing table has, ending on its last date,
    and land the new ones in committed chunks; returns the landing table afterwards."""
    prepare(spark)
    landing = landing_copy(spark, folder)
    landed = LS.read_landing(spark, landing)
    stats = landed.select(F.count_distinct("player_id"), F.max(utc_date("event_time"))).first()
    players, anchor = int(stats[0] or 0), stats[1]
    ingest_synthetic(spark, landing, players, days, per_day, seed, anchor, rows_per_commit)
    return LS.read_landing(spark, landing)


def incremental_publish_new_batches(spark: SparkSession, folder: str, batches_per_commit: int | None = None) -> DataFrame:
    """Land the pending batches, then upsert only the affected player-days of the published daily and retention tables."""
    prepare(spark)
    landing = landing_copy(spark, folder)
    manifest_path = _copy(manifest(spark, folder), work_path(spark, "manifest"))
    daily, published = _published_copy(spark, LS.read_landing(spark, landing))
    log = _copy(LS.committed_batches(manifest(spark, folder)), work_path(spark, "published-batches"))

    offered = offered_events(spark, folder)
    LS.ingest_offered(spark, offered, landing, manifest_path, batches_per_commit, rows_per_commit=ROWS_PER_COMMIT)
    P.publish_landed_batches(spark, offered, landing, manifest_path, daily, published, log)
    return P.read_published(spark, published)
