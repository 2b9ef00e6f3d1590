"""The landing table and its ingest manifest, stored as Parquet folders.

Parquet enforces no key, so this module enforces it: rows are only ever
appended, and only for event ids not yet landed (an anti join on the key
column). Each commit is one Spark write job, which the file committer makes
visible all at once; the manifest records one row per batch attempt after its
rows are committed. A run that stops between the two is safe to repeat: the
rerun finds the rows already landed and adds nothing for them.

Batches are committed in ascending ``batch_id``, in groups of whole batches:
a given number of them, or as many as hold about ``rows_per_commit`` offered
rows. The rows to land are computed once for all pending batches (the set
form of applying them in order, see :mod:`session_analytics.operators.landing`),
staged under the shared checkpoint folder partitioned by commit group, and then
appended group by group, so each commit reads only its own slice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from session_analytics.operators.landing import batch_acceptance, rows_to_land
from session_analytics.schema import COMMITTED, EVENT_COLUMNS, EVENT_SCHEMA, FAILED, KEY, MANIFEST_SCHEMA
from session_analytics.session import work_path


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def ensure_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """Create the typed landing table at ``path`` if absent; an existing one is left untouched."""
    spark.createDataFrame([], EVENT_SCHEMA).write.mode("ignore").parquet(path)
    return read_landing(spark, path)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(path).select(*EVENT_COLUMNS)


def read_manifest(spark: SparkSession, path: str | None) -> DataFrame:
    if path and table_exists(spark, path):
        return spark.read.schema(MANIFEST_SCHEMA).parquet(path)
    return spark.createDataFrame([], MANIFEST_SCHEMA)


def committed_batches(manifest: DataFrame) -> DataFrame:
    """Batch ids with a committed attempt."""
    return manifest.where(F.col("status") == COMMITTED).select("batch_id").distinct()


@dataclass
class IngestResult:
    """Outcome of one ingest run: per-batch counts and the number of commits made."""

    report: DataFrame
    commits: int
    new_rows: DataFrame

    def totals(self) -> tuple[int, int]:
        """(rows offered, rows inserted) over all batches of the run."""
        row = self.report.agg(F.sum("offered_rows"), F.sum("inserted_rows")).first()
        return int(row[0] or 0), int(row[1] or 0)


def ingest_offered(
    spark: SparkSession,
    offered: DataFrame,
    landing_path: str,
    manifest_path: str | None = None,
    batches_per_commit: int | None = 1,
    stage_path: str | None = None,
    now: dt.datetime | None = None,
    rows_per_commit: int | None = None,
) -> IngestResult:
    """Land offered batches idempotently into the table at ``landing_path``.

    Creates the table if absent, skips batches the manifest marks committed,
    rejects a batch whole on any contract violation, appends only event ids
    not yet landed (first copy by batch order wins), and commits in batch
    order so a failure keeps every earlier commit. With ``batches_per_commit``
    None, a commit holds whole batches of about ``rows_per_commit`` rows. With a
    manifest, each batch attempt adds a manifest row (``committed`` or ``failed``).
    """
    if (rows_per_commit or 0 if batches_per_commit is None else batches_per_commit) < 1:
        raise ValueError("batches_per_commit, or else rows_per_commit, must be at least 1")
    ensure_landing_table(spark, landing_path)
    manifest = read_manifest(spark, manifest_path)
    pending = offered.join(committed_batches(manifest), "batch_id", "left_anti")
    landed = read_landing(spark, landing_path)

    arrival = pending.groupBy("batch_id").agg(F.min("received_at").alias("received_at"))
    decisions = batch_acceptance(pending).join(arrival, "batch_id")
    # Commit groups: whole batches in id order.
    # One row per batch: this is the manifest-sized batch list, not event data.
    in_order = Window.orderBy("batch_id")
    if batches_per_commit is None:
        group = F.floor((F.sum("offered_rows").over(in_order) - F.col("offered_rows")) / rows_per_commit)
    else:
        group = F.floor((F.row_number().over(in_order) - 1) / batches_per_commit)
    groups = decisions.withColumn("commit_group", group)
    stage = stage_path or work_path(spark, "ingest-stage")
    groups.write.mode("errorifexists").parquet(f"{stage}/batches")
    groups = spark.read.schema(groups.schema).parquet(f"{stage}/batches")

    winners = rows_to_land(pending, landed, groups).join(groups.select("batch_id", "commit_group"), "batch_id")
    winners.hint("rebalance", "commit_group").write.mode("errorifexists").partitionBy("commit_group").parquet(f"{stage}/rows")
    staged = spark.read.schema(winners.schema).parquet(f"{stage}/rows")

    inserted = staged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("inserted_rows"))
    report = (
        groups.join(inserted, "batch_id", "left")
        .select(
            "batch_id",
            "offered_rows",
            "accepted",
            F.coalesce("inserted_rows", F.lit(0)).cast("long").alias("inserted_rows"),
            "commit_group",
        )
    )

    # One entry per commit: the group id and how many rows it adds.
    per_group = report.groupBy("commit_group").agg(F.sum("inserted_rows").alias("n")).orderBy("commit_group")
    commits = [(r["commit_group"], int(r["n"] or 0)) for r in per_group.collect()]
    attempts = manifest.groupBy("batch_id").agg(
        F.max("attempt").alias("last_attempt"), F.first("source_uri").alias("source_uri")
    )
    if manifest_path:
        # One row per pending batch with its commit group, staged once for every commit below.
        batch_log = groups.join(attempts, "batch_id", "left")
        batch_log.write.mode("errorifexists").parquet(f"{stage}/batch_log")
        batch_log = spark.read.schema(batch_log.schema).parquet(f"{stage}/batch_log")
    for g, adds in commits:
        if adds:
            staged.where(F.col("commit_group") == g).select(*EVENT_COLUMNS).write.mode("append").parquet(landing_path)
        if manifest_path:
            stamp = now or dt.datetime.now(dt.timezone.utc)
            batch_rows = (
                batch_log.where(F.col("commit_group") == g)
                .select(
                    "batch_id",
                    (F.coalesce("last_attempt", F.lit(0)) + 1).cast("int").alias("attempt"),
                    F.coalesce("source_uri", F.concat(F.lit("batch-"), F.col("batch_id").cast("string"))).alias(
                        "source_uri"
                    ),
                    "received_at",
                    F.when(F.col("accepted"), F.lit(COMMITTED)).otherwise(F.lit(FAILED)).alias("status"),
                    F.when(F.col("accepted"), F.lit(stamp)).cast("timestamp").alias("committed_at"),
                )
            )
            batch_rows.write.mode("append").parquet(manifest_path)
    return IngestResult(
        report=report.drop("commit_group"),
        commits=len(commits),
        new_rows=staged.select(*EVENT_COLUMNS),
    )


def append_new_in_chunks(
    spark: SparkSession, rows: DataFrame, chunk_column: str, landing_path: str, stage_path: str | None = None
) -> list[tuple[int, int, int]]:
    """Append typed rows whose event id is not landed yet, one commit per chunk in chunk order.

    The rows to add are computed once (anti join on the key column, first row
    per new id by chunk then payload) and staged partitioned by chunk; each
    commit then appends one staged chunk. Returns (chunk, rows offered, rows
    inserted) per chunk, counted before the writes. Unknown columns and nulls
    are refused with a ``ValueError`` before anything lands.
    """
    unknown = set(rows.columns) - {*EVENT_COLUMNS, chunk_column}
    if unknown:
        raise ValueError(f"columns unknown to the landing table: {', '.join(sorted(unknown))}")
    ensure_landing_table(spark, landing_path)
    landed = read_landing(spark, landing_path)
    payload = [c for c in EVENT_COLUMNS if c != KEY]
    complete = F.count_if(~F.array_contains(F.array(*[F.col(c).isNull() for c in EVENT_COLUMNS]), True))
    offered = rows.groupBy(chunk_column).agg(F.count(F.lit(1)).alias("offered_rows"), complete.alias("complete_rows"))
    fresh = rows.join(landed.select(KEY), KEY, "left_anti")
    first = fresh.groupBy(KEY).agg(F.min(F.struct(chunk_column, *payload)).alias("w"))
    new_rows = first.select(KEY, "w.*").select(*EVENT_COLUMNS, chunk_column)
    stage = stage_path or work_path(spark, "append-stage")
    new_rows.write.mode("errorifexists").partitionBy(chunk_column).parquet(f"{stage}/rows")
    staged = spark.read.schema(new_rows.schema).parquet(f"{stage}/rows")
    counts = offered.join(staged.groupBy(chunk_column).agg(F.count(F.lit(1)).alias("inserted_rows")), chunk_column, "left")
    counts = counts.orderBy(chunk_column).collect()
    if any(r["complete_rows"] < r["offered_rows"] for r in counts):
        raise ValueError("rows to append hold nulls, which the landing table does not take")
    report = [(int(r[chunk_column]), int(r["offered_rows"]), int(r["inserted_rows"] or 0)) for r in counts]
    for chunk, _, inserted in report:
        if inserted:
            staged.where(F.col(chunk_column) == chunk).select(*EVENT_COLUMNS).write.mode("append").parquet(landing_path)
    return report
