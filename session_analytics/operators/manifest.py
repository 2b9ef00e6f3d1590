"""Reconciling offered batches with the ingest manifest.

Both sides are first reduced to one row per batch, so the outer join between
them moves manifest-sized data only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from session_analytics.schema import COMMITTED


def manifest_consistency(offered: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per batch id found on either side: offered rows, attempts, commits and the last status."""
    offered_counts = offered.groupBy("batch_id").agg(F.count(F.lit(1)).alias("offered_rows"))
    attempts = manifest.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == COMMITTED).alias("committed_attempts"),
        F.max_by("status", "attempt").alias("last_status"),
    )
    return offered_counts.join(attempts, "batch_id", "full").select(
        "batch_id",
        F.coalesce("offered_rows", F.lit(0)).cast("long").alias("offered_rows"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce("committed_attempts", F.lit(0)).cast("long").alias("committed_attempts"),
        "last_status",
    )


def batch_commit_latency(manifest: DataFrame) -> DataFrame:
    """Per committed batch: arrival, earliest commit, attempts and seconds in between."""
    committed = F.when(F.col("status") == COMMITTED, F.struct("committed_at", "received_at"))
    per_batch = manifest.groupBy("batch_id").agg(
        F.min(committed).alias("c"), F.count(F.lit(1)).alias("attempts")
    )
    latency = (F.unix_micros("c.committed_at") - F.unix_micros("c.received_at")) / F.lit(1_000_000.0)
    return per_batch.where(F.col("c").isNotNull()).select(
        "batch_id",
        F.col("c.received_at").alias("received_at"),
        F.col("c.committed_at").alias("committed_at"),
        "attempts",
        latency.alias("latency_seconds"),
    )
