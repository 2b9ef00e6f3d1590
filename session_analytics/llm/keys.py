"""Helpers shared by operations that join results back to rows: row keys and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from session_analytics.session import ensure_checkpoint_dir, work_path

# A table of at most this many narrow rows may be sent to every executor (tens of megabytes).
BROADCAST_ROWS = 200_000
# By rows alone, a batch of long texts takes hundreds of megabytes with its copies.
BATCH_BYTES = 4 << 20


def row_key(row_id: str, text: str) -> Column:
    """Identifies a row by its id and content, so rows that share an id, or have none, stay apart.

    Rows equal in both have equal results, so they may share a key.
    """
    return F.struct(F.col(row_id).alias("id"), F.xxhash64(text).alias("content"))


def stored(table: DataFrame) -> DataFrame:
    """The table computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def written(table: DataFrame, name: str) -> DataFrame:
    """The table computed once and kept as Parquet in the shared work folder, which takes a fraction of a checkpoint's space."""
    path = work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within this block, texts go to Python in batches of `BATCH_BYTES`; whatever runs later has the session's own size again."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def broadcast_if_small(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most `most` rows; otherwise joins with it shuffle."""
    return F.broadcast(table) if table.limit(most + 1).count() <= most else table
