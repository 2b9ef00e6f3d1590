"""Streaming queries into Parquet folders, with a chosen number of state partitions and cheap commits.

A stateful streaming query fixes its number of state partitions (the shuffle
partitions of its first run) in its checkpoint for good. Jobs pass that number
explicitly, defaulting to the cluster's core count, instead of inheriting
whatever ``spark.sql.shuffle.partitions`` the session happens to hold: too
many means that many tiny state tasks on every trigger, too few means state
that outgrows its executors. A checkpoint or session that holds more partitions
than that still gets as many tasks and files in each trigger as asked for.

Every trigger commits a file for each state partition. On a ``file:`` path,
Spark's default way of doing so starts several shell commands for each file,
about 0.1 s a partition. There, jobs use Spark's other checkpoint file manager,
which writes and renames in the same way, but within the process, and leave out
Spark's checksum files, as Hadoop keeps its own beside every local file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LOCAL_FILE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Spark's file source skips files a week older than the newest it has seen, which loses
# batches copied with their old times. Every reader here takes files of any age instead.
ANY_AGE = "36500d"


def _on_local_files(spark: SparkSession, path: str) -> bool:
    fs = spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getUri().getScheme() == "file"


def tasks(spark: SparkSession, state_partitions: int | None = None) -> int:
    """Tasks in which a trigger does its work."""
    return state_partitions or spark.sparkContext.defaultParallelism


def start(rows: DataFrame, sink_path: str, checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """Append ``rows`` to a Parquet folder over every available input, then stop (session settings are restored)."""
    spark = rows.sparkSession
    n = tasks(spark, state_partitions)
    settings = {SHUFFLE_PARTITIONS: str(n)} | (LOCAL_FILE_SETTINGS if _on_local_files(spark, checkpoint) else {})
    writer = (
        rows.coalesce(n)
        .writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
