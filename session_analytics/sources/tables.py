"""Readers for the three source tables of the platform.

Each reader names the columns it needs, so the Parquet scan reads only those
(column pruning) and later filters reach the scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from session_analytics.schema import EVENT_COLUMNS

LANDED = "raw_session_events"
OFFERED = "offered_events"
MANIFEST = "ingest_batches"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def landed_events(spark: SparkSession, folder: str) -> DataFrame:
    """The typed landing table, eleven columns in landing order."""
    return read_table(spark, folder, LANDED).select(*EVENT_COLUMNS)


def offered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of every offered batch, payload as delivered text."""
    return read_table(spark, folder, OFFERED)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest manifest: one row per attempt to process a batch file."""
    return read_table(spark, folder, MANIFEST)
