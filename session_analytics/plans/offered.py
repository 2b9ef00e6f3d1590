"""Jobs over the offered batches and the ingest manifest.

These read the delivered text rows, check them against the landing contract
and work out what landing them would do, without writing anything unless the
job's purpose is to write (the quarantine).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from session_analytics.operators import audit as AU
from session_analytics.operators import curate as C
from session_analytics.operators import incremental as INC
from session_analytics.operators import landing as L
from session_analytics.operators import manifest as MF
from session_analytics.operators import metrics as M
from session_analytics.operators import quality as Q
from session_analytics.operators import sketches as SK
from session_analytics.session import prepare, work_path
from session_analytics.sources.landing_store import committed_batches
from session_analytics.sources.tables import landed_events, manifest, offered_events

CURATED_CHECKS = ["player_id", "event_time", "session_id"]
DAILY_CHECKS = ["player_id", "event_date", "sessions"]


def _offered(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return offered_events(spark, folder)


def curate_offered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Offered rows as typed curated rows; rows whose time does not convert are dropped."""
    return C.curate_offered(_offered(spark, folder))


def curated_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Gate report of curated offered rows: at least one row, no null player, time or session."""
    curated = C.curate_offered(_offered(spark, folder))
    return Q.quality_report(curated, CURATED_CHECKS, min_rows=1)


def daily_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Gate report of daily metrics built from curated offered rows."""
    daily = M.daily_metrics(C.curate_offered(_offered(spark, folder)))
    return Q.quality_report(daily, DAILY_CHECKS, min_rows=1)


def landing_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: offered rows, violating rows and the decision."""
    return L.batch_acceptance(_offered(spark, folder)).select("batch_id", "offered_rows", "violating_rows", "accepted")


def landing_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and payload column: rows with a bad value."""
    return L.violations_by_column(_offered(spark, folder))


def quarantine_offered_rows(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Rows breaking the contract with the first bad column; written beside the landing table.

    The full delivered rows and their reason are written to ``out_path`` (by
    default a fresh folder under the shared checkpoint folder) and the summary
    is read back from what was written.
    """
    offered = _offered(spark, folder)
    target = out_path or work_path(spark, "quarantine")
    L.quarantined_rows(offered).write.mode("append").parquet(target)
    return spark.read.parquet(target).select("batch_id", "batch_seq", "event_id", "bad_column", "bad_columns")


def new_offered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Offered rows whose event id is not landed yet."""
    return L.new_offered_rows(_offered(spark, folder), landed_events(spark, folder))


def first_offer_per_event(spark: SparkSession, folder: str) -> DataFrame:
    """The first delivery of each event id within each batch."""
    return L.first_offer_per_event(_offered(spark, folder))


def batch_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: rows offered, decision and rows inserted when all batches land in order."""
    return L.batch_ingest_counts(_offered(spark, folder), landed_events(spark, folder))


def conflicting_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Events offered more than once with disagreeing copies."""
    return L.conflicting_replays(_offered(spark, folder))


def late_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lateness of offered rows per arrival day."""
    return L.late_arrival_summary(_offered(spark, folder))


def heavy_hitter_players(spark: SparkSession, folder: str) -> DataFrame:
    """Players holding at least one percent of all offered rows."""
    return SK.heavy_hitter_players(_offered(spark, folder), 0.01)


def manifest_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Offered batches reconciled with the manifest."""
    return MF.manifest_consistency(_offered(spark, folder), manifest(spark, folder))


def batch_commit_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-to-commit time per committed batch."""
    prepare(spark)
    return MF.batch_commit_latency(manifest(spark, folder))


def pending_rows_to_land(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(rows the pending batches would land, landed table): batches without a committed manifest row."""
    offered = _offered(spark, folder)
    pending = offered.join(committed_batches(manifest(spark, folder)), "batch_id", "left_anti")
    landed = landed_events(spark, folder)
    return L.rows_to_land(pending, landed), landed


def changed_player_days(spark: SparkSession, folder: str) -> DataFrame:
    """Player-days touched by landing the pending batches, new or changed."""
    new_rows, landed = pending_rows_to_land(spark, folder)
    return INC.changed_player_days(new_rows, landed)


def flipped_retention_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Player-days whose next-day flag turns true once the pending batches land."""
    new_rows, landed = pending_rows_to_land(spark, folder)
    return INC.flipped_retention_flags(new_rows, landed)


def landing_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Landed events that disagree with the committed batches: missing, unexplained or altered."""
    return AU.landing_table_audit(_offered(spark, folder), manifest(spark, folder), landed_events(spark, folder))
