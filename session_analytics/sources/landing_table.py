"""A landing table whose rows can also be taken back, with all that later ingests must remember.

Beside the events stand the rows set aside, the batches withdrawn, the players
erased (as digests), and the player-days that each change touched. Those are
noted before the events change, so published tables can be corrected even if a
run stops in between.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from session_analytics.operators.incremental import affected_player_days
from session_analytics.operators.landing import quarantined_rows, rows_to_land
from session_analytics.schema import EVENT_SCHEMA, KEY, OFFERED_SCHEMA
from session_analytics.session import staged
from session_analytics.sources.snapshot_table import SnapshotTable

QUARANTINE_SCHEMA = StructType([*OFFERED_SCHEMA, *StructType().add("bad_column", "string").add("bad_columns", "integer")])


def player_digest(player: str = "player_id") -> Column:
    """Names a player whatever the case of the id and the spaces around it."""
    return F.sha2(F.lower(F.trim(player)), 256)


class LandingTable:
    def __init__(self, spark: SparkSession, path: str):
        table = lambda name, schema: SnapshotTable(spark, f"{path}/{name}", schema)
        self.spark = spark
        self.events = table("events", EVENT_SCHEMA)
        self.quarantine = table("quarantine", QUARANTINE_SCHEMA)
        self.withdrawn = table("withdrawn_batches", StructType().add("batch_id", "long"))
        self.erased = table("erased_players", StructType().add("digest", "string"))
        self.changed = table("changed_player_days", StructType().add("change", "string").add("player_id", "string").add("event_date", "date"))
        self.published = table("published_changes", StructType().add("change", "string"))

    def _of_others(self, rows: DataFrame) -> DataFrame:
        """Rows of players who weren't erased; rows without a player stay."""
        return rows.join(self.erased.read(), player_digest() == F.col("digest"), "left_anti")

    def land(self, offered: DataFrame) -> int:
        """Land offered batches, in order and each event once, and set bad rows aside; returns how many rows landed.

        Withdrawn batches and erased players stay out. Offering the same batches again changes nothing.
        """
        offered = offered.join(self.withdrawn.read(), "batch_id", "left_anti")
        bad = self._of_others(quarantined_rows(offered)).join(self.quarantine.read().select("batch_id", "batch_seq"), ["batch_id", "batch_seq"], "left_anti")
        bad = staged(bad, "rows-set-aside")
        if not bad.isEmpty():
            self.quarantine.append(bad)
        new = staged(self._of_others(rows_to_land(offered, self.events.read())).select(*EVENT_SCHEMA.names), "rows-to-land")
        landed = new.count()
        if landed:
            self.change(rows=new)
        return landed

    def change(self, gone: DataFrame | None = None, rows: DataFrame | None = None) -> None:
        """Remove the events with the ids in ``gone`` and add ``rows``, in one step, after noting the player-days this touches."""
        parts = [] if rows is None else [rows]
        if gone is not None:
            parts.append(self.events.read().join(gone, KEY, "left_semi"))
        days = [affected_player_days(part) for part in parts]
        for part in days:
            self.changed.append(part.withColumn("change", F.lit(uuid.uuid4().hex)))
        self.events.replace(gone, rows)

    def unpublished(self) -> DataFrame:
        """Player-days of the changes that published tables don't show yet."""
        return self.changed.read().join(self.published.read(), "change", "left_anti")
