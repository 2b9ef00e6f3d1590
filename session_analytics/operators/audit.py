"""The landing table checked against the committed batches that should have filled it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from session_analytics.operators.duplicates import PAYLOAD
from session_analytics.operators.landing import rows_to_land
from session_analytics.schema import KEY
from session_analytics.sources.landing_store import committed_batches


def landing_table_audit(offered: DataFrame, manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Events that disagree: `missing`, `unexplained` or `altered`, with the batch whose copy was expected.

    Both sides travel as an event id and a struct of the other columns, compared after conversion
    (NaN equals NaN).
    """
    committed = offered.join(committed_batches(manifest), "batch_id", "left_semi")
    expected = rows_to_land(committed, landed.limit(0)).select(KEY, "batch_id", F.struct(*PAYLOAD).alias("expected"))
    both = expected.join(landed.select(KEY, F.struct(*PAYLOAD).alias("held")), KEY, "full_outer")
    finding = F.when(F.col("held").isNull(), "missing").when(F.col("expected").isNull(), "unexplained").when(F.col("held") != F.col("expected"), "altered")
    return both.select(KEY, finding.alias("finding"), "batch_id").where("finding is not null")
