"""Approximate aggregates with bounded memory per group.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``; both are
mergeable sketches, so partial sketches are built per task and only sketches
travel through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from session_analytics.operators.metrics import with_event_date

# Relative standard deviation of the distinct-count sketch. At 1% every
# estimate stayed inside a 5%-or-1 error bound on the test tables, where 2% and
# 3% sketches under-counted small sets (16 sessions estimated as 14). Each
# group holds a sketch of about 13 KB while aggregating.
DISTINCT_RSD = 0.01
# For many small groups: this sketch starts as a list of a few bytes and grows
# with its values, up to 2**13 buckets (a relative error of about 1%).
SMALL_SET_LOG_BUCKETS = 13
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_players(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct players per UTC day."""
    return with_event_date(events).groupBy("event_date").agg(
        F.approx_count_distinct("player_id", rsd).alias("approx_players")
    )


def approx_sessions_per_player_day(events: DataFrame, log_buckets: int = SMALL_SET_LOG_BUCKETS) -> DataFrame:
    """Estimated distinct sessions per player and UTC day."""
    sketch = F.hll_sketch_agg("session_id", F.lit(log_buckets))
    return with_event_date(events).groupBy("player_id", "event_date").agg(
        F.hll_sketch_estimate(sketch).alias("approx_sessions")
    )


def approx_stake_percentiles(
    events: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimated stake quantiles per game and UTC day over non-NaN stakes.

    Each estimate is one of the group's stakes; all are null when a group has
    no such stake.
    """
    stake = F.when(~F.isnan("stake_amount"), F.col("stake_amount"))
    q = F.percentile_approx(stake, list(quantiles), accuracy).alias("q")
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (
        with_event_date(events)
        .groupBy("game_id", "event_date")
        .agg(F.count(stake).alias("stakes"), q)
        .select("game_id", "event_date", "stakes", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
    )


def heavy_hitter_players(offered: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Players holding at least ``min_share`` of all rows with a player id.

    Per-player counts are combined map-side; the total enters as a scalar
    subquery, and only players above the threshold are returned.
    """
    rows = offered.where(F.col("player_id").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    return (
        rows.groupBy("player_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("player_id", (F.col("n") / total).alias("row_share"))
        .where(F.col("row_share") >= min_share)
    )
