"""Peaks over time: most sessions open at once, and each player's heaviest 24 hours of deposits.

Both turn intervals into marks that add something when an interval begins and
take it away when it ends; a running sum over the marks is what is open. Time
is cut into slices that are summed apart from each other, so no day and no
player is one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from session_analytics.functions.calendar import utc_date

SLICE_MICROS = 600 * 1_000_000
DAY_MICROS = 24 * 3600 * 1_000_000


def peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """Per UTC date with an open session: the most sessions open at one moment, and the first such moment.

    A session is open from its first to its last event, both included, and counts on every date it
    touches. What is open when a slice of time begins is the sum of all earlier slices: one row for each.
    """
    spans = events.where("session_id is not null").groupBy("session_id").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    spans = spans.select(F.unix_micros("first").alias("first"), F.unix_micros("last").alias("last"))
    starts = spans.select(F.col("first").alias("at"), F.lit(1).alias("change"))
    ends = spans.select((F.col("last") + 1).alias("at"), F.lit(-1).alias("change"))
    # Every midnight is a moment to look at, as sessions may be open all day without an event.
    reach = spans.agg(F.min(F.expr(f"first div {DAY_MICROS}")).alias("low"), F.max(F.expr(f"last div {DAY_MICROS}")).alias("high")).where("low is not null")
    midnights = reach.select(F.explode(F.expr(f"sequence(low * {DAY_MICROS}, high * {DAY_MICROS}, {DAY_MICROS})")).alias("at"), F.lit(0).alias("change"))
    marks = starts.unionByName(ends).unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change"))
    marks = marks.withColumn("slice", F.floor(F.col("at") / SLICE_MICROS))

    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = marks.groupBy("slice").agg(F.sum("change").alias("change")).select("slice", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("slice").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    open_ = marks.withColumn("within", F.sum("change").over(within)).join(carried, "slice").select("at", (F.col("within") + F.col("carried")).alias("open")).where("open > 0")
    moment = F.timestamp_micros("at")
    best = open_.groupBy(utc_date(moment).alias("event_date")).agg(F.min(F.struct((-F.col("open")).alias("rank"), "at")).alias("best"))
    return best.select("event_date", (-F.col("best.rank")).alias("peak_sessions"), F.timestamp_micros("best.at").alias("peak_time"))


def peak_24h_deposits(events: DataFrame) -> DataFrame:
    """Per player with a deposit: the largest sum deposited within 24 hours, when that window ended, and its deposits.

    A window ends with a deposit and begins just after the same time of the day before. Of sums equal to
    the cent the earliest counts. Each player is cut into days, and each day also sees the day before it.
    """
    deposits = events.where("is_deposit and not isnan(deposit_amount) and event_time is not null")
    deposits = deposits.groupBy("player_id", F.unix_micros("event_time").alias("at")).agg(F.sum("deposit_amount").alias("amount"), F.count("*").alias("deposits"))
    day = F.floor(F.col("at") / DAY_MICROS)
    mark = lambda day, at, sign, own: F.struct(day.alias("day"), at.alias("at"), (sign * F.col("amount")).alias("amount"), (sign * F.col("deposits")).alias("deposits"), F.lit(own).alias("own"))
    marks = F.array(mark(day, F.col("at"), 1, True), mark(day + 1, F.col("at"), 1, False), mark(day + 1, F.col("at") + DAY_MICROS, -1, False))
    marks = deposits.select("player_id", F.explode(marks).alias("m")).select("player_id", "m.*")
    sofar = Window.partitionBy("player_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    totals = marks.select("player_id", "at", "own", F.sum("amount").over(sofar).alias("total"), F.sum("deposits").over(sofar).alias("deposits")).where("own")
    best = totals.groupBy("player_id").agg(F.min(F.struct((-F.round("total", 2)).alias("rank"), "at", "total", "deposits")).alias("best"))
    return best.select("player_id", F.col("best.total").alias("peak_total"), F.timestamp_micros("best.at").alias("peak_end"), "best.deposits")
