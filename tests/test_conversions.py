"""Text conversion rules for offered values (all inputs are made up for the test)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from session_analytics.functions.conversions import to_amount, to_duration, to_event_time, to_flag

UTC = dt.timezone.utc


def _convert(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_event_times(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _convert(spark, lambda c: F.unix_micros(to_event_time(c)), [
            "2025-10-06T02:39:22Z", "2025-10-06T02:39:22.549Z", " 2025-10-06T02:39:22-05:00",
            "2025-10-06 03:00:11", "\t2025-10-06T02:39:22+05:30\n", "2025-10-06 03:00:11.5+00:00",
            "not-a-time", "31/10/2025 14:22", "", None, "2025-10-06", "2025-10-06T02:39Z",
            "2025-02-30T00:00:00Z", "2025-10-06T02:39:22 UTC", "2025-10-06T02:39:22+0530",
        ])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def us(*args, **kw):
        return int(dt.datetime(*args, tzinfo=UTC).timestamp() * 1_000_000) + kw.get("extra", 0)

    assert got[:6] == [
        us(2025, 10, 6, 2, 39, 22), us(2025, 10, 6, 2, 39, 22, extra=549_000), us(2025, 10, 6, 7, 39, 22),
        us(2025, 10, 6, 3, 0, 11), us(2025, 10, 5, 21, 9, 22), us(2025, 10, 6, 3, 0, 11, extra=500_000),
    ]
    assert got[6:] == [None] * 9


def test_amounts_durations_flags(spark):
    amounts = _convert(spark, to_amount, ["12.50", "0", "-0.54", "NaN", "nan", "1e3", "12,50", "abc", "", None, " 1"])
    assert amounts[:3] == [12.5, 0.0, -0.54] and math.isnan(amounts[3]) and math.isnan(amounts[4])
    assert amounts[5] == 1000.0 and amounts[6:] == [None] * 5
    assert _convert(spark, to_duration, ["600", "+60", "-5", "12.7", "99999999999", "1h", "", None]) == [
        600, 60, -5, None, None, None, None, None]
    assert _convert(spark, to_flag, ["true", "TRUE", "t", "Yes", "y", "1", "false", "False", "f", "no", "N", "0",
                                     "maybe", "2", "", None]) == [True] * 6 + [False] * 6 + [None] * 4


def test_numbers_end_where_the_text_ends(spark):
    assert _convert(spark, to_amount, ["1.5", "1.5\n", "1.5 "]) == [1.5, None, None]
    assert _convert(spark, to_duration, ["15", "15\n"]) == [15, None]
