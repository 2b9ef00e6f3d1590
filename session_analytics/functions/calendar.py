"""UTC calendar arithmetic that does not depend on the session time zone.

Dates and hours are computed from microseconds since the epoch, so a job gives
the same days whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    micros = F.unix_micros(_col(ts))
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def truncate_micros(ts: Column | str, unit_micros: int) -> Column:
    """Start of the UTC-aligned interval of ``unit_micros`` holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week holding a date."""
    d = _col(d)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))
