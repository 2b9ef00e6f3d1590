"""Column expressions that turn delivered text into typed event values.

Every rule is a built-in Spark expression (regex gate plus ``try_`` cast), so
conversion runs inside whole-stage code generation and never raises under
ANSI mode: a value that does not convert becomes null.

Accepted spellings:

* event time: ISO-8601 date, ``T`` or a space, ``hh:mm:ss``, an optional
  fraction and an optional ``Z`` or ``+hh:mm`` / ``-hh:mm`` offset; no zone
  means UTC; surrounding white space is ignored;
* amounts: a decimal number (optional sign, optional fraction, optional
  exponent) or ``NaN``;
* duration: a whole number that fits in 32 bits;
* deposit flag: true/false, t/f, yes/no, y/n or 1/0 in any case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from session_analytics.schema import EVENT_TYPES

ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
# White space ignored around an event time (the characters of the regex class \s).
WHITE_SPACE = " \t\n\r\f\u000b"
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
WHOLE = r"^[+-]?\d+\z"
# Flag spellings, compared after lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_event_time(text: Column | str) -> Column:
    """ISO-8601 text to a timestamp; a missing zone is read as UTC, whatever the session zone.

    Once the text has the ISO shape, it carries a zone exactly when it ends in
    ``Z`` or its sixth character from the end is the sign of a ``+hh:mm``
    offset, which avoids a second regular expression per row.
    """
    s = F.btrim(_col(text), F.lit(WHITE_SPACE))
    has_zone = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_TIME), F.try_to_timestamp(zoned))


def to_amount(text: Column | str) -> Column:
    """Decimal text or NaN to a double."""
    s = _col(text)
    return (
        F.when(F.lower(s) == "nan", F.lit(float("nan")))
        .when(s.rlike(DECIMAL), s.try_cast(T.DoubleType()))
    )


def to_duration(text: Column | str) -> Column:
    """Whole-number text to an int; out of 32-bit range gives null."""
    s = _col(text)
    return F.when(s.rlike(WHOLE), s.try_cast(T.LongType())).try_cast(T.IntegerType())


def to_flag(text: Column | str) -> Column:
    """Boolean spellings to a boolean."""
    s = F.lower(_col(text))
    return F.when(s.isin(TRUE_WORDS), F.lit(True)).when(s.isin(FALSE_WORDS), F.lit(False))


_TEXT_RULES = {
    "event_time": to_event_time,
    "stake_amount": to_amount,
    "deposit_amount": to_amount,
    "session_duration_seconds": to_duration,
    "is_deposit": to_flag,
}


def typed_event_column(name: str, source_type: T.DataType) -> Column:
    """One landing column in its landing type, converting text by the rules above."""
    target = EVENT_TYPES[name]
    c = F.col(name)
    if isinstance(source_type, T.StringType) and name in _TEXT_RULES:
        return _TEXT_RULES[name](c).alias(name)
    if source_type == target:
        return c.alias(name)
    return c.try_cast(target).alias(name)
