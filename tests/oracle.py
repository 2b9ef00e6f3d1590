"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import session_analytics.plans as plans

ORACLE_DIR = Path(plans.__file__).parent / "oracles"
TABLES = ["raw_session_events", "offered_events", "ingest_batches", "events"]


def oracle_names() -> list[str]:
    return sorted(p.stem for p in ORACLE_DIR.glob("*.sql"))


def oracle_text(name: str) -> str:
    return (ORACLE_DIR / f"{name}.sql").read_text()


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{os.environ.get("ORACLE_TIMEZONE", "UTC")}'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        cols.append(c.alias(f.name))
    rows = df.select(*cols).collect()
    ts = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))}
    out = []
    for r in rows:
        out.append(tuple(("ts", v) if (n in ts and v is not None) else v for n, v in zip(df.columns, r)))
    return list(df.columns), out


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{v:.3f}"))
        else:
            key.append((0, repr(v)))
    return tuple(key)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == "ts" == b[0]:
        return dt.datetime.fromisoformat(a[1]) == dt.datetime.fromisoformat(b[1])
    return a == b


def assert_matches(df: DataFrame, folder: str, sql: str) -> int:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(folder, sql)
    assert s_names == d_names, f"columns differ: spark {s_names} vs oracle {d_names}"
    s_rows = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_sort_key)
    d_rows = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_sort_key)
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs oracle {len(d_rows)}"
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        for n, x, y in zip(s_names, a, b):
            assert _same(x, y), f"row {i} column {n}: spark {x!r} vs oracle {y!r}\n spark {a}\n oracle {b}"
    return len(s_rows)
