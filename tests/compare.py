"""Compare a job's result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "posts", "post_messages", "trend_snapshots", "lang_samples", "track_keywords",
    "lexicon", "modifiers", "stop_words",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def normalize(value, digits: int = 9):
    """A hashable, comparable form of a value: floats rounded, instants as naive UTC."""
    if value is None:
        return None
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, tables_dir: str, sql: str, digits: int = 9, show: int = 5) -> list[str]:
    """Differences between the job's rows and the statement's rows, as messages."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    a = Counter(normalize(r, digits) for r in s_rows)
    b = Counter(normalize(r, digits) for r in d_rows)
    if a != b:
        only_s = list((a - b).elements())
        only_d = list((b - a).elements())
        problems.append(
            f"{len(s_rows)} vs {len(d_rows)} rows; {len(only_s)} only in job, {len(only_d)} only in SQL"
        )
        for r in sorted(only_s, key=repr)[:show]:
            problems.append(f"  job: {r!r:.400}")
        for r in sorted(only_d, key=repr)[:show]:
            problems.append(f"  sql: {r!r:.400}")
    return problems
