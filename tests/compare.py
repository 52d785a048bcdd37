"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "bar_archive",
    "ticks",
    "companies",
    "index_members",
    "bar_messages",
    "tick_messages",
    "bar_capture",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, data_dir: str, sql: str, columns: list[str] | None = None) -> int:
    """Spark rows equal DuckDB rows as multisets (columns by name); returns the row count."""
    cols, expected = duckdb_rows(data_dir, sql)
    names = columns or cols
    got = spark_df.select(*names).collect()
    idx = [cols.index(c) for c in names]
    exp = normalised([tuple(r[i] for i in idx) for r in expected])
    act = normalised(got)
    if exp != act:
        missing = [r for r in exp if r not in act][:5]
        extra = [r for r in act if r not in exp][:5]
        raise AssertionError(
            f"rows differ: expected {len(exp)}, got {len(act)}\nmissing: {missing}\nextra: {extra}"
        )
    return len(act)
