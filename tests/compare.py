"""Compare a Spark job's rows with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["record_log", "record_log_hot", "key_state", "blob_store", "versioned_rows", "schema_registry", "events", "state_blobs", "held_registry"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    """A comparable form: decimals by value, timestamps naive UTC, rows and dicts as tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted(((k, norm(x)) for k, x in v.items()), key=repr))
    if hasattr(v, "asDict"):
        return tuple(sorted(((k, norm(x)) for k, x in v.asDict().items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_sort_key)


def sql_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in got), key=_sort_key)


def assert_same(df, con, sql: str) -> None:
    cols = df.columns
    a = spark_rows(df)
    b = sql_rows(con, sql, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
