"""Comparison helpers shared by the tests."""

from __future__ import annotations

import collections
import datetime
import math

import duckdb

RAW_TABLES = ["ga_sessions", "transactions", "product_catalog"]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [c[0] for c in cur.description], cur.fetchall()


def assert_same_bag(df, sql: str, data_dir: str):
    cols, rows = duckdb_rows(sql, data_dir)
    assert df.columns == cols
    got, want = bag(df.collect()), bag(rows)
    assert got == want, (list((got - want).items())[:5], list((want - got).items())[:5])
