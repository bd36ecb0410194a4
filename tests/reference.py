"""Helpers to run the reference SQL in DuckDB and compare results with Spark."""

from __future__ import annotations

import collections
import decimal
import os

import duckdb

TABLES = ("districts", "zip_areas", "committees", "contributions", "voters", "contacts", "campaign_gifts")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(con, sql: str, df):
    """(equal, reference columns, differences) for a DuckDB statement and a DataFrame."""
    ref = con.sql(sql)
    cols = ref.columns
    want = bag(ref.fetchall())
    got = bag(df.select(*cols).collect())
    return want == got and list(df.columns) == cols, cols, (want - got, got - want)
