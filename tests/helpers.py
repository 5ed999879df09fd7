"""Comparison helpers: run a query on Spark and a statement on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    """A comparable form of one value: exact for text, integers and decimals; 1e-9 for doubles."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("f", round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def multiset(rows) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, tables_dir: str, columns: list[str] | None = None):
    """The Spark result and the DuckDB statement hold the same rows (order ignored)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    if columns is not None:
        s_idx = [s_cols.index(c) for c in columns]
        d_idx = [d_cols.index(c) for c in columns]
        s_rows = [tuple(r[i] for i in s_idx) for r in s_rows]
        d_rows = [tuple(r[i] for i in d_idx) for r in d_rows]
    else:
        assert s_cols == d_cols, (s_cols, d_cols)
    a, b = multiset(s_rows), multiset(d_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_s}; "
                             f"only in DuckDB: {only_d}")
    return sum(a.values())
