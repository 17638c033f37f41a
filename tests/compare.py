"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from switchboard.sources.schemas import TABLES


def duck(root: str, extra_tables=()) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*TABLES, *extra_tables):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, columns=None):
    if columns is not None:
        df = df.select(*columns)
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} expected; "
                             f"unexpected {extra}; missing {missing}")
