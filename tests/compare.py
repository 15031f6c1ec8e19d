"""Run reference SQL in DuckDB over the raw tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["wards", "timeframes", "workers", "shifts", "assignments", "availability",
          "shift_changes", "assignment_changes", "release_reasons"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(spark_df, con, sql, columns=None):
    got = rows_of_spark(spark_df)
    want = rows_of_sql(con, sql)
    if columns is not None:
        assert spark_df.columns == columns
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"


__all__ = ["duck", "assert_same", "rows_of_spark", "rows_of_sql", "dt"]
