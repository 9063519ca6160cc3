"""Helpers that run result SQL in DuckDB over a lake folder and compare rows with Spark."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if value is pd.NA or value is pd.NaT:
        return None
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    expected_columns, raw = duckdb_rows(sql, folder)
    actual_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    columns = spark_df.columns
    assert expected_columns == columns, (expected_columns, columns)
    expected_rows = [tuple(_norm(v) for v in r) for r in raw]
    assert len(actual_rows) == len(expected_rows), (len(actual_rows), len(expected_rows))
    a = sorted(actual_rows, key=_key)
    e = sorted(expected_rows, key=_key)
    for x, y in zip(a, e):
        assert x == y, (x, y)
