"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("specimens", "uploads", "accounts", "operations", "edit_requests", "file_views",
          "csv_lines", "column_labels")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int)):
        return round(float(v), 6)
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=key)


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None):
    """The Spark rows equal the SQL rows as multisets, doubles rounded to 6
    places, with columns compared by name in the Spark result's order."""
    columns = columns or spark_df.columns
    got = normalise(tuple(r[c] for c in columns) for r in spark_df.collect())
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = res.fetchall()
    idx = [names.index(c) for c in columns]
    want = normalise(tuple(r[i] for i in idx) for r in want_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
