"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "school_calendar", "school_terms", "enrolment_roster", "period_attendance",
    "sis_ca_attendance", "sis_wa_attendance", "attendance_history",
]


def duckdb_for(source: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every input table of ``source`` registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, con, sql: str, label: str = "") -> int:
    """Assert the Spark DataFrame and the SQL give the same columns and multiset of rows."""
    cols, expected = sql_rows(con, sql)
    assert list(spark_df.columns) == list(cols), f"{label}: columns {spark_df.columns} != {cols}"
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}")
    return sum(got.values())
