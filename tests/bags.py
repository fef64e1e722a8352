"""Multiset comparison of Spark results with DuckDB statements over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

RAW_TABLES = (
    "hotels_raw",
    "room_types_raw",
    "bookings_raw",
    "payments_raw",
    "room_inventory_raw",
    "landing_csv",
    "etl_run_log",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``source_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples (a multiset that compares with ``==``)."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_bag(df, columns=None) -> list[tuple]:
    if columns is not None:
        df = df.select(*columns)
    return as_bag(df.collect())


def duck_bag(source_dir: str, sql: str, columns=None) -> list[tuple]:
    con = duck(source_dir)
    rel = con.sql(sql)
    if columns is not None:
        rel = rel.project(", ".join(columns))
    return as_bag(rel.fetchall())


def assert_same_bag(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if actual != expected:
        diff_a = [r for r in actual if r not in expected][:5]
        diff_e = [r for r in expected if r not in actual][:5]
        raise AssertionError(f"rows differ; only in Spark: {diff_a}; only in SQL: {diff_e}")
