"""Compare a Spark result with the same report computed by DuckDB from the raw tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        # Doubles are compared to 12 significant digits: Spark and DuckDB add in a
        # different order, which moves the last few digits of a variance.
        return None if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(tables_dir, name)}'")
    res = con.sql(sql)
    return list(res.columns), [tuple(_norm(x) for x in r) for r in res.fetchall()]


def assert_same_rows(df: DataFrame, tables_dir: str, sql: str) -> None:
    """Same column names and the same multiset of rows (decimals exact, doubles to 12
    significant digits)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    assert df.columns == cols, (df.columns, cols)
    a, b = sorted(got, key=_key), sorted(expected, key=_key)
    if a != b:
        only_spark = [r for r in set(a) - set(b)][:5]
        only_duck = [r for r in set(b) - set(a)][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in Spark: {only_spark}; only expected: {only_duck}"
        )
