"""Helpers for tests: run reference SQL in DuckDB over a data folder and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["raw_customers", "raw_products", "raw_orders", "listings", "lineitem", "orders"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def same_but_for_rounding(missing: Counter, extra: Counter) -> bool:
    """Whether the rows pair up with all values equal but for the last digits of floating-point sums."""
    def in_order(rows):
        return sorted(rows.elements(), key=lambda row: [repr(v) for v in row if not isinstance(v, float)])

    def same(a, b):
        return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-10))

    return missing.total() == extra.total() and all(
        same(a, b) for left, right in zip(in_order(missing), in_order(extra)) for a, b in zip(left, right))


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert that ``spark_df`` and the DuckDB statement return the same rows (and column names)."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = normalise(got), normalise(expected)
        if g != e and not same_but_for_rounding(e - g, g - e):
            missing = list((e - g).items())[:5]
            extra = list((g - e).items())[:5]
            raise AssertionError(f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}")
    return len(got)
