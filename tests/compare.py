"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from lotline.sources.raw import RAW_TABLES, table_path


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _equal(a: tuple, b: tuple) -> bool:
    """Whether two rows differ in no more than the last digits of their floats."""
    return all(math.isclose(x, y, rel_tol=1e-12) if isinstance(x, float) and isinstance(y, float) else _norm(x) == _norm(y)
               for x, y in zip(a, b, strict=True))


def _unrounded(rows, left: Counter) -> list[tuple]:
    """The rows that ``left`` holds, in an order that puts equal rows of two results side by side."""
    return sorted((r for r in rows if as_multiset([r]) <= left), key=lambda r: [(v is None, repr(v)) for v in r])


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    rows = [tuple(r) for r in spark_df.collect()]
    got = as_multiset(rows)
    want = as_multiset(expected)
    missing, extra = want - got, got - want
    # Equal values can lie on both sides of a rounding boundary.
    a, b = _unrounded(expected, missing), _unrounded(rows, extra)
    if len(a) == len(b) == sum(missing.values()) and all(map(_equal, a, b)):
        return
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
