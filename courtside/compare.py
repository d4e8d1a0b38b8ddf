"""Comparing a Spark result with a DuckDB result of the same query.

Used by the tests that check each query against its reference SQL: both
results are brought to plain Python values (timestamps as UTC wall-clock,
arrays as tuples, floats to a fixed relative precision) and compared as
multisets of rows, so row order never matters.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame

from courtside.sources.tables import FEEDS


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Runs SQL in DuckDB over the feed tables under root, registered as views by name."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root.rstrip('/')}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(left: list[tuple], right: list[tuple], digits: int = 9) -> tuple[Counter, Counter]:
    """Rows only in left and rows only in right, as multisets."""
    a = Counter(tuple(_norm(v, digits) for v in r) for r in left)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in right)
    return a - b, b - a
