"""Run reference SQL in DuckDB and compare result multisets with Spark's."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["cdr_feed", "towers", "subscribers", "websites", "dataspecials"]
CORPUS_TABLES = ["documents"]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES + [x for x in CORPUS_TABLES if os.path.exists(f"{data_dir}/{x}.parquet")]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value, naive_is_local=False):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.10g}")
    if isinstance(value, dt.datetime):
        # Spark hands timestamps to Python as naive local time; DuckDB here as naive UTC.
        if value.tzinfo is not None or naive_is_local:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    return value


def normalise(rows, naive_is_local: bool = False) -> list[tuple]:
    out = [tuple(_norm(v, naive_is_local) for v in row) for row in rows]
    return sorted(out, key=repr)


def _close(row: tuple, other: tuple) -> bool:
    """Equal but for the last of ten digits of a float, which can be rounded either way."""
    return len(row) == len(other) and all(
        x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9) for x, y in zip(row, other)
    )


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when both multisets match; otherwise a short description of the difference."""
    a, b = normalise(spark_rows, naive_is_local=True), normalise(duck_rows)
    if a == b or len(a) == len(b) and all(map(_close, a, b)):
        return ""
    from collections import Counter

    ca, cb = Counter(map(repr, a)), Counter(map(repr, b))
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark={len(a)} duckdb={len(b)}\n only spark: {only_a}\n only duckdb: {only_b}"
