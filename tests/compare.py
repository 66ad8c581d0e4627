"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

LANDING_TABLES = (
    "responses",
    "app_catalog",
    "top_lists",
    "app_details",
    "review_snapshots",
    "player_log",
    "achievement_log",
)


def normalise(value):
    """A hashable, engine-neutral form of one result value."""
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(value.timestamp() * 1_000_000))
    return value


def json_value(text):
    """A JSON document as a comparable value; key order and number spelling do not matter."""
    if text is None:
        return None

    def canonical(value):
        if isinstance(value, dict):
            return tuple(sorted((k, canonical(v)) for k, v in value.items()))
        if isinstance(value, list):
            return tuple(canonical(v) for v in value)
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            return float(value)
        return value

    return canonical(json.loads(text))


def _row(values, columns, json_columns):
    return tuple(
        json_value(v) if c in json_columns else normalise(v) for v, c in zip(values, columns)
    )


def spark_rows(df: DataFrame, json_columns=()) -> tuple[list[str], Counter]:
    columns = df.columns
    return columns, Counter(_row(row, columns, json_columns) for row in df.collect())


def duckdb_rows(root: str, sql: str, json_columns=()) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    result = con.sql(sql)
    columns = list(result.columns)
    rows = Counter(_row(row, columns, json_columns) for row in result.fetchall())
    con.close()
    return columns, rows


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _order_key(row):
    return tuple((v is None, repr(round(v, 4)) if isinstance(v, float) else repr(v)) for v in row)


def same_rows(expected: Counter, actual: Counter) -> bool:
    """Equal multisets of rows, floats compared with a relative tolerance.

    Exact equality of the rounded rows is tried first; only when that fails
    are the rows sorted and compared pairwise, since two engines may sum
    doubles in a different order.
    """
    if expected == actual:
        return True
    left = sorted(expected.elements(), key=_order_key)
    right = sorted(actual.elements(), key=_order_key)
    return len(left) == len(right) and all(_close(a, b) for a, b in zip(left, right))


def differences(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing={missing} extra={extra}"
