"""Compare a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SHOP_TABLES = ["catalog_ratings", "interaction_events", "accounts", "registrations",
               "product_names", "image_assets", "trigger_messages", "interaction_profiles",
               "recommendation_store", "recommendation_writes"]


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalize(value):
    """A hashable, order-stable form of a result value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return ("map", tuple(sorted((normalize(k), normalize(v)) for k, v in value.items())))
    if hasattr(value, "asDict"):
        return normalize(value.asDict())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    rel = con.execute(sql)
    out = Counter()
    for row in rel.fetchall():
        out[tuple(normalize(v) for v in row)] += 1
    return out


def diff(spark_df, con, sql: str, limit: int = 5):
    """(missing_from_spark, extra_in_spark) samples; both empty when equal."""
    a = spark_rows(spark_df)
    b = duck_rows(con, sql)
    missing = list((b - a).elements())[:limit]
    extra = list((a - b).elements())[:limit]
    return missing, extra, sum(a.values()), sum(b.values())
