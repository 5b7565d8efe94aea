"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ["resident_docs", "change_messages", "item_pages", "sensor_messages", "medications"]


def _norm(v, digits: int):
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return {k: _norm(x, digits) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x, digits) for x in v]
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool) or v is None or isinstance(v, (int, str)):
        return v
    return str(v)


def canon(rows, digits: int = 6) -> Counter:
    return Counter(json.dumps(_norm(list(r), digits), sort_keys=True, ensure_ascii=False) for r in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_rows, duck_rows, digits: int = 6):
    a, b = canon(spark_rows, digits), canon(duck_rows, digits)
    return list((a - b).elements())[:5], list((b - a).elements())[:5]
