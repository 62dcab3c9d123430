"""Comparison of Spark results with DuckDB results, order-insensitive."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "plant_lines", "region_codes", "plant_sightings", "lookup_probes", "distance_probes",
    "lineitem", "part", "orders", "supplier", "nation",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(values) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in values]
    return sorted(out, key=repr)


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rows_of(rel.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of(tuple(r) for r in df.collect())
