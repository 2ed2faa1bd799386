"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "raw_customers",
    "raw_orders",
    "raw_channel_spend",
    "acquisition_channels",
    "projection_params",
    "scenario_params",
    "budget_scenarios",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)):
        return Decimal(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def compare(spark_df, con, sql: str, places: int = 9, limit: int = 5) -> list[str]:
    """Differences between the two results as readable lines; empty when equal."""
    columns = spark_df.columns
    got = [tuple(_norm(v, places) for v in r) for r in rows_of_spark(spark_df, columns)]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    missing = [c for c in columns if c not in names]
    if missing or len(names) != len(columns):
        return [f"columns differ: spark {columns} sql {names}"]
    idx = [names.index(c) for c in columns]
    want = [tuple(_norm(r[i], places) for i in idx) for r in res.fetchall()]
    got.sort(key=_key)
    want.sort(key=_key)
    if got == want:
        return []
    out = [f"rows: spark {len(got)} sql {len(want)}"]
    gs, ws = set(got), set(want)
    for r in [r for r in got if r not in ws][:limit]:
        out.append(f"only spark: {r}")
    for r in [r for r in want if r not in gs][:limit]:
        out.append(f"only sql:   {r}")
    return out
