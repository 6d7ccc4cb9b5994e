"""Helpers to compare a Spark job's rows with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("basket_orders", "order_lines_prior", "order_lines_train", "products", "aisles",
          "departments", "run_log", "credit_metering", "csv_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return []
    msgs = [f"rows spark={len(a)} sql={len(b)}"]
    sa, sb = set(a), set(b)
    msgs += [f"only spark: {r}" for r in list(sa - sb)[:limit]]
    msgs += [f"only sql:   {r}" for r in list(sb - sa)[:limit]]
    return msgs
