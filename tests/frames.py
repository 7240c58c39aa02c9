"""Comparing a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["cities", "goods", "shoppers", "shop_orders", "order_status_log", "shipping_wide", "order_feed",
          "activity_feed", "report_calls", "landing_files", "feed_increments", "landing_lines", "shipping_archive"]


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(source_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def diff_frames(spark_df, sql: str, source_dir: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when they match)."""
    cols, expected = duckdb_rows(sql, source_dir)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    ours = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    theirs = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(ours) != len(theirs):
        problems.append(f"row count differs: spark {len(ours)} sql {len(theirs)}")
    bad = 0
    for a, b in zip(ours, theirs):
        if not all(_close(x, y) for x, y in zip(a, b)):
            bad += 1
            if bad <= max_report:
                problems.append(f"row differs:\n  spark  {a}\n  sql    {b}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
