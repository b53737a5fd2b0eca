"""Comparing a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re

import duckdb

INPUT_TABLES = ["pixel_events", "campaign_groups", "merchants", "source_channels", "tenants", "export_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the input tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, rows


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    return cols, rows


def diff(df, con, sql: str, ordered: bool = False, order: str = "", rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between a Spark DataFrame and a reference query; empty when they agree.

    ``order`` is an order clause: the result columns it names must come in the
    reference's order, while rows that tie in them may swap places.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row count {len(s_rows)} vs {len(d_rows)}")
    for at in [i for i, name in enumerate(s_cols) if re.search(rf"\b{name}\b", order)]:
        if not all(_close(a[at], b[at], rel, abs_tol) for a, b in zip(s_rows, d_rows)):
            problems.append(f"{s_cols[at]} comes in another order")
    if not ordered:
        s_rows = sorted(s_rows, key=_key)
        d_rows = sorted(d_rows, key=_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        if len(a) != len(b) or not all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)):
            problems.append(f"row {i}: {a} vs {b}")
            if len(problems) > 5:
                break
    return problems
