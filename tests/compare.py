"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["meter_readings", "devices", "tariff_rates", "reading_lines"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def _rounded_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((False, "num", f"{x:.6g}"))
        elif x is None:
            out.append((True, "", ""))
        else:
            out.append((False, type(x).__name__, str(x)))
    return tuple(out)


def mismatches(spark_df, data_dir: str, sql: str, ordered: bool = False, limit: int = 5):
    """Differences between the Spark result and the SQL result (empty when equal)."""
    names, expected = duckdb_rows(data_dir, sql)
    problems = []
    if list(spark_df.columns) != names:
        problems.append(f"columns {spark_df.columns} != {names}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
    if not ordered:
        got = sorted(got, key=_rounded_key)
        expected = sorted(expected, key=_rounded_key)
    for g, e in zip(got, expected):
        if len(g) != len(e) or not all(_close(a, b) for a, b in zip(g, e)):
            problems.append(f"got {g} expected {e}")
            if len(problems) >= limit:
                break
    return problems
