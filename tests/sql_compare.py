"""Compare a Spark DataFrame with a DuckDB query over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["bank_raw", "bank_extracts", "bank_customers", "accounts", "loans", "txn_summary", "customer_status"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in filter(lambda t: os.path.exists(f"{data_dir}/{t}.parquet"), TABLES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, con, sql, ordered=False, rel=1e-9, abs_=1e-9, max_report=5):
    """Return a list of mismatch descriptions (empty when equal)."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    got_rows = spark_df.collect()
    problems = []
    if list(spark_df.columns) != names:
        problems.append(f"columns {spark_df.columns} != {names}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
        return problems
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for g, e in zip(got, expected):
        bad = [(n, x, y) for n, x, y in zip(names, g, e) if not _close(x, y, rel, abs_)]
        if bad:
            problems.append(f"row differs: {bad[:3]}")
            if len(problems) >= max_report:
                break
    return problems
