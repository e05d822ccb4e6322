"""Compare a Spark result with the same report computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = (
    "order_lines", "ledger", "purchases", "admissions", "departments", "students", "courses",
    "plans", "members", "enrollments", "discrepancies", "audit_log", "ward_stays",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}") if v != v.to_integral_value() or abs(v) > 2**53 else int(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql: str, digits: int = 9, ordered: bool = False):
    got_rows = [tuple(r) for r in spark_df.collect()]
    want_rows = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    if ordered:
        got = [tuple(_norm(v, digits) for v in r) for r in got_rows]
        want = [tuple(_norm(v, digits) for v in r) for r in want_rows]
    else:
        got, want = normalise(got_rows, digits), normalise(want_rows, digits)
    for g, w in zip(got, want):
        assert g == w, (g, w)
