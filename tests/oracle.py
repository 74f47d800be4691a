"""Helpers to run a DuckDB statement over a table folder and compare it with Spark rows."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb



def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}"))
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("o", v)



def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) if v is not None else None for v in r) for r in rows),
                  key=lambda r: tuple(repr(x) for x in r))


def _close(a, b) -> bool:
    if a == b:
        return True
    if a is None or b is None:
        return False
    if a[0] == "f" and b[0] == "f":
        # rounding may part equal values by one unit of the last digit
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1.001e-6)
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_close(x, y) for x, y in zip(a[1], b[1]))
    return False


def compare(spark_df, data_dir: str, sql: str) -> str | None:
    """None when Spark and DuckDB give the same multiset of rows, else a description."""
    cols, expected = duckdb_rows(data_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: duckdb {cols} spark {spark_df.columns}"
    got = normalized(tuple(r) for r in spark_df.collect())
    exp = normalized(expected)
    if len(got) != len(exp):
        return f"row counts differ: spark {len(got)} duckdb {len(exp)}"
    for g, e in zip(got, exp):
        if not all(_close(x, y) for x, y in zip(g, e)):
            return f"first differing row: spark {g} duckdb {e}"
    return None
