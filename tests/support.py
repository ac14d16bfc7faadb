"""Helpers shared by the tests: DuckDB reference runs and result comparison."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 source folders."""
    return os.environ["TEST_DATA_DIR"]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(folder)
    try:
        cur = con.execute(sql)
        return [d[0] for d in cur.description], cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("float", "nan")
        return ("float", round(v, 6))
    if isinstance(v, int):
        return ("dec", str(Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: repr(r))


def compare(spark_df, sql: str, folder: str) -> list[str]:
    """Differences between a Spark result and the DuckDB reference (empty: same)."""
    cols, expected = duck_rows(sql, folder)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} vs reference {cols}")
    actual = [tuple(r) for r in spark_df.collect()]
    if len(actual) != len(expected):
        problems.append(f"row counts differ: spark {len(actual)} vs reference {len(expected)}")
    a, e = normalized(actual), normalized(expected)
    if a != e:
        only_a = [r for r in a if r not in e][:5]
        only_e = [r for r in e if r not in a][:5]
        problems.append(f"values differ; spark only {only_a}; reference only {only_e}")
    return problems
