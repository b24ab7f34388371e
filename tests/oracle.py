"""Compare a Spark result with DuckDB running reference SQL on the same files."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

TABLES = ["store_lines", "store_changes", "purchases", "web_customers", "web_products", "web_orders",
          "web_order_items", "order_requests", "listings", "change_notes", "sales_files"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, _dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0",)
    return ("s", v)


def _key(row):
    return tuple(_norm(v) for v in row)


def rows_equal(a, b, rel: float = 1e-9) -> bool:
    for x, y in zip(a, b):
        if x[0] == "n" and y[0] == "n":
            if not math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def compare(df, sql: str, root: str, rel: float = 1e-9) -> tuple[bool, str]:
    """Order-insensitive comparison of column names, row count and values."""
    got = [tuple(r) for r in df.collect()]
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [tuple(r) for r in res.fetchall()]
    if [c.lower() for c in df.columns] != [n.lower() for n in names]:
        return False, f"columns differ: {df.columns} vs {names}"
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted((_key(r) for r in got), key=repr)
    w = sorted((_key(r) for r in want), key=repr)
    for i, (x, y) in enumerate(zip(g, w)):
        if not rows_equal(x, y, rel):
            return False, f"row {i} differs: {x} vs {y}"
    return True, ""
