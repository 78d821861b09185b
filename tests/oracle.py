"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "marketlens" / "plans" / "sql"
RAW_TABLES = (
    "customers",
    "sellers",
    "product_category_name_translation",
    "products",
    "shop_orders",
    "order_items",
    "payments",
    "reviews",
    "geolocation",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v)) if not v.is_nan() else ("n", None)
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day))
    return ("s", v)


def _key(row):
    return tuple((x[0], x[1] is None, x[1] if x[1] is not None else 0) for x in row)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if a[0] == "n" and b[0] == "n" and a[1] is not None and b[1] is not None:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns=None):
    got, want = normalized(spark_rows), normalized(duck_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), f"width {len(g)} != {len(w)}"
        assert all(_close(a, b) for a, b in zip(g, w)), f"row differs:\n spark {g}\n duck  {w}\n cols {columns}"


def ends_with_order_by(sql: str) -> bool:
    """True when the statement's final clause orders its rows."""
    tail = sql.strip().splitlines()[-3:]
    return any("ORDER BY" in line.upper() and "OVER (" not in line.upper() for line in tail)


def assert_same_order(spark_rows, duck_rows):
    got = [tuple(_norm(v) for v in r) for r in spark_rows]
    want = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(got) == len(want)
    for i, (g, w) in enumerate(zip(got, want)):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row {i} differs:\n spark {g}\n duck  {w}"
