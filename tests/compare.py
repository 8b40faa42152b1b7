"""Order-free comparison of query results with SQL statements run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["prices", "watchlist", "cities", "products", "city_bridge", "users",
          "shop_price_lines", "shop_product_lines", "price_quotes", "region_cities", "saved_reports"]


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.date() if value.time() == dt.time() else value
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(actual_rows, expected_rows, limit: int = 5) -> str:
    a, e = as_bag(actual_rows), as_bag(expected_rows)
    only_a = list((a - e).elements())[:limit]
    only_e = list((e - a).elements())[:limit]
    return (f"{sum(a.values())} rows vs {sum(e.values())} expected; "
            f"only in result: {only_a}; only in expected: {only_e}")
