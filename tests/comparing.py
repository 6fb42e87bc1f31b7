"""Helpers that compare results and plans in tests."""

from __future__ import annotations

import contextlib
import io
import math

import duckdb

RAW_TABLES = ["market_orders", "shop_customers", "shop_sellers", "shop_products", "order_lines",
              "order_payments", "order_reviews", "geolocation", "category_names", "order_feed", "events"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _row_key(row: tuple) -> tuple:
    """Sorts by everything but floats first, as those may differ in the last digit."""
    return (*((x is None, str(x)) for x in row if not isinstance(x, float)), *(round(x, 3) for x in row if isinstance(x, float)))


def _close(a, b) -> bool:
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1.1e-6) if isinstance(a, float) and isinstance(b, float) else a == b


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    """Multiset equality of rows, floats compared to six places."""
    pairs = zip(sorted(got, key=_row_key), sorted(([_norm(x) for x in r] for r in expected), key=_row_key), strict=False)
    return len(got) == len(expected) and all(len(a) == len(b) and all(map(_close, a, b)) for a, b in pairs)


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
