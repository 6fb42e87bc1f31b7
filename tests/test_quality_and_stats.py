"""Quality checks and statistics against brute-force pandas/NumPy versions.

The brute-force side loads the same rows into pandas and computes the answer
directly; the Spark side runs the distributed operator.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from orderlens import run
from orderlens.operators import quality, stats
from orderlens.sources.raw import read_raw_table

TABLES = ["market_orders", "shop_customers", "shop_sellers", "order_lines", "geolocation", "category_names"]


def pdf_of(spark, root, table) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{table}.parquet")


@pytest.mark.parametrize("table", TABLES)
def test_missing_values_brute_force(spark, odd_dir, table):
    df = read_raw_table(spark, odd_dir, table)
    pdf = pdf_of(spark, odd_dir, table)
    expected = {c: int(pdf[c].isna().sum()) for c in pdf.columns if pdf[c].isna().sum() > 0}
    got = {r["column_name"]: (r["missing"], r["status"]) for r in quality.missing_values(df, table).collect()}
    if expected:
        assert got == {c: (n, "warning") for c, n in expected.items()}
    else:
        assert got == {None: (0, "ok")}


@pytest.mark.parametrize("table,keys", [("order_lines", None), ("order_lines", ["order_id", "order_item_id"]),
                                        ("market_orders", ["order_id"]), ("shop_customers", ["customer_id"]),
                                        ("market_orders", ["customer_id"])])
def test_duplicate_rows_brute_force(spark, odd_dir, table, keys):
    pdf = pdf_of(spark, odd_dir, table)
    expected = int(pdf.duplicated(subset=keys).sum())
    got = quality.duplicate_rows(read_raw_table(spark, odd_dir, table), table, keys).collect()[0]
    assert got["duplicates"] == expected
    assert got["key_columns"] == (",".join(keys) if keys else "*")


@pytest.mark.parametrize("table", TABLES)
def test_table_profile_brute_force(spark, odd_dir, table):
    pdf = pdf_of(spark, odd_dir, table)
    got = run.table_profile(spark, odd_dir, table).collect()
    assert [r["column_name"] for r in got] == list(pdf.columns)
    assert [r["position"] for r in got] == list(range(len(pdf.columns)))
    assert all(r["row_count"] == len(pdf) for r in got)
    assert [r["non_null"] for r in got] == [int(pdf[c].notna().sum()) for c in pdf.columns]


def test_table_preview_is_first_rows_in_full_sort(spark, odd_dir):
    got = run.table_preview(spark, odd_dir, "market_orders", 5).collect()
    assert [r["row_number"] for r in got] == [1, 2, 3, 4, 5]
    pdf = pdf_of(spark, odd_dir, "market_orders")
    cols = list(pdf.columns)
    ordered = sorted(pdf.itertuples(index=False, name=None),
                     key=lambda r: tuple((v is not None and not pd.isna(v), v if not pd.isna(v) else 0) for v in r))
    assert [tuple(r[c] for c in cols) for r in got] == [
        tuple(None if pd.isna(v) else v for v in row) for row in ordered[:5]]


def test_density_brute_force(spark, sf001):
    ot = run.orders_transformed_frame(spark, sf001)
    values = np.array([r[0] for r in ot.select("delivery_time_days").collect()], dtype=float)
    n, s = len(values), values.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(values.min(), values.max(), 200)
    expected = [np.exp(-0.5 * ((x - values) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi)) for x in grid]
    got = run.delivery_density(spark, sf001).collect()
    assert [r["point"] for r in got] == list(range(200))
    assert np.allclose([r["x"] for r in got], grid)
    assert np.allclose([r["density"] for r in got], expected, rtol=1e-9, atol=1e-12)


def test_histogram_counts_sum_to_values(spark, sf001):
    got = run.delivery_histogram(spark, sf001).collect()
    n = run.orders_transformed_frame(spark, sf001).count()
    assert sum(r["count"] for r in got) == n
    assert all(abs(a["upper"] - b["lower"]) < 1e-9 for a, b in zip(got, got[1:]))


def test_approx_percentiles_within_rank_tolerance(spark, sf001):
    ot = run.orders_transformed_frame(spark, sf001)
    values = sorted(r[0] for r in ot.filter("delivered_flag = 1").select("delivery_time_days").collect())
    n = len(values)
    got = run.approx_delivery_percentiles(spark, sf001).collect()
    assert [r["p"] for r in got] == [0.5, 0.9, 0.95, 0.99]
    for r in got:
        lo = np.searchsorted(values, r["value"], side="left")
        hi = np.searchsorted(values, r["value"], side="right")
        target = r["p"] * n
        assert r["value"] in values
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_median_within_rank_tolerance(spark, sf001):
    ot = run.orders_transformed_frame(spark, sf001)
    values = sorted(r[0] for r in ot.select("delivery_time_days").collect())
    n = len(values)
    median = run.approx_median_delivery_days(spark, sf001).collect()[0]["median"]
    lo, hi = np.searchsorted(values, median, "left"), np.searchsorted(values, median, "right")
    assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    orders = pdf_of(spark, sf001, "market_orders")
    customers = pdf_of(spark, sf001, "shop_customers")[["customer_id", "customer_unique_id"]].drop_duplicates()
    orders["month"] = orders["order_purchase_timestamp"].dt.strftime("%Y-%m")
    joined = orders.merge(customers, on="customer_id", how="left")
    exact = joined.groupby("month").agg(customers=("customer_id", "nunique"),
                                        persons=("customer_unique_id", "nunique"))
    got = {r["month"]: r for r in run.approx_distinct_customers_by_month(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    for month, row in exact.iterrows():
        for col in ("customers", "persons"):
            want, have = row[col], got[month][col]
            assert abs(have - want) <= (1 if want < 20 else 0.05 * want), (month, col)


def test_summary_stats_on_any_column(spark, sf001):
    lines = read_raw_table(spark, sf001, "order_lines")
    got = stats.summary_stats(lines, "price").collect()[0]
    prices = pdf_of(spark, sf001, "order_lines")["price"].astype(float)
    assert got["mean"] == pytest.approx(prices.mean())
    assert got["median"] == pytest.approx(prices.median())
    assert got["std"] == pytest.approx(prices.std())
    assert (got["min"], got["max"]) == (prices.min(), prices.max())


def test_exact_median_narrows_many_distinct_values(spark, monkeypatch):
    # Generated values with many distinct entries and repeats, to force the narrowing rounds.
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(50, 20, 4000).round(3), np.full(500, 42.0), rng.integers(0, 9, 301)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    monkeypatch.setattr(stats, "MEDIAN_FINAL_VALUES", 50)
    monkeypatch.setattr(stats, "MEDIAN_BUCKETS", 16)
    assert stats.exact_median(df, "x") == float(np.median(values))
    even = spark.createDataFrame([(float(v),) for v in values[:4000]], "x double")
    assert stats.exact_median(even, "x") == float(np.median(values[:4000]))
