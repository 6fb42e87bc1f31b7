"""Edge cases the reports must get right: empty input, NULL keys, ties, trims,
constant columns, missing columns and superseded order versions.

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fixtures import ORDER_ROWS, build, money
from orderlens.operators import orders, quality, revenue, stats
from orderlens.schemas import CATEGORIES, ORDER_ITEMS, ORDERS, PRODUCTS


def rows(df):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]


@pytest.fixture(scope="module")
def empty(spark):
    return build(spark, order_rows=[], customer_rows=[], product_rows=[], category_rows=[], item_rows=[],
                 payment_rows=[])


def test_translation_null_and_duplicate_keys(spark):
    products = spark.createDataFrame(
        [(p, c, None, None, None, None, None, None, None)
         for p, c in [("p1", "a"), ("p2", None), ("p3", "b"), ("p4", "A")]], PRODUCTS)
    cats = spark.createDataFrame([("a", "alpha"), ("a", "alpha2"), (None, "unknown"), ("c", "gamma")], CATEGORIES)
    got = sorted(rows(orders.category_translation(products, cats).select(
        "product_id", "product_category_name", "product_category_name_english")), key=str)
    assert got == sorted([("p1", "a", "alpha"), ("p1", "a", "alpha2"), ("p2", None, "unknown"),
                          ("p3", "b", None), ("p4", "A", None)], key=str)


def test_top_k_ties_break_by_category_with_null_first(spark):
    products = spark.createDataFrame(
        [(p, c, None, None, None, None, None, None, None)
         for p, c in [("p1", "x"), ("p2", "y"), ("p3", None), ("p4", "w")]], PRODUCTS)
    cats = spark.createDataFrame([("x", "xx"), ("y", "yy"), ("w", "ww")], CATEGORIES)
    lines = spark.createDataFrame(
        [("o1", 1, p, "s", None, money(v), money(0)) for p, v in [("p1", 10), ("p2", 10), ("p3", 10), ("p4", 5)]],
        ORDER_ITEMS)
    dim = orders.category_translation(products, cats)
    assert rows(revenue.revenue_by_category(lines, dim, k=2)) == [(None, 10.0), ("xx", 10.0)]


def test_only_one_trailing_empty_month_is_trimmed(spark):
    extra = [("o7", "c2", "04-01", None, None, None), ("o8", "c2", "05-01", None, None, None)]
    items = [("o1", "prod0001", "sell0001", 100, 10), ("o7", "prod0001", "sell0001", 0, 0),
             ("o8", "prod0001", "sell0001", 0, 0)]
    data = build(spark, order_rows=ORDER_ROWS + extra, item_rows=items)
    ot = orders.orders_transformed(data.orders, data.payments)
    assert rows(revenue.monthly_item_revenue(ot, data.order_items)) == [("2018-01", 110.0), ("2018-04", 0.0)]


def test_constant_column(spark):
    df = spark.createDataFrame([(4,), (4,), (4,), (None,)], "d long")
    hist = rows(stats.delivery_histogram(df, "d", bins=3))
    assert hist == [(0, 3.5, 3.833333, 0), (1, 3.833333, 4.166667, 3), (2, 4.166667, 4.5, 0)]
    assert rows(stats.delivery_density(df, "d")) == []


def test_missing_feature_column(spark, empty):
    ot = orders.orders_transformed(empty.orders, empty.payments).drop("late_delivery_flag", "delivery_time_days")
    assert sorted(rows(quality.required_columns(spark, ot))) == [
        ("delivery_time_days", "error"), ("late_delivery_flag", "error")]
    findings = rows(quality.transform_validation(spark, ot))
    assert ("orders_transformed", "required_columns", None, 2.0, "error") in findings
    assert not [f for f in findings if f[1] in ("late_requires_delivered", "delivery_summary")]


def test_late_but_undelivered_is_a_violation(spark, empty):
    ot = spark.createDataFrame([("o1", 1, 0), ("o2", 1, 1), ("o3", 0, 0)],
                               "order_id string, late_delivery_flag int, delivered_flag int")
    assert rows(quality.late_requires_delivered(ot)) == [(1, "warning")]


def test_current_row_prefers_most_milestones_then_latest_delivery(spark):
    t = datetime
    raw = [
        # o1: an early 'shipped' version without delivery, then the delivered one, and a verbatim repeat.
        ("o1", "c1", "shipped", t(2021, 1, 1), t(2021, 1, 1, 1), t(2021, 1, 2), None, t(2021, 1, 9)),
        ("o1", "c1", "delivered", t(2021, 1, 1), t(2021, 1, 1, 1), t(2021, 1, 2), t(2021, 1, 5), t(2021, 1, 9)),
        ("o1", "c1", "delivered", t(2021, 1, 1), t(2021, 1, 1, 1), t(2021, 1, 2), t(2021, 1, 5), t(2021, 1, 9)),
        # o2: equal counts; the later delivery wins, then the later approval.
        ("o2", "c2", "delivered", t(2021, 2, 1), None, t(2021, 2, 2), t(2021, 2, 4), t(2021, 2, 9)),
        ("o2", "c2", "delivered", t(2021, 2, 1), None, t(2021, 2, 2), t(2021, 2, 6), t(2021, 2, 9)),
        ("o3", "c3", "approved", t(2021, 3, 1), t(2021, 3, 1, 5), None, None, t(2021, 3, 9)),
        ("o3", "c3", "approved", t(2021, 3, 1), t(2021, 3, 1, 7), None, None, t(2021, 3, 9)),
    ]
    df = spark.createDataFrame(raw, ORDERS)
    got = {r["order_id"]: r for r in orders.current_orders(df).collect()}
    assert len(got) == 3
    assert got["o1"]["order_status"] == "delivered"
    assert got["o2"]["order_delivered_customer_date"] == t(2021, 2, 6)
    assert got["o3"]["order_approved_at"] == t(2021, 3, 1, 7)


def test_flag_distributions_count_each_order_once(spark, sf001):
    from orderlens import run

    ot = run.orders_transformed_frame(spark, sf001)
    n = ot.count()
    dist = run.flag_distributions(spark, sf001)
    per_flag = {r["flag"]: r["total"] for r in dist.groupBy("flag").agg(F.sum("count").alias("total")).collect()}
    assert per_flag == {"approved_flag": n, "delivered_flag": n, "late_delivery_flag": n}
