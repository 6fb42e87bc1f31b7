"""Every report on the hand-built six-order marketplace, against values worked out by hand."""

from __future__ import annotations

import pytest

from fixtures import build
from orderlens.operators import orders, quality, revenue, stats


@pytest.fixture(scope="module")
def data(spark):
    return build(spark)


@pytest.fixture(scope="module")
def ot(data):
    return orders.orders_transformed(data.orders, data.payments).cache()


@pytest.fixture(scope="module")
def products_dim(data):
    return orders.category_translation(data.products, data.categories)


def rows(df):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_order_features(data):
    got = {r["order_id"]: (r["delivery_time_days"], r["approved_flag"], r["delivered_flag"], r["late_delivery_flag"])
           for r in orders.order_features(data.orders).collect()}
    assert got == {"o1": (1, 1, 1, 0), "o2": (9, 1, 1, 1), "o3": (0, 0, 0, 0),
                   "o4": (-1, 0, 1, 0), "o5": (5, 1, 1, 0), "o6": (0, 1, 0, 0)}


def test_revenue_by_category(data, products_dim):
    assert rows(revenue.revenue_by_category(data.order_items, products_dim)) == [("books", 220.0), (None, 77.0)]


def test_top_products(data, products_dim):
    assert rows(revenue.top_products(data.order_items, products_dim)) == [
        ("prod0001", "books", 220.0, 2), ("prod0002", None, 55.0, 2), ("prod0003", None, 22.0, 1)]


def test_product_leaderboard(data, products_dim):
    top = revenue.top_products(data.order_items, products_dim)
    assert rows(revenue.product_leaderboard(top)) == [
        ("***0001 - books", 2, 220.0), ("***0002 - None", 2, 55.0), ("***0003 - None", 1, 22.0)]


def test_monthly_item_revenue_trims_last_empty_month(ot, data):
    from datetime import date

    assert rows(revenue.monthly_item_revenue(ot, data.order_items)) == [("2018-01", 275.0), ("2018-02", 66.0)]
    assert rows(revenue.monthly_item_revenue(ot, data.order_items, date(2018, 1, 1), date(2018, 1, 31))) == [
        ("2018-01", 275.0)]


def test_payment_method_distribution(data):
    assert rows(revenue.payment_method_distribution(data.payments)) == [
        ("credit_card", 3, 252.0), ("boleto", 2, 99.0), ("voucher", 1, 20.0)]


def test_payment_method_share(data):
    got = rows(revenue.payment_method_share(revenue.payment_method_distribution(data.payments)))
    assert got == [("credit_card", 50.0, "50.0%"), ("boleto", 33.333333, "33.3%"), ("voucher", 16.666667, "16.7%")]


def test_top_states(ot, data):
    assert rows(revenue.top_states_by_revenue(data.order_items, ot, data.customers)) == [
        ("SP", 275.0), (None, 44.0), ("RJ", 22.0)]


def test_seller_performance_masks_after_ranking(data):
    assert rows(revenue.seller_performance(data.order_items, data.sellers)) == [
        ("***0001", 2, 220.0), ("***0002", 2, 55.0), ("***s3", 1, 22.0)]


def test_summary_stats(ot):
    assert rows(stats.summary_stats(ot)) == [(2.333333, 0.5, 3.88158, -1.0, 9.0)]


def test_histogram(ot):
    counts = {r["bin"]: r["count"] for r in stats.delivery_histogram(ot).collect()}
    assert len(counts) == 30
    assert {b: c for b, c in counts.items() if c} == {0: 1, 3: 2, 6: 1, 18: 1, 29: 1}


def test_duplicates_and_rules(data, ot):
    assert rows(quality.duplicate_rows(data.order_items.drop("order_item_id"), "order_items")) == [
        ("order_items", "*", 1, "warning")]
    assert rows(quality.duplicate_rows(data.orders, "orders", ["order_id"])) == [("orders", "order_id", 0, "ok")]
    assert rows(quality.late_requires_delivered(ot)) == [(0, "ok")]
    assert rows(quality.undelivered_orders(data.orders)) == [(2, "warning")]
