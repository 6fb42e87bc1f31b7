"""Order states by arrival against a row-by-row version, and the cleaned load."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from fixtures import build
from orderlens import run
from orderlens.operators.history import STATE, order_history
from orderlens.plans.cleaning import PARENTS, clean_warehouse_load
from orderlens.schemas import ORDER_FEED, SPEC_BY_KEY
from orderlens.session import fresh_dir
from orderlens.sources.raw import MarketData, read_order_feed


def _key(row) -> tuple:
    times = [row.order_approved_at, row.order_delivered_carrier_date, row.order_delivered_customer_date]
    return (sum(t is not None for t in times), times[2] or datetime.min, times[0] or datetime.min)


def _row_by_row(rows) -> set[tuple]:
    states: dict[str, list] = {}
    best = {}
    for row in sorted(rows, key=lambda r: (r.arrived_at, r.feed_id)):
        if row.order_id in best and _key(row) < _key(best[row.order_id]):
            continue
        best[row.order_id] = row
        state, known = tuple(row[c] for c in STATE), states.setdefault(row.order_id, [])
        if not known or known[-1][1] != state:
            known.append((row.arrived_at, state))
    return {(order, n + 1, since, known[n + 1][0] if n + 1 < len(known) else None, *state)
            for order, known in states.items() for n, (since, state) in enumerate(known)}


def test_history_equals_a_row_by_row_version(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        feed = read_order_feed(spark, folder)
        found = [tuple(r) for r in run.order_history(spark, folder).collect()]
        assert len(found) == len(set(found)) and set(found) == _row_by_row(feed.collect())


def test_history_skips_repeats_and_outdated_rows(spark):
    start = datetime(2022, 1, 1)
    hours = lambda n: None if n is None else start + timedelta(hours=n)
    rows = [(1, 0, None, None), (2, 1, None, None), (3, 9, 2, 8), (4, 10, 2, None), (5, 11, 2, 8)]  # made up: arrived, approved, delivered
    feed = spark.createDataFrame([(n, hours(at), "o", "c", "s", start, hours(a), None, hours(d), None) for n, at, a, d in rows], ORDER_FEED)
    found = order_history(feed).orderBy("version").collect()
    assert [(r.version, r.known_from, r.known_to) for r in found] == [(1, start, hours(9)), (2, hours(9), None)]
    assert order_history(feed.limit(0)).collect() == []


def test_clean_load_accounts_for_every_row(spark):
    data = build(spark)
    doubled = {key: data.table(key).unionByName(data.table(key)) for key in PARENTS}
    folder = fresh_dir(spark, "clean")
    found = {r.table_name: tuple(r)[1:] for r in clean_warehouse_load(spark, MarketData.from_frames(spark, categories=data.categories, **doubled), folder).collect()}
    assert found["market_orders"] == (12, 6, 1, 0, 5)  # o6 names customer c9
    assert found["order_lines"] == (14, 7, 2, 0, 5)  # of o5 to an unknown product and seller, and of o6
    assert found["shop_customers"] == (8, 4, 0, 0, 4)
    reasons = {r.order_id: r.reason for r in spark.read.parquet(f"{folder}/quarantined_order_items_fact").collect()}
    assert reasons == {"o5": "unknown product_id, unknown seller_id", "o6": "unknown order_id"}


@pytest.mark.parametrize("name", ["sf0001", "odd_dir"])
def test_clean_load_of_cleaned_tables_removes_nothing(spark, request, name):
    folder = fresh_dir(spark, "clean")
    data = MarketData(spark, request.getfixturevalue(name))
    first = clean_warehouse_load(spark, data, folder).collect()
    assert all(r.rows_read == r.repeats + r.quarantined + r.superseded + r.rows_written for r in first) and any(r.repeats for r in first)
    stored = {key: spark.read.parquet(f"{folder}/{SPEC_BY_KEY[key].stored}") for key in PARENTS}
    again = clean_warehouse_load(spark, MarketData.from_frames(spark, categories=data.categories, **stored), fresh_dir(spark, "clean"))
    assert [(r.rows_read, r.rows_written) for r in again.collect()] == [(r.rows_written,) * 2 for r in first]
