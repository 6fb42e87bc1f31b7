"""The current-state table and the streaming jobs end where the batch reports do.

Feeds are written as files of a hash split of the real tables; each stream
runs over part of the feed, stops, and restarts from its checkpoint after
the rest arrives.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comparing import duck_over, rows_of, same_rows
from orderlens import run
from orderlens.operators import orders
from orderlens.operators.history import UNPAID_ORDERS_SQL, unpaid_orders
from orderlens.plans.upsert import OrderStateTable, orders_upsert
from orderlens.schemas import ORDERS, PAYMENTS
from orderlens.session import fresh_dir
from orderlens.sources.snapshots import SnapshotTable
from orderlens.sources.raw import read_order_feed, read_raw_table
from orderlens.streaming import feeds


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split(df, parts):
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return [df.filter(bucket == i) for i in range(parts)]


def test_upsert_independent_of_split_order_and_replay(spark, odd_dir):
    raw = read_raw_table(spark, odd_dir, "market_orders")
    expected = orders.current_orders(raw)
    a = split(raw, 3)
    first = orders_upsert(spark, [a[0], a[1], a[2]], fresh_dir(spark, "state-a"))
    b = split(raw, 5)
    second = orders_upsert(spark, [b[4], b[2], b[2], b[0], b[3], b[1], b[0]], fresh_dir(spark, "state-b"))
    assert same(first, expected)
    assert same(second, expected)
    assert first.select("order_id").distinct().count() == first.count()


def test_replaying_a_version_rebuilds_the_same_snapshot(spark, odd_dir):
    raw = read_raw_table(spark, odd_dir, "market_orders")
    parts = split(raw, 2)
    table = OrderStateTable(spark, fresh_dir(spark, "state-replay"))
    table.merge(parts[0], version=0)
    table.merge(parts[1], version=1)
    before = sorted(table.read().collect(), key=str)
    table.merge(parts[1], version=1)
    assert table.changes.versions() == [0, 1]
    assert sorted(table.read().collect(), key=str) == before


def test_compaction_keeps_the_table(spark, odd_dir):
    raw = read_raw_table(spark, odd_dir, "market_orders")
    parts = split(raw, 4)
    table = OrderStateTable(spark, fresh_dir(spark, "state-compact"))
    table.merge(parts[0])
    table.merge(parts[1])
    assert table.compact() == 1
    table.merge(parts[2])
    table.merge(parts[3])
    table.merge(parts[1])
    assert same(table.read(), orders.current_orders(raw))
    assert table.compact() == 4
    assert same(table.read(), orders.current_orders(raw))


def _feed_in_two_runs(spark, df, start):
    feed, work = fresh_dir(spark, "feed"), fresh_dir(spark, "stream")
    parts = split(df, 4)
    for i in (2, 0):
        parts[i].write.parquet(f"{feed}/part={i}")
    query, output = start(spark, f"{feed}/*/*.parquet", work, max_files_per_trigger=1)
    query.awaitTermination()
    for i in (3, 1):
        parts[i].write.parquet(f"{feed}/part={i}")
    query, output = start(spark, f"{feed}/*/*.parquet", work, max_files_per_trigger=1)
    query.awaitTermination()
    return output.read()


def test_stream_orders_over_time_equals_batch(spark, odd_dir):
    got = _feed_in_two_runs(spark, read_raw_table(spark, odd_dir, "market_orders"), feeds.start_orders_over_time)
    assert same(got, run.orders_over_time(spark, odd_dir))


def test_stream_daily_late_deliveries_counts_current_rows(spark, odd_dir):
    got = _feed_in_two_runs(spark, read_raw_table(spark, odd_dir, "market_orders"),
                            feeds.start_daily_late_deliveries)
    ot = run.orders_transformed_frame(spark, odd_dir).join(
        orders.current_orders(read_raw_table(spark, odd_dir, "market_orders"))
        .select("order_id", "order_delivered_customer_date"), "order_id")
    expected = (ot.filter(F.col("order_delivered_customer_date").isNotNull())
                .groupBy(F.col("order_delivered_customer_date").cast("date").alias("delivery_date"))
                .agg(F.count(F.lit(1)).alias("delivered"), F.sum("late_delivery_flag").cast("bigint").alias("late")))
    assert same(got, expected)


def test_small_micro_batches_are_stored_in_one_file_each(spark):
    feed, work = fresh_dir(spark, "feed"), fresh_dir(spark, "stream")
    rows = spark.createDataFrame([(f"order {n}", "customer", "shipped", *[datetime(2018, 1, 1 + n % 28)] * 5) for n in range(300)], ORDERS)
    for i, part in enumerate(split(rows, 2)):
        part.coalesce(1).write.parquet(f"{feed}/part={i}")
    query, _ = feeds.start_daily_late_deliveries(spark, f"{feed}/*/*.parquet", work, max_files_per_trigger=1)
    query.awaitTermination()
    stored = OrderStateTable(spark, f"{work}/checkpoint-orders").changes
    assert [len(stored.read_version(v).inputFiles()) for v in stored.versions()] == [1, 1]


def test_payment_totals_stay_exact_and_need_no_state_partitions(spark):
    feed, work = fresh_dir(spark, "feed"), fresh_dir(spark, "stream")
    paid = [("a", 1, "card", 1, Decimal("9007199254740993.01")), ("b", 1, "card", 1, Decimal("-9007199254740993.00")), ("c", 1, None, 1, None)]
    for i, row in enumerate(paid):
        spark.createDataFrame([row], PAYMENTS).coalesce(1).write.parquet(f"{feed}/part={i}")
        query, totals = feeds.start_payment_method_totals(spark, f"{feed}/*/*.parquet", work)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    assert {tuple(r) for r in totals.read().collect()} == {("card", 2, 0.01), (None, 1, None)}


def test_stream_payment_totals_equal_batch(spark, odd_dir):
    got = _feed_in_two_runs(spark, read_raw_table(spark, odd_dir, "order_payments"),
                            feeds.start_payment_method_totals)
    assert same(got, run.payment_method_distribution(spark, odd_dir))


@pytest.mark.parametrize("name,duck", [("sf0001", None), ("odd_dir", "duck_odd")])
def test_unpaid_orders_after_both_feeds_in_any_order(spark, request, name, duck):
    folder = request.getfixturevalue(name)
    expected = (request.getfixturevalue(duck) if duck else duck_over(folder)).execute(UNPAID_ORDERS_SQL).fetchall()
    payments, placed = split(read_raw_table(spark, folder, "order_payments"), 3), split(read_order_feed(spark, folder), 3)
    feed, work = fresh_dir(spark, "feed"), fresh_dir(spark, "stream")
    for orders_now, payments_now in (((2,), (1, 0)), ((0, 1), (2, 1))):  # one part of the payments comes twice
        for n in orders_now:
            placed[n].write.parquet(f"{feed}/orders/part={n}")
        for n in payments_now:
            payments[n].write.parquet(f"{feed}/payments/part={len(orders_now)}{n}")
        query, states = feeds.start_payment_state(spark, f"{feed}/orders/*/*.parquet", f"{feed}/payments/*/*.parquet", work, max_files_per_trigger=1)
        query.awaitTermination()
    assert expected and same_rows(rows_of(unpaid_orders(states.read())), expected)


def test_stream_order_state_equals_upsert(spark, odd_dir):
    raw = read_raw_table(spark, odd_dir, "market_orders")

    assert same(_feed_in_two_runs(spark, raw, feeds.start_order_state), orders.current_orders(raw))


def test_stream_order_state_with_frequent_compaction(spark, odd_dir):
    raw = read_raw_table(spark, odd_dir, "market_orders")

    def start(session, feed, work, max_files_per_trigger):
        return feeds.start_order_state(session, feed, work, max_files_per_trigger, compact_every=2)

    got = _feed_in_two_runs(spark, raw, start)
    assert same(got, orders.current_orders(raw))


def test_stream_recovers_from_a_failure_inside_an_epoch(spark, odd_dir):
    """The epoch fails after its counts were written; the restart replays it exactly once."""
    raw = read_raw_table(spark, odd_dir, "market_orders")
    feed, work = fresh_dir(spark, "feed"), fresh_dir(spark, "stream")
    for i, part in enumerate(split(raw, 3)):
        part.write.parquet(f"{feed}/part={i}")
    output = SnapshotTable(spark, f"{work}/output", feeds.ORDERS_OVER_TIME_SCHEMA)

    def counts(changes, epoch_id):
        feeds.apply_deltas(output, feeds.monthly_order_deltas(changes), ["month"],
                           ["total_orders", "delivered_orders"], epoch_id)

    def crash_on_epoch_one(changes, epoch_id):
        if epoch_id == 1:
            raise RuntimeError("stopped in the middle of epoch 1")

    first = feeds.start_current_row_stream(spark, f"{feed}/*/*.parquet", f"{work}/checkpoint",
                                           [counts, crash_on_epoch_one], max_files_per_trigger=1)
    with pytest.raises(Exception):
        first.awaitTermination()
    assert output.versions() == [0, 1]
    second = feeds.start_current_row_stream(spark, f"{feed}/*/*.parquet", f"{work}/checkpoint", [counts],
                                            max_files_per_trigger=1)
    second.awaitTermination()
    assert same(output.read(), run.orders_over_time(spark, odd_dir))
