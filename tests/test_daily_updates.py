"""Daily updates: after any split into batches, the warehouse equals a full load of the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import rows_of, same_rows
from fixtures import ORDER_ROWS, build
from orderlens.operators import orders as order_ops
from orderlens.plans.daily import DailyWarehouse
from orderlens.plans.etl import STAR_TABLES, star_schema
from orderlens.schemas import SPEC_BY_STORED
from orderlens.session import fresh_dir
from orderlens.sources.raw import MarketData


def _part(data: MarketData, parts: set[int]) -> MarketData:
    """The rows whose hash, of three, is one of the parts."""
    tables = {SPEC_BY_STORED[t].key: data.table(SPEC_BY_STORED[t].key) for t in STAR_TABLES}
    return MarketData.from_frames(data.spark, categories=data.categories, **{
        key: t.filter(F.pmod(F.xxhash64(*t.columns), F.lit(3)).isin(*parts)) for key, t in tables.items()})


def _same_as_full_load(daily: DailyWarehouse, data: MarketData) -> None:
    wh = daily.warehouse
    for name, table in star_schema(data).items():
        assert same_rows(rows_of(wh.read(name).select(table.columns)), rows_of(table)), name
    full = order_ops.orders_transformed(data.orders, data.payments)
    assert same_rows(rows_of(wh.read("orders_transformed").select(full.columns)), rows_of(full))
    items = data.order_items.withColumn("revenue", F.col("price") + F.col("freight_value")).groupBy("order_id").agg(F.sum("revenue").alias("items"))
    report = full.join(items, "order_id", "left").groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM")).agg(
        F.count("*"), F.sum("delivered_flag"), F.sum("late_delivery_flag"), F.sum("payment_value"), F.sum("items").cast("double"))
    assert same_rows(rows_of(wh.read("monthly_report")), rows_of(report))


@pytest.mark.parametrize("name", ["sf0001", "odd_dir"])
def test_equals_a_full_load_after_every_batch(spark, request, name):
    data = MarketData(spark, request.getfixturevalue(name))
    daily, seen = DailyWarehouse(spark, fresh_dir(spark, "daily")), set()
    for part in (2, 0, 2, 1):  # one of them comes twice
        daily.update(f"day-{part}", _part(data, {part}))
        seen.add(part)
        _same_as_full_load(daily, _part(data, seen))


def test_an_order_can_leave_its_month(spark):
    daily = DailyWarehouse(spark, fresh_dir(spark, "daily"))
    first, moved = ORDER_ROWS[5], ("o6", "c9", "04-02", "04-02", "04-05", "04-20")  # o6 was the only order of March
    daily.update("a", build(spark, order_rows=[first], item_rows=[("o6", "p", "s", 0, 0)], payment_rows=[("o1", "boleto", 9)]))
    report = daily.update("b", build(spark, order_rows=[moved], item_rows=[("o6", "p", "s", 5, 1)], payment_rows=[("o6", "boleto", 6)]))
    assert [tuple(r) for r in report.collect()] == [("2018-04", 1, 1, 0, 6.0, 6.0)]
    assert [r.order_purchase_timestamp.month for r in daily.warehouse.read("orders_transformed").collect()] == [4]


@pytest.mark.parametrize("stop_in", ["_prepare", "_replace_months", "write"])
def test_goes_on_after_a_stop(spark, monkeypatch, stop_in):
    data = build(spark)
    daily = DailyWarehouse(spark, fresh_dir(spark, "daily"))
    daily.update("first", _part(data, {0}))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(daily.warehouse if stop_in == "write" else daily, stop_in, stop)
        with pytest.raises(InterruptedError):
            daily.update("second", _part(data, {1}))
    daily.update("third", _part(data, {2}))
    daily.update("second", _part(data, {1}))
    _same_as_full_load(daily, data)
