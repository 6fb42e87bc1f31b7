"""Forecasts: their error against plain guesses, and that they use nothing that wasn't known."""

from __future__ import annotations

from datetime import datetime, timedelta
from statistics import median

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from orderlens import run
from orderlens.operators import demand, forecast, orders, visitors
from orderlens.session import fresh_dir
from orderlens.sources.raw import MarketData

CUTOFF = datetime(2023, 1, 1)


def test_delivery_forecast_beats_the_median(spark, sf001):
    found = run.delivery_time_forecast(spark, sf001).collect()
    facts = {r.order_id: r for r in orders.order_facts(MarketData(spark, sf001).orders).collect()}
    assert {r.order_id for r in found} == {o for o, r in facts.items() if r.order_purchase_timestamp >= CUTOFF} and len(found) == len({r.order_id for r in found})
    assert all(r.predicted_days >= 0 and r.actual_days == (facts[r.order_id].delivery_time_days if facts[r.order_id].delivered_flag else None) for r in found)
    usual = median(r.delivery_time_days for r in facts.values() if r.delivered_flag and r.order_purchase_timestamp < CUTOFF and r.order_delivered_customer_date < CUTOFF)
    known = [r for r in found if r.actual_days is not None]
    assert len(known) > 1000 and sum(abs(r.predicted_days - r.actual_days) for r in known) <= 0.95 * sum(abs(usual - r.actual_days) for r in known)


@pytest.mark.parametrize("name", ["sf0001", "odd_dir"])
def test_later_news_of_an_order_changes_no_forecast(spark, request, name):
    data = MarketData(spark, request.getfixturevalue(name))
    later = F.col("order_purchase_timestamp") >= F.lit("2023-01-01").cast("timestamp_ntz")
    news = {c: F.when(later, value).otherwise(F.col(c)) for c, value in {
        "order_status": F.lit("shipped"), "order_approved_at": F.lit(None), "order_delivered_carrier_date": F.col("order_purchase_timestamp"),
        "order_delivered_customer_date": F.when(F.hash("order_id") % 2 == 0, F.col("order_purchase_timestamp"))}.items()}
    path, found = fresh_dir(spark, "model"), []
    for n, rows in enumerate((data.orders, data.orders.withColumns(news))):
        facts = forecast.purchase_facts(rows, data.order_items, data.customers, data.sellers, data.geo)
        forecast.learn_delivery_times(facts, orders.order_facts(rows), CUTOFF).save(f"{path}/{n}")
        scored = forecast.predict_delivery_times(PipelineModel.load(f"{path}/{n}"), facts)
        found.append({r.order_id: round(r.predicted_days, 6) for r in scored.collect()})
    assert found[0] == found[1] and all(days >= 0 for days in found[0].values())


def test_nothing_to_learn_from_is_an_error(spark, sf0001):
    with pytest.raises(ValueError, match="nothing to learn"):
        run.delivery_time_forecast(spark, sf0001, datetime(2000, 1, 1))


def test_demand_forecast_beats_last_week_and_ignores_later_sales(spark, sf001):
    data, cutoff = MarketData(spark, sf001), datetime(2023, 6, 5)
    facts = orders.order_facts(data.orders)
    found = demand.category_demand_forecast(data.order_items, facts, data.products, data.categories, cutoff).collect()
    days = F.datediff("order_purchase_timestamp", F.lit("2023-06-05").cast("date"))
    daily = demand.units_sold(data.order_items, facts, data.products, data.categories, days).collect()

    def sold(category, first, behind):
        return sum(r.units for r in daily if r.category == category and first <= r.period < behind)

    assert {(r.category, r.week) for r in found} == {(r.category, week) for r in daily if r.period < 0 for week in range(1, 5)}
    assert all(r.actual_units == sold(r.category, 7 * r.week - 7, 7 * r.week) and r.predicted_units >= 0 for r in found)
    assert sum(abs(r.predicted_units - r.actual_units) for r in found) <= 0.9 * sum(abs(sold(r.category, -7, 0) - r.actual_units) for r in found)
    past = facts.filter(F.col("order_purchase_timestamp") < F.lit("2023-06-05").cast("timestamp_ntz"))
    without = demand.category_demand_forecast(data.order_items, past, data.products, data.categories, cutoff).collect()
    assert {(r.category, r.week): r.predicted_units for r in without} == {(r.category, r.week): r.predicted_units for r in found}
    assert demand.category_demand_forecast(data.order_items, past.limit(0), data.products, data.categories, cutoff).count() == 0


def test_a_planted_sale_is_unusual_and_normal_days_are_not(spark):
    days = [datetime(2023, 1, 1 + n) if n < 31 else datetime(2023, 2, n - 30) if n < 59 else datetime(2023, 3, n - 58) for n in range(80)]
    rows = [(f"{n}-{i}", day) for n, day in enumerate(days) for i in range(40 if n == 70 else 3)]  # made up: three orders a day, and one campaign
    facts = spark.createDataFrame(rows, "order_id string, order_purchase_timestamp timestamp_ntz")
    items = facts.select("order_id", F.lit(1).alias("order_item_id"), F.lit("p").alias("product_id"))
    products, names = (spark.createDataFrame([], s) for s in ("product_id string, product_category_name string", "product_category_name string, product_category_name_english string"))
    found = demand.unusual_sales_days(items.unionByName(items), facts, products, names).collect()
    assert [(r.category, r.day, r.units, r.expected, r.score) for r in found] == [(None, days[70].date(), 40, 3, 18.5)]


def test_a_busy_visitor_spread_over_many_hours(spark):
    at = lambda hours: datetime(2024, 1, 1) + timedelta(hours=hours)  # made up visits
    rows = [(1, at(h), "view") for h in range(300)] + [(1, at(290), "click"), (1, at(299.5), "purchase"), (2, at(0), "view"), (2, at(0), "click"), (2, at(169), "click"),
            (3, at(5), "view"), (3, at(6), "purchase"), (3, at(173), "click"), (None, at(1), "view"), (4, None, "view")]
    events = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, event_type string")
    found = {(r.day.day, r.event_type): r.visitors for r in visitors.visitor_funnel(events).collect()}
    assert [found[1, step] for step in visitors.STEPS] == [3, 1, 0] and [found[12, step] for step in visitors.STEPS] == [1, 1, 1]
    assert [found[5, step] for step in visitors.STEPS] == [1, 0, 0] and [found[6, step] for step in visitors.STEPS] == [1, 1, 1]
    assert visitors.visitor_funnel(events.limit(0)).count() == 0
