"""Erasing personal data: against a row-by-row version, with the reports before and after."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from orderlens import run
from orderlens.plans import reports
from orderlens.session import fresh_dir
from orderlens.sources.raw import MarketData
from orderlens.sources.warehouse import Warehouse

CUTOFF = datetime(2022, 1, 1)


def _row_by_row(data: MarketData) -> tuple[dict, set]:
    """For each customer id whether it expired and its erased reviews; and the orders whose texts go."""
    customers, orders, reviews = (data.table(key).collect() for key in ("customers", "orders", "reviews"))
    recent = {o.customer_id for o in orders if o.order_purchase_timestamp >= CUTOFF}
    active = {c.customer_unique_id for c in customers if c.customer_id in recent}
    bought = {}
    for o in orders:
        bought.setdefault(o.customer_id, set()).add(o.order_id)
    texts = {}
    for r in reviews:
        texts[r.order_id] = texts.get(r.order_id, 0) + (r.review_comment_title is not None or r.review_comment_message is not None)
    expired = {c.customer_id: c.customer_unique_id not in active for c in customers}
    found = {c: (gone, sum(texts.get(o, 0) for o in bought.get(c, ())) if gone else 0) for c, gone in expired.items()}
    return found, {o for c, gone in expired.items() if gone for o in bought.get(c, ())}


def test_a_stopped_replacement_is_ended(spark):
    wh = Warehouse(spark, fresh_dir(spark, "rewrite"))
    wh.write("numbers", spark.range(5))
    whole = wh.write

    def stopped(name, df):
        df.limit(0).withColumn("id", df.id).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(wh.path(name))
        raise InterruptedError

    wh.write = stopped
    with pytest.raises(InterruptedError):
        wh.rewrite("numbers", wh.read("numbers").filter("id > 2"))
    wh.write = whole
    assert not wh.has("numbers") and sorted(r.id for r in wh.recovered("numbers").collect()) == [3, 4]
