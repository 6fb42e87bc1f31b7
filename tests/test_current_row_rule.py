"""The current row of an order is the greatest under the ranking rule.

Rows are generated: each order gets several versions drawn from a few
timestamps and texts (NULLs included), so ties on the rank are frequent.
"""

from __future__ import annotations

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.operators.orders import current_orders, order_facts
from orderlens.schemas import ORDERS

MILESTONES = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]


def rank_key(row: dict) -> tuple:
    """Filled milestones, latest delivery, latest approval, then the other columns; a missing value is lowest."""
    values = [row[c] for c in ("order_delivered_customer_date", "order_approved_at", "order_estimated_delivery_date", "order_purchase_timestamp",
                               "order_delivered_carrier_date", "customer_id", "order_status")]
    return (sum(row[c] is not None for c in MILESTONES), *((v is not None, *([] if v is None else [v])) for v in values))


TIMES = [None, datetime(2021, 1, 1), datetime(2021, 1, 1, 12), datetime(2021, 1, 3)]
TEXTS = [None, "", "a", "B", "delivered", "delivered "]

version = st.tuples(st.sampled_from(["o1", "o2", "o3"]), *[st.sampled_from(TEXTS)] * 2,
                    *[st.sampled_from(TIMES)] * 5)


@settings(max_examples=15, deadline=None)
@given(st.lists(version, min_size=1, max_size=12))
def test_current_row_is_the_greatest(spark, rows):
    names = ORDERS.fieldNames()
    expected = {}
    for r in rows:
        row = dict(zip(names, r))
        best = expected.get(row["order_id"])
        if best is None or rank_key(row) > rank_key(best):
            expected[row["order_id"]] = row
    frame = spark.createDataFrame(rows, ORDERS)
    got = {r["order_id"]: r.asDict() for r in current_orders(frame).collect()}
    assert got == expected
    for needed in ((), ("customer_id",)):  # fewer columns come from the same row
        for r in order_facts(frame, *needed).collect():
            assert all(expected[r.order_id][c] == r[c] for c in names if c in r) and {"order_purchase_timestamp", *needed} <= set(r.asDict())
