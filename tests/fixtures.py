"""A six-order marketplace built by hand, small enough to work every report out on paper.

All ids, dates and amounts are made up for the tests. Dates are in 2018; a
date without a time is midnight. The orders separate the competing report
definitions: a 47-hour delivery (1 day, not 2), a delivery at 08:00 on the
promised day (late), an undelivered order, a delivery before the purchase
(-1 day), an exactly-on-time delivery and an unpaid order of an unknown
customer.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from orderlens.schemas import (CATEGORIES, CUSTOMERS, GEOLOCATION, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS,
                               REVIEWS, SELLERS)
from orderlens.sources.raw import MarketData


def ts(text: str | None) -> datetime | None:
    if text is None:
        return None
    return datetime.fromisoformat(f"2018-{text}" if len(text) > 5 else f"2018-{text} 00:00")


def money(v) -> Decimal | None:
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


# (order, customer, purchased, approved, delivered, estimated)
ORDER_ROWS = [
    ("o1", "c1", "01-01 10:00", "01-01 11:00", "01-03 09:00", "01-10"),
    ("o2", "c1", "01-31 23:59:59", "02-01 09:00", "02-10 08:00", "02-10"),
    ("o3", "c2", "02-01", None, None, "02-20"),
    ("o4", "c3", "02-05 12:00", None, "02-05 11:00", None),
    ("o5", "c4", "02-10", "02-10 01:00", "02-15", "02-15"),
    ("o6", "c9", "03-01 08:00", "03-01 09:00", None, "03-20"),
]
CUSTOMER_ROWS = [("c1", "SP"), ("c2", "RJ"), ("c3", "RJ"), ("c4", None)]
SELLER_IDS = ["sell0001", "sell0002", "s3"]
PRODUCT_ROWS = [("prod0001", "livros"), ("prod0002", "sem_traducao"), ("prod0003", None)]
CATEGORY_ROWS = [("livros", "books")]
ITEM_ROWS = [
    ("o1", "prod0001", "sell0001", 100, 10), ("o1", "prod0001", "sell0001", 100, 10),
    ("o2", "prod0002", "sell0002", 50, 5), ("o3", "prod0003", "s3", 20, 2),
    ("o4", "prod0002", "sell0002", 30, None), ("o5", "prod0009", "sell0009", 40, 4),
    ("o6", "prod0001", "sell0001", 0, 0),
]
PAYMENT_ROWS = [("o1", "credit_card", 200), ("o1", "voucher", 20), ("o2", "boleto", 55),
                ("o3", "credit_card", 22), ("o4", "credit_card", 30), ("o5", "boleto", 44)]


def orders_rows(rows=ORDER_ROWS):
    return [(o, c, "delivered" if d else "shipped", ts(p), ts(a), None, ts(d), ts(e))
            for o, c, p, a, d, e in rows]


def build(spark: SparkSession, order_rows=ORDER_ROWS, customer_rows=CUSTOMER_ROWS,
          product_rows=PRODUCT_ROWS, category_rows=CATEGORY_ROWS, item_rows=ITEM_ROWS,
          payment_rows=PAYMENT_ROWS) -> MarketData:
    frames = dict(
        orders=spark.createDataFrame(orders_rows(order_rows), ORDERS),
        customers=spark.createDataFrame([(c, f"u-{c}", 1000, "city", s) for c, s in customer_rows], CUSTOMERS),
        sellers=spark.createDataFrame([(s, 2000, "city", "SP") for s in SELLER_IDS], SELLERS),
        products=spark.createDataFrame([(p, c, None, None, None, None, None, None, None)
                                        for p, c in product_rows], PRODUCTS),
        categories=spark.createDataFrame(category_rows, CATEGORIES),
        order_items=spark.createDataFrame(
            [(o, i + 1, p, s, ts("01-01"), money(pr), money(fr)) for i, (o, p, s, pr, fr) in enumerate(item_rows)],
            ORDER_ITEMS),
        payments=spark.createDataFrame([(o, i + 1, t, 1, money(v)) for i, (o, t, v) in enumerate(payment_rows)],
                                       PAYMENTS),
        reviews=spark.createDataFrame([], REVIEWS),
        geo=spark.createDataFrame([], GEOLOCATION),
    )
    return MarketData.from_frames(spark, **frames)
