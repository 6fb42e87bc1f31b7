"""Order-level building blocks: features, the current row per order, the
per-order analysis table and the category translation.

Scale notes
-----------
* ``order_features`` is a pure projection: it stays inside the scan's
  whole-stage code generation and never shuffles.
* ``current_orders`` picks each order's current row with one hash aggregate
  of ``max(struct(rank..., row...))``. The aggregate combines map-side, so a
  key repeated many times is reduced before the shuffle, and the rule is a
  maximum over a total order: merging any split of the feed, in any order,
  any number of times, gives the same answer.
* ``orders_transformed`` joins that result to payments summed per order.
  Both sides are aggregated on ``order_id``, so the join reuses their hash
  partitioning and adds no exchange of its own.
* ``category_translation`` joins products to the category lookup with a
  NULL-safe key; the join strategy (broadcast for a small lookup, sort-merge
  otherwise) is left to Spark's size-checked planner and AQE.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import floor_days

# Order columns the current-row rule ranks on, in priority order after the
# count of filled milestone times.
MILESTONES = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]


def delivery_time_days(purchased: str = "order_purchase_timestamp",
                       delivered: str = "order_delivered_customer_date") -> Column:
    """Floored elapsed days from purchase to customer delivery, 0 when either is missing."""
    return F.coalesce(floor_days(purchased, delivered), F.lit(0).cast("bigint"))


def feature_columns() -> dict[str, Column]:
    """The four derived order columns, keyed by name."""
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    return {
        "delivery_time_days": delivery_time_days(),
        "approved_flag": F.col("order_approved_at").isNotNull().cast("int"),
        "delivered_flag": delivered.isNotNull().cast("int"),
        "late_delivery_flag": F.when(delivered > estimated, F.lit(1)).otherwise(F.lit(0)),
    }


def order_features(orders: DataFrame) -> DataFrame:
    """Every order row, unchanged, plus delivery days and the three flags.

    Status text is not consulted; repeats and superseded versions are kept.
    This is the stored ``orders_fact``.
    """
    return orders.withColumns(feature_columns())


def current_rank_key() -> list[Column]:
    """Sort key of the current-row rule, compared left to right.

    Most filled milestone times first, then the latest customer delivery, then
    the latest approval. Struct comparison puts NULL lowest.
    """
    filled = sum((F.col(c).isNotNull().cast("int") for c in MILESTONES), F.lit(0))
    return [
        filled.alias("_filled"),
        F.col("order_delivered_customer_date").alias("_delivered"),
        F.col("order_approved_at").alias("_approved"),
    ]


# What decides between an order's rows of equal rank, in this order. The wide
# texts come last, so that reports which don't read them needn't move them.
DECIDING = ["order_delivered_customer_date", "order_approved_at", "order_estimated_delivery_date", "order_purchase_timestamp",
            "order_delivered_carrier_date", "customer_id", "order_status"]


def current_orders(orders: DataFrame, needed: Collection[str] | None = None) -> DataFrame:
    """One row per ``order_id``: its current row under the ranking rule.

    Rows that tie on the rule but still differ are resolved by comparing the
    remaining columns, so the choice is deterministic. All input columns are
    kept, in input order. With ``needed`` only those columns are sure to be kept:
    the ones compared after the last of them are neither read nor shuffled, and
    cannot change the others.
    """
    compared = [*(c for c in DECIDING if c in orders.columns), *(c for c in orders.columns if c not in ("order_id", *DECIDING))]
    if needed is not None:
        compared = compared[:max((n for n, c in enumerate(compared, 1) if c in needed), default=0)]
    filled = current_rank_key()[0]
    best = orders.groupBy("order_id").agg(F.max(F.struct(filled, *compared)).alias("_best"))
    return best.select("order_id", *(F.col(f"_best.{c}").alias(c) for c in orders.columns if c in compared))


def order_facts(orders: DataFrame, *needed: str) -> DataFrame:
    """One row per order: its id, purchase time, the four features and the ``needed`` columns of its current row."""
    features = [*DECIDING[:2], "order_estimated_delivery_date", "order_purchase_timestamp"]
    return order_features(current_orders(orders, {*features, *needed}))


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Summed payment value per order, every payment row counting."""
    return payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))


def orders_transformed(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """The per-order analysis table.

    One row per distinct order id: its current row, the four features and the
    order's summed ``payment_value`` as a double (NULL when unpaid). Payments
    for unknown orders are ignored.
    """
    current = order_features(current_orders(orders))
    paid = payments_per_order(payments)
    return (current.join(paid, "order_id", "left")
            .withColumn("payment_value", F.col("_paid").cast("double"))
            .drop("_paid"))


ORDERS_TRANSFORMED_COLUMNS = [
    "order_id", "customer_id", "order_purchase_timestamp",
    "delivery_time_days", "approved_flag", "delivered_flag", "late_delivery_flag", "payment_value",
]


def category_translation(products: DataFrame, categories: DataFrame,
                         english_name: str = "product_category_name_english") -> DataFrame:
    """Products left-joined to the category lookup on the Portuguese key.

    Matching is exact text and NULL-safe (a NULL key meets a NULL-key lookup
    row). A key with n lookup rows yields n product rows; an unmatched product
    keeps one row with a NULL English name. Product columns pass through
    unchanged, with the English name appended as ``english_name``.
    """
    lookup = categories.select(
        F.col("product_category_name").alias("_key"),
        F.col("product_category_name_english").alias(english_name),
    )
    joined = products.join(lookup, products["product_category_name"].eqNullSafe(lookup["_key"]), "left")
    return joined.drop("_key")


# DuckDB form of the per-order table, shared by the expected-result SQL of every
# report that reads it. ``market_orders`` and ``order_payments`` are views.
ORDERS_TRANSFORMED_SQL = """
WITH ranked AS (
  SELECT *,
         row_number() OVER (
           PARTITION BY order_id
           ORDER BY (CAST(order_approved_at IS NOT NULL AS INT)
                     + CAST(order_delivered_carrier_date IS NOT NULL AS INT)
                     + CAST(order_delivered_customer_date IS NOT NULL AS INT)) DESC,
                    order_delivered_customer_date DESC NULLS LAST,
                    order_approved_at DESC NULLS LAST,
                    order_estimated_delivery_date DESC NULLS LAST,
                    order_purchase_timestamp DESC NULLS LAST,
                    order_delivered_carrier_date DESC NULLS LAST,
                    customer_id DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
  FROM market_orders
), cur AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
), paid AS (
  SELECT order_id, CAST(SUM(payment_value) AS DOUBLE) AS payment_value
  FROM order_payments GROUP BY order_id
)
SELECT cur.order_id, cur.customer_id, cur.order_status, cur.order_purchase_timestamp,
       cur.order_approved_at, cur.order_delivered_carrier_date,
       cur.order_delivered_customer_date, cur.order_estimated_delivery_date,
       CASE WHEN order_delivered_customer_date IS NULL THEN 0
            ELSE CAST(floor((epoch_us(order_delivered_customer_date)
                             - epoch_us(order_purchase_timestamp)) / 86400000000) AS BIGINT)
       END AS delivery_time_days,
       CAST(order_approved_at IS NOT NULL AS INT) AS approved_flag,
       CAST(order_delivered_customer_date IS NOT NULL AS INT) AS delivered_flag,
       CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END
         AS late_delivery_flag,
       paid.payment_value
FROM cur LEFT JOIN paid USING (order_id)
"""

# DuckDB form of the four derived columns over every raw order row.
_FEATURES_SQL = """
       CASE WHEN order_delivered_customer_date IS NULL THEN 0
            ELSE CAST(floor((epoch_us(order_delivered_customer_date)
                             - epoch_us(order_purchase_timestamp)) / 86400000000) AS BIGINT)
       END AS delivery_time_days,
       CAST(order_approved_at IS NOT NULL AS INT) AS approved_flag,
       CAST(order_delivered_customer_date IS NOT NULL AS INT) AS delivered_flag,
       CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END
         AS late_delivery_flag"""

ORDER_FEATURES_SQL = f"SELECT *, {_FEATURES_SQL}\nFROM market_orders"

CATEGORY_TRANSLATION_SQL = """
SELECT p.*, c.product_category_name_english
FROM shop_products p
LEFT JOIN category_names c ON p.product_category_name IS NOT DISTINCT FROM c.product_category_name
"""

__all__ = [
    "order_features", "current_orders", "order_facts", "orders_transformed", "category_translation",
    "payments_per_order", "feature_columns", "delivery_time_days",
]
