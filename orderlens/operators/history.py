"""What was known of each order, and when.

The order feed says when each row reached the data store. An order's state is
its best row so far under the current-row rule; of equal rows the last to
arrive counts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import col_of, elapsed_seconds, floor_days
from orderlens.operators.orders import current_rank_key
from orderlens.schemas import ORDERS

STATE = [c for c in ORDERS.fieldNames() if c != "order_id"]
CLOSED = ("canceled", "unavailable")


def _arrival() -> Column:
    """A feed row that compares with others by the current-row rule, then by arrival."""
    return F.struct(*current_rank_key(), "arrived_at", "feed_id", *STATE)


def best_arrival() -> Column:
    """The best of some feed rows under the current-row rule, the last to arrive among equals."""
    return F.max(_arrival())


def _state(row: Column | str) -> Column:
    """The order columns of such a row, or NULL without one."""
    row = col_of(row)
    return F.when(row.isNotNull(), F.struct(*(row[c].alias(c) for c in STATE)))


def order_history(feed: DataFrame) -> DataFrame:
    """Every state each order has had: ``version`` from 1, ``known_from``, ``known_to`` (NULL: still so) and its columns.

    The rows with ``known_from <= t`` and ``known_to`` after t or NULL are the
    orders as known at t. Repeats, and late rows that are no better than what was
    known, begin no version.
    """
    rows = feed.select("order_id", "arrived_at", "feed_id", F.to_date("arrived_at").alias("day"), _arrival().alias("row"))
    # The best row of earlier days is looked up, so only the rows of one day are sorted together, however long an order's feed is.
    earlier = Window.partitionBy("order_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("order_id", "day").agg(F.max("row").alias("best")).select("order_id", "day", F.max("best").over(earlier).alias("earlier"))
    today = Window.partitionBy("order_id", "day").orderBy("arrived_at", "feed_id")
    best = F.greatest(F.max("row").over(today.rowsBetween(Window.unboundedPreceding, Window.currentRow)), "earlier")
    known = rows.join(days, ["order_id", "day"]).select("order_id", "day", "arrived_at", "feed_id", "earlier", best.alias("best"))
    states = known.select("order_id", "arrived_at", "feed_id", _state("best").alias("state"), _state(F.coalesce(F.lag("best").over(today), "earlier")).alias("before"))
    begins = states.filter(~F.col("state").eqNullSafe(F.col("before")))
    versions = Window.partitionBy("order_id").orderBy("arrived_at", "feed_id")
    return begins.select("order_id", F.row_number().over(versions).alias("version"), F.col("arrived_at").alias("known_from"),
                         F.lead("arrived_at").over(versions).alias("known_to"), "state.*")


def latest_states(feed: DataFrame, *greatest: str) -> DataFrame:
    """One row per order: its state, ``last_arrival``, when any row of it last arrived, and the ``greatest`` value of other columns.

    Takes feed rows or earlier results of this function, in any mix and order.
    """
    others, kept = ["arrived_at", "feed_id", *STATE], ["last_arrival", *greatest]
    return feed.groupBy("order_id").agg(best_arrival().alias("best"), *(F.max(c).alias(c) for c in kept)).select(
        "order_id", *(f"best.{c}" for c in others), *kept)


def latest_arrival(states: DataFrame) -> Column:
    """When the last row of the feed arrived, as a literal; NULL without rows."""
    return F.lit(states.agg(F.max("last_arrival").cast("string")).first()[0]).cast("timestamp_ntz")


def is_closed() -> Column:
    """Whether an order is canceled or unavailable, whatever the case of its status and the spaces around it."""
    return F.coalesce(F.lower(F.trim("order_status")).isin(*CLOSED), F.lit(False))


def overdue_orders(states: DataFrame) -> DataFrame:
    """Open orders past their promised date when the last row of the feed arrived, and by how many full days.

    ``states`` is what :func:`latest_states` returns. Canceled and unavailable
    orders, and those without a promised date, are never overdue.
    """
    now = latest_arrival(states)
    promised = F.col("order_estimated_delivery_date")
    late = states.filter(F.col("order_delivered_customer_date").isNull() & (promised < now) & ~is_closed())
    return late.select("order_id", "customer_id", "order_status", "order_estimated_delivery_date", floor_days(promised, now).alias("days_overdue"))


def unpaid_orders(states: DataFrame, wait: timedelta = timedelta(hours=24)) -> DataFrame:
    """Orders placed more than ``wait`` before the last arrival in the feed and not paid, and for how many full hours.

    ``states`` is what :func:`latest_states` returns with the greatest value of
    ``paid``. Canceled and unavailable orders owe nothing.
    """
    now, purchased = latest_arrival(states), F.col("order_purchase_timestamp")
    unpaid = states.filter(~F.coalesce("paid", F.lit(False)) & (purchased < now - F.lit(wait)) & ~is_closed())
    return unpaid.select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                         F.floor(elapsed_seconds(purchased, now) / 3600).cast("bigint").alias("hours_unpaid"))


# Orders unpaid for a day, in DuckDB's dialect, for tests.
UNPAID_ORDERS_SQL = """
WITH latest AS (
  SELECT *, (SELECT max(arrived_at) FROM order_feed) AS now FROM order_feed QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY (order_approved_at IS NOT NULL)::INT + (order_delivered_carrier_date IS NOT NULL)::INT
             + (order_delivered_customer_date IS NOT NULL)::INT DESC,
             order_delivered_customer_date DESC NULLS LAST, order_approved_at DESC NULLS LAST, arrived_at DESC, feed_id DESC) = 1
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       CAST(floor((epoch_us(now) - epoch_us(order_purchase_timestamp)) / 3600000000) AS BIGINT) AS hours_unpaid
FROM latest
WHERE order_id NOT IN (SELECT order_id FROM order_payments WHERE order_id IS NOT NULL)
  AND order_purchase_timestamp < now - INTERVAL 24 HOUR AND lower(trim(order_status)) NOT IN ('canceled', 'unavailable')
"""
