"""How long orders stay undelivered, open orders included.

A mean over delivered orders overlooks those that are still on their way. Here
an open order counts as undelivered for as long as it has been observed, and
then leaves the count (the Kaplan-Meier estimate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import floor_days
from orderlens.operators.history import is_closed, latest_arrival


def delivery_survival_curve(states: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state and day, the share of orders still undelivered after that day.

    ``states`` is what ``history.latest_states`` returns. An order lasts from
    purchase to delivery or, while open, to the latest arrival in the feed, in
    full days. Undelivered orders that are canceled or unavailable are left out.
    Each day on which an order's time ends has a row: ``at_risk`` (orders that
    lasted as long or longer), ``delivered`` and ``still_open`` on that day, and
    ``share_undelivered``. Orders of unknown customers form a NULL state.
    """
    delivered = F.col("order_delivered_customer_date").isNotNull()
    lasted = floor_days("order_purchase_timestamp", F.coalesce("order_delivered_customer_date", latest_arrival(states)))
    # Counted per customer before the state is looked up, so a busy customer is a few rows.
    ended = (states.filter(delivered | ~is_closed()).select("customer_id", F.greatest(lasted, F.lit(0)).alias("day"), delivered.alias("is_delivered"))
             .filter("day is not null").groupBy("customer_id", "day", "is_delivered").agg(F.count(F.lit(1)).alias("n")))
    homes = customers.select("customer_id", "customer_state").distinct()
    days = ended.join(homes, "customer_id", "left").groupBy("customer_state", "day").agg(
        F.sum(F.when(F.col("is_delivered"), F.col("n")).otherwise(0)).alias("delivered"), F.sum(F.when(~F.col("is_delivered"), F.col("n")).otherwise(0)).alias("still_open"))
    # A row for each state and day: what follows doesn't grow with the orders.
    onward = Window.partitionBy("customer_state").orderBy(F.desc("day"))
    until = Window.partitionBy("customer_state").orderBy("day")
    risk = days.withColumn("at_risk", F.sum(F.col("delivered") + F.col("still_open")).over(onward))
    return risk.select("customer_state", "day", "at_risk", "delivered", "still_open",
                       F.product(1 - F.col("delivered") / F.col("at_risk")).over(until).alias("share_undelivered"))


# The same curve in DuckDB's dialect, for tests.
DELIVERY_SURVIVAL_CURVE_SQL = """
WITH latest AS (
  SELECT * FROM order_feed QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY (order_approved_at IS NOT NULL)::INT + (order_delivered_carrier_date IS NOT NULL)::INT
             + (order_delivered_customer_date IS NOT NULL)::INT DESC,
             order_delivered_customer_date DESC NULLS LAST, order_approved_at DESC NULLS LAST, arrived_at DESC, feed_id DESC) = 1
), lasted AS (
  SELECT c.customer_state, order_delivered_customer_date IS NOT NULL AS done,
         greatest(0, floor((epoch_us(coalesce(order_delivered_customer_date, (SELECT max(arrived_at) FROM order_feed)))
                            - epoch_us(order_purchase_timestamp)) / 86400000000))::BIGINT AS day
  FROM latest LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM shop_customers) c USING (customer_id)
  WHERE order_delivered_customer_date IS NOT NULL OR lower(trim(order_status)) NOT IN ('canceled', 'unavailable')
), days AS (
  SELECT a.customer_state, a.day, count(*) FILTER (done) AS delivered, count(*) FILTER (NOT done) AS still_open,
         (SELECT count(*) FROM lasted b WHERE b.customer_state IS NOT DISTINCT FROM a.customer_state AND b.day >= a.day) AS at_risk
  FROM lasted a GROUP BY ALL
)
SELECT customer_state, day, at_risk, delivered, still_open,
       (SELECT product(1 - b.delivered / b.at_risk ORDER BY b.day) FROM days b
        WHERE b.customer_state IS NOT DISTINCT FROM a.customer_state AND b.day <= a.day) AS share_undelivered
FROM days a
"""
