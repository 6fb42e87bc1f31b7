"""How published monthly figures change as late order rows arrive.

A feed row can change what is known of an order long after its purchase month
was reported. Each order is reduced to its best row per month of arrival, and
the best so far is its state at that month's end. Only the months in which a
state changes count: they add the new figures and take off the old ones, and a
running sum over the months gives every report as it was known at its time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import month_of
from orderlens.operators.history import best_arrival
from orderlens.operators.orders import feature_columns

MEASURES = ["total_orders", "delivered_orders", "late_orders", "days"]


def _month_number(time: str) -> Column:
    return F.year(time) * 12 + F.month(time) - 1


def monthly_report_revisions(feed: DataFrame) -> DataFrame:
    """Order and delivery figures of each purchase month, as known at the end of every month of arrivals.

    Returns ``report_month``, ``month`` (of purchase), ``total_orders``,
    ``delivered_orders``, ``late_orders`` and ``avg_delivery_days`` (over delivered
    orders, NULL if none). A report knows the feed rows that arrived before the
    next month began. Months without arrivals repeat what was known.
    """
    monthly = feed.groupBy("order_id", _month_number("arrived_at").alias("known")).agg(best_arrival().alias("best"))
    arrivals = Window.partitionBy("order_id").orderBy("known")  # a row for each month at most
    so_far = monthly.select("order_id", "known", F.max("best").over(arrivals).alias("best"))
    states = so_far.select("order_id", "known", "best.*").select("order_id", "known", month_of("order_purchase_timestamp").alias("month"), *(
        column.alias(name) for name, column in feature_columns().items()))
    figures = F.struct("month", F.lit(1).alias("total_orders"), F.col("delivered_flag").alias("delivered_orders"), F.col("late_delivery_flag").alias("late_orders"),
                       F.when(F.col("delivered_flag") == 1, F.col("delivery_time_days")).otherwise(0).alias("days"))
    changes = states.select("known", figures.alias("now"), F.lag(figures).over(arrivals).alias("before")).filter(~F.col("now").eqNullSafe(F.col("before")))
    signed = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row"))))
    deltas = (changes.select("known", signed.alias("change")).filter("change.row is not null").select("known", "change.row.month", *(
        (F.col("change.sign") * F.col(f"change.row.{m}")).alias(m) for m in MEASURES)).groupBy("known", "month").agg(*(F.sum(m).alias(m) for m in MEASURES)))

    # From here on there is a row for each pair of months at most. Months without a change get a row of zeros.
    last = feed.agg(F.max(_month_number("arrived_at"))).first()[0]
    months = deltas.groupBy("month").agg(F.min("known").alias("first")).select(
        F.explode(F.sequence("first", F.lit(last).cast("int"))).alias("known"), "month", *(F.lit(0).alias(m) for m in MEASURES))
    grid = deltas.unionByName(months).groupBy("known", "month").agg(*(F.sum(m).alias(m) for m in MEASURES))
    reports = Window.partitionBy("month").orderBy("known")
    known = grid.select("known", "month", *(F.sum(m).over(reports).alias(m) for m in MEASURES)).filter("total_orders > 0")
    label = F.format_string("%04d-%02d", F.floor(F.col("known") / 12), F.col("known") % 12 + 1)
    return known.select(label.alias("report_month"), "month", *MEASURES[:3], F.try_divide(F.col("days").cast("double"), F.col("delivered_orders")).alias("avg_delivery_days"))


# The same report in DuckDB's dialect, for tests: the current-row rule anew for every report month.
MONTHLY_REPORT_REVISIONS_SQL = """
WITH ends AS (
  SELECT unnest(generate_series(date_trunc('month', min(arrived_at)), date_trunc('month', max(arrived_at)), INTERVAL 1 MONTH)) AS begin
  FROM order_feed
), ranked AS (
  SELECT f.*, e.begin, row_number() OVER (
    PARTITION BY e.begin, f.order_id
    ORDER BY (order_approved_at IS NOT NULL)::INT + (order_delivered_carrier_date IS NOT NULL)::INT
             + (order_delivered_customer_date IS NOT NULL)::INT DESC,
             order_delivered_customer_date DESC NULLS LAST, order_approved_at DESC NULLS LAST, arrived_at DESC, feed_id DESC) AS place
  FROM ends e JOIN order_feed f ON f.arrived_at < e.begin + INTERVAL 1 MONTH
)
SELECT strftime(begin, '%Y-%m') AS report_month, strftime(order_purchase_timestamp, '%Y-%m') AS month,
       count(*) AS total_orders, count(order_delivered_customer_date) AS delivered_orders,
       count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       avg(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000)) AS avg_delivery_days
FROM ranked WHERE place = 1 GROUP BY ALL
"""
