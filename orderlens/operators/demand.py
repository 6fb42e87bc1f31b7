"""Units sold per category: forecasts for the next weeks, and days out of the ordinary.

Order lines are summed per product and period before the category is looked up,
so a product with a large share of the lines is a few rows there. Everything
after that works on a table of categories and days or weeks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import floor_days
from orderlens.operators.orders import ORDERS_TRANSFORMED_SQL, category_translation
from orderlens.session import checkpointed

HISTORY_WEEKS, RECENT_WEEKS, FORECAST_WEEKS = 16, 4, 4
COMPARED_WEEKS = 8


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """``product_id`` and ``category``, the first English name by code point if there are several; NULL if none."""
    return category_translation(products, categories).groupBy("product_id").agg(F.min("product_category_name_english").alias("category"))


def units_sold(items: DataFrame, facts: DataFrame, products: DataFrame, categories: DataFrame, period: Column) -> DataFrame:
    """``category``, ``period`` of the purchase, and ``units``: distinct order lines of known orders. NULL is a category too."""
    lines = items.select("order_id", "order_item_id", "product_id").distinct().groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("units"))
    sold = lines.join(facts.select("order_id", period.alias("period")), "order_id").groupBy("product_id", "period").agg(F.sum("units").alias("units"))
    return sold.join(product_categories(products, categories), "product_id", "left").groupBy("category", "period").agg(F.sum("units").alias("units"))


def category_demand_forecast(items: DataFrame, facts: DataFrame, products: DataFrame, categories: DataFrame, cutoff: datetime) -> DataFrame:
    """Units that each category will sell in each of the four weeks after ``cutoff``, and the units it did sell.

    A category keeps the share of all units that it had in the last 16 weeks, and
    the whole shop sells as much a week as in the last four: shares need a longer
    history to be steady, while growth shows in the last weeks. Categories that
    sold nothing before ``cutoff`` have no row.
    """
    purchased = F.col("order_purchase_timestamp")
    week = F.floor(floor_days(F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"), purchased) / 7).cast("int") + 1
    weekly = units_sold(items, facts, products, categories, week).filter(F.col("period") <= FORECAST_WEEKS).transform(checkpointed)

    def since(weeks: int) -> Column:
        return F.coalesce(F.sum(F.when((F.col("period") > -weeks) & (F.col("period") <= 0), F.col("units"))), F.lit(0))

    steps = [F.struct(F.lit(n).alias("week"), F.coalesce(F.sum(F.when(F.col("period") == n, F.col("units"))), F.lit(0)).alias("actual_units"))
             for n in range(1, FORECAST_WEEKS + 1)]
    totals = weekly.agg(since(HISTORY_WEEKS).alias("all_units"), since(RECENT_WEEKS).alias("recent")).first()
    level = totals.recent / RECENT_WEEKS / totals.all_units if totals.all_units else 0.0
    per_category = weekly.groupBy("category").agg(since(HISTORY_WEEKS).alias("own"), F.min("period").alias("first"), F.array(*steps).alias("steps"))
    return per_category.filter("first <= 0").select("category", (F.col("own") * F.lit(float(level))).alias("predicted_units"), F.explode("steps").alias("step")).select(
        "category", "step.week", "predicted_units", "step.actual_units")


def unusual_sales_days(items: DataFrame, facts: DataFrame, products: DataFrame, categories: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Days on which a category sold far more or less than on the same weekday of the eight weeks before.

    ``expected`` is the median of those eight days, and ``score`` how far ``units``
    lie from it, in roots of ``expected`` + 1. Days without a sale count as 0, from
    the first day on which anything was sold to the last.
    """
    daily = units_sold(items, facts, products, categories, F.to_date("order_purchase_timestamp")).filter("period is not null").transform(checkpointed)
    first, last = daily.agg(F.min("period"), F.max("period")).first()
    every = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("period")
    series = daily.unionByName(daily.select("category").distinct().select("category", every, F.lit(0).cast("long").alias("units")))
    series = series.groupBy("category", F.col("period").alias("day")).agg(F.sum("units").alias("units"))
    weeks_before = Window.partitionBy("category", F.dayofweek("day")).orderBy("day").rowsBetween(-COMPARED_WEEKS, -1)
    before = F.array_sort(F.collect_list("units").over(weeks_before))
    expected = (F.get("before", F.lit(COMPARED_WEEKS // 2 - 1)) + F.get("before", F.lit(COMPARED_WEEKS // 2))) / 2
    scored = series.withColumn("before", before).filter(F.size("before") == COMPARED_WEEKS).withColumn("expected", expected)
    return scored.withColumn("score", (F.col("units") - F.col("expected")) / F.sqrt(F.col("expected") + 1)).filter(F.abs("score") > threshold).select(
        "category", "day", "units", "expected", "score")


# The unusual days in DuckDB's dialect, for tests.
UNUSUAL_SALES_DAYS_SQL = f"""
WITH sold AS (
  SELECT category, CAST(order_purchase_timestamp AS DATE) AS day, count(*) AS units
  FROM (SELECT DISTINCT order_id, order_item_id, product_id FROM order_lines)
  JOIN ({ORDERS_TRANSFORMED_SQL}) USING (order_id)
  LEFT JOIN (SELECT product_id, min(product_category_name_english) AS category
             FROM shop_products p LEFT JOIN category_names c ON p.product_category_name IS NOT DISTINCT FROM c.product_category_name
             GROUP BY product_id) USING (product_id)
  GROUP BY ALL
), days AS (
  SELECT category, CAST(unnest(generate_series((SELECT min(day) FROM sold), (SELECT max(day) FROM sold), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT DISTINCT category FROM sold)
), series AS (
  SELECT d.category, d.day, coalesce(s.units, 0) AS units
  FROM days d LEFT JOIN sold s ON s.category IS NOT DISTINCT FROM d.category AND s.day = d.day
), expected AS (
  SELECT a.category, a.day, a.units, median(b.units) AS expected
  FROM series a JOIN series b ON a.category IS NOT DISTINCT FROM b.category AND (a.day - b.day) % 7 = 0 AND a.day - b.day BETWEEN 7 AND 56
  GROUP BY ALL HAVING count(*) = 8
)
SELECT *, (units - expected) / sqrt(expected + 1) AS score FROM expected WHERE abs((units - expected) / sqrt(expected + 1)) > 4
"""
