"""Cohort report: which new customers come back, and when.

Orders are reduced to the distinct months of each customer id, then of each
person, before anything else: a very busy customer is a few rows, and what
follows works on a table of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.orders import ORDERS_TRANSFORMED_SQL


def customer_cohort_retention(current: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each month's new persons that order again in each later month.

    ``current`` has one row per order. A person's cohort is the month of the
    first purchase. Every month up to the latest purchase has a row, with 0 where
    nobody came back. Orders without a known customer or a purchase time are left out.
    """
    day = F.col("order_purchase_timestamp").cast("date")
    months = current.select("customer_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).dropna().distinct()
    people = customers.select("customer_id", "customer_unique_id").distinct()
    per_person = months.join(people, "customer_id").groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    first = F.array_min("months")
    active = (per_person.select(first.alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_after")).agg(F.count(F.lit(1)).alias("active_persons")))
    # A row for each pair of months at most, so one window over all of them is small.
    latest = F.max(F.col("cohort") + F.col("months_after")).over(Window.partitionBy())
    sizes = active.withColumn("latest", latest).filter("months_after = 0").select("cohort", "latest", F.col("active_persons").alias("cohort_size"))
    grid = sizes.withColumn("months_after", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("cohort"))))
    persons = F.coalesce("active_persons", F.lit(0).cast("long"))
    label = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return grid.join(active, ["cohort", "months_after"], "left").select(
        label.alias("cohort_month"), "months_after", "cohort_size", persons.alias("active_persons"),
        (100.0 * persons / F.col("cohort_size")).alias("retention_pct"))


# The same report in DuckDB's dialect, for tests.
CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH visits AS (
  SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS visit
  FROM ({ORDERS_TRANSFORMED_SQL}) o JOIN shop_customers c ON c.customer_id = o.customer_id
), dated AS (
  SELECT person, visit, min(visit) OVER (PARTITION BY person) AS cohort FROM visits
), sizes AS (
  SELECT cohort, count(DISTINCT person) AS size FROM dated GROUP BY cohort
), latest AS (
  SELECT max(visit) AS visit FROM visits
), steps AS (
  SELECT cohort, size, unnest(range(0, 1 + date_diff('month', cohort, latest.visit))) AS after FROM sizes, latest
)
SELECT strftime(s.cohort, '%Y-%m') AS cohort_month, CAST(s.after AS INT) AS months_after, s.size AS cohort_size,
       count(d.person) AS active_persons, 100.0 * count(d.person) / s.size AS retention_pct
FROM steps s LEFT JOIN dated d ON d.cohort = s.cohort AND date_diff('month', d.cohort, d.visit) = s.after
GROUP BY s.cohort, s.after, s.size
"""
