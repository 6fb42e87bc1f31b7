"""Who buys, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import floor_days
from orderlens.functions.ranks import ranked_values
from orderlens.operators.orders import ORDERS_TRANSFORMED_SQL
from orderlens.session import checkpointed

SCORES = 5


def customer_rfm_scores(ot: DataFrame, customers: DataFrame) -> DataFrame:
    """Days since the last order, orders and money paid for each person, with a score from 1 to 5 for each.

    A score says how many fifths of all persons are strictly worse, so equal
    values get equal scores. Orders without a known customer are left out.

    Scores only rise with their value. So the ranks are worked out on distinct
    values, the least value of each score comes back (15 numbers at most), and
    persons are scored where they lie.
    """
    cents = F.round(F.col("payment_value") * 100).cast("long")
    per_customer = ot.groupBy("customer_id").agg(F.max("order_purchase_timestamp").alias("latest"), F.count(F.lit(1)).alias("orders"), F.sum(cents).alias("cents"))
    people = customers.select("customer_id", "customer_unique_id").distinct()
    persons = per_customer.join(people, "customer_id").groupBy("customer_unique_id").agg(
        F.max("latest").alias("latest"), F.sum("orders").alias("orders"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents")).transform(checkpointed)
    last = F.lit(persons.agg(F.max("latest").cast("string")).first()[0]).cast("timestamp_ntz")
    measured = persons.withColumn("recency_days", floor_days("latest", last))
    better = {"recency_score": -F.col("recency_days"), "frequency_score": F.col("orders"), "monetary_score": F.col("cents")}

    values = F.explode(F.array(*(F.struct(F.lit(name).alias("score"), value.alias("value")) for name, value in better.items())))
    ranked = ranked_values(measured.select(values.alias("v")).select("v.*"), ["score"], "value", step=10_000)
    level = (1 + F.floor(SCORES * F.col("below") / F.col("total"))).cast("int")
    least = ranked.groupBy("score", level.alias("level")).agg(F.min("value").alias("value")).collect()

    def score(name: str):
        reached = (F.when(better[name] >= r.value, F.lit(r.level)) for r in least if r.score == name)
        return F.greatest(F.lit(1), F.lit(1), *reached).alias(name)

    return measured.select("customer_unique_id", "recency_days", "orders", (F.col("cents") / 100).alias("total_paid"), *map(score, better))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with how much more often than by chance.

    Units and repeated rows count once per order. Orders of one product can't
    form a pair and stay out of the join.
    """
    baskets = items.select("order_id", "product_id").dropna().distinct().transform(checkpointed)
    orders = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("products"))
    n = orders.count()
    shared = baskets.join(orders.filter("products > 1"), "order_id").select("order_id", "product_id")
    pairs = (shared.toDF("order_id", "product_a").join(shared.toDF("order_id", "product_b"), "order_id").filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    both = pairs.join(sold.toDF("product_a", "orders_a"), "product_a").join(sold.toDF("product_b", "orders_b"), "product_b")
    together = F.col("orders_together")
    return both.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", (together / F.col("orders_a")).alias("confidence_a_b"),
                       (together / F.col("orders_b")).alias("confidence_b_a"),
                       (together * float(n) / F.col("orders_a") / F.col("orders_b")).alias("lift"))


# The same reports in DuckDB's dialect, for tests.
CUSTOMER_RFM_SCORES_SQL = f"""
WITH persons AS (
  SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS latest, count(*) AS orders, round(coalesce(sum(o.payment_value), 0), 2) AS total_paid
  FROM ({ORDERS_TRANSFORMED_SQL}) o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers) c ON c.customer_id = o.customer_id
  GROUP BY c.customer_unique_id
), measured AS (
  SELECT *, (epoch_us(max(latest) OVER ()) - epoch_us(latest)) // 86400000000 AS recency_days FROM persons
)
SELECT customer_unique_id, recency_days, orders, total_paid,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_paid) - 1) // count(*) OVER () AS monetary_score
FROM measured
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), sold AS (
  SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.orders, b.orders, orders_together / a.orders, orders_together / b.orders,
       orders_together * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders)
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
"""
