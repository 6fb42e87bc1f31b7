"""Revenue reports over order lines and payments.

"Item revenue" is ``price + freight_value`` per line (NULL when either part
is NULL, so such a line contributes nothing); "payment revenue" is
``payment_value``. Money stays DECIMAL until the final projection, so sums
are exact and do not depend on partitioning.

Scale notes
-----------
Order lines are the largest table and are skewed (one seller holds about a
tenth of them, one product is far more frequent than the rest). Every report
therefore aggregates the lines to the grain it needs *before* joining a
dimension: per product, per seller, per order, or per (order, seller). The
partial aggregation runs map-side, so a hot key is reduced inside each task
before any shuffle, and the joins that follow see one row per key instead of
one per line. Distinct-order counts use Spark's two-level distinct plan,
which shuffles on (key, order_id) first and so spreads a hot key over many
tasks. Dimension joins are left to the size-checked planner (a small side is
broadcast, a large one sort-merge joined with AQE splitting skewed
partitions).
Top-k results use ``orderBy().limit()``, which plans as a per-partition top-k
merge (TakeOrderedAndProject) rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    as_double, item_revenue, mask_id, month_of, product_label, round_ratio, share_label,
)
from orderlens.functions.frames import sort_bounded
from orderlens.operators.orders import ORDERS_TRANSFORMED_SQL


def line_revenue_by(items: DataFrame, *keys: str, distinct_orders: bool = False,
                    line_count: bool = False) -> DataFrame:
    """Order lines aggregated to ``keys``: exact ``_rev`` (NULL if no line contributes),
    optionally ``_orders`` (distinct order ids) and ``_lines`` (row count)."""
    aggs = [F.sum(item_revenue()).alias("_rev")]
    if distinct_orders:
        aggs.append(F.count_distinct("order_id").alias("_orders"))
    if line_count:
        aggs.append(F.count(F.lit(1)).alias("_lines"))
    return items.groupBy(*keys).agg(*aggs)


def top_k(df: DataFrame, k: int, value: str, *tie_keys: str) -> DataFrame:
    """The k rows with the highest ``value`` (NULL lowest), ties by keys ascending, NULL first."""
    order = [F.col(value).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_keys]
    return df.orderBy(*order).limit(k)


# --------------------------------------------------------------------------
# Categories and products
# --------------------------------------------------------------------------

def revenue_by_category(items: DataFrame, products_dim: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` English categories by item revenue; untranslated products share a NULL group.

    Lines of unknown products drop; a product with two translations counts
    under both.
    """
    per_product = line_revenue_by(items, "product_id")
    dim = products_dim.select("product_id", F.col("product_category_name_english").alias("category"))
    per_category = (per_product.join(dim, "product_id")
                    .groupBy("category").agg(F.sum("_rev").alias("_rev")))
    ranked = top_k(per_category, k, "_rev", "category")
    return ranked.select("category", as_double("_rev").alias("total_revenue"))


def top_products(items: DataFrame, products_dim: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` (product, English category) groups by item revenue, with distinct orders."""
    per_product = line_revenue_by(items, "product_id", distinct_orders=True)
    dim = products_dim.select("product_id", F.col("product_category_name_english").alias("category"))
    groups = (per_product.join(dim, "product_id")
              .groupBy("product_id", "category")
              .agg(F.sum("_rev").alias("_rev"), F.max("_orders").alias("num_orders")))
    ranked = top_k(groups, k, "_rev", "product_id", "category")
    return ranked.select("product_id", "category", as_double("_rev").alias("total_revenue"),
                         F.col("num_orders").cast("bigint").alias("num_orders"))


def product_leaderboard(top: DataFrame) -> DataFrame:
    """Top products under a masked label, with order count and revenue, in rank order."""
    return top.select(product_label("product_id", "category").alias("product"),
                      F.col("num_orders").alias("orders"), F.col("total_revenue").alias("revenue"))


def category_monthly_revenue(items: DataFrame, products_dim: DataFrame, ot: DataFrame) -> DataFrame:
    """Item revenue and distinct orders per English category and purchase month.

    Lines are dated by their order's purchase month in the per-order table
    (unknown orders give a NULL month). Summed over months it gives the
    category totals of :func:`revenue_by_category`.
    """
    per_order_product = line_revenue_by(items, "order_id", "product_id")
    months = ot.select("order_id", month_of("order_purchase_timestamp").alias("month"))
    dim = products_dim.select("product_id", F.col("product_category_name_english").alias("category"))
    dated = per_order_product.join(months, "order_id", "left").join(dim, "product_id")
    return (dated.groupBy("category", "month")
            .agg(as_double(F.sum("_rev")).alias("item_revenue"),
                 F.count_distinct("order_id").alias("orders")))


# --------------------------------------------------------------------------
# Sellers
# --------------------------------------------------------------------------

def seller_performance(items: DataFrame, sellers: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` known sellers by item revenue with distinct orders; ids masked after ranking.

    Every seller row with the id joins (a repeated seller row multiplies
    revenue, as an inner join of every line would); lines of unknown sellers drop.
    """
    per_seller = line_revenue_by(items, "seller_id", distinct_orders=True)
    copies = sellers.groupBy("seller_id").agg(F.count(F.lit(1)).alias("_copies"))
    joined = per_seller.join(copies, "seller_id").select(
        "seller_id", F.col("_orders").alias("order_count"),
        (F.col("_rev") * F.col("_copies")).alias("_rev"))
    ranked = top_k(joined, k, "_rev", "seller_id")
    return ranked.select(mask_id("seller_id").alias("seller_id"), "order_count",
                         as_double(F.round("_rev", 2)).alias("total_revenue"))


def seller_monthly_revenue(items: DataFrame, ot: DataFrame) -> DataFrame:
    """Lines, distinct orders and item revenue per seller and purchase month, every seller kept.

    Lines are first reduced to one row per (order, seller), a grain without
    skew, then dated; within a month an order appears once per seller, so
    counting those rows counts distinct orders.
    """
    per_order_seller = line_revenue_by(items, "order_id", "seller_id", line_count=True)
    months = ot.select("order_id", month_of("order_purchase_timestamp").alias("month"))
    dated = per_order_seller.join(months, "order_id", "left")
    return (dated.groupBy("seller_id", "month")
            .agg(F.sum("_lines").cast("bigint").alias("lines"),
                 F.count(F.lit(1)).alias("orders"),
                 as_double(F.sum("_rev")).alias("item_revenue")))


def seller_state_flows(items: DataFrame, sellers: DataFrame, ot: DataFrame,
                       customers: DataFrame) -> DataFrame:
    """Lines, distinct orders and item revenue from each seller state to each customer state.

    Unknown sellers, orders, customer ids or customers give a NULL state;
    repeated customer rows count once. Lines are summed per order and seller
    state, then per customer: an order has one customer, so counts of orders add
    up, and a very busy customer is one row for each seller state when states join.
    """
    per_order_seller = line_revenue_by(items, "order_id", "seller_id", line_count=True)
    per_order = (per_order_seller.join(sellers.select("seller_id", "seller_state").distinct(), "seller_id", "left")
                 .groupBy("order_id", "seller_state").agg(F.sum("_lines").alias("_lines"), F.sum("_rev").alias("_rev")))
    per_customer = (per_order.join(ot.select("order_id", "customer_id"), "order_id", "left")
                    .groupBy("customer_id", "seller_state")
                    .agg(F.sum("_lines").alias("_lines"), F.count(F.lit(1)).alias("_orders"), F.sum("_rev").alias("_rev")))
    states = customers.select("customer_id", "customer_state").distinct()
    return (per_customer.join(states, "customer_id", "left").groupBy("seller_state", "customer_state")
            .agg(F.sum("_lines").cast("bigint").alias("lines"), F.sum("_orders").cast("bigint").alias("orders"),
                 as_double(F.sum("_rev")).alias("item_revenue")))


# --------------------------------------------------------------------------
# States and months
# --------------------------------------------------------------------------

def top_states_by_revenue(items: DataFrame, ot: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` customer states by item revenue, to two places.

    Each line joins its order, then every customer row with the order's
    customer id (a repeated customer row matches twice; unknown or NULL ids
    drop). Lines are summed per order, then per customer id, before the
    customer join.
    """
    per_order = line_revenue_by(items, "order_id")
    per_customer = (per_order.join(ot.select("order_id", "customer_id"), "order_id")
                    .groupBy("customer_id").agg(F.sum("_rev").alias("_rev")))
    per_state = (per_customer.join(customers.select("customer_id", "customer_state"), "customer_id")
                 .groupBy(F.col("customer_state").alias("state")).agg(F.sum("_rev").alias("_rev")))
    ranked = top_k(per_state, k, "_rev", "state")
    return ranked.select("state", as_double(F.round("_rev", 2)).alias("total_revenue"))


def purchase_date_range(start, end):
    """Predicate keeping purchases from ``start`` 00:00 to before ``end`` + 1 day.

    Written as a range on the raw zone-less column, so it can be pushed to a
    scan and prunes month partitions of a stored fact table.
    """
    ts = F.col("order_purchase_timestamp")
    lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end.isoformat()).cast("date"), 1).cast("timestamp_ntz")
    return (ts >= lo) & (ts < hi)


def orders_in_range(orders: DataFrame, items: DataFrame, start, end) -> tuple[DataFrame, DataFrame]:
    """All rows of the orders with any purchase time in the date range, and their lines.

    The range filter reaches the scan. Other versions of these orders stay, so
    that the current row can still be chosen; it may lie outside the range.
    """
    ids = orders.filter(purchase_date_range(start, end)).select("order_id").distinct()
    return orders.join(ids, "order_id", "left_semi"), items.join(ids, "order_id", "left_semi")


def monthly_item_revenue(ot: DataFrame, items: DataFrame, start=None, end=None) -> DataFrame:
    """Item revenue per purchase month for the trend panel.

    Orders without lines drop; repeated lines count. With both ``start`` and
    ``end`` (dates) only purchases in that inclusive date range count. Months
    ascend with a NULL month first; afterwards the last month is removed, once,
    if its revenue is 0 or NULL.
    """
    orders = ot.select("order_id", "order_purchase_timestamp")
    if start is not None and end is not None:
        orders = orders.filter(purchase_date_range(start, end))
    per_order = line_revenue_by(items, "order_id")
    monthly = (orders.join(per_order, "order_id")
               .groupBy(month_of("order_purchase_timestamp").alias("month"))
               .agg(F.sum("_rev").alias("_rev")))
    # One row per month: the unpartitioned window orders a handful of rows.
    from_end = F.row_number().over(Window.orderBy(F.col("month").desc_nulls_last()))
    trimmed = (monthly.withColumn("_from_end", from_end)
               .filter(~((F.col("_from_end") == 1) & (F.coalesce(F.col("_rev"), F.lit(0)) == 0))))
    # The window already gathered the months into one partition; sort them there.
    return (trimmed.sortWithinPartitions(F.col("month").asc_nulls_first())
            .select("month", as_double(F.round("_rev", 2)).alias("total_revenue")))


def monthly_state_kpis(ot: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, deliveries, lateness, mean delivery days and item revenue per month and state.

    An order's state is its customer's (repeated customer rows count once;
    NULL when the id is NULL or unknown). Revenue covers every line of the
    orders in the group. Orders are summed per (month, customer id) before
    the state lookup, so a customer with a large share of the orders (or the
    NULL id) is reduced map-side rather than joined row by row.
    """
    states = customers.select("customer_id", "customer_state").distinct()
    per_order = line_revenue_by(items, "order_id")
    delivered = F.col("delivered_flag") == 1
    per_customer = (ot.join(per_order, "order_id", "left")
                    .groupBy(month_of("order_purchase_timestamp").alias("month"), "customer_id")
                    .agg(F.count(F.lit(1)).alias("_orders"),
                         F.sum("delivered_flag").alias("_delivered"),
                         F.sum("late_delivery_flag").alias("_late"),
                         F.sum(F.when(delivered, F.col("delivery_time_days"))).alias("_days"),
                         F.count_if(delivered).alias("_timed"),
                         F.sum("_rev").alias("_rev")))
    return (per_customer.join(states, "customer_id", "left")
            .groupBy("month", "customer_state")
            .agg(F.sum("_orders").cast("bigint").alias("orders"),
                 F.sum("_delivered").cast("bigint").alias("delivered_orders"),
                 F.sum("_late").cast("bigint").alias("late_orders"),
                 F.try_divide(F.sum("_days").cast("double"), F.sum("_timed")).alias("avg_delivery_days"),
                 as_double(F.sum("_rev")).alias("item_revenue"))
            .transform(sort_bounded, F.col("month").asc_nulls_first(), F.col("customer_state").asc_nulls_first()))


def sales_cube(items: DataFrame, facts: DataFrame, customers: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales by purchase month, customer state and category, with every subtotal.

    ``facts`` has one row per order with its customer, ``categories`` one per
    product with its ``category``. A column that a row sums over is NULL there and
    its flag (``all_months``, ``all_states``, ``all_categories``) is true, which
    tells a subtotal from a missing state or category. Returns ``lines``, distinct
    ``orders`` and ``item_revenue`` (NULL if no line has both parts). Lines are
    summed per order and category first, so the subtotals multiply few rows.
    """
    keys = {"all_months": "month", "all_states": "customer_state", "all_categories": "category"}
    known = facts.select("order_id", "customer_id", month_of("order_purchase_timestamp").alias("month"))
    baskets = items.join(categories, "product_id", "left").groupBy("order_id", "category").agg(F.count(F.lit(1)).alias("_lines"), F.sum(item_revenue()).alias("_rev"))
    placed = baskets.join(known, "order_id").join(customers.select("customer_id", "customer_state").distinct(), "customer_id", "left")
    return placed.cube(*keys.values()).agg(
        *((F.grouping(c) == 1).alias(flag) for flag, c in keys.items()), F.sum("_lines").alias("lines"), F.count_distinct("order_id").alias("orders"),
        as_double(F.sum("_rev")).alias("item_revenue"))


# --------------------------------------------------------------------------
# Payments and reconciliation
# --------------------------------------------------------------------------

def payment_method_distribution(payments: DataFrame) -> DataFrame:
    """Payment rows (not orders) and value per payment type as exact text, by value descending."""
    return (payments.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("count"), F.sum("payment_value").alias("_v"))
            .transform(sort_bounded, F.col("_v").desc_nulls_last(), F.col("payment_type").asc_nulls_first())
            .select("payment_type", "count", as_double("_v").alias("total_value")))


def payment_method_share(distribution: DataFrame) -> DataFrame:
    """Share of payment rows per type, labelled with one decimal only above 3%."""
    # One row per payment type: the unpartitioned window spans a handful of rows.
    total = F.sum("count").over(Window.partitionBy())
    share = (F.lit(100.0) * F.col("count") / total).alias("share_pct")
    return distribution.select("payment_type", share).withColumn("label", share_label("share_pct"))


def payment_installments_distribution(payments: DataFrame) -> DataFrame:
    """Payment rows, distinct orders, value and mean value per payment type and installment count.

    Every payment row counts, repeats included; types compare as exact text.
    ``avg_value`` is the value per payment row, rounded half away from zero to
    cents.
    """
    return (payments.groupBy("payment_type", "payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum("payment_value").alias("_v"))
            .select("payment_type", "payment_installments", "payments", "orders",
                    as_double("_v").alias("total_value"),
                    round_ratio(F.col("_v"), F.col("payments"), numerator_scale=2).alias("avg_value"))
            .transform(sort_bounded, F.col("payment_type").asc_nulls_first(),
                       F.col("payment_installments").asc_nulls_first()))


def order_value_reconciliation(items: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Item revenue against payment revenue for every order id seen in any of the three tables.

    Instead of full outer joins, each table contributes rows of
    ``(order_id, line revenue, payment value, known)`` to one union, which a
    single aggregate groups by order id: one shuffle for all three tables,
    with map-side partial sums, and no re-partitioning of a joined result.
    """
    money = "decimal(19,2)"
    lines = items.select("order_id", item_revenue().cast(money).alias("_rev"),
                         F.lit(None).cast(money).alias("_paid"), F.lit(False).alias("_known"))
    paid = payments.select("order_id", F.lit(None).cast(money).alias("_rev"),
                           F.col("payment_value").cast(money).alias("_paid"), F.lit(False).alias("_known"))
    known = orders.select("order_id", F.lit(None).cast(money).alias("_rev"),
                          F.lit(None).cast(money).alias("_paid"), F.lit(True).alias("_known"))
    per_order = (lines.unionByName(paid).unionByName(known)
                 .groupBy("order_id")
                 .agg(F.sum("_rev").alias("_rev"), F.sum("_paid").alias("_paid"), F.max("_known").alias("_known")))
    return per_order.select(
        "order_id",
        as_double("_rev").alias("item_total"),
        as_double("_paid").alias("payment_total"),
        as_double(F.col("_paid") - F.col("_rev")).alias("difference"),
        F.col("_known").alias("in_orders"),
    )


# --------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the tests.
# --------------------------------------------------------------------------

_PRODUCTS_DIM = """products_dim AS (
  SELECT p.*, c.product_category_name_english
  FROM shop_products p LEFT JOIN category_names c
    ON p.product_category_name IS NOT DISTINCT FROM c.product_category_name)"""


def _with_ot(body: str) -> str:
    return f"WITH orders_transformed AS ({ORDERS_TRANSFORMED_SQL}),\n{_PRODUCTS_DIM}\n{body}"


SALES_CUBE_SQL = f"""
WITH categories AS (
  SELECT product_id, min(product_category_name_english) AS category
  FROM shop_products p LEFT JOIN category_names c ON p.product_category_name IS NOT DISTINCT FROM c.product_category_name
  GROUP BY product_id
), sold AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, customer_state, category, order_id, price + freight_value AS revenue
  FROM order_lines JOIN ({ORDERS_TRANSFORMED_SQL}) USING (order_id) LEFT JOIN categories USING (product_id)
  LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM shop_customers) USING (customer_id)
)
SELECT month, customer_state, category, grouping(month) = 1 AS all_months, grouping(customer_state) = 1 AS all_states,
       grouping(category) = 1 AS all_categories, count(*) AS lines, count(DISTINCT order_id) AS orders, CAST(sum(revenue) AS DOUBLE) AS item_revenue
FROM sold GROUP BY CUBE (month, customer_state, category)
"""

CATEGORY_MONTHLY_REVENUE_SQL = _with_ot("""
SELECT p.product_category_name_english AS category,
       strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
       CAST(SUM(oi.price + oi.freight_value) AS DOUBLE) AS item_revenue,
       COUNT(DISTINCT oi.order_id) AS orders
FROM order_lines oi JOIN products_dim p ON oi.product_id = p.product_id
LEFT JOIN orders_transformed o ON oi.order_id = o.order_id
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST""")

SELLER_PERFORMANCE_SQL = """
SELECT '***' || right(s.seller_id, 4) AS seller_id, COUNT(DISTINCT oi.order_id) AS order_count,
       CAST(ROUND(SUM(oi.price + oi.freight_value), 2) AS DOUBLE) AS total_revenue
FROM order_lines oi JOIN shop_sellers s ON oi.seller_id = s.seller_id
GROUP BY s.seller_id
ORDER BY SUM(oi.price + oi.freight_value) DESC NULLS LAST, s.seller_id NULLS FIRST LIMIT 10"""

SELLER_MONTHLY_REVENUE_SQL = _with_ot("""
SELECT oi.seller_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
       COUNT(*) AS lines, COUNT(DISTINCT oi.order_id) AS orders,
       CAST(SUM(oi.price + oi.freight_value) AS DOUBLE) AS item_revenue
FROM order_lines oi LEFT JOIN orders_transformed o ON oi.order_id = o.order_id
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST""")

SELLER_STATE_FLOWS_SQL = _with_ot("""
SELECT s.seller_state, c.customer_state, COUNT(*) AS lines, COUNT(DISTINCT oi.order_id) AS orders,
       CAST(SUM(oi.price + oi.freight_value) AS DOUBLE) AS item_revenue
FROM order_lines oi
LEFT JOIN (SELECT DISTINCT seller_id, seller_state FROM shop_sellers) s ON oi.seller_id = s.seller_id
LEFT JOIN orders_transformed o ON oi.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM shop_customers) c
  ON o.customer_id = c.customer_id
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST""")

TOP_STATES_BY_REVENUE_SQL = _with_ot("""
SELECT c.customer_state AS state,
       CAST(ROUND(SUM(oi.price + oi.freight_value), 2) AS DOUBLE) AS total_revenue
FROM order_lines oi
JOIN orders_transformed o ON oi.order_id = o.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY 1 ORDER BY SUM(oi.price + oi.freight_value) DESC NULLS LAST, state NULLS FIRST LIMIT 10""")

_MONTHLY_ITEM_REVENUE_BODY = """
, monthly AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
         SUM(oi.price + oi.freight_value) AS rev
  FROM orders_transformed o JOIN order_lines oi ON o.order_id = oi.order_id
  WHERE {where}
  GROUP BY 1
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY month DESC NULLS LAST) AS from_end FROM monthly
)
SELECT month, CAST(ROUND(rev, 2) AS DOUBLE) AS total_revenue FROM ranked
WHERE NOT (from_end = 1 AND COALESCE(rev, 0) = 0)
ORDER BY month NULLS FIRST"""

MONTHLY_ITEM_REVENUE_SQL = (f"WITH orders_transformed AS ({ORDERS_TRANSFORMED_SQL})"
                            + _MONTHLY_ITEM_REVENUE_BODY.format(where="TRUE"))


def monthly_item_revenue_range_sql(start: str, end: str) -> str:
    """Expected-result SQL for the trend restricted to an inclusive purchase-date range."""
    where = f"CAST(o.order_purchase_timestamp AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'"
    return f"WITH orders_transformed AS ({ORDERS_TRANSFORMED_SQL})" + _MONTHLY_ITEM_REVENUE_BODY.format(where=where)


MONTHLY_STATE_KPIS_SQL = _with_ot("""
, states AS (SELECT DISTINCT customer_id, customer_state FROM shop_customers)
, per_order AS (SELECT order_id, SUM(price + freight_value) AS rev FROM order_lines GROUP BY 1)
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, s.customer_state,
       COUNT(DISTINCT o.order_id) AS orders, SUM(o.delivered_flag) AS delivered_orders,
       SUM(o.late_delivery_flag) AS late_orders,
       AVG(o.delivery_time_days) FILTER (WHERE o.delivered_flag = 1) AS avg_delivery_days,
       CAST(SUM(p.rev) AS DOUBLE) AS item_revenue
FROM orders_transformed o LEFT JOIN states s ON o.customer_id = s.customer_id
LEFT JOIN per_order p ON o.order_id = p.order_id
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST""")

PAYMENT_METHOD_DISTRIBUTION_SQL = """
SELECT payment_type, COUNT(*) AS count, CAST(SUM(payment_value) AS DOUBLE) AS total_value
FROM order_payments GROUP BY 1 ORDER BY SUM(payment_value) DESC NULLS LAST, payment_type NULLS FIRST"""

PAYMENT_METHOD_SHARE_SQL = """
SELECT payment_type, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS share_pct,
       CASE WHEN 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () > 3
            THEN printf('%.1f', 100.0 * COUNT(*) / SUM(COUNT(*)) OVER ()) || '%' ELSE '' END AS label
FROM order_payments GROUP BY 1"""

ORDER_VALUE_RECONCILIATION_SQL = """
WITH item AS (SELECT order_id, SUM(price + freight_value) AS rev FROM order_lines GROUP BY 1),
     paid AS (SELECT order_id, SUM(payment_value) AS paid FROM order_payments GROUP BY 1),
     known AS (SELECT DISTINCT order_id FROM market_orders),
     ids AS (SELECT order_id FROM item UNION SELECT order_id FROM paid UNION SELECT order_id FROM known)
SELECT ids.order_id, CAST(item.rev AS DOUBLE) AS item_total, CAST(paid.paid AS DOUBLE) AS payment_total,
       CAST(paid.paid - item.rev AS DOUBLE) AS difference, known.order_id IS NOT NULL AS in_orders
FROM ids LEFT JOIN item USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN known USING (order_id)"""

# The trend over the default range of the range report (March 2022).
MONTHLY_ITEM_REVENUE_RANGE_SQL = monthly_item_revenue_range_sql("2022-03-01", "2022-03-31")

PAYMENT_INSTALLMENTS_DISTRIBUTION_SQL = """
SELECT payment_type, payment_installments, COUNT(*) AS payments, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(payment_value) AS DOUBLE) AS total_value,
       sign(SUM(payment_value)) * ((200 * abs(CAST(SUM(payment_value) * 100 AS HUGEINT)) + 100 * COUNT(*))
         // (2 * 100 * COUNT(*))) / 100.0 AS avg_value
FROM order_payments GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
