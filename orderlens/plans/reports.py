"""Report batches over the warehouse: the SQL report set, the exploratory
analyses, the dashboard panels and ad-hoc SQL exports.

Each batch reads the stored star schema (building the per-order table from
the stored facts when it is not there yet), runs each report as its own
DataFrame, and writes it, replacing earlier output: CSV folders for the SQL
reports, warehouse tables for the analyses and panels. Row counts are read
back from what was written.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import kpis, revenue, stats
from orderlens.operators.orders import orders_transformed
from orderlens.plans.concurrent import run_all
from orderlens.plans.etl import STAR_TABLES, ensure_orders_transformed, etl_run, star_schema
from orderlens.session import fresh_dir
from orderlens.sources.csv import read_csv_text, write_csv
from orderlens.sources.raw import MarketData
from orderlens.sources.warehouse import Warehouse


class StoredTables:
    """The warehouse tables the reports read, resolved lazily by role."""

    def __init__(self, spark: SparkSession, warehouse_root: str):
        self.spark = spark
        self.root = warehouse_root
        self.wh = Warehouse(spark, warehouse_root)
        self._ot: DataFrame | None = None

    @property
    def ot(self) -> DataFrame:
        if self._ot is None:
            self._ot = ensure_orders_transformed(self.spark, self.root)
        return self._ot

    def __getattr__(self, name: str) -> DataFrame:
        if name in STAR_TABLES:
            return self.wh.read(name)
        raise AttributeError(name)


def _counts(rows: list[tuple[str, DataFrame]], label: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
             for name, df in rows]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# -- the eight SQL reports -------------------------------------------------

def sql_reports(t: StoredTables) -> dict[str, DataFrame]:
    """The warehouse report set, keyed by report name."""
    return {
        "orders_over_time": kpis.orders_over_time(t.ot),
        "customer_retention": kpis.customer_retention(t.ot),
        "delivery_performance_by_state": kpis.delivery_performance_by_state(t.ot, t.customers_dim),
        "revenue_by_category": revenue.revenue_by_category(t.order_items_fact, t.products_dim, 20),
        "top_products": revenue.top_products(t.order_items_fact, t.products_dim, 10),
        "conversion_funnel": kpis.conversion_funnel(t.ot),
        "average_order_value": kpis.average_order_value(t.ot),
        "repeat_purchase_rate": kpis.repeat_purchase_rate(t.ot),
    }


def report_batch(spark: SparkSession, warehouse_root: str, reports_root: str | None = None) -> DataFrame:
    """Export each SQL report as a headed CSV folder named after it; return ``report, row_count``."""
    reports_root = reports_root or f"{warehouse_root}/_reports"

    def export(name: str, df: DataFrame):
        def task():
            write_csv(df, f"{reports_root}/{name}")
            return read_csv_text(spark, f"{reports_root}/{name}")
        return task

    reports = sql_reports(StoredTables(spark, warehouse_root))
    written = run_all({name: export(name, df) for name, df in reports.items()})
    return _counts([(name, written[name]) for name in reports], "report")


# -- exploratory analyses --------------------------------------------------

def eda_analyses(t: StoredTables) -> dict[str, Callable[[], DataFrame]]:
    """The exploratory analyses, keyed by the table each is stored as.

    Each is a function building the analysis: the statistics run a small
    eager pass for their scalars, so building them inside the batch's worker
    threads lets those passes overlap too.
    """
    ot = t.ot
    items, products = t.order_items_fact, t.products_dim
    return {
        "summary_stats": lambda: stats.summary_stats(ot, "delivery_time_days"),
        "delivery_histogram": lambda: stats.delivery_histogram(ot, "delivery_time_days", 30),
        "delivery_density": lambda: stats.delivery_density(ot, "delivery_time_days", 200),
        "late_delivery_distribution": lambda: kpis.late_delivery_distribution(ot),
        "monthly_payment_revenue": lambda: kpis.monthly_payment_revenue(ot),
        "revenue_by_category_top15": lambda: revenue.revenue_by_category(items, products, 15),
        "top_products": lambda: revenue.top_products(items, products, 10),
        "funnel_stages": lambda: kpis.funnel_stages(kpis.conversion_funnel(ot)),
        "average_order_value": lambda: kpis.average_order_value(ot),
        "repeat_purchase_rate": lambda: kpis.repeat_purchase_rate(ot),
    }


def eda_batch(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Store each analysis as a warehouse table; return ``analysis, row_count``.

    The per-order table is built and stored once, before the analyses start
    side by side.
    """
    t = StoredTables(spark, warehouse_root)
    analyses = eda_analyses(t)
    written = run_all({name: (lambda n=name, build=build: t.wh.write(n, build())) for name, build in analyses.items()})
    return _counts([(name, written[name]) for name in analyses], "analysis")


# -- dashboard -------------------------------------------------------------

def dashboard_panels(t: StoredTables, start: date | None = None, end: date | None = None) -> dict[str, DataFrame]:
    """Every dashboard panel, keyed by panel name."""
    ot = t.ot
    funnel = kpis.conversion_funnel(ot)
    distribution = revenue.payment_method_distribution(t.payments_fact)
    top = revenue.top_products(t.order_items_fact, t.products_dim, 10)
    return {
        "revenue_by_category": revenue.revenue_by_category(t.order_items_fact, t.products_dim, 15),
        "conversion_funnel": funnel,
        "funnel_stages": kpis.funnel_stages(funnel),
        "average_paid_order_value": kpis.average_paid_order_value(t.payments_fact),
        "repeat_purchase_rate_known": kpis.repeat_purchase_rate_known(ot),
        "monthly_item_revenue": revenue.monthly_item_revenue(ot, t.order_items_fact, start, end),
        "payment_method_distribution": distribution,
        "payment_method_share": revenue.payment_method_share(distribution),
        "top_states_by_revenue": revenue.top_states_by_revenue(t.order_items_fact, ot, t.customers_dim, 10),
        "seller_performance": revenue.seller_performance(t.order_items_fact, t.sellers_dim, 10),
        "product_leaderboard": revenue.product_leaderboard(top),
    }


def dashboard_snapshot(spark: SparkSession, raw_root: str, warehouse_root: str | None = None,
                       refresh: bool = False, start: date | None = None, end: date | None = None) -> DataFrame:
    """Compute and store every dashboard panel; return ``panel, row_count``.

    With ``refresh`` (or when the warehouse holds no load yet) the load job
    runs first. Each panel is stored as a table named after it.
    """
    warehouse_root = warehouse_root or fresh_dir(spark, "warehouse")
    wh = Warehouse(spark, warehouse_root)
    if refresh or not all(wh.has(n) for n in STAR_TABLES):
        etl_run(spark, raw_root, warehouse_root)
    t = StoredTables(spark, warehouse_root)
    panels = dashboard_panels(t, start, end)
    written = run_all({name: (lambda n=name, df=df: wh.write(n, df)) for name, df in panels.items()})
    return _counts([(name, written[name]) for name in panels], "panel")


# -- ad-hoc SQL ------------------------------------------------------------

# Default ad-hoc report: the conversion funnel, written in Spark SQL over the
# stored per-order table.
CONVERSION_FUNNEL_REPORT_SQL = """
SELECT COUNT(DISTINCT order_id) AS placed_orders,
       CAST(SUM(approved_flag) AS BIGINT) AS approved_orders,
       CAST(SUM(delivered_flag) AS BIGINT) AS delivered_orders
FROM orders_transformed
"""


# Item revenue by purchase month between two dates, both included.
MONTHLY_REVENUE_REPORT_SQL = """
SELECT date_format(CAST(o.order_purchase_timestamp AS DATE), 'yyyy-MM') AS month,
       CAST(round(sum(l.price + l.freight_value), 2) AS DOUBLE) AS total_revenue
FROM orders_transformed o JOIN order_items_fact l ON l.order_id = o.order_id
WHERE CAST(o.order_purchase_timestamp AS DATE) BETWEEN :start AND :end
GROUP BY 1
"""


def check_report_sql(spark: SparkSession, raw_root: str, sql: str, args: dict | None = None) -> None:
    """Raise Spark's own error if a report's SQL doesn't fit the tables that a load would store, or lacks a parameter.

    Reads the schemas of the raw tables only.
    """
    data = MarketData(spark, raw_root)
    for name, frame in {**star_schema(data), "orders_transformed": orders_transformed(data.orders, data.payments)}.items():
        frame.createOrReplaceTempView(name)
    spark.sql(sql, args or {})


def sql_report_export(spark: SparkSession, warehouse_root: str, sql: str = CONVERSION_FUNNEL_REPORT_SQL,
                      name: str = "conversion_funnel", reports_root: str | None = None, args: dict | None = None) -> DataFrame:
    """Run Spark SQL over the stored tables, save it as a headed CSV named ``name``, return its rows.

    Every published warehouse table is registered under its stored name
    first, with the per-order table built when absent. ``args`` has a value for
    each named parameter (``:start``) of the query; values are never read as SQL.
    """
    reports_root = reports_root or f"{warehouse_root}/_reports"
    wh = Warehouse(spark, warehouse_root)
    ensure_orders_transformed(spark, warehouse_root)
    wh.register(*[n for n in STAR_TABLES if wh.has(n)])
    result = spark.sql(sql, args or {})
    write_csv(result, f"{reports_root}/{name}")
    return result
