"""Run any analysis straight from a folder of raw tables.

Each function takes a session and the folder holding the nine raw tables
(``<root>/<table>.parquet``) and returns the analysis as a lazy DataFrame with
its documented columns. They are thin: read the tables, build the shared
per-order table, call the operator. Use the operators directly to run the
same logic on DataFrames you already have (for example warehouse tables).

    from orderlens import run
    run.revenue_by_category(spark, "/data/marketplace/raw", k=15).show()
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cohorts, demand, forecast, history, kpis, locations, nearby, orders, quality, revenue, reviews, revisions, shipping, shoppers, stats, survival, visitors
from orderlens.plans import cleaning, erasure, etl, reports, validation
from orderlens.session import checkpointed, fresh_dir
from orderlens.sources.csv import read_csv_table, write_csv
from orderlens.sources.warehouse import Warehouse
from orderlens.sources.raw import MarketData, read_events, read_order_feed, read_raw_table
from orderlens.schemas import SPEC_BY_RAW


def _data(spark: SparkSession, root: str) -> MarketData:
    return MarketData(spark, root)


def _ot(data: MarketData) -> DataFrame:
    return orders.orders_transformed(data.orders, data.payments)


def _facts(data: MarketData, *needed: str) -> DataFrame:
    """The per-order table without payments, and with few columns beside those needed."""
    return orders.order_facts(data.orders, *needed)


def _products_dim(data: MarketData) -> DataFrame:
    return orders.category_translation(data.products, data.categories)


# -- building blocks -------------------------------------------------------

def order_features(spark: SparkSession, root: str) -> DataFrame:
    """Every order row with delivery days and the approved, delivered and late flags."""
    return orders.order_features(_data(spark, root).orders)


def category_translation(spark: SparkSession, root: str) -> DataFrame:
    """Products with the English category name attached (the products dimension)."""
    return _products_dim(_data(spark, root))


def orders_transformed_frame(spark: SparkSession, root: str) -> DataFrame:
    """The per-order analysis table, computed lazily (not stored)."""
    return _ot(_data(spark, root)).select(*orders.ORDERS_TRANSFORMED_COLUMNS)


# -- order KPIs ------------------------------------------------------------

def orders_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Placed and delivered orders per purchase month."""
    return kpis.orders_over_time(_facts(_data(spark, root)))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers with one order versus more than one."""
    return kpis.customer_retention(_facts(_data(spark, root), "customer_id"))


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed, approved and delivered, as one row."""
    return kpis.conversion_funnel(_facts(_data(spark, root)))


def funnel_stages(spark: SparkSession, root: str) -> DataFrame:
    """The conversion funnel in long form, one row per stage."""
    return kpis.funnel_stages(kpis.conversion_funnel(_facts(_data(spark, root))))


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Payment revenue over all distinct orders, to cents."""
    return kpis.average_order_value(_ot(_data(spark, root)))


def average_paid_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Payment revenue over orders that have a payment row, to cents."""
    return kpis.average_paid_order_value(_data(spark, root).payments)


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Percent of customers with more than one order; NULL ids are one customer."""
    return kpis.repeat_purchase_rate(_facts(_data(spark, root), "customer_id"))


def repeat_purchase_rate_known(spark: SparkSession, root: str) -> DataFrame:
    """Percent of known customer ids with more than one order."""
    return kpis.repeat_purchase_rate_known(_facts(_data(spark, root), "customer_id"))


def person_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    """Repeat purchase rate by person rather than by customer id."""
    data = _data(spark, root)
    return kpis.person_repeat_rate(_facts(data, "customer_id"), data.customers)


def monthly_payment_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Payment revenue per purchase month."""
    return kpis.monthly_payment_revenue(_ot(_data(spark, root)))


def delivery_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Delivery time and lateness over delivered rows; delivery and approval rates over all rows."""
    return kpis.delivery_metrics(orders.order_features(_data(spark, root).orders))


def delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """The five delivery measures over all orders, undelivered ones as 0 days."""
    return kpis.delivery_summary(_facts(_data(spark, root)))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new customers that come back in each later month."""
    data = _data(spark, root)
    return cohorts.customer_cohort_retention(_facts(data, "customer_id"), data.customers)


def delivery_performance_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders, mean delivery days and late share per customer state."""
    data = _data(spark, root)
    return kpis.delivery_performance_by_state(_facts(data, "customer_id"), data.customers)


def late_delivery_distribution(spark: SparkSession, root: str) -> DataFrame:
    """On-time versus late orders with the late percentage."""
    return kpis.late_delivery_distribution(_facts(_data(spark, root)))


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    """Five dashboard headline figures with display labels."""
    data = _data(spark, root)
    ot = _facts(data, "customer_id")
    return kpis.kpi_cards(kpis.conversion_funnel(ot), kpis.average_paid_order_value(data.payments),
                          kpis.repeat_purchase_rate_known(ot))


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers and persons per purchase month."""
    data = _data(spark, root)
    return kpis.approx_distinct_customers_by_month(data.orders, data.customers)


def seller_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders, mean delivery days and late share per seller."""
    data = _data(spark, root)
    return kpis.seller_delivery_performance(data.order_items, _facts(data))


def review_scores_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Review count, mean score and low-score share per delivery status."""
    data = _data(spark, root)
    return reviews.review_scores_by_delivery(_facts(data), data.reviews)


def review_complaint_words(spark: SparkSession, root: str, low: int = 2) -> DataFrame:
    """Words of review messages, with how much they mark low scores."""
    return reviews.review_complaint_words(_data(spark, root).reviews, low)


def order_stage_times(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median hours of approval, handover and transport per purchase month."""
    return shipping.order_stage_times(orders.current_orders(_data(spark, root).orders))


def monthly_report_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase month's order and delivery figures as they were known at every month's end."""
    return revisions.monthly_report_revisions(read_order_feed(spark, root))


def delivery_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders still undelivered after each day, per customer state, open orders included."""
    feed = read_order_feed(spark, root).withColumn("last_arrival", F.col("arrived_at"))
    return survival.delivery_survival_curve(history.latest_states(feed), _data(spark, root).customers)


def delivery_time_forecast(spark: SparkSession, root: str, cutoff: datetime = datetime(2023, 1, 1), model_path: str | None = None) -> DataFrame:
    """Delivery days of each order placed since ``cutoff``, foretold from those delivered before it, and the actual days.

    The model is stored in ``model_path`` (a new folder) and read from there, as
    later orders would be scored. ``actual_days`` is NULL for undelivered orders.
    """
    data = _data(spark, root)
    known = checkpointed(forecast.purchase_facts(data.orders, data.order_items, data.customers, data.sellers, data.table("geo")))
    facts, path = _facts(data), model_path or fresh_dir(spark, "delivery-model")
    forecast.learn_delivery_times(known, facts, cutoff).save(path)
    predicted = forecast.predict_delivery_times(PipelineModel.load(path), known)
    since = facts.filter(F.col("order_purchase_timestamp") >= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    return since.join(predicted, "order_id").select("order_id", "predicted_days", F.when(F.col("delivered_flag") == 1, F.col("delivery_time_days")).alias("actual_days"))


def category_demand_forecast(spark: SparkSession, root: str, cutoff: datetime = datetime(2023, 6, 5)) -> DataFrame:
    """Units that each category will sell in each of the four weeks after ``cutoff``, and those it did sell."""
    data = _data(spark, root)
    return demand.category_demand_forecast(data.order_items, _facts(data), data.products, data.categories, cutoff)


def unusual_sales_days(spark: SparkSession, root: str, threshold: float = 4.0) -> DataFrame:
    """Days on which a category sold far more or less than usual on that weekday."""
    data = _data(spark, root)
    return demand.unusual_sales_days(data.order_items, _facts(data), data.products, data.categories, threshold)


def visitor_funnel(spark: SparkSession, root: str, steps: tuple[str, ...] = visitors.STEPS, window: timedelta = timedelta(days=7)) -> DataFrame:
    """Visitors who get from viewing to buying, by the day on which they came."""
    return visitors.visitor_funnel(read_events(spark, root), steps, window)


def nearest_sellers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The sellers nearest to each zip prefix where customers live."""
    data = _data(spark, root)
    return nearby.nearest_sellers(data.customers, data.sellers, data.table("geo"), k)


def delivery_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """Delivery days, late share and freight per 100 km between seller and customer."""
    data = _data(spark, root)
    return shipping.delivery_by_distance(data.order_items, _facts(data, "customer_id"), data.customers, data.sellers, data.table("geo"))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every person scored by how recently, how often and for how much they bought."""
    data = _data(spark, root)
    return shoppers.customer_rfm_scores(_ot(data), data.customers)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products bought in one order, with confidence and lift."""
    return shoppers.products_bought_together(_data(spark, root).order_items)


# -- revenue ---------------------------------------------------------------

def revenue_by_category(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top English categories by item revenue."""
    data = _data(spark, root)
    return revenue.revenue_by_category(data.order_items, _products_dim(data), k)


def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top products by item revenue with category and distinct orders."""
    data = _data(spark, root)
    return revenue.top_products(data.order_items, _products_dim(data), k)


def product_leaderboard(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top products under a masked label with order count and revenue."""
    return revenue.product_leaderboard(top_products(spark, root, k))


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue and distinct orders per category and purchase month."""
    data = _data(spark, root)
    return revenue.category_monthly_revenue(data.order_items, _products_dim(data), _facts(data))


def seller_performance(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top sellers by item revenue with distinct orders, ids masked."""
    data = _data(spark, root)
    return revenue.seller_performance(data.order_items, data.sellers, k)


def seller_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Lines, distinct orders and item revenue per seller and month."""
    data = _data(spark, root)
    return revenue.seller_monthly_revenue(data.order_items, _facts(data))


def seller_state_flows(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue and orders from each seller state to each customer state."""
    data = _data(spark, root)
    return revenue.seller_state_flows(data.order_items, data.sellers, _facts(data, "customer_id"), data.customers)


def top_states_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top customer states by item revenue."""
    data = _data(spark, root)
    return revenue.top_states_by_revenue(data.order_items, _facts(data, "customer_id"), data.customers, k)


def monthly_item_revenue(spark: SparkSession, root: str, start: date | None = None,
                         end: date | None = None) -> DataFrame:
    """Item revenue per purchase month (optional inclusive date range), trailing empty month dropped."""
    data = _data(spark, root)
    return revenue.monthly_item_revenue(_facts(data), data.order_items, start, end)


def monthly_item_revenue_range(spark: SparkSession, root: str, start: date = date(2022, 3, 1),
                               end: date = date(2022, 3, 31)) -> DataFrame:
    """The revenue trend restricted to an inclusive purchase-date range."""
    data = _data(spark, root)
    in_range, items = revenue.orders_in_range(data.orders, data.order_items, start, end)
    return revenue.monthly_item_revenue(orders.order_facts(in_range), items, start, end)


def monthly_state_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Orders, deliveries, lateness, delivery days and revenue per month and customer state."""
    data = _data(spark, root)
    return revenue.monthly_state_kpis(_facts(data, "customer_id"), data.customers, data.order_items)


def payment_method_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows and value per payment type."""
    return revenue.payment_method_distribution(_data(spark, root).payments)


def payment_method_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of payment rows per type with a label above 3%."""
    return revenue.payment_method_share(revenue.payment_method_distribution(_data(spark, root).payments))


def payment_installments_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows, orders, value and mean value per payment type and installment count."""
    return revenue.payment_installments_distribution(_data(spark, root).payments)


def order_value_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue against payment revenue for every order id seen."""
    data = _data(spark, root)
    return revenue.order_value_reconciliation(data.order_items, data.payments, data.orders)


# -- statistics ------------------------------------------------------------

def summary_stats(spark: SparkSession, root: str, column: str = "delivery_time_days") -> DataFrame:
    """Mean, median, sample deviation, minimum and maximum of a column."""
    return stats.summary_stats(_ot(_data(spark, root)), column)


def delivery_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of delivery days, empty bins kept."""
    return stats.delivery_histogram(_facts(_data(spark, root)), "delivery_time_days", bins)


def delivery_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of delivery days on a fixed grid."""
    return stats.delivery_density(_facts(_data(spark, root)), "delivery_time_days", points)


def approx_delivery_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delivery-day percentiles over delivered orders."""
    ot = _facts(_data(spark, root))
    return stats.approx_percentiles(ot.filter("delivered_flag = 1"), "delivery_time_days")


def approx_median_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median of delivery days over all orders."""
    return stats.approx_median(_facts(_data(spark, root)), "delivery_time_days")


# -- quality ---------------------------------------------------------------

def _stored_view(data: MarketData, name: str) -> DataFrame:
    """A raw table as the load job stores it (``orders_fact`` gains its features)."""
    if name == "orders_fact":
        return orders.order_features(data.orders)
    if name == "orders_transformed":
        return _ot(data)
    if name == "products_dim":
        return _products_dim(data)
    for spec in SPEC_BY_RAW.values():
        if name in (spec.raw, spec.stored):
            return data.table(spec.key)
    raise KeyError(name)


def missing_values(spark: SparkSession, root: str, table: str = "orders_fact") -> DataFrame:
    """NULL count per column of a table, or one all-clear row."""
    return quality.missing_values(_stored_view(_data(spark, root), table), table)


def duplicate_rows(spark: SparkSession, root: str, table: str = "order_lines",
                   keys: list[str] | None = None) -> DataFrame:
    """Rows beyond the first per key (whole row by default)."""
    return quality.duplicate_rows(_stored_view(_data(spark, root), table), table, keys)


def required_columns(spark: SparkSession, root: str, table: str = "orders_transformed") -> DataFrame:
    """Which of the four derived order columns a table lacks."""
    return quality.required_columns(spark, _stored_view(_data(spark, root), table))


def flag_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Orders per value of the approved, delivered and late flags."""
    return quality.flag_distributions(_facts(_data(spark, root)))


def late_requires_delivered(spark: SparkSession, root: str) -> DataFrame:
    """Orders flagged late but not delivered."""
    return quality.late_requires_delivered(_facts(_data(spark, root)))


def undelivered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order rows without a customer-delivery time."""
    return quality.undelivered_orders(_data(spark, root).orders)


def table_profile(spark: SparkSession, root: str, table: str = "market_orders") -> DataFrame:
    """Each column's position, type and non-NULL count."""
    return quality.table_profile(read_raw_table(spark, root, table), table)


def table_preview(spark: SparkSession, root: str, table: str = "market_orders", n: int = 5) -> DataFrame:
    """The first rows of a table in a stable order."""
    return quality.table_preview(read_raw_table(spark, root, table), n)


def table_validation(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value and duplicate-key findings for orders, customers and sellers."""
    data = _data(spark, root)
    return quality.table_validation({name: _stored_view(data, name) for name, _ in quality.VALIDATED_TABLES})


def transform_validation(spark: SparkSession, root: str) -> DataFrame:
    """Findings on the per-order table: columns, flags, rule and summary."""
    return quality.transform_validation(spark, _facts(_data(spark, root)))


# -- load and batch jobs ---------------------------------------------------
# Jobs write; each takes an optional warehouse folder and otherwise uses a
# fresh folder under the session's shared work folder.

def raw_dataset_load(spark: SparkSession, root: str) -> DataFrame:
    """Read the nine raw tables under declared schemas; ``table_name, row_count``."""
    return etl.raw_dataset_load(spark, root)


def etl_run(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """The load job: star schema and CSV exports; ``table_name, row_count`` per stored table."""
    return etl.etl_run(spark, root, warehouse_root)


def orders_transformed(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Build, store and return the per-order analysis table."""
    return etl.orders_transformed(spark, root, warehouse_root)


def products_dim_load(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace ``products_dim`` with translated products (English name as
    ``product_category_name_translation``)."""
    return etl.products_dim_load(spark, root, warehouse_root)


def orders_fact_by_month(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Store ``orders_fact`` partitioned by purchase month; ``month, row_count`` per partition."""
    return etl.orders_fact_by_month(spark, root, warehouse_root)


def clean_warehouse_load(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Load a cleaned star schema; rows read, left out by reason, and written per table."""
    return cleaning.clean_warehouse_load(spark, _data(spark, root), warehouse_root or fresh_dir(spark, "warehouse"))


def order_history(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Build, store and return every state each order has had, with the time it was known from and to."""
    warehouse = Warehouse(spark, warehouse_root or fresh_dir(spark, "warehouse"))
    return warehouse.write("order_history", history.order_history(read_order_feed(spark, root)))


def location_dim_load(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Build, store and return ``location_dim``: city, state, position, customers and sellers of each zip prefix."""
    data, warehouse = _data(spark, root), Warehouse(spark, warehouse_root or fresh_dir(spark, "warehouse"))
    return warehouse.write("location_dim", locations.location_dim(data.geo, data.customers, data.sellers))


def sales_cube(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Build, store and return sales by month, customer state and category with all subtotals."""
    data, warehouse = _data(spark, root), Warehouse(spark, warehouse_root or fresh_dir(spark, "warehouse"))
    categories = demand.product_categories(data.products, data.categories)
    return warehouse.write("sales_cube", revenue.sales_cube(data.order_items, _facts(data, "customer_id"), data.customers, categories))


def _loaded_warehouse(spark: SparkSession, root: str, warehouse_root: str | None) -> str:
    warehouse_root = warehouse_root or fresh_dir(spark, "warehouse")
    etl.etl_run(spark, root, warehouse_root)
    return warehouse_root


def personal_data_erasure(spark: SparkSession, root: str, warehouse_root: str | None = None, cutoff: datetime = datetime(2022, 1, 1)) -> DataFrame:
    """Load, then erase the stored personal data of people who bought nothing since the cutoff; what was erased per customer id."""
    return erasure.personal_data_erasure(spark, _loaded_warehouse(spark, root, warehouse_root), cutoff)


def validated_etl(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Load, then table checks, then derived-feature checks; all findings."""
    return validation.validated_etl(spark, root, warehouse_root)


def report_batch(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Load, then export the eight SQL reports as CSV; ``report, row_count``."""
    return reports.report_batch(spark, _loaded_warehouse(spark, root, warehouse_root))


def eda_batch(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Load, then store the exploratory analyses as tables; ``analysis, row_count``."""
    return reports.eda_batch(spark, _loaded_warehouse(spark, root, warehouse_root))


def dashboard_snapshot(spark: SparkSession, root: str, warehouse_root: str | None = None,
                       refresh: bool = False, start: date | None = None, end: date | None = None) -> DataFrame:
    """Store every dashboard panel (loading first when asked or when nothing is loaded)."""
    return reports.dashboard_snapshot(spark, root, warehouse_root, refresh, start, end)


def sql_report_export(spark: SparkSession, root: str, warehouse_root: str | None = None,
                      sql: str | None = None, name: str = "conversion_funnel") -> DataFrame:
    """Load, then run a Spark SQL report over the stored tables and export it as CSV.

    A query that can't run fails before anything is written.
    """
    reports.check_report_sql(spark, root, sql or reports.CONVERSION_FUNNEL_REPORT_SQL)
    warehouse_root = _loaded_warehouse(spark, root, warehouse_root)
    return reports.sql_report_export(spark, warehouse_root, sql or reports.CONVERSION_FUNNEL_REPORT_SQL, name)


def sql_report_parameters(spark: SparkSession, root: str, warehouse_root: str | None = None, sql: str = reports.MONTHLY_REVENUE_REPORT_SQL,
                          name: str = "monthly_revenue", args: dict | None = None) -> DataFrame:
    """Load, then run a Spark SQL report with named parameters; by default monthly revenue in 2022.

    A parameter without a value, or a query that can't run, fails before anything is written.
    """
    args = {"start": date(2022, 1, 1), "end": date(2022, 12, 31)} if args is None else args
    reports.check_report_sql(spark, root, sql, args)
    warehouse_root = _loaded_warehouse(spark, root, warehouse_root)
    return reports.sql_report_export(spark, warehouse_root, sql, name, args=args)


def csv_reload(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Load (which writes the CSV exports), then reload the orders and customers exports."""
    warehouse_root = _loaded_warehouse(spark, root, warehouse_root)
    return etl.csv_reload(spark, f"{warehouse_root}/_exports", warehouse_root)


def csv_export(spark: SparkSession, root: str, table: str = "order_reviews", path: str | None = None) -> DataFrame:
    """Write a raw table as a headed CSV folder (replacing it) and return it read back."""
    path = path or fresh_dir(spark, f"export-{table}")
    write_csv(read_raw_table(spark, root, table), path)
    spec = SPEC_BY_RAW[table]
    return read_csv_table(spark, path, spec.schema, multi_line=True)


def warehouse_roundtrip(spark: SparkSession, root: str, table: str = "order_lines",
                        columns: tuple[str, ...] = ("order_id", "price", "freight_value"),
                        warehouse_root: str | None = None) -> DataFrame:
    """Store a raw table under its warehouse name, register it, and read a projection back by name."""
    spec = SPEC_BY_RAW[table]
    wh = Warehouse(spark, warehouse_root or fresh_dir(spark, "warehouse"))
    wh.write(spec.stored, read_raw_table(spark, root, table))
    return spark.table(spec.stored).select(*columns)
