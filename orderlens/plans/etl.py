"""The load job and the jobs built around the stored star schema.

``etl_run`` reads the nine raw tables under their declared schemas,
translates product categories, derives the order features and writes the
eight-table star schema to the warehouse plus a headed CSV export of each.
Nothing is dropped, cleaned or deduplicated: quality problems are reported by
the validation jobs, not repaired.

Every write replaces its table through Spark's commit protocol (see
:mod:`orderlens.sources.warehouse`), so rerunning any job after a stop ends
exactly as one clean run. Each table is computed once: its CSV export is
written from the stored Parquet copy, not recomputed from the raw inputs.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import month_of
from orderlens.functions.frames import sort_bounded
from orderlens.operators import orders as order_ops
from orderlens.operators import quality
from orderlens.plans.concurrent import DEFAULT_PARALLEL_JOBS, run_all
from orderlens.schemas import FEATURE_COLUMNS, ORDERS, RAW_TABLES, SPEC_BY_STORED
from orderlens.session import fresh_dir
from orderlens.sources.csv import PANDAS_MISSING_TOKENS, MissingExportError, read_csv_table, write_csv
from orderlens.sources.raw import MarketData, load_raw_dataset, raw_dataset_summary, raw_path
from orderlens.sources.warehouse import Warehouse, path_exists

log = logging.getLogger("orderlens.etl")

# Stored table names of the star schema, in write order.
STAR_TABLES = [spec.stored for spec in RAW_TABLES if spec.stored]


def star_schema(data: MarketData) -> dict[str, DataFrame]:
    """The eight stored tables as DataFrames, keyed by stored name.

    ``products_dim`` gains the English category name and ``orders_fact`` the
    four order features; the other six are their raw tables row for row.
    """
    tables = {}
    for spec in RAW_TABLES:
        if not spec.stored:
            continue
        if spec.key == "orders":
            tables[spec.stored] = order_ops.order_features(data.orders)
        elif spec.key == "products":
            tables[spec.stored] = order_ops.category_translation(data.products, data.categories)
        else:
            tables[spec.stored] = data.table(spec.key)
    return tables


def _warn_undelivered(data: MarketData) -> int:
    row = quality.undelivered_orders(data.orders).first()
    count = int(row["undelivered"]) if row else 0
    if count > 0:
        log.warning("%d order rows have no customer delivery time", count)
    return count


def etl_run(spark: SparkSession, raw_root: str, warehouse_root: str | None = None,
            exports_root: str | None = None, tables: list[str] | None = None,
            max_parallel: int = DEFAULT_PARALLEL_JOBS) -> DataFrame:
    """Load the raw tables into the warehouse and write their CSV exports.

    Returns ``table_name, row_count`` for each stored table written. With
    ``tables`` only those stored tables are written (a partial reload);
    ``warehouse_root`` and ``exports_root`` default to fresh folders under
    the session's shared work folder. The eight tables are independent and
    are written by up to ``max_parallel`` concurrent Spark jobs.
    """
    warehouse_root = warehouse_root or fresh_dir(spark, "warehouse")
    exports_root = exports_root or f"{warehouse_root}/_exports"
    data = load_raw_dataset(spark, raw_root)
    schema = star_schema(data)
    wh = Warehouse(spark, warehouse_root)
    names = [n for n in STAR_TABLES if tables is None or n in tables]

    def load(name: str):
        def task():
            stored = wh.write(name, schema[name])
            write_csv(stored, f"{exports_root}/{SPEC_BY_STORED[name].export}")
        return task

    tasks = {name: load(name) for name in names}
    tasks["undelivered warning"] = lambda: _warn_undelivered(data)
    run_all(tasks, max_parallel)
    # The per-order table is made from these two and would otherwise keep earlier rows.
    if wh.has("orders_transformed") and {"orders_fact", "payments_fact"} & set(names):
        build_orders_transformed(spark, warehouse_root)
    return wh.row_counts(names)


def column_fill(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """``table_name, column_name, row_count, non_null`` for each column of the stored star schema."""
    wh = Warehouse(spark, warehouse_root)
    parts = []
    for name in STAR_TABLES:
        stored = wh.read(name)
        filled = stored.agg(F.count(F.lit(1)).alias("row_count"), *(F.count(F.col(c)).alias(f"n{n}") for n, c in enumerate(stored.columns)))
        columns = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"n{n}").alias("non_null")) for n, c in enumerate(stored.columns))))
        parts.append(filled.select(F.lit(name).alias("table_name"), "row_count", columns.alias("c")).select("table_name", "c.column_name", "row_count", "c.non_null"))
    return reduce(DataFrame.unionByName, parts)


def csv_warehouse_load(spark: SparkSession, csv_files: dict[str, str], warehouse_root: str) -> DataFrame:
    """Load the warehouse from headed CSV files; ``csv_files`` maps each raw table to its file or folder.

    The files are read and checked in full first, so an absent file, a missing
    column or a malformed value stops the job before the warehouse changes.
    Returns how full each stored column is.
    """
    staging = fresh_dir(spark, "csv-tables")
    frames = {spec.raw: read_csv_table(spark, csv_files[spec.raw], spec.schema, multi_line=True, na_tokens=PANDAS_MISSING_TOKENS)
              for spec in RAW_TABLES}
    for name, frame in frames.items():
        frame.write.parquet(raw_path(staging, name))
    etl_run(spark, staging, warehouse_root)
    return column_fill(spark, warehouse_root)


def build_orders_transformed(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Build the per-order table from the stored facts and store it as ``orders_transformed``."""
    wh = Warehouse(spark, warehouse_root)
    fact = wh.read("orders_fact")
    raw_orders = fact.select(*[c for c in fact.columns if c not in FEATURE_COLUMNS])
    ot = order_ops.orders_transformed(raw_orders, wh.read("payments_fact"))
    return wh.write("orders_transformed", ot)


def orders_transformed(spark: SparkSession, raw_root: str, warehouse_root: str | None = None) -> DataFrame:
    """Compute the per-order table from the raw tables, store it and return the stored rows."""
    warehouse_root = warehouse_root or fresh_dir(spark, "warehouse")
    data = MarketData(spark, raw_root)
    ot = order_ops.orders_transformed(data.orders, data.payments)
    stored = Warehouse(spark, warehouse_root).write("orders_transformed", ot)
    return stored.select(*order_ops.ORDERS_TRANSFORMED_COLUMNS)


def ensure_orders_transformed(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """The stored per-order table, built from the stored facts when absent."""
    wh = Warehouse(spark, warehouse_root)
    if wh.has("orders_transformed"):
        return wh.read("orders_transformed")
    return build_orders_transformed(spark, warehouse_root)


def raw_dataset_load(spark: SparkSession, raw_root: str) -> DataFrame:
    """Read the nine raw tables and report ``table_name, row_count`` per table."""
    return raw_dataset_summary(load_raw_dataset(spark, raw_root))


def products_dim_load(spark: SparkSession, raw_root: str, warehouse_root: str | None = None) -> DataFrame:
    """Standalone product loader: replace ``products_dim`` with products translated to
    English under the column ``product_category_name_translation``; return the stored rows."""
    warehouse_root = warehouse_root or fresh_dir(spark, "warehouse")
    data = MarketData(spark, raw_root)
    dim = order_ops.category_translation(data.products, data.categories,
                                         english_name="product_category_name_translation")
    return Warehouse(spark, warehouse_root).write("products_dim", dim)


# Schema of the orders export: the raw order columns plus the four features.
ORDERS_EXPORT_SCHEMA = T.StructType(ORDERS.fields + [
    T.StructField("delivery_time_days", T.LongType()), T.StructField("approved_flag", T.IntegerType()),
    T.StructField("delivered_flag", T.IntegerType()), T.StructField("late_delivery_flag", T.IntegerType()),
])


def csv_reload(spark: SparkSession, exports_root: str, warehouse_root: str) -> DataFrame:
    """Reload the orders and customers CSV exports into warehouse tables ``orders`` and ``customers``.

    Fails before writing anything if either export folder is absent. Returns
    ``table_name, row_count`` for the two tables written.
    """
    sources = {
        "orders": (f"{exports_root}/{SPEC_BY_STORED['orders_fact'].export}", ORDERS_EXPORT_SCHEMA),
        "customers": (f"{exports_root}/{SPEC_BY_STORED['customers_dim'].export}",
                      SPEC_BY_STORED["customers_dim"].schema),
    }
    for name, (path, _) in sources.items():
        if not path_exists(spark, path):
            raise MissingExportError(f"{name} export not found at {path}")
    frames = {name: read_csv_table(spark, path, schema, multi_line=True) for name, (path, schema) in sources.items()}
    wh = Warehouse(spark, warehouse_root)
    for name, df in frames.items():
        wh.write(name, df)
    return wh.row_counts(list(frames))


def orders_fact_by_month(spark: SparkSession, raw_root: str, warehouse_root: str | None = None,
                         table: str = "orders_fact") -> DataFrame:
    """Store ``orders_fact`` partitioned by purchase month (``order_month=yyyy-MM``).

    Date-range reports that filter on the month read only the matching
    folders (``Warehouse.read`` with ``partition_columns``). Rows with no purchase
    time land in one separate partition.
    Returns ``month, row_count`` per partition of the stored table.
    """
    warehouse_root = warehouse_root or fresh_dir(spark, "warehouse")
    fact = order_ops.order_features(MarketData(spark, raw_root).orders)
    # No shuffle by month: a busy month would land in one task. Each task
    # sorts its own rows by month and writes one file per month it holds.
    dated = fact.withColumn("order_month", month_of("order_purchase_timestamp"))
    wh = Warehouse(spark, warehouse_root)
    wh.write(table, dated, partition_by=["order_month"])
    stored = wh.read(table, partition_columns=True)
    return (stored.groupBy(F.col("order_month").alias("month")).agg(F.count(F.lit(1)).alias("row_count"))
            .transform(sort_bounded, F.col("month").asc_nulls_first()))
