"""Load a cleaned star schema, and keep what was left out with the reason.

The plain load (:mod:`orderlens.plans.etl`) stores the raw rows as they are.
This one brings codes to one spelling, removes repeats, sets aside rows that
name an unknown parent, and keeps the current row of each order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import orders as order_ops
from orderlens.plans.etl import build_orders_transformed
from orderlens.schemas import SPEC_BY_KEY
from orderlens.session import checkpointed
from orderlens.sources.raw import MarketData
from orderlens.sources.warehouse import Warehouse

LOWER_CASE = {"order_status", "payment_type", "product_category_name"}
UPPER_CASE = {"customer_state", "seller_state", "geolocation_state"}

# Which table holds the rows that an id has to name; parents come before their children.
PARENTS = {
    "customers": {}, "sellers": {}, "products": {}, "geo": {},
    "orders": {"customer_id": "customers"},
    "payments": {"order_id": "orders"},
    "reviews": {"order_id": "orders"},
    "order_items": {"order_id": "orders", "product_id": "products", "seller_id": "sellers"},
}
SUMMARY = "table_name string, rows_read long, repeats long, quarantined long, superseded long, rows_written long"


def one_spelling(table: DataFrame) -> DataFrame:
    """Status, type and category codes in lower case and state codes in upper case, without surrounding spaces."""
    trimmed = {c: F.trim(c) for c in table.columns if c in LOWER_CASE | UPPER_CASE}
    return table.withColumns({c: F.lower(code) if c in LOWER_CASE else F.upper(code) for c, code in trimmed.items()})


def with_unknown_parents(table: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``reason``: which ids name no row of their parent table; NULL when all do. A NULL id is not unknown."""
    for key, parent in parents.items():
        table = table.join(parent.select(key).distinct().withColumn(f"_has_{key}", F.lit(True)), key, "left")
    unknown = F.concat_ws(", ", *(F.when(F.col(key).isNotNull() & F.col(f"_has_{key}").isNull(), F.lit(f"unknown {key}")) for key in parents))
    return table.withColumn("reason", F.when(unknown != "", unknown)).drop(*(f"_has_{key}" for key in parents))


def one_name_per_category(categories: DataFrame) -> DataFrame:
    """The category names with one English name for each key, the first by name."""
    return categories.groupBy("product_category_name").agg(F.min("product_category_name_english").alias("product_category_name_english"))


def clean_warehouse_load(spark: SparkSession, data: MarketData, warehouse_root: str) -> DataFrame:
    """Write the eight cleaned tables, and ``quarantined_<table>`` beside each one that has parents.

    Returns for each raw table the rows read, and how many of them were repeats,
    quarantined, superseded by a later state of the order, or written. Loading
    the written tables again removes nothing.
    """
    wh = Warehouse(spark, warehouse_root)
    written: dict[str, DataFrame] = {}
    summary = []
    for key, parents in PARENTS.items():
        spec, raw = SPEC_BY_KEY[key], data.table(key)
        columns = raw.columns
        judged = with_unknown_parents(one_spelling(raw).distinct(), {c: written[p] for c, p in parents.items()}).transform(checkpointed)
        sound = judged.filter("reason is null").select(columns)
        if parents:
            wh.write(f"quarantined_{spec.stored}", judged.filter("reason is not null").select(F.lit(spec.raw).alias("table_name"), "reason", *columns))
        if key == "orders":
            sound = order_ops.order_features(order_ops.current_orders(sound))
        if key == "products":
            sound = order_ops.category_translation(sound.drop("product_category_name_english"), one_name_per_category(data.categories))
        written[key] = wh.write(spec.stored, sound)
        counts = judged.agg(F.count(F.lit(1)).alias("distinct"), F.count("reason").alias("quarantined")).first()
        n_read, n_written = raw.count(), written[key].count()
        summary.append((spec.raw, n_read, n_read - counts["distinct"], counts["quarantined"],
                        counts["distinct"] - counts["quarantined"] - n_written, n_written))
    if wh.has("orders_transformed"):  # made from the earlier orders and payments
        build_orders_transformed(spark, warehouse_root)
    return spark.createDataFrame(summary, SUMMARY)
