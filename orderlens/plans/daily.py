"""Bring the warehouse up to date with each day's new rows.

The rows of a batch are added to the eight stored tables in a folder of their own.
What is known of each order (its current row and the sums of its payments and
lines) is kept by purchase month. A batch is merged into the months of its orders
only; the per-order table and the monthly report are replaced for these months.

The new months are written beside the tables first. From then on they can be put
in place any number of times, so a stopped update neither loses nor repeats rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import item_revenue, month_of
from orderlens.operators import orders as order_ops
from orderlens.plans.concurrent import run_all
from orderlens.plans.etl import star_schema
from orderlens.schemas import ORDERS
from orderlens.sources.raw import MarketData
from orderlens.sources.warehouse import Warehouse, completed_writes, path_exists

SUM = T.DecimalType(28, 2)
# ``known`` is false while only payments or lines of an order have come.
STATE = T.StructType([*ORDERS.fields, T.StructField("known", T.BooleanType()), T.StructField("paid", SUM), T.StructField("items", SUM),
                      T.StructField("order_month", T.StringType())])
NO_MONTH = "none"
REPORT = "month string, total_orders long, delivered_orders long, late_orders long, payment_revenue double, item_revenue double"


class DailyWarehouse:
    """A warehouse that grows by named batches; no other job may write its tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.warehouse = spark, Warehouse(spark, root)
        self.state_path, self.updates = f"{root}/_order_state", f"{root}/_updates"

    def update(self, name: str, batch: MarketData) -> DataFrame:
        """Add a batch, unless one of its name was added; return the monthly report.

        ``batch`` holds new rows of the eight stored tables, some of them empty,
        and all category names. Its rows may belong to orders of any other batch,
        earlier or later. After a stop, the batch has to be delivered again.
        """
        if not re.fullmatch(r"[\w-]+", name):
            raise ValueError(f"a batch name has letters, digits, _ and - only: {name}")
        self._finish()
        if not path_exists(self.spark, f"{self.updates}/{name}/_DONE"):
            tables = star_schema(batch)
            run_all({table: lambda table=table: self.warehouse.add_part(table, name, tables[table]) for table in tables})
            self._prepare(name, batch)
            self._finish()
        return self.warehouse.read("monthly_report")

    def _state(self, path: str) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], STATE)
        return self.spark.read.schema(STATE).parquet(path)

    def _prepare(self, name: str, batch: MarketData) -> None:
        """Write the new state of all months that the batch touches, and the new report."""
        orders = batch.orders.select(*ORDERS.fieldNames())
        unknown = F.lit(None).cast(SUM)
        sums = (batch.payments.select("order_id", F.col("payment_value").cast(SUM).alias("paid"), unknown.alias("items"))
                .union(batch.order_items.select("order_id", unknown, item_revenue().cast(SUM))))
        state = self._state(self.state_path)
        ids = orders.select("order_id").union(sums.select("order_id")).distinct()
        touched = state.select("order_id", "order_month").join(ids, "order_id", "left_semi").select("order_month")
        months = {NO_MONTH, *(r[0] for r in touched.union(orders.select(F.coalesce(month_of("order_purchase_timestamp"), F.lit(NO_MONTH)))).distinct().collect())}

        held = state.filter(F.col("order_month").isin(*months))
        current = order_ops.current_orders(held.filter("known").select(*orders.columns).union(orders)).withColumn("known", F.lit(True))
        summed = held.select("order_id", "paid", "items").union(sums).groupBy("order_id").agg(F.sum("paid").cast(SUM).alias("paid"), F.sum("items").cast(SUM).alias("items"))
        merged = current.join(summed.filter("order_id is not null"), "order_id", "full").withColumns({
            "known": F.coalesce("known", F.lit(False)), "order_month": F.coalesce(month_of("order_purchase_timestamp"), F.lit(NO_MONTH))})
        # A row without an order for each month, so that a month that lost its last order is replaced too.
        emptied = self.spark.createDataFrame([(False, month) for month in sorted(months)], "known boolean, order_month string")
        merged.select(*STATE.fieldNames()).unionByName(emptied, allowMissingColumns=True).write.mode("overwrite").partitionBy("order_month").parquet(f"{self.updates}/{name}/orders")

        changed = monthly_report(order_ops.order_features(self._state(f"{self.updates}/{name}/orders").filter("known")))
        earlier = self.warehouse.read("monthly_report") if self.warehouse.has("monthly_report") else self.spark.createDataFrame([], REPORT)
        report = earlier.filter(~F.coalesce("month", F.lit(NO_MONTH)).isin(*months)).union(changed)
        report.coalesce(1).write.mode("overwrite").parquet(f"{self.updates}/{name}/report")  # a row for each month

    def _finish(self) -> None:
        """Put prepared months in place, also those of an update that was stopped."""
        for report in completed_writes(self.spark, f"{self.updates}/*/report"):
            update = report.rsplit("/", 1)[0]
            if path_exists(self.spark, f"{update}/_DONE"):
                continue
            state = self._state(f"{update}/orders")
            self._replace_months(state, self.state_path)
            known = order_ops.order_features(state.filter("known")).withColumn("payment_value", F.col("paid").cast("double")).drop("known", "paid", "items")
            table = self.warehouse.path("orders_transformed")
            self._replace_months(known, table)
            for row in state.groupBy("order_month").agg(F.max("known").alias("known")).filter("not known").collect():
                known.limit(0).drop("order_month").write.mode("overwrite").parquet(f"{table}/order_month={row.order_month}")
            self.warehouse.publish("orders_transformed")
            self.warehouse.write("monthly_report", self.spark.read.parquet(report))
            self.warehouse.mark(f"{update}/_DONE")
            self.spark.createDataFrame([], STATE).write.mode("overwrite").parquet(f"{update}/orders")  # no longer needed

    @staticmethod
    def _replace_months(rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(path)


def monthly_report(orders: DataFrame) -> DataFrame:
    """Orders, deliveries, payments and item revenue per purchase month, from orders with the sums ``paid`` and ``items``."""
    return orders.groupBy(month_of("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("delivered_flag").alias("delivered_orders"), F.sum("late_delivery_flag").alias("late_orders"),
        F.sum("paid").cast("double").alias("payment_revenue"), F.sum("items").cast("double").alias("item_revenue"))
