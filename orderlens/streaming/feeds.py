"""Structured Streaming jobs over the order and payment feeds.

The feeds are folders of Parquet files that grow over time (any split of the
table, in any order, late rows included; no watermark, so no row is ever
dropped for lateness). Every job checkpoints its progress and state in a
caller-supplied folder on shared storage, so it can be stopped and restarted
any number of times: Spark resumes from the last committed micro-batch and
replays an interrupted one with the same epoch id, and each job writes its
output for an epoch to a place named after that epoch, so a replay
overwrites instead of double counting.

* Payment totals add each micro-batch to the exact (count, sum) per payment type
  of the one before, since every payment row counts.
* The current-state table takes the best row per order of each micro-batch as
  one change version; reading it takes the greatest row per order, so the
  stream itself needs no state.
* The monthly and daily counts look up the rows that a micro-batch replaces in
  such a table, and apply the difference to small snapshot tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.columns import as_double, month_of
from orderlens.operators.history import latest_states
from orderlens.operators.orders import current_orders, order_features
from orderlens.schemas import ORDER_FEED, ORDERS, PAYMENTS
from orderlens.sources.snapshots import SnapshotTable
from orderlens.plans.upsert import ORDER_COLUMNS, OrderStateTable

ChangeSink = Callable[[DataFrame, int], None]


def read_feed(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A growing folder of Parquet files as a stream, under a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# What the counts read of an order.
COUNTED = [c for c in ORDER_COLUMNS if ORDERS[c].dataType == T.TimestampNTZType()]


def current_row_changes(table: OrderStateTable, epoch_id: int) -> DataFrame:
    """What a merged micro-batch changed in the current orders: new rows with ``sign`` 1, replaced ones with -1.

    Only the stored rows of the orders that arrived are compared, and of these
    only the id and the times.
    """
    arrived = table.changes.read_version(epoch_id)
    known = table.stored_rows(before=epoch_id).join(arrived.select("order_id"), "order_id", "left_semi")
    before, after = current_orders(known, COUNTED), current_orders(known.unionByName(arrived), COUNTED)
    return after.withColumn("sign", F.lit(1)).unionByName(before.withColumn("sign", F.lit(-1)))


def start_current_row_stream(spark: SparkSession, feed: str, checkpoint: str, sinks: list[ChangeSink],
                             max_files_per_trigger: int | None = None, available_now: bool = True,
                             compact_every: int = 50) -> StreamingQuery:
    """Hand every micro-batch's changes of current order rows to ``sinks(changes, epoch_id)``.

    The current rows are kept beside the checkpoint. An epoch that runs again
    compares with the rows before it, so its changes are the same.
    """
    table = OrderStateTable(spark, f"{checkpoint}-orders")

    def dispatch(batch: DataFrame, epoch_id: int) -> None:
        table.merge(batch, version=epoch_id)
        changes = current_row_changes(table, epoch_id)
        for sink in sinks:
            sink(changes, epoch_id)
        if (epoch_id + 1) % compact_every == 0:
            table.compact()

    return _start(read_feed(spark, feed, ORDERS, max_files_per_trigger).writeStream.foreachBatch(dispatch), checkpoint, available_now)


def apply_deltas(output: SnapshotTable, deltas: DataFrame, keys: list[str], measures: list[str],
                 epoch_id: int) -> None:
    """Store ``previous snapshot + deltas`` as the epoch's snapshot; drop keys whose first measure is 0."""
    previous = output.latest_before(epoch_id)
    combined = deltas if previous is None else output.read_version(previous).unionByName(deltas)
    totals = combined.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    output.write(totals.filter(F.col(measures[0]) != 0), version=epoch_id)


# -- current-state table -----------------------------------------------------

def start_order_state(spark: SparkSession, feed: str, work_root: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True,
                      compact_every: int | None = 50) -> tuple[StreamingQuery, OrderStateTable]:
    """Maintain the current-state orders table (one row per order id) from the feed.

    Each epoch's rows are merged as that epoch's version, so a
    replayed epoch rewrites the same change folder. Every ``compact_every``
    epochs the change versions are folded into a new base snapshot, which
    keeps reads from growing with the number of epochs.
    """
    table = OrderStateTable(spark, f"{work_root}/state")
    rows = read_feed(spark, feed, ORDERS, max_files_per_trigger)
    return _merge_into(table, rows, f"{work_root}/checkpoint", available_now, compact_every), table


def _merge_into(table: OrderStateTable, rows: DataFrame, checkpoint: str, available_now: bool, compact_every: int | None) -> StreamingQuery:
    def merge(batch: DataFrame, epoch_id: int) -> None:
        table.merge(batch, version=epoch_id)
        if compact_every and (epoch_id + 1) % compact_every == 0:
            table.compact()

    return _start(rows.writeStream.foreachBatch(merge), checkpoint, available_now)


ARRIVED_STATE_SCHEMA = T.StructType([*ORDER_FEED.fields, T.StructField("last_arrival", T.TimestampNTZType())])


def start_arrived_order_state(spark: SparkSession, feed: str, work_root: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True, compact_every: int | None = 50) -> tuple[StreamingQuery, OrderStateTable]:
    """Maintain the latest state of each order from the feed with arrival times.

    ``overdue_orders(table.read())`` lists the overdue orders at any moment. The
    list is made when it is read, since every order's delay grows with time.
    """
    table = OrderStateTable(spark, f"{work_root}/state", ARRIVED_STATE_SCHEMA, latest_states)
    rows = read_feed(spark, feed, ORDER_FEED, max_files_per_trigger).withColumn("last_arrival", F.col("arrived_at"))
    return _merge_into(table, rows, f"{work_root}/checkpoint", available_now, compact_every), table


PAYMENT_STATE_SCHEMA = T.StructType([*ARRIVED_STATE_SCHEMA.fields, T.StructField("paid", T.BooleanType())])


def start_payment_state(spark: SparkSession, order_feed: str, payment_feed: str, work_root: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True, compact_every: int | None = 50) -> tuple[StreamingQuery, OrderStateTable]:
    """Maintain the latest state of each order and whether any payment for it has arrived.

    Both feeds run through one query. A payment that comes before its order waits
    in the table, under the order's id, so neither feed has to be in order.
    ``unpaid_orders(table.read())`` lists the unpaid orders at any moment.
    """
    table = OrderStateTable(spark, f"{work_root}/state", PAYMENT_STATE_SCHEMA, lambda rows: latest_states(rows, "paid"))
    placed = read_feed(spark, order_feed, ORDER_FEED, max_files_per_trigger).withColumn("last_arrival", F.col("arrived_at"))
    paid = read_feed(spark, payment_feed, PAYMENTS, max_files_per_trigger).select("order_id", F.lit(True).alias("paid"))
    rows = placed.unionByName(paid, allowMissingColumns=True)
    return _merge_into(table, rows, f"{work_root}/checkpoint", available_now, compact_every), table


# -- monthly placed and delivered orders ----------------------------------------

ORDERS_OVER_TIME_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("total_orders", T.LongType()),
    T.StructField("delivered_orders", T.LongType())])


def monthly_order_deltas(changes: DataFrame) -> DataFrame:
    """Signed contributions of changed current rows to the monthly order counts."""
    fact = order_features(changes)
    return fact.select(month_of("order_purchase_timestamp").alias("month"),
                       F.col("sign").alias("total_orders"),
                       (F.col("sign") * F.col("delivered_flag")).alias("delivered_orders"))


def start_orders_over_time(spark: SparkSession, feed: str, work_root: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> tuple[StreamingQuery, SnapshotTable]:
    """Keep the monthly placed and delivered order counts current as the feed streams in.

    Returns the query and the output table; its latest snapshot is the result.
    """
    output = SnapshotTable(spark, f"{work_root}/output", ORDERS_OVER_TIME_SCHEMA)

    def sink(changes: DataFrame, epoch_id: int) -> None:
        apply_deltas(output, monthly_order_deltas(changes), ["month"], ["total_orders", "delivered_orders"],
                     epoch_id)

    query = start_current_row_stream(spark, feed, f"{work_root}/checkpoint", [sink],
                                     max_files_per_trigger, available_now)
    return query, output


# -- daily deliveries ---------------------------------------------------------

DAILY_LATE_SCHEMA = T.StructType([
    T.StructField("delivery_date", T.DateType()), T.StructField("delivered", T.LongType()),
    T.StructField("late", T.LongType())])


def daily_delivery_deltas(changes: DataFrame) -> DataFrame:
    """Signed contributions of changed current rows to the daily delivered and late counts."""
    fact = order_features(changes).filter(F.col("order_delivered_customer_date").isNotNull())
    return fact.select(F.col("order_delivered_customer_date").cast("date").alias("delivery_date"),
                       F.col("sign").alias("delivered"),
                       (F.col("sign") * F.col("late_delivery_flag")).alias("late"))


def start_daily_late_deliveries(spark: SparkSession, feed: str, work_root: str,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> tuple[StreamingQuery, SnapshotTable]:
    """Keep daily delivered and late counts (by delivery date) current as the feed streams in."""
    output = SnapshotTable(spark, f"{work_root}/output", DAILY_LATE_SCHEMA)

    def sink(changes: DataFrame, epoch_id: int) -> None:
        apply_deltas(output, daily_delivery_deltas(changes), ["delivery_date"], ["delivered", "late"], epoch_id)

    query = start_current_row_stream(spark, feed, f"{work_root}/checkpoint", [sink],
                                     max_files_per_trigger, available_now)
    return query, output


# -- payment totals --------------------------------------------------------

PAYMENT_TOTALS_SCHEMA = T.StructType([
    T.StructField("payment_type", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("total_value", T.DoubleType())])


def start_payment_method_totals(spark: SparkSession, feed: str, work_root: str,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> tuple[StreamingQuery, SnapshotTable]:
    """Running payment rows and value per payment type over the payment feed.

    Each micro-batch is added to the exact totals of the one before, a row per
    payment type, and stored with them as that epoch's snapshot.
    """
    output = SnapshotTable(spark, f"{work_root}/output", PAYMENT_TOTALS_SCHEMA)
    exact = SnapshotTable(spark, f"{work_root}/totals")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select("payment_type", F.lit(1).cast("bigint").alias("count"), F.col("payment_value").cast("decimal(38,2)").alias("value"))
        if epoch_id > 0:  # fails when the totals so far are missing, rather than count from zero
            rows = rows.unionByName(exact.read_version(epoch_id - 1))
        exact.write(rows.groupBy("payment_type").agg(F.sum("count").alias("count"), F.sum("value").alias("value")), version=epoch_id)
        output.write(exact.read_version(epoch_id).select("payment_type", "count", as_double("value").alias("total_value")), version=epoch_id)

    writer = read_feed(spark, feed, PAYMENTS, max_files_per_trigger).writeStream.foreachBatch(publish)
    return _start(writer, f"{work_root}/checkpoint", available_now), output
