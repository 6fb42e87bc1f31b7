"""A current-state orders table kept up to date by merging feed batches.

The table holds one row per ``order_id``: the order's current row under the
ranking rule of :func:`orderlens.operators.orders.current_orders` (most
filled milestone times, then latest delivery, then latest approval). That
rule is a maximum over a total order, so merging is associative,
commutative and idempotent: the result does not depend on how the feed is
split into batches, in what order they arrive, or whether a batch is merged
twice.

Layout, under the table's root folder:

* ``changes/version=<n>/`` - what merge n contributed: the batch reduced to
  one row per order (its best row). A merge writes only this, so its cost
  follows the batch, not the table.
* ``base/version=<n>/`` - a compacted snapshot of every change up to n,
  written by :meth:`OrderStateTable.compact`.

Reading takes the greatest row per order over the newest base and the
changes after it. Every folder is written through Spark's commit protocol
and counts only once complete, and rewriting a version replaces it, so a
stopped or replayed merge never loses, doubles or half-publishes rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.operators.orders import current_orders
from orderlens.schemas import ORDERS
from orderlens.sources.raw import conform
from orderlens.sources.snapshots import SnapshotTable

ORDER_COLUMNS = ORDERS.fieldNames()


class OrderStateTable:
    """One row per order id, merged batch by batch under the current-row rule.

    ``current`` picks the row of each order from rows of ``schema``; it has to
    give the same rows however they are split and however often they are merged.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = ORDERS, current: Callable[[DataFrame], DataFrame] = current_orders):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema, self.columns, self.current = schema, schema.fieldNames(), current
        self.changes = SnapshotTable(spark, f"{self.root}/changes", schema)
        self.base = SnapshotTable(spark, f"{self.root}/base", schema)

    def _next_version(self) -> int:
        known = self.changes.versions() + self.base.versions()
        return max(known) + 1 if known else 0

    def merge(self, batch: DataFrame, version: int | None = None) -> int:
        """Merge ``batch`` as change ``version`` (default: the next one); return the version."""
        if version is None:
            version = self._next_version()
        rows = conform(batch, self.schema, "order batch").select(*self.columns)
        return self.changes.write(self.current(rows).select(*self.columns), version)

    def _live_parts(self, before: int | None = None) -> tuple[int | None, list[int]]:
        base = self.base.latest_before(before)
        newer = [v for v in self.changes.versions() if (base is None or v > base) and (before is None or v < before)]
        return base, newer

    def stored_rows(self, before: int | None = None) -> DataFrame:
        """The newest base and the changes after it, or those before a version: an order has a row in each that knows it."""
        base, newer = self._live_parts(before)
        paths = [f"{self.changes.root}/version={v}" for v in newer]
        if base is not None:
            paths.append(f"{self.base.root}/version={base}")
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.columns)

    def read(self) -> DataFrame:
        """The current table: one row per order id."""
        base, newer = self._live_parts()
        rows = self.stored_rows()
        if base is not None and not newer:
            return rows
        return self.current(rows).select(*self.columns)

    def compact(self) -> int | None:
        """Fold every change into a new base snapshot; return its version (None if empty)."""
        base, newer = self._live_parts()
        if not newer:
            return base
        return self.base.write(self.read(), max(newer))


def orders_upsert(spark: SparkSession, batches: list[DataFrame], target_root: str) -> DataFrame:
    """Merge each batch of the order feed, in the order given, into the target; return it."""
    table = OrderStateTable(spark, target_root)
    for batch in batches:
        table.merge(batch)
    return table.read()
