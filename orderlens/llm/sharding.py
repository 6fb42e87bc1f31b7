"""Contiguous shards of near-equal size.

The rows are put in order once. Each partition then adds up its sizes; the few
partition totals give every partition the size before it, and so every row its
place in the whole. Equal targets cut that line into shards. Only the columns
handed in are moved: give ids and sizes, and join the texts when writing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpointed

PARTITION, PLACE = "_partition", "_place"
BLOCK_BITS = 12


def assign_shards(rows: DataFrame, shards: int, size: str = "size", order: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within it).

    Rows run through the shards in ascending ``order``, nulls first; equal values
    keep the order of the input. A row belongs to the shard in which its middle
    lies, so the sizes of two shards differ by less than the largest row's size.
    A null or negative size counts as 0. An empty input stays empty. Columns
    named ``shard`` or ``slot`` are replaced; others may have any name.
    """
    held = [c for c in rows.columns if c not in ("shard", "slot")]
    weight = F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0))
    place = F.col("_order").asc_nulls_first(), F.col("_input")
    ordered = (rows.select(F.struct(*held).alias("_row"), weight.alias("_weight"), F.col(order).alias("_order"), F.monotonically_increasing_id().alias("_input"))
               .repartitionByRange(*place).sortWithinPartitions(*place).drop("_order", "_input"))
    # The number of a row holds its partition and its place there; a checkpoint fixes both.
    numbered = ordered.withColumn("_number", F.monotonically_increasing_id()).transform(checkpointed)
    numbered = numbered.withColumn("_block", F.shiftright("_number", BLOCK_BITS))

    # Blocks of rows keep the running sums short, however large a partition is.
    blocks = numbered.groupBy("_block").agg(F.sum("_weight").alias("bytes"), F.count("*").alias("rows")).withColumn(
        PARTITION, F.shiftright("_block", 33 - BLOCK_BITS))
    totals = blocks.groupBy(PARTITION).agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    line = Window.orderBy(PARTITION)  # one row for each partition
    totals = totals.select(PARTITION, _before("bytes", line).alias("bytes_ahead"), _before("rows", line).alias("rows_ahead"),
                           F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    inside = Window.partitionBy(PARTITION).orderBy("_block")
    starts = blocks.join(totals, PARTITION).select(
        "_block", "all_bytes", (F.col("bytes_ahead") + _before("bytes", inside)).alias("bytes_ahead"),
        (F.col("rows_ahead") + _before("rows", inside)).alias("rows_ahead"))

    own = Window.partitionBy("_block").orderBy("_number")
    placed = numbered.join(starts, "_block").select(
        "_row", (F.col("rows_ahead") + F.row_number().over(own) - 1).alias(PLACE),
        _shard(F.col("bytes_ahead") + _before("_weight", own), F.col("_weight"), F.col("all_bytes"), shards).alias("shard"))
    firsts = placed.groupBy("shard").agg(F.min(PLACE).alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select("_row.*", "shard", (F.col(PLACE) - F.col("_first")).alias("slot"))


def _before(column: str, window: Window) -> Column:
    """The sum of what lies before a row in its window."""
    return F.sum(column).over(window) - F.col(column)


def _shard(ahead: Column, size: Column, total: Column, shards: int) -> Column:
    middle = ahead.cast("double") + size / 2
    share = F.when(total > 0, F.floor(middle * shards / total)).otherwise(0)
    return F.least(share, F.lit(shards - 1)).cast("int")


def write_shards(documents: DataFrame, shards: DataFrame, path: str, doc_id: str = "doc_id") -> None:
    """Write the documents as Parquet, a folder for each shard, in slot order.

    ``shards`` is what ``assign_shards`` returned for them; ids must be unique.
    """
    placed = documents.join(shards.select(doc_id, "shard", "slot"), doc_id)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
