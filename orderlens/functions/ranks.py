"""Exact ranks and medians within groups of any size.

Values are counted, and the counts are summed over ranges of ``step``. A running
sum over the ranges says how many values lie before each; inside a range only
its own distinct values are sorted. So no task holds a whole group, however
many rows share its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_values(rows: DataFrame, keys: list[str], value: str, step: float) -> DataFrame:
    """The keys, each distinct value, its rows ``n``, the rows ``below`` it in its group and the group's ``total``.

    NULL values are left out. ``keys`` are never NULL. Choose ``step`` so that a
    range of that width holds a moderate number of distinct values.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("_range", F.floor(F.col(value) / step))
    group = Window.partitionBy(*keys)
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("n").alias("_n")).select(
        *keys, "_range", (F.sum("_n").over(group.orderBy("_range")) - F.col("_n")).alias("_before"), F.sum("_n").over(group).alias("total"))
    inside = F.sum("n").over(Window.partitionBy(*keys, "_range").orderBy(value)) - F.col("n")
    return counts.join(ranges, [*keys, "_range"]).select(*keys, value, "n", (F.col("_before") + inside).alias("below"), "total")


def medians(rows: DataFrame, keys: list[str], value: str, step: float) -> DataFrame:
    """The keys, rows ``n``, ``mean`` and exact ``median`` of a value in each group.

    The median of an even count is the mean of the middle two.
    """
    ranked = ranked_values(rows, keys, value, step)

    def at(rank):
        return F.max(F.when((F.col("below") < rank) & (F.col("below") + F.col("n") >= rank), F.col(value)))

    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    return ranked.groupBy(*keys).agg(F.sum("n").alias("n"), (F.sum(F.col(value) * F.col("n")) / F.sum("n")).alias("mean"),
                                     ((at(lower) + at(upper)) / 2).alias("median"))
