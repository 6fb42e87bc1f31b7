"""Distribution statistics of a numeric column: summary, histogram, density
and approximate percentiles.

Scale notes
-----------
* The exact median of an arbitrary column is a distributed selection over
  the column's value counts (:func:`exact_median`): value ranges are narrowed
  by approximate-quantile buckets until few values remain, so no task or the
  driver ever holds all distinct values. :func:`approx_percentiles` is the
  one-pass alternative when an approximate answer will do.
* The histogram and the density need the column's range (and, for the
  density, its count and deviation) before they can place values. The input
  is reduced once to a checkpointed table of distinct values and counts;
  the range and deviation come from aggregates over it, and only those
  scalars reach the driver, never rows. Bin counts are then a grouped sum,
  and the density is evaluated on a grid of m points from the distinct
  values weighted by their counts: each task emits at most m partial sums.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.frames import sort_bounded
from orderlens.operators.orders import ORDERS_TRANSFORMED_SQL
from orderlens.session import work_root

SUMMARY_SCHEMA = "mean double, median double, std double, min double, max double"
HISTOGRAM_SCHEMA = T.StructType([
    T.StructField("bin", T.IntegerType()), T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()), T.StructField("count", T.LongType()),
])
DENSITY_SCHEMA = T.StructType([
    T.StructField("point", T.IntegerType()), T.StructField("x", T.DoubleType()),
    T.StructField("density", T.DoubleType()),
])


def summary_stats(df: DataFrame, column: str = "delivery_time_days") -> DataFrame:
    """Mean, exact median, sample deviation, minimum and maximum; NULLs skipped.

    The input is read once, into a cached table of distinct values and
    counts. All five measures come from that table: the mean, minimum and
    maximum from one weighted aggregate, then the deviation (squared
    deviations from the mean) and the median (:func:`median_of_counts`, which
    never gathers all distinct values into one task). The result is one row
    of scalars, all NULL when the column holds no value; the cache is released
    before returning.
    """
    values = distinct_value_counts(df, column).persist()
    try:
        stats = _weighted_stats(values)
        n = stats["n"] or 0
        if not n:
            row = (None, None, None, None, None)
        else:
            row = (stats["total"] / n, median_of_counts(values, n, stats["m"]), stats["s"],
                   float(stats["lo"]), float(stats["hi"]))
    finally:
        values.unpersist()
    return df.sparkSession.createDataFrame([row], SUMMARY_SCHEMA)


# Distinct values finished in one partition by a running sum; above this the
# value range is narrowed first.
MEDIAN_FINAL_VALUES = 100_000
MEDIAN_BUCKETS = 1024


def _narrow(values: DataFrame, rank: int, distinct: int) -> tuple[DataFrame, int]:
    """Cut the (v, w) counts down to a value range that holds 1-based ``rank``.

    While too many distinct values remain, they are cut into about
    ``MEDIAN_BUCKETS`` ranges at approximate quantiles of v, the counts per
    range are summed (one small row per range reaches the driver), and only
    the range that holds the rank is kept. Each round divides the distinct
    values by about the number of ranges. Returns the remaining counts and
    the number of values below them.
    """
    part, below = values, 0
    while distinct > MEDIAN_FINAL_VALUES:
        probs = [i / MEDIAN_BUCKETS for i in range(1, MEDIAN_BUCKETS)]
        edges = sorted(set(part.approxQuantile("v", probs, 1.0 / (4 * MEDIAN_BUCKETS))))
        splits = [-math.inf] + edges + [math.inf]
        bucketed = Bucketizer(splits=splits, inputCol="v", outputCol="_b").transform(part)
        sums = sorted(bucketed.groupBy("_b").agg(F.sum("w").alias("w"), F.count(F.lit(1)).alias("m")).collect())
        for row in sums:
            if below + row["w"] >= rank:
                lo, hi = splits[int(row["_b"])], splits[int(row["_b"]) + 1]
                keep = F.col("v") >= F.lit(lo)
                if hi != math.inf:
                    keep = keep & (F.col("v") < F.lit(hi))
                part = part.filter(keep)
                if row["m"] >= distinct:
                    raise ValueError(f"the {distinct} distinct values around rank {rank} cannot be split any further")
                distinct = row["m"]
                break
            below += row["w"]
    return part, below


def _values_at_ranks(values: DataFrame, ranks: list[int], distinct: int) -> list[float]:
    """The values holding the given 1-based ranks in the multiset of (v, w) counts.

    The remaining range (at most ``MEDIAN_FINAL_VALUES`` distinct values) is
    ordered by a running sum inside one partition.
    """
    running = F.sum("w").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found: dict[int, float] = {}
    for rank in dict.fromkeys(ranks):
        part, below = _narrow(values, rank, distinct)
        found[rank] = float(part.withColumn("_cum", running).filter(F.col("_cum") >= rank - below).agg(F.min("v")).first()[0])
    return [found[r] for r in ranks]


def median_of_counts(values: DataFrame, n: int, distinct: int) -> float:
    """Exact median (mean of the two middle values for an even count) of (v, w) counts."""
    first, second = _values_at_ranks(values, [(n + 1) // 2, n // 2 + 1], distinct)
    return (first + second) / 2


def exact_median(df: DataFrame, column: str) -> float | None:
    """Exact median of a column (mean of the two middle values for an even count).

    Works on the column's value counts and narrows the value range until few
    values remain (see :func:`_narrow`), so memory stays bounded whatever the
    number of distinct values. NULL when the column has no value.
    """
    values = distinct_value_counts(df, column).persist()
    try:
        totals = values.agg(F.sum("w").alias("n"), F.count(F.lit(1)).alias("m")).first()
        if not totals["n"]:
            return None
        return median_of_counts(values, totals["n"], totals["m"])
    finally:
        values.unpersist()


def distinct_value_counts(df: DataFrame, column: str) -> DataFrame:
    """The column's distinct non-NULL values (as doubles) ``v`` with their counts ``w``."""
    x = F.col(column)
    return df.filter(x.isNotNull()).groupBy(x.cast("double").alias("v")).agg(F.count(F.lit(1)).alias("w"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """:func:`distinct_value_counts`, stored with a reliable ``checkpoint()``.

    The checkpoint lives in the session's shared checkpoint folder, so the
    statistics pass and the binning pass that follow, and the lazily returned
    histogram or density built on it, read this (usually small) table instead
    of recomputing the input.
    """
    work_root(df.sparkSession)
    counted = distinct_value_counts(df, column)
    # Persist first: writing a checkpoint is a second job that would otherwise recompute the input.
    counted = counted.persist()
    try:
        return counted.checkpoint(eager=True)
    finally:
        counted.unpersist()


def _weighted_stats(values: DataFrame) -> dict:
    """Count, distinct count, minimum, maximum, sum and sample deviation from value counts.

    Two passes over the value table (the mean, then squared deviations from
    it), which keeps the deviation accurate for large values.
    """
    first = values.agg(F.sum("w").alias("n"), F.count(F.lit(1)).alias("m"), F.min("v").alias("lo"),
                       F.max("v").alias("hi"), F.sum(F.col("w") * F.col("v")).alias("total")).first().asDict()
    n = first["n"] or 0
    first["s"] = None
    if n >= 2:
        mean = first["total"] / n
        squares = values.agg(F.sum(F.col("w") * (F.col("v") - F.lit(mean)) ** 2).alias("ss")).first()["ss"]
        first["s"] = math.sqrt(squares / (n - 1))
    return first


def delivery_histogram(df: DataFrame, column: str = "delivery_time_days", bins: int = 30) -> DataFrame:
    """Equal-width histogram from minimum to maximum, empty bins kept.

    Value x lands in ``min(floor((x - lo) * b / (hi - lo)), b - 1)``, so the
    maximum falls in the last bin; a constant column is widened by 0.5 each
    way. No rows when the column holds no value.
    """
    spark = df.sparkSession
    values = value_counts(df, column)
    stats = _weighted_stats(values)
    if not stats["n"]:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = hi - lo
    index = F.least(F.floor((F.col("v") - F.lit(lo)) * F.lit(float(bins)) / F.lit(width)),
                    F.lit(bins - 1)).cast("int")
    counts = values.groupBy(index.alias("bin")).agg(F.sum("w").alias("count"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * F.lit(width) / F.lit(float(bins))).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width) / F.lit(float(bins))).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .transform(sort_bounded, "bin"))


def delivery_density(df: DataFrame, column: str = "delivery_time_days", points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced x from minimum to maximum.

    Bandwidth is Scott's rule, ``h = s * n^(-1/5)`` with the sample deviation
    s; every value (repeats included) contributes
    ``exp(-((x - v) / h)^2 / 2) / (n * h * sqrt(2 * pi))``. No rows when
    n < 2 or h = 0. Each distinct value is expanded over the grid once,
    weighted by its count, and summed per grid point.
    """
    spark = df.sparkSession
    values = value_counts(df, column)
    stats = _weighted_stats(values)
    n, s = stats["n"], stats["s"]
    if not n or n < 2 or not s:
        return spark.createDataFrame([], DENSITY_SCHEMA)
    h = float(s) * n ** (-0.2)
    if h == 0:
        return spark.createDataFrame([], DENSITY_SCHEMA)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    norm = n * h * math.sqrt(2 * math.pi)
    grid = values.select("v", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.lit(lo) + F.col("point") * F.lit(step)
    z = (x - F.col("v")) / F.lit(h)
    weighted = F.col("w") * F.exp(F.lit(-0.5) * z * z)
    return (grid.groupBy("point").agg(F.sum(weighted).alias("_sum"))
            .select(F.col("point").cast("int").alias("point"),
                    (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
                    (F.col("_sum") / F.lit(norm)).alias("density"))
            .transform(sort_bounded, "point"))


def approx_percentiles(df: DataFrame, column: str, percentages=(0.5, 0.9, 0.95, 0.99),
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (rank error about 1/accuracy of n), one row per p.

    Each value returned is an actual value of the column. No rows on empty input.
    """
    ps = [float(p) for p in percentages]
    wanted = F.array(*[F.lit(p) for p in ps])
    q = F.percentile_approx(F.col(column), wanted, accuracy)
    return (df.agg(q.alias("_q"))
            .filter(F.col("_q").isNotNull())
            .select(F.posexplode("_q").alias("_i", "value"))
            .select(F.element_at(wanted, F.col("_i") + 1).alias("p"),
                    F.col("value").cast("bigint").alias("value")))


def approx_median(df: DataFrame, column: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median as a double; NULL on empty input."""
    return df.agg(F.percentile_approx(F.col(column), F.lit(0.5), accuracy).cast("double").alias("median"))


def _with_ot(body: str) -> str:
    return f"WITH orders_transformed AS ({ORDERS_TRANSFORMED_SQL})\n{body}"


SUMMARY_STATS_SQL = _with_ot("""
SELECT AVG(delivery_time_days) AS mean, CAST(MEDIAN(delivery_time_days) AS DOUBLE) AS median,
       STDDEV_SAMP(delivery_time_days) AS std, CAST(MIN(delivery_time_days) AS DOUBLE) AS min,
       CAST(MAX(delivery_time_days) AS DOUBLE) AS max
FROM orders_transformed""")

DELIVERY_HISTOGRAM_SQL = _with_ot("""
, r AS (SELECT CASE WHEN MIN(delivery_time_days) = MAX(delivery_time_days)
                    THEN MIN(delivery_time_days) - 0.5 ELSE MIN(delivery_time_days) END::DOUBLE AS lo,
               CASE WHEN MIN(delivery_time_days) = MAX(delivery_time_days)
                    THEN MAX(delivery_time_days) + 0.5 ELSE MAX(delivery_time_days) END::DOUBLE AS hi
        FROM orders_transformed WHERE delivery_time_days IS NOT NULL),
b AS (SELECT least(CAST(floor((delivery_time_days - lo) * 30.0 / (hi - lo)) AS INT), 29) AS bin
      FROM orders_transformed, r WHERE delivery_time_days IS NOT NULL)
SELECT g.bin::INT AS bin, lo + g.bin * (hi - lo) / 30.0 AS lower, lo + (g.bin + 1) * (hi - lo) / 30.0 AS upper,
       (SELECT COUNT(*) FROM b WHERE b.bin = g.bin) AS count
FROM range(30) g(bin), r WHERE r.lo IS NOT NULL ORDER BY 1""")
