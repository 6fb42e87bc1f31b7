"""Small helpers: concurrent job submission and the bounded sort."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from orderlens.functions.frames import sort_bounded


def test_sort_bounded_orders_rows_nulls_first(spark):
    df = spark.range(50).select(F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") % 5).alias("k"),
                                F.col("id")).repartition(8)
    rows = [tuple(r) for r in sort_bounded(df, F.col("k").asc_nulls_first(), F.col("id").desc()).collect()]
    expected = sorted(((r[0], r[1]) for r in df.collect()),
                      key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, -r[1]))
    assert rows == expected
