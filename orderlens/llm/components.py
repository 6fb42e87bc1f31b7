"""Connected components of a graph of links, inside a task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpointed


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked members, in place.

    ``group`` holds for each member the smallest member of its group.
    """
    while True:
        a, b = group[a], group[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group[:] = group[group]


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``: the smallest node reachable over ``links``.

    ``links`` has two columns of node numbers. In each round every node joins
    the neighbour that comes first in a random order of that round, and the
    links between joined nodes fall away; the graph shrinks by a constant
    factor, whatever its shape. Every step is an aggregation with partial
    results or a join that Spark can split, so a component may hold most nodes.
    Nodes without a link to another node don't appear.
    """
    a, b = links.columns
    links = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter("a < b").distinct().transform(checkpointed)
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    steps = []
    while not links.isEmpty():
        order = len(steps)
        near = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).select("col.*")
        first = near.groupBy(F.col("a").alias("node")).agg(F.min_by("b", F.xxhash64("b", F.lit(order))).alias("near"))
        step = first.select("node", F.when(F.xxhash64("near", F.lit(order)) < F.xxhash64("node", F.lit(order)), F.col("near"))
                            .otherwise(F.col("node")).alias("joined")).transform(checkpointed)
        steps.append(step)
        links = (links.join(step.toDF("a", "a2"), "a").join(step.toDF("b", "b2"), "b")
                 .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).filter("a < b").distinct().transform(checkpointed))
    labels = nodes.withColumn("label", F.col("node"))
    for step in steps:
        labels = labels.join(step.toDF("label", "joined"), "label", "left").select("node", F.coalesce("joined", "label").alias("label"))
    labels = labels.transform(checkpointed)
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
