"""What each text filter removes, under every order in which the filters can run.

The first filter that a document fails removes it. So only the set of filters it
fails matters, and documents are counted by that set. Numbered lexicographically,
the orders that begin alike are neighbours: those in which a set of failures ends
at one step form a few intervals. Counts are added where an interval begins and
taken off behind its end, and a running sum over the orders gives every total.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
FAILURES = ("short", "repetitive", "shouting", "symbols", "copy")


def mark_failures(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace the text by what is wrong with it, as five boolean columns.

    ``short``: under 100 words. ``repetitive``: under 80 distinct words in 100.
    ``shouting``: over 10 capitals A-Z in 100 characters. ``symbols``: holds one
    of ``#$%&*|``. ``copy``: equals the text of a smaller id. Words lie between
    ASCII blanks. A null text counts as empty. A row without an id is never a
    copy and has none. Other columns stay, except any of these five names.
    """
    held = [c for c in documents.columns if c not in (text, *FAILURES)]
    rows = documents.select(*held, F.coalesce(text, F.lit("")).alias("_text")).withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)))
    n_words = F.size("_words")
    marked = rows.select(
        *held, (n_words < 100).alias("short"), (100 * F.size(F.array_distinct("_words")) < 80 * n_words).alias("repetitive"),
        (100 * F.regexp_count("_text", F.lit("[A-Z]")) > 10 * F.length("_text")).alias("shouting"), F.col("_text").rlike("[#$%&*|]").alias("symbols"),
        F.unhex(F.sha2(F.col("_text").cast("binary"), 256)).alias("_digest")).transform(checkpointed)
    firsts = marked.groupBy("_digest").agg(F.min(doc_id).alias("_first")).withColumnRenamed("_digest", "_same")
    # Joined by text and id, so that the rows of a much copied text are spread.
    found = marked.join(firsts, (F.col("_digest") == F.col("_same")) & (F.col(doc_id) == F.col("_first")), "left")
    return found.select(*held, *FAILURES[:-1], (F.col("_first").isNull() & F.col(doc_id).isNotNull()).alias("copy"))


def removal_intervals(filters: int) -> Iterator[tuple[int, int, int, int]]:
    """Where each set of failures is removed: the set as bits, a step, the first order and the one behind the last.

    An order is a lexicographic rank among all permutations. Filters that a
    document passes may stand before the step, and one that it fails stands at it.
    """
    for failed in range(1, 1 << filters):
        passed = [f for f in range(filters) if not failed >> f & 1]
        for step in range(1, len(passed) + 2):
            for head in permutations(passed, step - 1):
                for last in set(range(filters)) - set(passed):
                    digits = [f - sum(g < f for g in head[:n]) for n, f in enumerate((*head, last))]
                    first = sum(digit * factorial(filters - 1 - n) for n, digit in enumerate(digits))
                    yield failed, step, first, first + factorial(filters - step)


def audit_filters(documents: DataFrame, filters: dict[str, Column], part: Column, lost: dict[str, Column] | None = None) -> DataFrame:
    """Count what each filter removes at each step of every order, for each part of the documents.

    ``filters`` maps names to conditions that remove a document; ``lost`` maps
    column names to conditions on documents whose loss is counted apart. A null
    condition counts as false. Returns a row for each ``part``, ``filter_order``
    (an array of names) and ``step`` from 1: ``filter``, ``kept`` after the step,
    ``removed`` in it, ``redundant`` (failing this filter, but removed before),
    ``unique_fails`` (failing this filter only), the columns of ``lost``, and
    ``shapley``, what the filter removes summed over all orders. No documents
    give no rows. There are as many orders as permutations: 120 for five filters.
    """
    spark, orders = documents.sparkSession, factorial(len(filters))
    counted = ["removed", *(lost or {})]
    failed = sum((F.when(fails, 1 << n).otherwise(0) for n, fails in enumerate(filters.values())), F.lit(0))
    rows = documents.select(part.alias("part"), failed.alias("failed"), F.lit(1).alias("removed"),
                            *(F.when(is_lost, 1).otherwise(0).alias(name) for name, is_lost in (lost or {}).items()))
    sets = rows.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in counted)).transform(checkpointed)  # at most 2^filters rows for each part

    intervals = spark.createDataFrame(list(removal_intervals(len(filters))), "failed int, step int, first int, behind int")
    ends = F.explode(F.array(F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("behind").alias("rank"), F.lit(-1).alias("sign"))))
    changes = sets.join(F.broadcast(intervals), "failed").select("part", "step", ends.alias("end"), *counted).select(
        "part", "step", "end.rank", F.lit(0).alias("documents"), *((F.col("end.sign") * F.col(c)).alias(c) for c in counted)).filter(F.col("rank") < orders)
    everywhere = (sets.groupBy("part").agg(F.sum("removed").alias("documents")).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
                  .select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))).alias("rank"), "documents", *(F.lit(0).alias(c) for c in counted)))
    summed = changes.unionByName(everywhere).groupBy("part", "step", "rank").agg(*(F.sum(c).alias(c) for c in ["documents", *counted]))

    along = Window.partitionBy("part", "step").orderBy("rank")
    totals = summed.select("part", "step", "rank", "documents", *(F.sum(c).over(along).alias(c) for c in counted))
    named = spark.createDataFrame(list(enumerate(map(list, permutations(filters)))), "rank int, filter_order array<string>")
    totals = totals.join(F.broadcast(named), "rank").withColumn("filter", F.get("filter_order", F.col("step") - 1))
    steps, own = Window.partitionBy("part", "rank").orderBy("step"), Window.partitionBy("part", "filter")
    return totals.select(
        "part", "filter_order", "step", "filter", (F.col("documents") - F.sum("removed").over(steps)).alias("kept"), "removed",
        # A filter removes all that fail it when it comes first, and only those that fail nothing else when it comes last.
        (F.max("removed").over(own) - F.col("removed")).alias("redundant"), F.min("removed").over(own).alias("unique_fails"), *counted[1:],
        F.sum("removed").over(own).alias("shapley"))
