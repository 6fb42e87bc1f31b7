"""Cleaning a text corpus for training, in stages.

Poor and toxic documents go, one document of each group of near copies stays,
and what is left is packed into training sequences. Each stage's result is
written as Parquet and read again by the next. A run that is given a folder goes
on from the last stage that was completed there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import jobs, packing, quality, simhash, toxicity
from orderlens.session import checkpointed, fresh_dir
from orderlens.sources.warehouse import completed_writes

LEAST_QUALITY = 0.5
MOST_TOXICITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that more likely than not reach the best quality grade."""
    graded = quality.grade_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return graded.filter(F.col("wanted_probability") >= LEAST_QUALITY).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    scored = toxicity.score_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return scored.filter(F.col("toxicity") < MOST_TOXICITY).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, or any if none has an id.

    Ids may be missing or shared, so rows are told apart by a number of their own.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    rows = docs.withColumn("_row", row).transform(checkpointed)  # computed again, rows could get other numbers
    groups = simhash.near_duplicates(rows, shingle=4, radius=4, doc_id="_row")
    copies = groups.filter("_row != component_id").select(F.col("_row.number").alias("_number"))
    return rows.join(copies, F.col("_row.number") == F.col("_number"), "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of the documents in training sequences of 2048 tokens."""
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run all stages over the documents of a folder; returns the packed pieces.

    Results are kept in ``folder``, by default a new one. After a stop, the same
    call with the same folder repeats only the stage that was stopped and those
    behind it.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = folder or fresh_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        done = completed_writes(spark, f"{folder}/{n}-*")
        if not done:
            done = [fresh_dir(spark, f"{n}", folder)]
            stage(spark, docs, root).write.parquet(done[0])
        docs = spark.read.parquet(done[0])
    return docs
