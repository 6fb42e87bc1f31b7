"""Hashed character n-grams of a text, and bounded samples of labelled texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BITS = 18
STEP = 1 << 20
COUNTED_TOGETHER = 1 << 21
NARROW, WIDE = np.uint32(0x9E3779B1), np.uint64(0x9E3779B97F4A7C15)


def hashes(text: str, sizes: tuple[int, ...], factor: np.uint32 | np.uint64) -> Iterator[np.ndarray]:
    """Hashes, as wide as ``factor``, of a text's n-grams with a blank before and after it, repeats included."""
    code = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    longest, half = max(sizes), factor.dtype.type(factor.itemsize * 4 - 1)
    for at in range(0, len(code), STEP):  # a few arrays of this size at a time, however long the text
        part = code[at:at + STEP + longest - 1]
        mixed = np.zeros(len(part), factor.dtype)
        for n in range(1, longest + 1):
            if len(part) < n:
                break
            mixed = (mixed[:len(part) - n + 1] + part[n - 1:]) * factor
            mixed ^= mixed >> half
            if n in sizes:
                yield mixed


class NgramReader:
    """Finds which hash buckets the n-grams of a text fall into."""

    def __init__(self, sizes: tuple[int, ...]) -> None:
        self.sizes = sizes
        self.seen = np.zeros(1 << BUCKET_BITS, bool)

    def buckets(self, text: str) -> np.ndarray:
        """The distinct buckets of a text's n-grams, in ascending order."""
        for mixed in hashes(text, self.sizes, NARROW):
            self.seen[mixed >> np.uint32(32 - BUCKET_BITS)] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found


class KnownNgramReader:
    """Finds which of some known n-grams a text has. Each has a bucket of its own, so a long text gets no others.

    ``known`` holds their wide hashes in ascending order.
    """

    def __init__(self, sizes: tuple[int, ...], known: np.ndarray) -> None:
        self.sizes, self.known = sizes, known
        self.possible = np.zeros(1 << BUCKET_BITS, bool)  # most n-grams fail this test, which is faster than the search
        self.possible[self._prefix(known)] = True

    @staticmethod
    def _prefix(mixed: np.ndarray) -> np.ndarray:
        return mixed >> np.uint64(64 - BUCKET_BITS)

    def buckets(self, text: str) -> np.ndarray:
        """The places in ``known`` of a text's n-grams, distinct and in ascending order."""
        seen = np.zeros(len(self.known), bool)
        for mixed in hashes(text, self.sizes, WIDE):
            mixed = mixed[self.possible[self._prefix(mixed)]]
            at = np.searchsorted(self.known, mixed, "right") - 1
            seen[at[self.known[at] == mixed]] = True
        return np.flatnonzero(seen)


def _reader(sizes: tuple[int, ...], known: Broadcast | None) -> NgramReader | KnownNgramReader:
    return NgramReader(sizes) if known is None else KnownNgramReader(sizes, known.value)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, doc_id: str, text: str,
                    learn_from: Column | None = None) -> DataFrame:
    """Columns ``text`` and ``label`` of at most about ``rows`` labelled documents.

    The ids are chosen by a hash, so the sample is the same in every run.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col(doc_id).isNotNull() & (F.lit(True) if learn_from is None else learn_from))
    chosen = (known.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id", "label").limit(rows))
    return documents.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), "_id").select("text", "label")


def count_ngrams(sample: DataFrame, prepare: Callable[[str], str], sizes: tuple[int, ...]) -> DataFrame:
    """For the wide hash of each n-gram (``ngram``, the 64 bits as a long): ``texts`` that have it, and those ``labelled`` above 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            ngram, at = np.unique(np.concatenate(found), return_inverse=True)
            labelled = np.bincount(at, np.repeat(above, [len(one) for one in found]), len(ngram))
            columns = ngram.view(np.int64), np.bincount(at, minlength=len(ngram)), labelled.astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["ngram", "texts", "labelled"])

        found, above, waiting = [], [], 0
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                found.append(np.unique(np.concatenate([np.empty(0, np.uint64), *hashes(prepare(text), sizes, WIDE)])))
                above.append(label > 0)
                waiting += len(found[-1])
                if waiting > COUNTED_TOGETHER:
                    yield counted()
                    found, above, waiting = [], [], 0
        if found:
            yield counted()

    counts = sample.mapInArrow(run, "ngram long, texts long, labelled long")
    return counts.groupBy("ngram").agg(F.sum("texts").alias("texts"), F.sum("labelled").alias("labelled"))


def fit(sample: DataFrame, prepare: Callable[[str], str], sizes: tuple[int, ...],
        train: Callable[[list[np.ndarray], np.ndarray], np.ndarray], known: Broadcast | None = None) -> np.ndarray:
    """Train on a sample: tasks turn texts into buckets, one task learns the numbers of the model.

    With ``known`` n-grams the buckets are their places, else those of a hash table.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader(sizes, known)
        for batch in batches:
            found = [reader.buckets(prepare(t)).astype("<u4").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("label")], ["buckets", "label"])

    def learn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("buckets", "ascending")])  # the order of arrival varies
        buckets = [np.frombuffer(b, "<u4") for b in rows.column("buckets").to_pylist()]
        model = train(buckets, rows.column("label").to_numpy())
        return pa.table({"model": pa.array([model.astype("<f8").tobytes()], pa.binary())})

    found = sample.mapInArrow(read, "buckets binary, label int").groupBy().applyInArrow(learn, "model binary").collect()
    return np.frombuffer(found[0].model, "<f8") if found else train([], np.empty(0, np.int64))


def score(documents: DataFrame, text: str, sizes: tuple[int, ...], prepare: Callable[[str], str], rate: Callable[[np.ndarray], dict],
          columns: list[str], known: Broadcast | None = None) -> DataFrame:
    """Add double ``columns``: what ``rate`` says of the buckets of each text, which are as in ``fit``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader(sizes, known)
        for batch in batches:
            rated = [rate(reader.buckets(prepare(t or ""))) for t in batch.column(text).to_pylist()]
            kept = [n for n in batch.schema.names if n not in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *(pa.array([r[c] for r in rated], pa.float64()) for c in columns)],
                                             [*kept, *columns])

    held = documents.drop(*columns)
    return documents.mapInArrow(run, T.StructType([*held.schema.fields, *(T.StructField(c, T.DoubleType()) for c in columns)]))
