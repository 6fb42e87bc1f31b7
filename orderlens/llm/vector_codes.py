"""Short codes for vectors: each part of a vector becomes the number of the nearest codebook entry.

All arithmetic is on integers, so codes and errors are the same on every
machine. Distances need many dot products. These run as matrix products of
doubles: integers are split into limbs so small that every sum stays below 2^53
and is exact, and the products are put together again as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LARGEST = 1 << 26
BLOCK = 1 << 13


def _limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Doubles of fewer than ``bits`` bits that make up the numbers, the lowest first."""
    sign, rest, found = np.sign(numbers), np.abs(numbers), []
    while not found or rest.any():
        found.append((sign * (rest & ((1 << bits) - 1))).astype(np.float64))
        rest = rest >> bits
    return found


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The dot product of every row of ``a`` with every row of ``b``, exact as long as it fits 64 bits."""
    bits = (53 - (a.shape[1] - 1).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, low in enumerate(_limbs(a, bits)):
        for j, other in enumerate(_limbs(b, bits)):
            total += (low @ other.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of integer vectors, and the squared distance of each vector to its entries.

    ``books`` has the axes part, entry and component. Of equally near entries the first counts.
    """
    codes, error = np.empty((len(vectors), len(books)), np.int64), np.zeros(len(vectors), np.int64)
    for n, (part, book) in enumerate(zip(np.split(vectors, len(books), axis=1), books, strict=True)):
        apart = (book * book).sum(axis=1) - 2 * exact_products(part, book)
        codes[:, n] = apart.argmin(axis=1)
        error += apart.min(axis=1) + (part * part).sum(axis=1)
    return codes, error


def _sound(embedding: str) -> Column:
    """The vector as doubles, or null if it is missing, empty or holds a null or a number that isn't finite."""
    numbers = F.col(embedding).cast("array<double>")
    return F.when((F.size(numbers) > 0) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), numbers)


def _integers(column: pa.Array, scale: int) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of vectors as whole multiples of 1/``scale``, rounded down, and where each block begins."""
    for at in range(0, len(column), BLOCK):
        block = column.slice(at, BLOCK)
        numbers = np.floor(np.asarray(block.flatten(), np.float64) * scale)
        yield at, np.clip(numbers, -LARGEST, LARGEST).astype(np.int64).reshape(len(block), -1)


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                    vec_id: str = "vec_id", embedding: str = "embedding") -> np.ndarray:
    """Codebooks for the ``parts`` equal parts of the vectors: integers with the axes part, entry and component.

    They begin as the vectors with the smallest ids (those without an id come
    last). In each of the ``rounds`` every vector is coded, and an entry moves to
    the mean of its parts, rounded down; an unused one stays. Components are
    whole multiples of 1/``scale``, rounded down and kept within 2^26. Unsound
    vectors and those of another length than the first are left out. With fewer
    vectors than entries there are fewer entries, and none without vectors.
    """
    sound = vectors.select(F.col(vec_id).alias("id"), _sound(embedding).alias("vector")).filter("vector is not null")
    first = sound.orderBy(F.col("id").asc_nulls_last(), "vector").limit(1).collect()
    if not first:
        return np.empty((parts, 0, 0), np.int64)
    length = len(first[0].vector)
    if length % parts:
        raise ValueError(f"vectors of {length} numbers have no {parts} equal parts")
    sound = sound.filter(F.size("vector") == length)
    start = [r.vector for r in sound.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    start = next(_integers(pa.array(start, pa.list_(pa.float64())), scale))[1]
    books = np.stack(np.split(start, parts, axis=1))
    for _ in range(rounds):
        books = _moved(sound.select("vector"), books, scale)
    return books


def _moved(vectors: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks after one round. Tasks add up their own vectors, so a row for each entry is all that travels."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for _, numbers in _integers(batch.column(0), scale):
                places = (nearest(numbers, books)[0] + np.arange(parts) * entries).ravel()
                np.add.at(sums, places, numbers.reshape(-1, width))
                counts += np.bincount(places, minlength=len(counts))
        used = np.flatnonzero(counts)
        components = [pa.array(sums[used, n]) for n in range(width)]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), *components], ["entry", "n", *(f"c{n}" for n in range(width))])

    columns = ["n", *(f"c{n}" for n in range(width))]
    sums = vectors.mapInArrow(run, ", ".join(f"{c} long" for c in ["entry", *columns])).groupBy("entry").agg(*(F.sum(c).alias(c) for c in columns))
    moved = books.reshape(-1, width).copy()
    for entry, n, *total in sums.collect():  # the entries of the codebooks at most
        moved[entry] = np.array(total) // n
    return moved.reshape(books.shape)


def encode(vectors: DataFrame, books: np.ndarray, scale: int = 256, embedding: str = "embedding") -> DataFrame:
    """Replace each vector by ``codes``, the entry of each part from 0, and ``error``, its squared distance to them.

    Rows whose vector is unsound or has another length than the codebooks are
    dropped. Other columns stay, except any named ``codes`` or ``error``.
    """
    parts, entries, width = books.shape
    held = [f for f in vectors.schema.fields if f.name not in (embedding, "codes", "error")]
    names = [f.name for f in held]
    rows = vectors.select(_sound(embedding).alias("_vector"), *names).filter(F.size("_vector") == (parts * width if entries else -2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, numbers in _integers(batch.column(0), scale):
                codes, error = nearest(numbers, books)
                listed = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * parts, pa.int32()), pa.array(codes.ravel().astype(np.int32)))
                others = batch.slice(at, len(codes)).columns[1:]
                yield pa.RecordBatch.from_arrays([*others, listed, pa.array(error)], [*names, "codes", "error"])

    return rows.mapInArrow(run, T.StructType([*held, T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())]))


def decode(coded: DataFrame, books: np.ndarray, scale: int = 256, codes: str = "codes") -> DataFrame:
    """Add ``embedding``: the vector that the codes stand for, the entries of its parts one after another."""
    entries = F.lit((books / scale).tolist())
    return coded.withColumn("embedding", F.flatten(F.transform(codes, lambda code, part: F.get(F.get(entries, part), code))))
