"""Positional document fingerprints by winnowing.

Every run of ``gram`` characters is hashed. Of each ``window`` hashes in a row
the smallest is kept, the rightmost of equal ones, with its position. Two texts
that share ``gram + window - 1`` characters in a row therefore share a kept
hash, and matches shorter than ``gram`` are never reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BASE = 0x9E3779B97F4A7C15
STEP = 1 << 20
LAST = 0xFFFFFFFF


def _hashes(code: np.ndarray, gram: int) -> np.ndarray:
    """The 32-bit polynomial hash of each run of ``gram`` characters, built from runs of half the length."""
    power, size, run = BASE, 1, code
    result, done = None, 0
    while True:
        if gram & size:
            if result is None:
                result, done = run, size
            else:  # a longer run, followed by what is there already
                factor = np.uint64(pow(BASE, done, 1 << 64))
                n = len(code) - done - size + 1
                result = run[:n] * factor + result[size:size + n]
                done += size
        if done == gram:
            break
        run = run[:-size] * np.uint64(power) + run[size:]
        power, size = power * power % (1 << 64), size * 2
    result = (result ^ (result >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return result >> np.uint64(32)


def _smallest(keys: np.ndarray, window: int) -> np.ndarray:
    size = 1
    while size * 2 <= window:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    rest = window - size
    return np.minimum(keys[:-rest], keys[rest:]) if rest else keys


@lru_cache(maxsize=4)
def fingerprint(text: str, gram: int = 8, window: int = 24) -> np.ndarray:
    """Rows of kept hash and position, in order of position. An empty text has none.

    A text shorter than ``gram`` is hashed as one run; with fewer hashes than
    ``window``, the smallest of all is kept.
    """
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    if not len(code):
        return np.empty((0, 2), np.uint32)
    gram = min(gram, len(code))
    n_hashes = len(code) - gram + 1
    window = min(window, n_hashes)
    found = []
    for at in range(0, n_hashes - window + 1, STEP):
        part = _hashes(code[at:at + STEP + window + gram - 2], gram)
        keys = (part << np.uint64(32)) | (np.uint64(LAST - at) - np.arange(len(part), dtype=np.uint64))
        low = _smallest(keys, window)
        found.append(low[np.append(True, low[1:] != low[:-1])])
    kept = np.concatenate(found)
    kept = kept[np.append(True, kept[1:] != kept[:-1])]
    return np.stack([kept >> np.uint64(32), np.uint64(LAST) - (kept & np.uint64(LAST))], axis=1).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of distinct kept hashes that two fingerprints have in common; 1 for two empty texts."""
    a, b = np.unique(a[:, 0]), np.unique(b[:, 0])
    if not len(a) and not len(b):
        return 1.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def add_fingerprints(rows: DataFrame, texts: dict[str, str], compare: dict[str, tuple[str, str]] | None = None,
                     gram: int = 8, window: int = 24) -> DataFrame:
    """Add fingerprints of text columns, and how alike pairs of text columns are.

    ``texts`` maps each new column to its text column, ``compare`` each new
    column to two text columns. A fingerprint is a string of 16 hex digits for
    each kept hash: 8 for the hash, 8 for the position of its run in code points.
    Equal texts have equal fingerprints. A null text counts as an empty one.
    The text columns of ``texts`` and ``compare`` are dropped, others stay.
    """
    compare = compare or {}
    read = {*texts.values(), *(c for pair in compare.values() for c in pair)}
    fields = [f for f in rows.schema.fields if f.name not in read | {*texts, *compare}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new: dict[str, list] = {name: [] for name in (*texts, *compare)}
            for one in zip(*(batch.column(c) for c in read), strict=True):
                prints = {c: fingerprint(t.as_py() or "", gram, window) for c, t in zip(read, one, strict=True)}
                for name, column in texts.items():
                    new[name].append(prints[column].astype(">u4").tobytes().hex())
                for name, (a, b) in compare.items():
                    new[name].append(likeness(prints[a], prints[b]))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in fields), *(pa.array(new[n], pa.string()) for n in texts),
                                              *(pa.array(new[n], pa.float64()) for n in compare)], [*(f.name for f in fields), *new])

    return rows.mapInArrow(run, T.StructType([*fields, *(T.StructField(n, T.StringType()) for n in texts),
                                              *(T.StructField(n, T.DoubleType()) for n in compare)]))
