"""Packing documents into fixed-length training sequences, in their order.

The token ids of the documents of a partition form one stream. Where to cut it
is chosen by dynamic programming over the ends of documents and sentences: the
cheapest way to reach a cut is the cheapest earlier cut at most one sequence
length back, plus the padding between them, plus a penalty for a cut inside a
document or inside a sentence. Padding is linear in the positions, so a
monotone queue holds the candidates and each cut is looked at once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlens.llm import bpe

BLOCK_TOKENS = 1 << 20
SENTENCE_ENDS = tuple(".!?\n…。！？")


def choose_cuts(positions: list[int], penalties: list[float], length: int) -> list[int]:
    """The cheapest cuts of a stream from the first position to the last.

    ``positions`` ascend, no two neighbours more than ``length`` apart.
    ``penalties`` holds what a cut at each position costs, in tokens of padding.
    Returns the positions of the chosen cuts, the last position included.
    """
    cost, previous = [0.0] * len(positions), [0] * len(positions)
    queue = deque([(positions[0], 0, 0)])
    for n in range(1, len(positions)):
        at = positions[n]
        while queue[0][2] < at - length:
            queue.popleft()
        reached, previous[n], _ = queue[0]
        cost[n] = reached - at + length + penalties[n]
        key = cost[n] + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, n, at))
    cuts, n = [], len(positions) - 1
    while n:
        cuts.append(positions[n])
        n = previous[n]
    return cuts[::-1]


@lru_cache(maxsize=2)
def _ends_sentence(spec: str) -> np.ndarray:
    """For each token id, whether a sentence may end after it."""
    texts = (b.decode("utf-8", "replace").rstrip(" \"')]") for b in bpe.token_bytes(spec))
    return np.array([t.endswith(SENTENCE_ENDS) for t in texts])


class _Packer:
    """Packs a stream of documents; holds what isn't in a finished sequence yet."""

    def __init__(self, closes: np.ndarray, length: int, sentence_cut: float, word_cut: float, first_sequence: int) -> None:
        self.closes, self.length, self.sentence_cut, self.word_cut = closes, length, sentence_cut, word_cut
        self.sequence = first_sequence
        self.ids = np.empty(0, np.uint32)
        self.keys: list = []
        self.first, self.size = np.empty(0, np.int64), np.empty(0, np.int64)  # of each document; first may be negative

    def add(self, keys: list, ids: np.ndarray, counts: np.ndarray) -> None:
        self.first = np.append(self.first, len(self.ids) + np.cumsum(counts) - counts)
        self.size = np.append(self.size, counts)
        self.keys += keys
        self.ids = np.append(self.ids, ids)

    def take(self, last: bool = False) -> Iterator[dict]:
        """The pieces of the sequences that are certain; at the end, of all."""
        while len(self.ids) >= BLOCK_TOKENS or last and len(self.ids):
            size = min(len(self.ids), BLOCK_TOKENS)
            cuts = self._cuts(size)
            if size < len(self.ids) or not last:
                cuts.pop()  # the last sequence may still grow
            yield self._pieces(np.array([0, *cuts]))

    def _cuts(self, size: int) -> list[int]:
        ends = (self.first + self.size)[(self.first + self.size) <= size]
        penalty = np.full(size + 1, np.inf, np.float32)
        penalty[np.flatnonzero(self.closes[self.ids[:size]]) + 1] = self.sentence_cut
        penalty[ends] = 0
        penalty[0] = 0
        if penalty[size] == np.inf:
            penalty[size] = self.word_cut
        # A stretch without a sentence end can be cut at equal steps.
        step, at = self.length // 4, np.flatnonzero(penalty < np.inf)
        for n in np.flatnonzero(np.diff(at) > step).tolist():
            penalty[at[n] + step:at[n + 1]:step] = self.word_cut
        at = np.flatnonzero(penalty < np.inf)
        return choose_cuts(at.tolist(), penalty[at].tolist(), self.length)

    def _pieces(self, bounds: np.ndarray) -> dict:
        """What lies in the sequences between the bounds; the rest of the stream stays."""
        done = int(bounds[-1])
        begins = np.union1d(bounds[:-1], self.first[(self.first > 0) & (self.first < done)])
        length = np.diff(begins, append=done)
        document = np.searchsorted(self.first, begins, "right") - 1
        sequence = np.searchsorted(bounds, begins, "right") - 1
        offsets = np.append(begins, done) * 4
        found = {
            "key": [self.keys[n] for n in document.tolist()], "start": begins - self.first[document], "length": length,
            "ids": (offsets, self.ids[:done].astype("<u4").tobytes()), "doc_tokens": self.size[document],
            "sequence_id": self.sequence + sequence, "offset": begins - bounds[sequence],
        }
        self.sequence += len(bounds) - 1
        keep = int(np.searchsorted(self.first + self.size, done, "right"))
        self.keys, self.first, self.size, self.ids = self.keys[keep:], self.first[keep:] - done, self.size[keep:], self.ids[done:]
        return found


def pack(documents: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, doc_id: str = "doc_id",
         text: str = "text", sentence_cut: float = 2, word_cut: float = 32) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens.

    Each document is its token ids followed by ``end_id``; a null or empty text
    is ``end_id`` alone. Documents keep their order within a partition of the
    input, which is read once and not shuffled. ``sentence_cut`` and
    ``word_cut`` say how many tokens of padding a cut inside a document, or
    inside a sentence, is worth.

    Returns a row for each piece of a document: its id, ``start`` (tokens of the
    document before the piece), ``length``, ``ids`` (unsigned 32-bit little-endian
    numbers, as token files hold them), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence. Rows that share an id, or have none, are
    documents of their own. An empty input gives no rows.
    """
    key_type = documents.schema[doc_id].dataType
    spec = documents.sparkSession.sparkContext.broadcast(bpe.read_spec(tokenizer_file))
    longs = ["start", "length", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = bpe.load(spec.value)
        packer = _Packer(_ends_sentence(spec.value), length, sentence_cut, word_cut, TaskContext.get().partitionId() << 33)
        arrow_key = None

        def rows(found: dict) -> pa.RecordBatch:
            offsets, data = found["ids"]
            ids = pa.Array.from_buffers(pa.binary(), len(found["key"]), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
            return pa.RecordBatch.from_arrays([pa.array(found["key"], arrow_key), ids, *(pa.array(found[n], pa.int64()) for n in longs)],
                                              [doc_id, "ids", *longs])

        for batch in batches:
            arrow_key = batch.column(0).type
            for n in range(0, batch.num_rows, bpe.BATCH_ROWS):
                part = batch.slice(n, bpe.BATCH_ROWS)
                ids, counts = tokenizer.encode([t or "" for t in part.column(1).to_pylist()])
                packer.add(part.column(0).to_pylist(), np.insert(ids, np.cumsum(counts), end_id), counts + 1)
                yield from map(rows, packer.take())
        yield from map(rows, packer.take(last=True))

    schema = T.StructType([T.StructField(doc_id, key_type), T.StructField("ids", T.BinaryType()), *(T.StructField(n, T.LongType()) for n in longs)])
    packed = documents.select(doc_id, text).mapInArrow(run, schema)
    return packed.select(doc_id, "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
