"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Distinct fingerprints are laid into tiles by their number of set bits. Two
fingerprints within the radius differ in that number by at most the radius, so
only such tiles meet. Inside a pair of tiles the same test on each 16-bit
quarter leaves few candidates, which exclusive-or and bit counts compare
exactly. A pair of tiles reports a spanning forest of its links, not the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.components import connected_components, join_groups
from orderlens.session import checkpointed

TILE = 1 << 16
BLOCK_CELLS = 1 << 22
BLOCK_WORDS = 1 << 16
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles.

    A-Z is lower-cased, words lie between ASCII blanks, and each shingle, repeats
    included, votes with its XXH64 value (seed 42). A bit is set if over half of
    the votes have it. A text of fewer words is one shingle; without words it is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[:len(words) - shingle + 1].tolist()
    ends = ends[shingle - 1:].tolist()
    votes, digest = np.zeros((8, 256), np.int64), xxhash.xxh64_intdigest
    for n in range(0, len(starts), BLOCK_WORDS):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[n:n + BLOCK_WORDS], ends[n:n + BLOCK_WORDS], strict=True)], "<u8")
        places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        votes += np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    bits = (votes @ BYTE_BITS).ravel() * 2 > len(starts)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and ``fingerprint`` (the 64 bits as a long) of each document; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or "", shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [doc_id, "fingerprint"])

    return documents.select(doc_id, text).mapInArrow(run, T.StructType([documents.schema[doc_id], T.StructField("fingerprint", T.LongType())]))


def _quarters(prints: np.ndarray) -> np.ndarray:
    """Set bits in each 16-bit quarter."""
    return np.bitwise_count(prints[:, None].view(np.uint16)).astype(np.int8)


def _runs(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The fingerprints sorted by the bit counts of their quarters; each run's counts and start."""
    counts = _quarters(prints)
    order = np.lexsort(counts.T)
    counts = counts[order]
    starts = np.flatnonzero(np.append(True, (counts[1:] != counts[:-1]).any(axis=1)))
    return prints[order], counts[starts], np.append(starts, len(prints))


def tile_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within ``radius`` bits between two tiles, or inside one."""
    left, counts, starts = _runs(left)
    other, other_counts, other_starts = (left, counts, starts) if right is None else _runs(right)
    shift = 0 if right is None else len(left)
    members = left if right is None else np.concatenate([left, other])
    group, found, waiting = np.arange(len(members)), [], 0
    sizes = np.diff(other_starts)
    for n, own in enumerate(counts):
        near = np.abs(other_counts - own).sum(axis=1) <= radius
        if right is None:
            near[:n] = False
        at = np.flatnonzero(np.repeat(near, sizes))
        if not len(at):
            continue
        step = max(1, BLOCK_CELLS // len(at))
        for a in range(starts[n], starts[n + 1], step):
            b = min(a + step, starts[n + 1])
            i, j = np.nonzero(np.bitwise_count(left[a:b, None] ^ other[at]) <= radius)
            if len(i):
                found.append((i + a, at[j] + shift))
                waiting += len(i)
            if waiting > BLOCK_CELLS:
                join_groups(group, *map(np.concatenate, zip(*found, strict=True)))
                found, waiting = [], 0
    if found:
        join_groups(group, *map(np.concatenate, zip(*found, strict=True)))
    linked = np.flatnonzero(group != np.arange(len(group)))
    return members[linked], members[group[linked]]


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links that connect all fingerprints within ``radius`` bits, directly or through others.

    ``prints`` has one column of distinct 64-bit fingerprints. A tile holds about
    ``TILE`` fingerprints with one number of set bits, and is sent once for each
    tile it has to meet.
    """
    column = prints.columns[0]
    bits = F.bit_count(column)
    tiles = {r.bits: -(-r.n // TILE) for r in prints.groupBy(bits.alias("bits")).agg(F.count("*").alias("n")).collect()}  # 65 rows at most
    if not tiles:
        return prints.select(F.col(column).alias("a"), F.col(column).alias("b"))
    n_tiles = F.create_map(*(F.lit(x) for pair in tiles.items() for x in pair))
    number = F.pmod(F.xxhash64(column), F.element_at(n_tiles, bits).cast("long"))
    packed = prints.groupBy(bits.alias("bits"), number.alias("number")).agg(F.collect_list(column).alias("prints"))
    own = F.struct("bits", "number")
    meets = (packed.withColumn("other_bits", F.explode(F.sequence(F.col("bits") - radius, F.col("bits") + radius)))
             .filter(F.array_contains(F.map_keys(n_tiles), F.col("other_bits")))
             .withColumn("other_number", F.explode(F.sequence(F.lit(0).cast("long"), F.element_at(n_tiles, F.col("other_bits")).cast("long") - 1))))
    other = F.struct(F.col("other_bits").alias("bits"), F.col("other_number").alias("number"))
    pairs = meets.select(F.least(own, other).alias("first"), F.greatest(own, other).alias("second"), "prints")

    def run(key: tuple, pair: pa.Table) -> pa.Table:
        tiles = [np.asarray(c.values.slice(c.offsets[n].as_py(), len(c[n])), np.int64).view(np.uint64)
                 for c in pair.column("prints").chunks for n in range(len(c))]
        a, b = tile_links(tiles[0], tiles[1] if key[0] != key[1] else None, radius) if len(tiles) > 1 or key[0] == key[1] else (np.empty(0, np.uint64),) * 2
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return pairs.groupBy("first", "second").applyInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 4, radius: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or over others.

    Returns a row for each document: its id, ``fingerprint`` and
    ``component_id``, the smallest id in its group. Null and empty texts have
    fingerprint 0 and are linked like any other. Rows without an id are grouped
    too but never name a group that has an id. An empty input gives no rows.
    """
    prints = fingerprints(documents, shingle, doc_id, text).transform(checkpointed)
    texts = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("_first"))
    groups = connected_components(link_fingerprints(texts.select("fingerprint"), radius))
    texts = texts.join(groups, texts["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_group"))
    firsts = texts.groupBy("_group").agg(F.min("_first").alias("component_id"))
    named = texts.join(firsts, "_group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(doc_id, "fingerprint", "component_id")
