"""Near-duplicate embeddings by cosine similarity.

Each unit vector is projected on many random directions. For every direction
the vectors of a tile are sorted, and a window around the query's own
projection holds those that collide with it. Vectors that collide often enough
are compared exactly. How often is enough follows from the wanted recall: the
projections of two vectors differ by a normal deviate whose spread is their
distance, so the collisions of a pair at the threshold are binomial.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components, join_groups
from orderlens.session import checkpointed

TILE = 1 << 13
DIRECTIONS = 24
WINDOW_SPREADS = 1.45
SEED = 20


def needed_collisions(directions: int, window: float, spread: float, recall: float) -> int:
    """The largest count that a pair at the threshold reaches with probability ``recall``."""
    hit = math.erf(window / spread / math.sqrt(2))
    reached = 0.0
    for count in range(directions, 0, -1):
        reached += math.comb(directions, count) * hit**count * (1 - hit) ** (directions - count)
        if reached >= recall:
            return count
    return 0


class _Tile:
    def __init__(self, nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> None:
        self.nodes, self.copies = nodes, copies
        # Scaled first, so that squares of very large or small numbers stay finite.
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        self.projected = self.unit @ np.random.default_rng(SEED).standard_normal((vectors.shape[1], DIRECTIONS))


def tile_links(left: _Tile, right: _Tile | None, threshold: float, recall: float) -> pa.Table:
    """For each vector linked between two tiles, or inside one: its links there, and one vector of its group."""
    other = right or left
    spread = math.sqrt(max(2 * (1 - threshold), 1e-12))
    window = WINDOW_SPREADS * spread
    enough = needed_collisions(DIRECTIONS, window, spread, recall)
    order = np.argsort(other.projected, axis=0).T.copy()
    low, high = np.empty((2, len(left.nodes), DIRECTIONS), np.int64)
    for d in range(DIRECTIONS):
        line = other.projected[order[d], d]
        low[:, d] = np.searchsorted(line, left.projected[:, d] - window)
        high[:, d] = np.searchsorted(line, left.projected[:, d] + window, "right")

    shift = len(left.nodes) if right else 0
    nodes = np.concatenate([left.nodes, right.nodes]) if right else left.nodes
    group, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
    hits = np.empty(len(other.nodes), np.uint8)
    a, b = [], []
    for n, (first, last) in enumerate(zip(low.tolist(), high.tolist(), strict=True)):
        hits[:] = 0
        for d in range(DIRECTIONS):
            hits[order[d, first[d]:last[d]]] += 1
        near = np.flatnonzero(hits >= enough)
        if not right:
            near = near[near > n]
        near = near[other.unit[near] @ left.unit[n] >= threshold] if len(near) else near
        if len(near):
            links[n] += other.copies[near].sum()
            links[near + shift] += left.copies[n]
            a.append(np.full(len(near), n))
            b.append(near + shift)
        if a and (n % 256 == 255 or n == len(low) - 1):
            join_groups(group, np.concatenate(a), np.concatenate(b))
            a, b = [], []
    linked = np.flatnonzero(links)
    return pa.table({"node": nodes[linked], "links": links[linked], "near": nodes[group[linked]]})


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.995, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of at least ``threshold``.

    Returns a row for each vector: its id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable) and ``kept`` (it is
    that smallest id). No pair below the threshold is linked; a pair just at it
    is found with probability ``recall``, a closer one more surely, and equal
    vectors always. Vectors that are null, empty or zero, or hold a null or
    non-finite number, link with nothing, and nor do vectors of unlike length. A
    row without an id is counted as a link and never names a group.
    """
    numbers = F.col(embedding).cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("_id"), F.when(sound, numbers).alias("_vector")).transform(checkpointed)
    copies = (rows.filter("_vector is not null").groupBy("_vector").agg(F.min("_id").alias("_first"), F.count("*").alias("copies"))
              .withColumn("node", F.monotonically_increasing_id()).withColumn("length", F.size("_vector")).transform(checkpointed))

    # The number of tiles for each vector length; a table of embeddings has one or a few.
    tiles = {r.length: -(-r.n // TILE) for r in copies.groupBy("length").agg(F.count("*").alias("n")).collect()}
    n_tiles = F.element_at(F.create_map(*(F.lit(x).cast("long") for pair in (tiles or {0: 1}).items() for x in pair)), F.col("length").cast("long"))
    pairs = (copies.withColumn("tile", F.pmod("node", n_tiles)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_tiles - 1)))
             .select("length", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"), "tile", "node", "copies", "_vector"))

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        matrix = np.asarray(rows.column("_vector").combine_chunks().flatten()).reshape(rows.num_rows, -1)
        tile, node, copies = (rows.column(c).to_numpy() for c in ("tile", "node", "copies"))
        sides = [_Tile(node[at], copies[at], matrix[at]) for t in sorted({key[1].as_py(), key[2].as_py()}) if len(at := np.flatnonzero(tile == t))]
        if len(sides) < 1 + (key[1] != key[2]):
            return pa.table({c: pa.array([], pa.int64()) for c in ("node", "links", "near")})
        return tile_links(sides[0], sides[1] if len(sides) > 1 else None, threshold, recall)

    found = pairs.groupBy("length", "first", "second").applyInArrow(run, "node long, links long, near long").transform(checkpointed)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "near"))
    named = copies.join(links, "node", "left").join(groups, "node", "left").select(
        "_vector", "_first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("_group"))
    named = named.join(named.groupBy("_group").agg(F.min("_first").alias("_smallest")), "_group")
    return rows.join(named.select("_vector", "n_links", "_smallest"), "_vector", "left").select(
        F.col("_id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("_smallest", "_id").alias("component_id"),
        F.coalesce(F.col("_id") == F.coalesce("_smallest", "_id"), F.lit(False)).alias("kept"))
