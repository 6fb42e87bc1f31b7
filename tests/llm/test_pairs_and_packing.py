"""Near duplicates, packing and sharding against brute force on small made-up rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.llm import bpe, jobs, packing, sharding, simhash, vectors
from orderlens.llm.components import connected_components, join_groups


def groups_of(n: int, links: list[tuple[int, int]]) -> list[int]:
    group = list(range(n))
    for _ in range(n):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


# Made up for the tests: words without meaning, odd characters, empty and missing texts.
WORDS = "lorem ipsum dolor sit amet Éa ça 漢字 🙂 consectetur adipiscing elit".split()


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(WORDS, rng.integers(1, 60))) + "." for _ in range(60)]
    near = " ".join(rng.choice(WORDS, 300))
    return [*texts, *texts[:5], near, near + " end", "start " + near, "", None, " \n ", "a", "word " * 5000, "x" * 9000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, t, "clash", 1.5) for n, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component double").repartition(3).cache()


def test_join_groups_merges_chains():
    group = np.arange(6)
    join_groups(group, np.array([5, 3, 1]), np.array([4, 4, 2]))
    assert group.tolist() == [0, 1, 1, 3, 3, 3]


def test_components_of_chains_stars_and_nothing(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (200, 199), (199, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 160)} | {199: 199, 200: 199}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[n:n + 4]) for n in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark, documents):
    found = sorted(simhash.near_duplicates(documents).collect())
    prints = [brute_fingerprint(t or "") for t in made_up_texts()]
    assert [r.fingerprint % 2**64 for r in found] == prints
    links = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert [r.component_id for r in found] == groups_of(len(prints), links)
    assert spark.range(1).select(F.xxhash64(F.lit("a b"))).first()[0] % 2**64 == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_tile_links_connect_what_pairs_connect():
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 2**63, 30, np.uint64)
    prints = np.unique(centres[rng.integers(0, 30, 400)] ^ (np.uint64(1) << rng.integers(0, 64, 400, np.uint64)))
    links = [(a, b) for a in range(len(prints)) for b in range(a) if int(prints[a] ^ prints[b]).bit_count() <= 4]
    half = len(prints) // 2
    parts = [simhash.tile_links(prints[:half], None, 4), simhash.tile_links(prints[half:], None, 4), simhash.tile_links(prints[:half], prints[half:], 4)]
    place = {int(p): n for n, p in enumerate(prints)}
    forest = [(place[int(a)], place[int(b)]) for one in parts for a, b in zip(*one, strict=True)]
    assert groups_of(len(prints), forest) == groups_of(len(prints), links)


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    near = [list(map(float, centres[n % 20] + rng.normal(size=16) * 0.05)) for n in range(150)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = [*near, *near[:20], [x * 1e30 for x in near[0]], *odd]
    found = sorted(vectors.near_duplicates(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect())
    unit = np.array([np.array(r) / np.linalg.norm(r) for r in rows[:171]])
    linked = (unit @ unit.T >= 0.95) & ~np.eye(171, dtype=bool)
    assert sum(r.n_links for r in found) >= 0.98 * linked.sum()
    assert all(r.n_links <= n for r, n in zip(found, [*linked.sum(axis=1), *[0] * len(odd)], strict=True))
    assert [r.component_id for r in found] == groups_of(len(rows), list(zip(*np.nonzero(linked), strict=True)))
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_needed_collisions_reach_the_recall():
    enough = vectors.needed_collisions(24, 1.45, 1.0, 0.995)
    projections = np.abs(np.random.default_rng(2).normal(size=(20000, 24))) <= 1.45
    assert (projections.sum(axis=1) >= enough).mean() > 0.99
    assert 12 < enough < 24


def test_ids_and_decoded_text_match_the_tokenizers_library(documents):
    path = jobs.tokenizer_file()
    library = Tokenizer.from_file(path)
    odd = ["it's 'll  we'll\t\n x<|endoftext|>'s", "  a  b \n", "١٢³ Ⅷ_x'", "\x00\x1c\x85 é"]
    texts = documents.sparkSession.createDataFrame([(-1 - n, t) for n, t in enumerate(odd)], "doc_id long, text string").unionByName(documents.select("doc_id", "text"))
    for r in bpe.decode(bpe.encode(texts, path, decoded="same"), path).collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == r.same == (r.text or "")


def test_a_long_text_is_cut_where_pieces_begin():
    text = "a 'b  c\n\nd, " * 60000
    parts = list(bpe._parts(text))
    assert len(parts) > 1 and "".join(parts) == text
    ids, counts = bpe.load(bpe.read_spec(jobs.tokenizer_file())).encode([text])
    assert ids.tolist() == Tokenizer.from_file(jobs.tokenizer_file()).encode(text, add_special_tokens=False).ids and counts.sum() == len(ids)


def test_cuts_cost_least():
    rng = np.random.default_rng(5)
    for _ in range(30):
        at = [0, *np.cumsum(rng.integers(1, 5, 9)).tolist()]
        price = [0.0, *rng.integers(0, 6, 9).astype(float).tolist()]

        def cost(cuts, at=at, price=price):
            steps = np.diff([0, *cuts])
            return np.inf if max(steps) > 8 else sum(8 - s + price[at.index(c)] for s, c in zip(steps, cuts, strict=True))

        every = ([*(at[n] for n in range(1, 9) if chosen >> n & 1), at[-1]] for chosen in range(0, 512, 2))
        assert cost(packing.choose_cuts(at, price, 8)) == min(map(cost, every))


def test_packed_pieces_hold_every_token_once(documents):
    path = jobs.tokenizer_file()
    pieces = packing.pack(documents, path, length=64).collect()
    library, texts = Tokenizer.from_file(path), made_up_texts()
    for n, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == n), key=lambda p: p.start)
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist() == ids and own[0].doc_tokens == len(ids)
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist() and own[-1].offset + own[-1].length <= 64


def test_shards_are_contiguous_and_even(spark):
    rows = [(n % 700 if n % 97 else None, 16 + n * 7919 % 900) for n in range(9000)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, size long").repartition(5), 7).collect()
    ids = lambda shard: sorted(-1 if r.doc_id is None else r.doc_id for r in found if r.shard == shard)
    totals = [sum(r.size for r in found if r.shard == s) for s in range(7)]
    assert len(found) == 9000 and max(totals) - min(totals) < 916
    assert all(ids(s)[-1] <= ids(s + 1)[0] for s in range(6))
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(len(ids(s)))) for s in range(7))
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, size long"), 7).count() == 0
    same = sharding.assign_shards(spark.createDataFrame([(1, None), (2, 0)], "doc_id long, size long"), 3).collect()
    assert [(r.shard, r.slot) for r in sorted(same, key=lambda r: r.doc_id)] == [(0, 0), (0, 1)]


def test_shards_keep_columns_of_any_name(spark):
    names = ["all_bytes", "rows_ahead", "bytes_ahead", "_place", "_partition", "_block", "_weight", "_row", "_number", "_first"]
    rows = spark.createDataFrame([(n, 5, *[n] * len(names)) for n in range(12)], ", ".join(f"{c} long" for c in ["doc_id", "size", *names]))
    found = sharding.assign_shards(rows, 3).collect()
    assert all(r[c] == r.doc_id for r in found for c in names) and [sum(r.shard == s for r in found) for s in range(3)] == [4, 4, 4]


def test_written_shards_hold_the_texts(spark, tmp_path):
    texts = spark.createDataFrame([(n, f"text {n}") for n in range(20)], "doc_id long, text string")
    placed = sharding.assign_shards(texts.select("doc_id", F.length("text").cast("long").alias("size")), 4)
    sharding.write_shards(texts, placed, os.fspath(tmp_path / "shards"))
    assert sorted(r.text for r in spark.read.parquet(os.fspath(tmp_path / "shards")).collect()) == sorted(f"text {n}" for n in range(20))


def test_one_row_of_each_group_of_near_copies_stays(spark):
    one, two, three, four = (" ".join(f"{word}{n}" for n in range(60)) for word in ("river", "stone", "garden", "window"))
    rows = [(1, one), (1, one), (2, two), (3, two), (3, three), (None, four), (None, four), (None, one), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (2, two), (3, three), (None, four), (5, None)], key=str)


def test_a_stopped_pipeline_goes_on_where_it_stopped(spark, tmp_path, monkeypatch):
    spark.range(6).write.parquet(os.fspath(tmp_path / "documents.parquet"))
    ran = []

    def stage(number, broken=False):
        def keep(spark, docs, root):
            ran.append(number)
            return docs.filter(F.col("id") >= number).withColumn("id", F.when(F.col("id") == 5, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")) if broken else F.col("id"))
        return str(number), keep

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(1), stage(2, broken=True), stage(3)])
    with pytest.raises(Exception):
        corpus_pipeline.run(spark, os.fspath(tmp_path), os.fspath(tmp_path / "kept")).collect()
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(1), stage(2), stage(3)])
    assert sorted(r.id for r in corpus_pipeline.run(spark, os.fspath(tmp_path), os.fspath(tmp_path / "kept")).collect()) == [3, 4, 5]
    assert ran == [1, 2, 2, 3]
