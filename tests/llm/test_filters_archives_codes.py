"""Filter audits, web archives and vector codes against plain versions on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import re
from itertools import permutations

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from orderlens.llm import filter_audit, jobs, vector_codes, warc

# Made up for the tests: texts that fail each filter, some of them several, with empty and missing ones.
PLAIN = " ".join(f"word{n}" for n in range(120))
TEXTS = [PLAIN, PLAIN, PLAIN + " end", "word " * 150, "word " * 150, PLAIN.upper(), PLAIN + " 5%", "LOUD & short", "", None, "a|b", "a|b", PLAIN + "\x1c\xa0x", "é" * 50,
         PLAIN.upper() + " #"]


def plain_failures(rows: list[tuple]) -> list[str]:
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": any((t or "") == text and i < doc_id for i, t, *_ in rows if i is not None and doc_id is not None)}
        found.append("".join(name for name, failed in fails.items() if failed))
    return found


def plain_audit(parts: list[str], failures: list[str], good: list[bool]) -> dict[tuple, tuple]:
    found = {}
    for part in set(parts):
        own = [(f, g) for p, f, g in zip(parts, failures, good, strict=True) if p == part]
        gone = {order: [next((s for s, name in enumerate(order, 1) if name in f), 0) for f, _ in own] for order in map("".join, permutations("ABCDE"))}
        for order, steps in gone.items():
            for step, name in enumerate(order, 1):
                found[part, order, step] = (
                    sum(s == 0 or s > step for s in steps), steps.count(step), sum(name in f and 0 < s < step for s, (f, _) in zip(steps, own, strict=True)),
                    sum(f == name for f, _ in own), sum(s == step and g for s, (_, g) in zip(steps, own, strict=True)),
                    sum(other[n] == o.index(name) + 1 for o, other in gone.items() for n in range(len(own))))
    return found


@pytest.fixture(scope="module")
def audited(spark):
    rows = [(n * 3 % 50, t, ("en", "de", None)[n % 3], "clash") for n, t in enumerate(TEXTS * 2)] + [(None, PLAIN, "en", "x"), (0, PLAIN, "en", "x")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string, _first string").repartition(4)


def test_marked_failures_match_a_plain_check(audited):
    rows, documents = audited
    marked = filter_audit.mark_failures(documents.withColumnRenamed("_first", "copy")).collect()
    found = sorted((str(r.doc_id), "".join(n for n, c in zip("ABCDE", filter_audit.FAILURES, strict=True) if r[c])) for r in marked)
    assert found == sorted((str(r[0]), f) for r, f in zip(rows, plain_failures(rows), strict=True))


def test_filter_audit_matches_every_order_run_in_turn(audited):
    rows, documents = audited
    marked = filter_audit.mark_failures(documents.select("doc_id", "text", "lang"))
    filters = dict(zip("ABCDE", map(F.col, filter_audit.FAILURES), strict=True))
    found = filter_audit.audit_filters(marked, filters, F.coalesce("lang", F.lit("")), {"good_lost": F.col("doc_id") % 2 == 0}).collect()
    expected = plain_audit([r[2] or "" for r in rows], plain_failures(rows), [r[0] is not None and r[0] % 2 == 0 for r in rows])
    assert {(r.part, "".join(r.filter_order), r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.shapley) for r in found} == expected
    assert len(found) == len(expected) == 3 * 600 and all(r.filter == r.filter_order[r.step - 1] for r in found)
    assert filter_audit.audit_filters(marked.limit(0), filters, F.lit("")).count() == 0


def test_filter_job_counts_labelled_documents_once(spark, audited, tmp_path):
    rows, documents = audited
    documents.filter("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(os.fspath(tmp_path / "documents.parquet"))
    labels = [(n, n % 2, int(n % 3 == 0)) for n in range(0, 50, 2)] + [(3, None, 1), (3, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.fspath(tmp_path / "labels.parquet"))
    found = jobs.filter_interactions(spark, os.fspath(tmp_path)).collect()
    stored = [tuple(r) for r in spark.read.parquet(os.fspath(tmp_path / "documents.parquet")).collect()]
    good, toxic = {3}, {3} | {n for n in range(0, 50, 2) if n % 3 == 0}
    for chosen, column in ((good, "good_lost"), (toxic, "toxic_lost")):
        expected = plain_audit([r[2] or "" for r in stored], plain_failures(stored), [r[0] in chosen for r in stored])
        assert {(r.part, r.filter_order, r.step): r[column] for r in found} == {key: value[4] for key, value in expected.items()}


# Made up for the tests: pages with repeated, empty and missing html, odd addresses, and the bytes that part records.
PAGES = [(1, "http://a/ b", "<p>one</p>"), (2, "http://b\r\nX: 1", "<p>one</p>"), (3, None, None), (4, "http://ü/é", ""), (5, "http://c", "\r\n\r\né🙂" * 900),
         (9, "http://d", warc.SEPARATOR * 3), (7, "http://e", "<p>one</p>"), (None, "http://f", "<p>one</p>"), (None, "http://g", "alone"), (None, "http://h", "alone")]


def test_archives_give_back_every_page(spark, tmp_path):
    noise = "".join(map(chr, np.random.default_rng(0).integers(0, 128, 3000)))
    pages = [*PAGES, (10, "http://i", noise + warc.SEPARATOR + noise), *((n, f"http://j/{n}", f"<html>{n % 40} {PLAIN}</html>") for n in range(20, 200))]
    frame = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, payload string").repartition(3)
    warc.write_archives(frame, os.fspath(tmp_path / "w"), date="2020-01-01T00:00:00Z")
    found = warc.read_archives(spark, os.fspath(tmp_path / "w")).collect()
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))

    def expected(page_id, url, html):
        payload, smallest = (html or "").encode(), first.get(html or "")
        refers_to = None if smallest in (None, page_id) else str(smallest)
        return (page_id and str(page_id), "revisit" if refers_to else "response", refers_to, base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload),
                None if refers_to else payload)

    got = [(r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=str) == sorted((expected(*p) for p in pages), key=str)
    assert {r.url for r in found if r.page_id in ("1", "2", "3")} == {"http://a/%20b", "http://b%0D%0AX:%201", None}
    assert warc.read_archives(spark, os.fspath(tmp_path / "w"), payloads=False).filter("payload is not null").count() == 0


def test_archives_are_plain_zstandard_files_that_begin_with_their_dictionary(spark, tmp_path):
    pages = spark.createDataFrame([(n, f"http://j/{n}", f"<html>{n} {PLAIN} {n * n}</html>") for n in range(300)], "page_id long, url string, html string").coalesce(2)
    warc.write_archives(pages, os.fspath(tmp_path / "w"))
    records = 0
    for file in (tmp_path / "w").glob("part-*"):
        stored = file.read_bytes()
        size = int.from_bytes(stored[4:8], "little")
        assert stored[:4] == warc.DICTIONARY_MAGIC and size
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stored[8:8 + size]))
        text = reader.stream_reader(io.BytesIO(stored[8 + size:]), read_across_frames=True).read()
        records += text.count(b"WARC/1.1\r\n")
        assert len(stored) - size < len(text) / 4
    assert records == 300


def test_short_payloads_can_all_be_stored(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(pages, os.fspath(tmp_path / "w"), revisit_from=11)
    assert {r.record_type for r in warc.read_archives(spark, os.fspath(tmp_path / "w")).collect()} == {"response"}
    warc.write_archives(pages.limit(0), os.fspath(tmp_path / "none"))
    assert warc.read_archives(spark, os.fspath(tmp_path / "none")).count() == 0


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list, dict]:
    kept = {i: [int(np.floor(x * 256)) for x in v] for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    books = [[kept[i][p * width:(p + 1) * width] for i in sorted(kept)[:entries]] for p in range(parts)]

    def assign():
        return {i: [min((sum((a - b) ** 2 for a, b in zip(v[p * width:(p + 1) * width], entry, strict=True)), n) for n, entry in enumerate(books[p])) for p in range(parts)]
                for i, v in kept.items()}

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for n in range(len(books[p])):
                own = [kept[i][p * width:(p + 1) * width] for i, codes in found.items() if codes[p][1] == n]
                if own:
                    books[p][n] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return books, {i: ([c[1] for c in codes], sum(c[0] for c in codes)) for i, codes in assign().items()}


def test_vector_codes_match_plain_integers(spark):
    rng = np.random.default_rng(2)
    rows = [(int(n), (rng.normal(size=8) * (1 if n % 9 else 5000)).tolist()) for n in rng.permutation(300)]
    odd = [(-1, None), (-2, [1.0, None] * 4), (-3, [float("nan")] * 8), (-4, [float("inf")] * 8), (-5, [])]
    copies = [(1000 + n, rows[0][1]) for n in range(40)]
    frame = spark.createDataFrame([(*r, "clash") for r in [*rows, *odd, *copies]], "vec_id long, embedding array<double>, codes string").repartition(3)
    books = vector_codes.learn_codebooks(frame, parts=4, entries=10)
    expected_books, expected = plain_codes([*rows, *odd, *copies], 4, 10, 2)
    coded = vector_codes.encode(frame, books)
    assert books.tolist() == expected_books
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == expected
    one = vector_codes.decode(coded, books).first()
    assert one.embedding == [x / 256 for n, code in enumerate(one.codes) for x in expected_books[n][code]]


def test_vector_codes_of_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5, -0.5]), (2, [1.0, 1.0]), (3, [1.0])], "vec_id long, embedding array<float>")
    books = vector_codes.learn_codebooks(frame, parts=2)
    assert books.shape == (2, 2, 1) and [(r.vec_id, r.error) for r in vector_codes.encode(frame, books).orderBy("vec_id").collect()] == [(1, 0), (2, 0)]
    none = frame.limit(0)
    assert vector_codes.encode(none, vector_codes.learn_codebooks(none)).count() == 0
    assert vector_codes.encode(frame, vector_codes.learn_codebooks(none)).count() == 0


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2**29, 2**29, (50, 7)), rng.integers(-2**29, 2**29, (20, 7))
    exact = [[sum(int(x) * int(y) for x, y in zip(row, other, strict=True)) for other in b] for row in a]
    assert vector_codes.exact_products(a, b).tolist() == exact


def test_coded_vectors_sum_errors_by_label(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(n, rng.normal(size=64).tolist(), (None, 1, 2)[n % 3]) for n in range(200)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(os.fspath(tmp_path / "embeddings.parquet"))
    found = {r.vec_id: r for r in jobs.coded_vectors(spark, os.fspath(tmp_path)).collect()}
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(os.fspath(tmp_path / "embeddings.parquet")).collect()}
    books, expected = plain_codes(list(stored.items()), 16, 64, 2)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    for n, (codes, error) in expected.items():
        total = sum(e for m, (_, e) in expected.items() if m % 3 == n % 3)
        assert tuple(found[n])[1:] == ("".join(f"{c:02x}" for c in codes), error, total, digest)
    assert len(found) == 200


def test_archive_job_names_pages_by_number(spark, tmp_path):
    spark.createDataFrame([p for p in PAGES if p[0] is not None], "page_id long, url string, html string").write.parquet(os.fspath(tmp_path / "pages.parquet"))
    found = {r.page_id: (r.record_type, r.refers_to) for r in jobs.archived_pages(spark, os.fspath(tmp_path)).collect()}
    assert found == {1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None), 7: ("revisit", 1), 9: ("response", None)}
