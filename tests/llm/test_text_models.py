"""Learned scores, licence notices and fingerprints on small made-up rows."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import langid, licenses, quality, toxicity, winnowing

# Made up for the tests: neutral words, and invented words that stand for insults.
CALM, RUDE = "river stone garden window morning letter paper bridge".split(), ["grumblik", "snorfel"]


@pytest.fixture(scope="module")
def rated(spark):
    """Texts with a rude word in every fourth, and a grade that follows the share of symbols."""
    rng = np.random.default_rng(0)
    rows = []
    for n in range(400):
        words = rng.choice(CALM, 40).tolist()
        if n % 4 == 0:
            words[int(rng.integers(40))] = RUDE[n % 8 // 4]
        words = [w + ("" if rng.random() > n % 3 / 2 else " ###") for w in words]
        rows.append((n, " ".join(words), int(n % 4 == 0), 2 - n % 3, "clash"))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, grade int, toxicity string").repartition(3).cache()
    odd = spark.createDataFrame([(900, None, None, None, None), (901, "", None, None, None), (None, "river", 0, 1, None)], frame.schema)
    return frame.unionByName(odd)


def test_toxicity_of_held_out_texts(rated):
    scored = toxicity.score_toxicity(rated.drop("grade"), rated.select("doc_id", "toxic"), F.col("doc_id") % 5 != 0).collect()
    assert len(scored) == 403 and all(0 <= r.toxicity <= 1 for r in scored)
    held_out = [r for r in scored if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 5 == 0]
    assert np.mean([(r.toxicity >= 0.5) == r.toxic for r in held_out]) > 0.95


def test_a_very_long_clean_text_is_not_toxic(rated):
    letters = np.random.default_rng(2).choice(list("abcdefghijklmnopqrstuvwxyz     "), 1_000_000)  # made up for the test
    texts = rated.select("doc_id", "text").unionByName(rated.sparkSession.createDataFrame([(1000, "".join(letters))], "doc_id long, text string"))
    scored = toxicity.score_toxicity(texts, rated.select("doc_id", "toxic"))
    assert scored.filter("doc_id = 1000").first().toxicity < 0.5


def test_toxicity_without_labels(rated):
    none = rated.select("doc_id", "toxic").limit(0)
    assert all(r.toxicity < 0.5 for r in toxicity.score_toxicity(rated, none).collect())
    assert toxicity.score_toxicity(rated.limit(0), none).count() == 0


def test_quality_grades_of_held_out_texts(rated):
    graded = quality.grade_quality(rated, rated.select("doc_id", F.col("grade").alias("quality")), learn_from=F.col("doc_id") % 5 != 0).collect()
    held_out = [r for r in graded if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 5 == 0]
    assert np.mean([round(r.expected_grade) == r.grade for r in held_out]) > 0.9
    assert np.mean([(r.wanted_probability >= 0.5) == (r.grade == 2) for r in held_out]) > 0.9


def test_quality_without_ratings_rejects_nothing(rated):
    graded = quality.grade_quality(rated, rated.select("doc_id", F.col("grade").alias("quality")).limit(0)).collect()
    assert {(r.expected_grade, r.wanted_probability) for r in graded} == {(None, 1.0)}


def test_language_of_held_out_texts(spark):
    words = {"xa": "kato mivo rensa tolu pari".split(), "xb": "schtrum ghelf vrakt zwonk".split()}
    rng = np.random.default_rng(1)
    rows = [(n, " ".join(rng.choice(words[lang], 30)), lang) for n, lang in enumerate(["xa", "xb"] * 40)]
    odd = [(100, None, "xa"), (101, "12 !?", None), (102, "KATO", None), (103, "", "xb"), (104, "\u2764\ufe0f", None), (105, "\u0301", None), (106, "1\ufe0f\u20e3", None)]
    texts = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in langid.tag_language(texts, F.col("doc_id") % 4 != 2).collect()}
    assert all(found[n].lang_pred == lang and 0 < found[n].score <= 1 for n, _, lang in rows if n % 4 == 2)
    assert [found[n].lang_pred for n in range(100, 107)] == ["und", "und", "xa", *["und"] * 4]
    assert {r.lang_pred for r in langid.tag_language(texts, F.lit(False)).collect()} == {"und"}


def test_gram_counts_match_a_plain_count():
    grams, counts = langid.gram_counts("Ab, ab!")
    code = lambda text: sum((1 if c == " " else ord(c)) << 21 * n for n, c in enumerate(reversed(text)))
    assert dict(zip(grams.tolist(), counts.tolist(), strict=True)) == {code(g): 2 for g in ("a", "b", " a", "ab", "b ", " ab", "ab ")}


def test_licence_phrases_match_a_plain_search(spark):
    texts = ["Licensed under the GNU General Public License, version 3.", "the Apache License; APACHE\nlicense", "cc-by cc  by nc 4.0", None, "",
             "mit licensed, (MIT) License", "gnu general public", "x " * 3000 + "Released under the MIT License.", "Kapache license", "ccé by"]
    found = sorted(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    for r, text in zip(found, texts, strict=True):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = {p: [n for n in range(len(words)) if words[n:n + len(p.split())] == p.split()] for p in licenses.PHRASES}
        assert r.n_words == len(words) and r.places == sorted(n for at in places.values() for n in at)
        assert r.phrase_labels == sorted(licenses.PHRASES[p] for p, at in places.items() if at)
        assert set(r.phrase_labels) <= set(r.labels) and 0 <= r.score <= 1
    assert found[0].labels == ["gpl", "gpl-3.0"] and found[0].score == 1


def test_every_notice_of_a_text_is_found(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted."
    apache, mpl = "Licensed under the Apache License, Version 2.0.", "Subject to the terms of the Mozilla Public License, v. 2.0."
    gpl = "Licensed under the GNU General Public License, version 3."
    texts = spark.createDataFrame([(0, f"{bsd} {apache}"), (1, f"{mpl} {bsd} {gpl}"), *((n, apache + gpl) for n in range(2, 20))], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(texts).collect()}
    assert found[0] == ["apache", "apache-2.0", "bsd"] and found[1] == ["bsd", "gpl", "gpl-3.0", "mpl-2.0"]


def plain_notices(text: str) -> tuple[list[str], float]:
    words = re.findall(licenses.WORD, text.lower())
    labels, score = {licenses.PHRASES[p] for p in licenses.PHRASES if any(words[n:n + len(p.split())] == p.split() for n in range(len(words)))}, 0.0
    for notice in licenses.NOTICES:
        own, key = notice.text.split(), notice.key.split()
        key_at = next(n for n in range(len(own)) if own[n:n + len(key)] == key)
        for n in range(len(words)):
            if words[n:n + len(key)] == key:
                share = sum(0 <= n - key_at + k < len(words) and words[n - key_at + k] == word for k, word in enumerate(own)) / len(own)
                score = max(score, share)
                labels |= {notice.label} if share >= licenses.LEAST_SHARE else set()
    return sorted(labels), score


def test_notices_match_a_plain_positional_search(spark):
    rng = np.random.default_rng(7)
    words = sorted({w for notice in licenses.NOTICES for w in notice.text.split()}) + ["other"] * 9
    texts = []
    for _ in range(150):  # made up: notices with words before and after them, and with one word changed
        parts = []
        for notice in rng.choice(len(licenses.NOTICES), 3):
            own = licenses.NOTICES[notice].text.split()
            if rng.random() < 0.5:
                own[rng.integers(len(own))] = str(rng.choice(words))
            parts += [*rng.choice(words, rng.integers(0, 4)), *own]
        texts.append(" ".join(parts))
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.labels, r.score) for r in found} == {n: plain_notices(t) for n, t in enumerate(texts)}


def test_a_megabyte_of_repeated_phrases(spark):
    text = "cc by " * 170_000
    found = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.places == list(range(0, 340_000, 2)) and found.labels == ["cc-by"]
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_common_grants_and_headers_are_labelled(spark):
    header = "you can redistribute it under the terms of the GNU {} Public License as published by the Free Software Foundation; either\n# version {} of the License"
    texts = {
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files '
        '(the "Software"), to deal in the Software without restriction': ["mit"],
        header.format("General", 2): ["gpl", "gpl-2.0"],
        header.format("Lesser General", 2.1): ["lgpl", "lgpl-2.1"],
        header.format("Affero General", 3): ["agpl", "agpl-3.0"],
        "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa-4.0"],
        "Mozilla Public License Version 2.0": ["mpl-2.0"],
        "under the Mozilla Public License, v. 2.0": ["mpl-2.0"],
        "this software and the files in a free copy": [],
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == dict(enumerate(texts.values()))


def plain_winnowing(text: str, gram: int, window: int) -> list[tuple[int, int]]:
    hashes = winnowing._hashes(np.array([ord(c) + 1 for c in text], np.uint64), gram).tolist()
    kept = {min((h, -n) for n, h in list(enumerate(hashes))[at:at + window]) for at in range(max(1, len(hashes) - window + 1))}
    return sorted(((h, -n) for h, n in kept), key=lambda k: k[1])


def test_kept_hashes_match_a_plain_search():
    rng = np.random.default_rng(4)
    for gram, window in ((8, 24), (5, 4), (3, 1), (1, 7)):
        text = "".join(rng.choice(list("abé🙂 "), 300))
        assert list(map(tuple, winnowing.fingerprint(text, gram, window).tolist())) == plain_winnowing(text, gram, window)


def test_a_shared_passage_shares_a_hash():
    rng = np.random.default_rng(6)
    random = lambda n: "".join(rng.choice(list("abcdefghij"), n))
    for _ in range(50):
        shared = random(31)
        assert winnowing.likeness(winnowing.fingerprint(random(200) + shared), winnowing.fingerprint(shared + random(100))) > 0


def test_fingerprints_of_odd_texts(spark):
    rows = spark.createDataFrame([(1, None, ""), (2, "a", "a"), (3, "ab" * 50, "xy" * 50)], "doc_id long, one string, two string")
    found = winnowing.add_fingerprints(rows, {"print": "one"}, {"like": ("one", "two")}).orderBy("doc_id").collect()
    assert [r.like for r in found] == [1, 1, 0] and found[0].print == "" and len(found[1].print) == 16
