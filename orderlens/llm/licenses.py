"""Licence notices in whole texts, found through a positional index of rare words.

The index lists each phrase and notice under the word of its key phrase that is
rarest in the corpus, with that word's place in it. A text is looked up by every
such word in it. Each hit says where a phrase would have to begin; it counts only
if its key phrase stands there in full, and the other words of a notice are then
compared by their distance. The licence words of a text are kept in order, so each
hit looks at its neighbours only, and time grows with the length of the text.

Covered are the GNU GPL, LGPL and AGPL (names, versions and the standard file
headers), Apache 2.0, MIT (title and grant), BSD (its clauses are not counted),
ISC, MPL 2.0, EPL, Boost 1.0, the Unlicense, CC0 1.0 and the Creative Commons
4.0 licences. Other licences and versions get no notice label.

Everything is a row-wise SQL expression over the positions of licence words, so
texts are never moved.
"""

from __future__ import annotations

import math
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpointed

WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Notice(NamedTuple):
    """A licence notice: its label, its words, and the phrase in them that must stand in full."""

    label: str
    text: str
    key: str


PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
GNU = (("gpl", "general", {"2": "2.0", "3": "3.0"}), ("agpl", "affero general", {"3": "3.0"}),
       ("lgpl", "lesser general", {"2 1": "2.1", "3": "3.0"}), ("lgpl", "library general", {"2": "2.0"}))
HEADER = "as published by the free software foundation"
CREATIVE_COMMONS = {"nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives", "nc sa": "noncommercial sharealike", "nc nd": "noncommercial noderivatives"}


def _whole(label: str, text: str) -> Notice:
    """A notice that counts only if all of its words stand."""
    return Notice(label, text, text)


NOTICES = (
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    _whole("mit", "this software and associated documentation files the software to deal in the software without restriction"),
    _whole("isc", "with or without fee is hereby granted provided"),
    *(_whole("mpl-2.0", f"mozilla public license {form}2 0") for form in ("", "v ", "version ")),
    _whole("epl", "eclipse public license"),
    _whole("bsl-1.0", "boost software license version 1 0"),
    _whole("unlicense", "free and unencumbered software released into the public domain"),
    _whole("cc0-1.0", "cc0 1 0"),
    _whole("cc-by-4.0", "creative commons attribution 4 0"),
    *(_whole(f"cc-by-{short.replace(' ', '-')}-4.0", f"creative commons attribution {name} 4 0") for short, name in CREATIVE_COMMONS.items()),
    *(_whole(f"cc-by-{short.replace(' ', '-')}-4.0", f"cc by {short} 4 0") for short in ("nd", "nc sa", "nc nd")),
    *(_whole(label, f"gnu {kind} public license") for label, kind in (("lgpl", "lesser general"), ("lgpl", "library general"), ("agpl", "affero general"))),
    *(_whole(f"{label}-{version}", f"gnu {kind} public license {form}{number}")
      for label, kind, versions in GNU for number, version in versions.items()
      for form in ("version ", "v", f"{HEADER} version ", f"{HEADER} either version ")),
)
LEAST_SHARE = 0.6


def _postings(notices: list[Notice], weight: dict[str, float]) -> dict[str, Column]:
    """The notices under the rarest word of their key phrases, and where the word stands in the key phrase.

    A word that occurs twice in a key phrase is listed once, so that every place is found once.
    """
    found = defaultdict(list)
    for n, notice in enumerate(notices):
        words, key = notice.text.split(), notice.key.split()
        key_at = next(at for at in range(len(words)) if words[at:at + len(key)] == key)
        rarest = max(key, key=lambda word: (weight.get(word, math.inf), word))
        found[rarest].append(F.struct(F.lit(n).alias("notice"), F.lit(words).alias("words"), F.lit(key).alias("key"), F.lit(key_at).alias("key_at"),
                                      F.lit(key.index(rarest)).alias("before")))
    return {word: F.array(*listed) for word, listed in found.items()}


def _standing(hits: Column, notices: list[Notice], weight: dict[str, float]) -> Column:
    """Every place where a key phrase stands in full: ``notice`` (its number), ``place`` and the ``share`` of the notice's words in place.

    ``hits`` holds the licence words of a text in order, so the words of a phrase are neighbours there.
    """
    postings = _postings(notices, weight)
    index = F.create_map(*(x for word, listed in postings.items() for x in (F.lit(word), listed)))
    looked_up = F.filter(F.transform(hits, lambda hit, n: F.when(hit["word"].isin(*postings), n)), lambda n: n.isNotNull())

    def verified(n: Column, listed: Column) -> Column:
        begin, length = n - listed["before"], F.size(listed["key"])
        place = F.get(hits, begin)["place"]
        whole = (F.slice(hits, F.greatest(begin, F.lit(0)) + 1, length)["word"] == listed["key"]) & (F.get(hits, begin + length - 1)["place"] == place + length - 1)
        near = F.slice(hits, F.greatest(begin - listed["key_at"], F.lit(0)) + 1, F.size(listed["words"]))
        in_place = F.filter(near, lambda hit: hit["word"] == F.get(listed["words"], hit["place"] - place + listed["key_at"]))
        return F.when(whole, F.struct(listed["notice"].alias("notice"), place.alias("place"), (F.size(in_place) / F.size(listed["words"])).alias("share")))

    found = F.transform(looked_up, lambda n: F.transform(index[F.get(hits, n)["word"]], lambda listed: verified(n, listed)))
    return F.filter(F.flatten(found), lambda one: one.isNotNull())


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None, notices: tuple[Notice, ...] = NOTICES,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find licence phrases and notices in every whole text.

    A-Z is lower-cased; words are runs of letters, digits and non-ASCII
    characters. ``phrases`` maps phrases to labels. Returns for each row its id,
    ``n_words``, ``places`` (sorted word positions, from 0, where a phrase
    begins), ``phrase_labels`` and ``labels`` (sorted and distinct; ``labels`` has
    those of notices too) and ``score``: the largest share of a notice's words
    found in place. A null text counts as empty; an empty table gives no rows.
    """
    phrases = PHRASES if phrases is None else phrases
    vocabulary = sorted({w for p in (*phrases, *(n.text for n in notices)) for w in p.split()})
    words = documents.select(F.col(doc_id), F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(1)).alias("words"))
    marked = F.transform("words", lambda word, n: F.when(word.isin(vocabulary), F.struct(n.alias("place"), word.alias("word"))))
    hits = words.select(doc_id, F.size("words").cast("long").alias("n_words"), F.filter(marked, lambda hit: hit.isNotNull()).alias("hits")).transform(checkpointed)

    spread = hits.select(F.explode(F.array_distinct(F.col("hits.word"))).alias("word")).groupBy("word").count().collect()  # the vocabulary at most
    total = max([r["count"] for r in spread], default=1)
    weight = {r.word: math.log(1 + total / r["count"]) for r in spread}

    listed = [*(_whole(label, phrase) for phrase, label in phrases.items()), *notices]
    labels = F.lit([notice.label for notice in listed])
    found = hits.select(doc_id, "n_words", _standing(F.col("hits"), listed, weight).alias("found")).select(
        doc_id, "n_words", F.filter("found", lambda one: one["notice"] < len(phrases)).alias("by_phrase"),
        F.filter("found", lambda one: one["notice"] >= len(phrases)).alias("by_notice"))

    def labels_of(*matches: Column) -> Column:
        numbers = F.array_distinct(F.flatten(F.array(*(one["notice"] for one in matches))))
        return F.array_sort(F.array_distinct(F.transform(numbers, lambda n: F.get(labels, n))))

    by_phrase, by_notice = F.col("by_phrase"), F.col("by_notice")
    return found.select(
        doc_id, "n_words", F.array_sort(by_phrase["place"]).alias("places"), labels_of(by_phrase).alias("phrase_labels"),
        labels_of(by_phrase, F.filter(by_notice, lambda one: one["share"] >= LEAST_SHARE)).alias("labels"),
        F.coalesce(F.array_max(by_notice["share"]), F.lit(0.0)).alias("score"))
