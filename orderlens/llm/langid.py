"""Language of a text by rank-order n-gram profiles.

A profile lists the most frequent n-grams of one to three letters in order. A
text belongs to the language whose profile has the text's own most frequent
n-grams at about the same ranks: the distance adds up how far each is out of
place, and an n-gram that a profile lacks counts as far as can be.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE = 400
STEP = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((unicodedata.category(chr(c))[0] in "LM" for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters in lower case, and how often each occurs.

    An n-gram is a number of up to three code points; 1 stands for the blank
    between words. None spans two words.
    """
    code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    code[~_letters()[code]] = 1
    code = code[np.append(True, (code[1:] != 1) | (code[:-1] != 1))]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for at in range(0, len(code), STEP):
        part = code[at:at + STEP + 2]
        two = (part[:-1] << 21) | part[1:]
        three = (two[:-1] << 21) | part[2:]
        grams = [part[:STEP][part[:STEP] != 1], two[:STEP], three[:STEP][part[1:-1][:STEP] != 1]]
        found.append(np.unique(np.concatenate(grams), return_counts=True))
    if len(found) == 1:
        return found[0]
    grams, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([f[1] for f in found])).astype(np.int64)


def learn_profiles(documents: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``PROFILE`` most frequent n-grams of each language: ``lang``, ``gram``, ``place`` (from 0).

    Counts all texts with a language. Rows without text or language are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for t, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                texts.setdefault(name, []).append(t)
            for name, own in texts.items():
                grams, counts = gram_counts("\n".join(own))
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    known = documents.select(text, F.col(lang).cast("string")).dropna()
    totals = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return totals.withColumn("place", place).filter(F.col("place") < PROFILE).select("lang", "gram", "place")


def identify_language(documents: DataFrame, profiles: DataFrame, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1: how well the text fits the profile) to every document.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text when there are no profiles. Of equally near languages the first
    by name wins. Columns of those two names are replaced, others stay.
    """
    rows = profiles.collect()  # PROFILE rows for each language
    names = sorted({r.lang for r in rows})
    known = np.array(sorted({r.gram for r in rows}), np.int64)
    places = np.full((len(known) + 1, max(len(names), 1)), PROFILE, np.int64)  # the last row: in no profile
    for r in rows:
        places[np.searchsorted(known, r.gram), names.index(r.lang)] = r.place

    def predict(one: str | None) -> tuple[str, float]:
        if not names or not any(map(str.isalpha, one or "")):  # accents and other marks alone are no letters
            return UNKNOWN, 0.0
        grams, counts = gram_counts(one)
        top = grams[np.argsort(-counts, kind="stable")[:PROFILE]]
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        out_of_place = np.where(places[at] < PROFILE, np.abs(places[at] - np.arange(len(top))[:, None]), PROFILE).sum(axis=0)
        best = int(out_of_place.argmin())
        return names[best], 1 - float(out_of_place[best]) / (PROFILE * len(top))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(t) for t in batch.column(text).to_pylist()]
            kept = [n for n in batch.schema.names if n not in ("lang_pred", "score")]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], [*kept, "lang_pred", "score"])

    held = documents.drop("lang_pred", "score").schema.fields
    return documents.mapInArrow(run, T.StructType([*held, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def tag_language(documents: DataFrame, learn_from: Column, text: str = "text", lang: str = "lang") -> DataFrame:
    """Learn profiles from the documents that ``learn_from`` admits, and add the language of all."""
    return identify_language(documents, learn_profiles(documents.filter(learn_from), text, lang), text)
