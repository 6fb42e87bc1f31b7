"""Toxic-text scores: a linear classifier of character n-grams scaled by naive Bayes.

Each n-gram counts once for a text. Its value is the log ratio of how often
toxic and other texts have it, and a logistic regression learns the weights of
these values. Only n-grams that clearly tell toxic texts apart are kept, each
under a 64-bit hash, so that the many other n-grams of a long text add nothing.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm import ngrams
from orderlens.session import checkpointed

SIZES = (5, 6)
LEAST_TEXTS = 3
LEAST_RATIO = 2
EPOCHS, RATE, DECAY = 6, 0.05, 1e-4


def telling_ngrams(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that tell toxic texts from others, as ascending hashes, and for each the log of its share of toxic texts over its share of others."""
    toxic, texts = sample.agg(F.count_if(F.col("label") > 0), F.count("*")).first()
    ratio = F.log((F.col("labelled") + 1) / (2 + toxic)) - F.log((F.col("texts") - F.col("labelled") + 1) / (2 + texts - toxic))
    counts = ngrams.count_ngrams(sample, str.lower, SIZES).filter(F.col("texts") >= LEAST_TEXTS)
    found = counts.select("ngram", ratio.alias("ratio")).filter(F.abs("ratio") >= LEAST_RATIO).toArrow()
    known = found.column("ngram").to_numpy().view(np.uint64)
    order = np.argsort(known)
    return known[order], found.column("ratio").to_numpy()[order]


def train(ratio: np.ndarray, buckets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The intercept and a weight for each n-gram that has a ratio; ``buckets`` are the places of these n-grams."""
    toxic = (labels > 0).astype(np.float64)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    intercept = math.log(share / (1 - share))
    if toxic.sum() in (0, len(toxic)):  # one class only: its share is all there is to learn
        return np.append(intercept if len(toxic) else -1.0, np.zeros(len(ratio)))
    weight, seen, seen_intercept = np.zeros(len(ratio)), np.full(len(ratio), 1e-8), 1e-8
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for n in order.permutation(len(buckets)).tolist():
            one = buckets[n]
            value = ratio[one]
            error = 1 / (1 + math.exp(-max(-30, min(30, intercept + weight[one] @ value)))) - toxic[n]
            slope = error * value + DECAY * weight[one]
            seen[one] += slope * slope
            weight[one] -= RATE * slope / np.sqrt(seen[one])
            seen_intercept += error * error
            intercept -= RATE * error / math.sqrt(seen_intercept)
    return np.append(intercept, weight * ratio)


def score_toxicity(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, sample_rows: int = 8000,
                   label: str = "toxic", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1, higher: likelier toxic) to every document.

    The model is trained on at most ``sample_rows`` labelled documents, chosen by
    a hash of the id from the labels that ``learn_from`` admits. Only texts enter
    a score, whole and in lower case. A null text is scored as an empty one.
    Without labels every text scores below one half. Other columns stay.
    """
    sample = ngrams.labelled_sample(documents, labels, label, sample_rows, doc_id, text, learn_from).transform(checkpointed)
    context = documents.sparkSession.sparkContext
    found, ratio = telling_ngrams(sample)
    known = context.broadcast(found)
    model = context.broadcast(ngrams.fit(sample, str.lower, SIZES, partial(train, ratio), known))

    def rate(buckets: np.ndarray) -> dict:
        total = model.value[0] + model.value[1:][buckets].sum()
        return {"toxicity": 1 / (1 + math.exp(-max(-700, min(700, total))))}

    return ngrams.score(documents, text, SIZES, str.lower, rate, ["toxicity"], known)
