"""Quality grades of texts: ordinal regression on graded ratings.

All grades share one set of weights over hashed character n-grams. Ordered
thresholds on the weighted sum separate neighbouring grades (a cumulative
logit), so a text gets a probability for every grade: their mean is the
expected grade, and the tail is the chance of reaching a wanted grade.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm import ngrams

SIZES = (2, 3)
EPOCHS, RATE, DECAY = 8, 0.2, 1e-5


def _reach(total: float, thresholds: np.ndarray) -> np.ndarray:
    """The probability of lying above each threshold."""
    return 1 / (1 + np.exp(np.clip(thresholds - total, -500, 500)))


def train(buckets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The number of grades, the grades, the thresholds between them, and a weight for each bucket."""
    grades, level = np.unique(labels, return_inverse=True)
    above = np.array([(level > k).mean() for k in range(len(grades) - 1)])
    thresholds = np.log((1 - above) / above)
    weight, seen = np.zeros(1 << ngrams.BUCKET_BITS), np.full(1 << ngrams.BUCKET_BITS, 1e-8)
    seen_thresholds = np.full(len(thresholds), 1e-8)
    order = np.random.default_rng(0)
    for _ in range(EPOCHS if len(thresholds) else 0):
        for n in order.permutation(len(buckets)).tolist():
            one, own = buckets[n], level[n]
            scale = 1 / math.sqrt(len(one))
            reach = np.concatenate([[1], _reach(scale * weight[one].sum(), thresholds), [0]])
            # The log-likelihood of the own grade is log(reach[own] - reach[own + 1]).
            slope = (reach[own] + reach[own + 1] - 1) * scale + DECAY * weight[one]
            seen[one] += slope * slope
            weight[one] -= RATE * slope / np.sqrt(seen[one])
            steep, likely = reach * (1 - reach), max(reach[own] - reach[own + 1], 1e-12)
            for k, sign in ((own - 1, 1), (own, -1)):
                if 0 <= k < len(thresholds):
                    slope = sign * steep[k + 1] / likely
                    seen_thresholds[k] += slope * slope
                    thresholds[k] -= RATE * slope / math.sqrt(seen_thresholds[k])
            thresholds.sort()
    return np.concatenate([[len(grades)], grades, thresholds, weight])


def grade_quality(documents: DataFrame, labels: DataFrame, wanted: int | None = None, learn_from: Column | None = None,
                  sample_rows: int = 8000, label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``wanted_probability`` to every document.

    ``label`` holds integer grades, any number of them. ``wanted`` is the grade a
    text should reach, by default the highest; ``wanted_probability`` is the
    chance that it does. The model is trained on at most ``sample_rows`` labelled
    documents, chosen by a hash of the id from the labels that ``learn_from``
    admits. A null text is graded as an empty one. Without labels the expected
    grade is null and the probability 1, so that nothing is rejected for lack of
    ratings. Other columns stay.
    """
    sample = ngrams.labelled_sample(documents, labels, label, sample_rows, doc_id, text, learn_from)
    model = ngrams.fit(sample, str, SIZES, train)
    n = int(model[0])
    if not n:
        return documents.withColumns({"expected_grade": F.lit(None).cast("double"), "wanted_probability": F.lit(1.0)})
    grades, thresholds = model[1:1 + n], model[1 + n:2 * n]
    aim = int(np.searchsorted(grades, grades[-1] if wanted is None else wanted))
    weights = documents.sparkSession.sparkContext.broadcast(model[2 * n:])

    def rate(buckets: np.ndarray) -> dict:
        reach = np.concatenate([[1], _reach(weights.value[buckets].sum() / math.sqrt(len(buckets)), thresholds), [0]])
        return {"expected_grade": float((reach[:-1] - reach[1:]) @ grades), "wanted_probability": float(reach[aim])}

    return ngrams.score(documents, text, SIZES, str, rate, ["expected_grade", "wanted_probability"])
