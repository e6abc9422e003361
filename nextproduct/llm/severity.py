"""Severity of toxic language by cumulative-link ordinal regression.

Features are words and word beginnings that occur much more often in labelled
toxic documents than in others, and the share of all words that have one. One
weight vector is shared by all severity grades; each grade only adds a threshold:
the probability of at least grade g is a logistic function of the weighted
features minus the threshold of g. The result is the expected grade.

Labels only tell toxic documents from others. Toxic ones are graded by how dense
their marked words are, so a text does not become more severe by repeating itself
or by going on about something else.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextproduct.llm.common import labelled_sample, stored, words_of

#: The model is fitted on at most this many labelled documents, none longer
#: than this many characters.
MAX_TRAINING_DOCS = 12_000
MAX_TRAINING_CHARS = 30_000
MAX_FEATURES = 3000
#: A feature is kept when it is this significant (log-likelihood ratio) and in
#: this many toxic documents.
MIN_SIGNIFICANCE = 18.0
MIN_TOXIC_DOCS = 4
BEGINNINGS = (4, 5, 6)
#: Shares of the labelled toxic documents that are less dense than those of grade 2 and 3.
GRADE_SHARES = (1 / 3, 2 / 3)
STEPS = 400


def word_features(word: str) -> list[str]:
    """A word and its beginnings, which inflected and compound forms share."""
    return [word] + [word[:k] + "-" for k in BEGINNINGS if len(word) >= k]


def text_words(text: str | None) -> Counter:
    return Counter(w.decode("utf-8", "replace") for w in words_of(text))


def marks_of(text: str | None, features) -> tuple[list[str], float]:
    """The distinct ``features`` of a text, and the share of its words that have one."""
    found, marked, total = set(), 0, 0
    for word, n in text_words(text).items():
        own = [f for f in word_features(word) if f in features]
        found.update(own)
        marked += n * bool(own)
        total += n
    return sorted(found), marked / max(total, 1)


def density_feature(share):
    """Density on a scale like that of the other features: 1 at about one marked word in 60."""
    return np.log1p(100 * np.asarray(share, float))


@dataclass
class SeverityModel:
    """Weights of the features and of density, and the rising thresholds of grades 1, 2, ..."""

    weights: dict[str, float]
    density_weight: float
    thresholds: np.ndarray

    def grades(self, texts) -> np.ndarray:
        """Probability of at least grade 1, 2, ... for every text."""
        totals = []
        for text in texts:
            found, share = marks_of(text, self.weights)
            totals.append(sum(self.weights[f] for f in found) + self.density_weight * density_feature(share))
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.array(totals)[:, None], -500, 500)))


def fit_ordinal(x: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered thresholds by gradient steps on the likelihood.

    Thresholds are a first one and positive gaps, so they cannot cross.
    """
    weights, first, gaps = np.zeros(x.shape[1]), 2.0, np.zeros(n_grades - 1)
    moments = [np.zeros(x.shape[1] + n_grades), np.zeros(x.shape[1] + n_grades)]
    rows = np.arange(len(x))
    for step in range(1, steps + 1):
        cuts = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        above = 1 / (1 + np.exp(np.clip(cuts - (x @ weights)[:, None], -500, 500)))  # P(grade >= 1, 2, ...)
        bounds = np.hstack([np.ones((len(x), 1)), above, np.zeros((len(x), 1))])
        density = bounds * (1 - bounds)
        p = np.maximum(bounds[rows, grades] - bounds[rows, grades + 1], 1e-12)
        upper, lower = density[rows, grades] / p, density[rows, grades + 1] / p
        by_cut = np.array([upper[grades == g].sum() * -1 + lower[grades == g - 1].sum() for g in range(1, n_grades + 1)])
        by_gap = np.cumsum(by_cut[::-1])[::-1][1:] * np.exp(gaps)
        slope = np.concatenate([x.T @ (upper - lower), [by_cut.sum()], by_gap]) / len(x)
        slope[: x.shape[1]] -= 1e-3 * weights
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, first, gaps = weights + move[: x.shape[1]], first + move[x.shape[1]], gaps + move[x.shape[1] + 1 :]
    return weights, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])


def telling_features(sample: DataFrame) -> dict[str, float]:
    """Features that mark toxic documents of a sample with ``text`` and ``toxic``."""

    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({f for w in text_words(t) for f in word_features(w)}))

    each = sample.select("toxic", F.explode(F.pandas_udf(features, "array<string>")("text")).alias("feature"))
    n_toxic, n = (float(v or 0) for v in sample.agg(F.sum("toxic"), F.count(F.lit(1))).first())
    a, b = F.col("a"), F.col("b")
    rate = (a + b) / F.lit(max(n, 1.0))
    term = lambda count, expected: F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)
    significance = 2 * (term(a, rate * n_toxic) + term(b, rate * (n - n_toxic)))
    counted = each.groupBy("feature").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    telling = (
        counted.where((a >= MIN_TOXIC_DOCS) & (a * (n - n_toxic) > 3 * b * n_toxic))
        .withColumn("significance", significance).where(F.col("significance") >= MIN_SIGNIFICANCE)
        .orderBy(F.desc("significance"), "feature").limit(MAX_FEATURES)
    )
    return {r.feature: r.significance for r in telling.collect()}


def fit_severity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS, max_chars: int = MAX_TRAINING_CHARS) -> SeverityModel:
    """Fit the model on a bounded sample of documents with a 0/1 ``toxic`` label.

    Of the toxic ones, the third with the densest marked words is grade 3, the
    next third grade 2 and the rest grade 1. Without any features, every
    document gets the same low severity.
    """
    sample = stored(labelled_sample(docs, labels.select("doc_id", "toxic"), max_docs, max_chars), "severity_sample")
    index = {f: k for k, f in enumerate(sorted(telling_features(sample)))}
    if not index:
        return SeverityModel({}, 0.0, np.arange(4.0, 4.0 + len(GRADE_SHARES) + 1))

    def found(texts: pd.Series) -> pd.DataFrame:
        marks = [marks_of(t, index) for t in texts]
        return pd.DataFrame({"features": [[index[f] for f in own] for own, _ in marks], "share": [share for _, share in marks]})

    find = F.pandas_udf(found, "struct<features:array<int>,share:double>")
    rows = sorted(sample.select("doc_id", "toxic", find("text").alias("x")).collect(), key=lambda r: (r.doc_id, r.x.share))
    x = np.zeros((len(rows), len(index) + 1))
    for k, r in enumerate(rows):
        x[k, r.x.features] = 1
    share, toxic = np.array([r.x.share for r in rows]), np.array([r.toxic for r in rows], int)
    x[:, -1] = density_feature(share)
    cuts = np.quantile(share[toxic == 1], GRADE_SHARES)
    weights, thresholds = fit_ordinal(x, toxic * (1 + np.searchsorted(cuts, share)), len(cuts) + 1)
    return SeverityModel({f: float(weights[k]) for f, k in index.items()}, float(weights[-1]), thresholds)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity``, the expected grade, ``toxic_probability`` and ``toxic``.

    A document is toxic when grade 1 or more is likelier than not. A null or
    empty text has no features and counts like any text without marked words.
    """

    def severity(texts: pd.Series) -> pd.DataFrame:
        grades = model.grades(texts)
        return pd.DataFrame({"severity": grades.sum(1), "toxic_probability": grades[:, 0]})

    scored = docs.withColumn("_severity", F.pandas_udf(severity, "struct<severity:double,toxic_probability:double>")("text"))
    return scored.withColumns({
        "severity": F.col("_severity.severity"),
        "toxic_probability": F.col("_severity.toxic_probability"),
        "toxic": (F.col("_severity.toxic_probability") >= 0.5).cast("int"),
    }).drop("_severity")
