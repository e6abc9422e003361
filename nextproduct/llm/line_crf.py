"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is labelled good or bad. The field sees counts of the
line and of its two neighbours (letters, digits, symbols, word lengths,
repetition), and learns how labels follow each other. Forward-backward gives
each line's probability of being good; a document's quality is their mean,
weighted by line length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextproduct.llm.common import labelled_sample
from nextproduct.llm.text_arrays import slices, span_hashes, word_spans

#: The model is fitted on at most this many labelled documents, none longer
#: than this many characters.
MAX_TRAINING_DOCS = 4000
MAX_TRAINING_CHARS = 30_000
STEPS = 600
RATE = 0.05
DECAY = 1e-4

CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    bytes(range(128, 256)),
    b"!?",
    b"#$%&*@^~_=+<>/\\{}[]",
    b"|",
    b".,;:",
    b"()'\"-",
)
N_FEATURES = 3 * (len(CLASSES) + 5) + 1


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths, and the number of lines of each text.

    A text without line breaks, the empty one included, is one line.
    """
    data = np.frombuffer("\n".join(texts).encode("utf-8", "replace") + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = (ends - starts).astype(float)
    n_lines = np.array([t.count("\n") + 1 for t in texts])

    def share(of: np.ndarray) -> np.ndarray:
        return np.add.reduceat(of, starts, dtype=np.int64) / np.maximum(lengths, 1)

    table = np.zeros((len(CLASSES), 256), bool)
    for row, members in zip(table, CLASSES):
        row[list(members)] = True
    columns = [share(row[data]) for row in table]

    word_start, word_end = word_spans(data)
    line = np.searchsorted(ends, word_start)
    hashes = span_hashes(data, word_start, word_end)
    n_words = np.maximum(np.bincount(line, minlength=len(ends)), 1)
    again = np.bincount(line[1:], (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1]), len(ends)) if len(line) else lengths * 0
    order = np.lexsort((hashes, line))
    repeats = (hashes[order][1:] == hashes[order][:-1]) & (line[order][1:] == line[order][:-1])
    repeated = np.bincount(line[order][1:], repeats, len(ends)) if len(line) else lengths * 0
    columns += [lengths / n_words / 10, again / n_words, repeated / n_words, np.log1p(n_words) / 5, np.log1p(lengths / n_words > 12)]

    own = np.stack(columns, 1)
    first = np.zeros(len(ends), bool)
    first[np.cumsum(n_lines)[:-1]] = first[0] = True
    last = np.roll(first, -1)
    before = np.where(first[:, None], 0, np.roll(own, 1, axis=0))
    after = np.where(last[:, None], 0, np.roll(own, -1, axis=0))
    return np.hstack([own, before, after, np.ones((len(ends), 1))]), lengths, n_lines


@dataclass
class LineField:
    """Weights of the features for 'good', and of label pairs [from][to]."""

    weights: np.ndarray
    follow: np.ndarray

    def marginals(self, features: np.ndarray, n_lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected label pairs.

        Runs over line numbers, for all texts that have such a line at once;
        forward and backward messages are log odds of good against bad.
        """
        start = np.cumsum(n_lines) - n_lines
        order = np.argsort(-n_lines, kind="stable")
        start, left = start[order], -n_lines[order]
        e, t = features @ self.weights, self.follow
        ahead, back = e.copy(), np.zeros_like(e)
        active = [start[: np.searchsorted(left, -k)] + k for k in range(1, int(n_lines.max(initial=0)))]
        for at in active:
            a = ahead[at - 1]
            ahead[at] += np.logaddexp(a + t[1, 1], t[0, 1]) - np.logaddexp(a + t[1, 0], t[0, 0])
        for at in reversed(active):
            b = e[at] + back[at]
            back[at - 1] = np.logaddexp(b + t[1, 1], t[1, 0]) - np.logaddexp(b + t[0, 1], t[0, 0])
        pairs = np.zeros((2, 2))
        if active:
            at = np.concatenate(active)
            a, b = ahead[at - 1], e[at] + back[at]
            joint = np.stack([np.full(len(at), t[0, 0]), b + t[0, 1], a + t[1, 0], a + b + t[1, 1]])
            joint = np.exp(joint - joint.max(0))
            pairs = (joint / joint.sum(0)).sum(1).reshape(2, 2)
        return 1 / (1 + np.exp(-np.clip(ahead + back, -500, 500))), pairs

    def quality(self, texts: list[str]) -> np.ndarray:
        features, lengths, n_lines = line_features(texts)
        good, _ = self.marginals(features, n_lines)
        at, weight = np.cumsum(n_lines) - n_lines, lengths + 1
        return np.clip(np.add.reduceat(good * weight, at) / np.add.reduceat(weight, at), 0, 1)


def fit_field(features: np.ndarray, n_lines: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> LineField:
    """Maximum likelihood by gradient steps; a text's lines all carry its label.

    Features are brought to one scale for the steps.
    """
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    share = labels.mean() if len(labels) else 1.0
    if not 0 < share < 1:
        field.weights[-1] = 3.0 if share else -3.0
        return field
    scale = np.where(features.std(0) > 1e-6, features.std(0), 1.0)
    features, y = features / scale, np.repeat(labels, n_lines).astype(float)
    pairs = np.diag([((n_lines - 1) * (labels == v)).sum() for v in (0, 1)]).astype(float)
    moments = [np.zeros(features.shape[1] + 4), np.zeros(features.shape[1] + 4)]
    for step in range(1, steps + 1):
        good, expected = field.marginals(features, n_lines)
        slope = np.concatenate([features.T @ (y - good), (pairs - expected).ravel()]) / len(labels)
        slope -= DECAY * np.concatenate([field.weights, field.follow.ravel()])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = RATE * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        field.weights += move[:-4]
        field.follow += move[-4:].reshape(2, 2)
    return LineField(field.weights / scale, field.follow)


def _packed_features(texts: pd.Series) -> pd.DataFrame:
    features, _, n_lines = line_features(texts.tolist())
    parts = np.split(features.astype("<f4"), np.cumsum(n_lines)[:-1])
    return pd.DataFrame({"features": [p.tobytes() for p in parts], "n_lines": n_lines.astype("int32")})


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS, max_chars: int = MAX_TRAINING_CHARS) -> LineField:
    """Fit the field on a bounded sample of documents with a 0/1 ``quality`` label."""
    sample = labelled_sample(docs, labels.select("doc_id", "quality"), max_docs, max_chars)
    packed = F.pandas_udf(_packed_features, "struct<features:binary,n_lines:int>")
    rows = sample.select("doc_id", "quality", packed("text").alias("x")).select("doc_id", "quality", "x.*").collect()
    rows.sort(key=lambda r: r.doc_id)
    features = np.frombuffer(b"".join(r.features for r in rows), "<f4").reshape(-1, N_FEATURES).astype(float)
    return fit_field(features, np.array([r.n_lines for r in rows], int), np.array([r.quality for r in rows], int))


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for better text; a null text counts as empty."""

    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([field.quality(texts[part].tolist()) for part in slices(texts.str.len())] or [[]]))

    return docs.withColumn("score", F.pandas_udf(quality, "double")(F.coalesce("text", F.lit(""))))
