"""Quality of whole texts by a linear classifier with naive Bayes features.

Features say which n-grams a text holds, of bytes and of word marks; a mark
notes whether a word repeats the one before it, how it is written and how it
ends.  Each feature is scaled by the log ratio of its counts in good and bad
texts, and a linear model with hinge loss is fitted to the scaled features by
dual coordinate descent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starloom.llm.samples import labelled_sample
from starloom.llm.words import ANY_BUT_SPACE, Spans, texts_of, word_bounds

BITS = 16
LETTER = np.array([chr(b).isalpha() for b in range(128)] + [True] * 128)


def _ngrams(values: np.ndarray, kind: int, most: int) -> list[np.ndarray]:
    """Numbers below ``2 ** BITS`` of all n-grams of small integers, for n up to ``most``."""
    out, code = [], np.full(len(values), kind, np.uint64)
    for n in range(most):
        code = code[: len(values) - n] * np.uint64(257) + values[n:]
        out.append((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS))
    return out


def features(text: np.ndarray) -> np.ndarray:
    """True for each n-gram that a text holds."""
    held = np.zeros(1 << BITS, bool)
    starts, ends = word_bounds(text, ANY_BUT_SPACE)
    if not len(starts):
        return held
    words = Spans(text.astype(np.uint64) + np.uint64(1)).hashes(starts, ends)
    letters = np.append(0, np.cumsum(LETTER[text]))
    capitals = np.append(0, np.cumsum((text >= 65) & (text <= 90)))
    marks = (
        np.append(False, words[1:] == words[:-1])
        + 2 * LETTER[text[ends - 1]]
        + 4 * (letters[ends] == letters[starts])
        + 8 * (capitals[ends] - capitals[starts] > 1)
    )
    for found in _ngrams(text.astype(np.uint64), 1, 3) + _ngrams(marks.astype(np.uint64), 2, 4):
        held[found] = True
    return held


class QualityModel:
    """One weight for each n-gram, and the scale that turns margins into probabilities."""

    def __init__(self, texts: list[np.ndarray], labels: list[int], share: float, cost: float = 0.1, epochs: int = 20, seed: int = 5):
        y = np.array(labels, float)
        self.weights, self.bias, self.slope = np.zeros(1 << BITS, np.float32), 0.0, 1.0
        if not 0 < y.sum() < len(y):
            self.bias = 20.0 if len(y) and y[0] else -20.0
            return
        held = [np.flatnonzero(features(t)) for t in texts]
        checked = np.arange(len(y)) % 5 == 0
        counts = np.ones((2, 1 << BITS))
        for i in np.flatnonzero(~checked):
            counts[int(y[i]), held[i]] += 1
        ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        weights, bias = self._fit([(i, ratio[i]) for i in held], 2 * y - 1, np.flatnonzero(~checked), cost, epochs, seed)
        self.weights = (weights * ratio).astype(np.float32)
        margins = np.array([self.weights[i].sum() for i in held]) + bias
        self._calibrate(margins[checked], y[checked], bias, share)

    @staticmethod
    def _fit(rows: list, y: np.ndarray, used: np.ndarray, cost: float, epochs: int, seed: int) -> tuple[np.ndarray, float]:
        """Minimise the squared weights plus ``cost`` times the hinge losses, one dual variable at a time."""
        random = np.random.default_rng(seed)
        # Both labels weigh the same in total.
        limit = np.where(y > 0, cost * len(used) / 2 / (y[used] > 0).sum(), cost * len(used) / 2 / (y[used] < 0).sum())
        dual, weights, bias = np.zeros(len(y)), np.zeros(1 << BITS), 0.0
        norms = [max(1e-9, float(v @ v)) + 1 for _, v in rows]
        for _ in range(epochs):
            for i in random.permutation(used):
                at, values = rows[i]
                slack = y[i] * (weights[at] @ values + bias) - 1
                new = min(max(dual[i] - slack / norms[i], 0), limit[i])
                step = (new - dual[i]) * y[i]
                if step:
                    dual[i] = new
                    weights[at] += step * values
                    bias += step
        return weights, bias

    def _calibrate(self, margins: np.ndarray, y: np.ndarray, bias: float, share: float) -> None:
        """Fit a logistic curve to margins of texts held back, weighted to the ``share`` of label 1 among all labels."""
        weight = np.where(y > 0, share / max(1, y.sum()), (1 - share) / max(1, (1 - y).sum()))
        slope, shift = 1.0, 0.0
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
            error, curve = weight * (p - y), weight * np.maximum(p * (1 - p), 1e-6)
            grad = np.array([error @ margins + 1e-3 * (slope - 1), error.sum()])
            hess = np.array([[curve @ margins**2 + 1e-3, curve @ margins], [curve @ margins, curve.sum() + 1e-9]])
            step = np.linalg.solve(hess, grad)
            slope, shift = slope - np.clip(step[0], -1, 1), shift - np.clip(step[1], -1, 1)
        self.slope = max(slope, 1e-3)
        self.bias = self.slope * bias + shift

    def score(self, text: np.ndarray) -> float:
        margin = self.slope * float(features(text) @ self.weights) + self.bias
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def quality_scorer(docs: DataFrame, labels: DataFrame, rows: int = 2000, label: str = "quality", id_col: str = "doc_id", text_col: str = "text"):
    """Train on at most ``rows`` labelled documents of each label and return a function from a text column to its score.

    The score estimates the probability of label 1, from 0 to 1, from the text
    alone.  Null and empty texts get the score of a text without any n-gram.
    Without examples of both labels, every text gets the only label known, or 0.
    """
    share = labels.where(f"{label} IS NOT NULL").selectExpr(f"avg({label})").first()[0] or 0.0
    model = QualityModel(*labelled_sample(docs, labels, label, rows, id_col=id_col, text_col=text_col), share)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array([sent.value.score(t) for t in texts_of(text)], pa.float64())

    return score
