"""Toxicity of whole texts by a convolutional classifier over hashed word embeddings.

A word's embedding is the sum of two learned vectors, one for the word and one
for its beginning, so inflected forms share what was learned.  Filters of
several widths slide over the text, and the strongest response of each, anywhere
in the text, enters a logistic output.  The network is trained with numpy.  The
threshold is then set apart for each language, which is guessed from the text's
function words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starloom.llm.samples import labelled_sample
from starloom.llm.words import LETTERS, LOWER, Spans, texts_of, word_bounds

BITS = 15
BEGINNING = 4
SIZE = 12
WIDTHS = (1, 2, 3)
FILTERS = 6
LEAST_TEXTS = 4
#: Frequent function words of English, German, French and Spanish; a text belongs to the language whose words it holds most.
FUNCTION_WORDS = (
    "the and of to in is that with for by",
    "der die und das den von ist mit auf ein",
    "le les des et est dans pour une du sur",
    "el los las y en que por con una del",
)


def word_ids(text: np.ndarray) -> np.ndarray:
    """Two numbers for each word of a text: of the whole word, and of its first bytes."""
    starts, ends = word_bounds(text, LETTERS)
    spans = Spans(LOWER[text].astype(np.uint64) + np.uint64(1))
    shift = np.uint64(64 - BITS)
    whole = spans.hashes(starts, ends) >> shift
    beginning = spans.hashes(starts, np.minimum(ends, starts + BEGINNING)) >> shift
    return np.stack([whole, beginning + np.uint64(1 << BITS)]).astype(np.int32)


def _language_votes() -> np.ndarray:
    votes = np.zeros((2 << BITS, len(FUNCTION_WORDS)), np.float32)
    for i, words in enumerate(FUNCTION_WORDS):
        votes[word_ids(np.frombuffer(words.encode(), np.uint8))[0], i] = 1
    return votes


class ToxicityModel:
    """Embeddings, filters and thresholds; ``score`` is 0.5 exactly at a language's threshold."""

    def __init__(self, texts: list[np.ndarray], labels: list[int], epochs: int = 2, rate: float = 0.1, seed: int = 3):
        random = np.random.default_rng(seed)
        self.votes = _language_votes()
        self.offsets = [(w, o) for w in WIDTHS for o in range(w)]
        self.embedding = np.zeros((2 << BITS, SIZE), np.float32)
        self.filters = random.normal(0, 0.3, (len(self.offsets), SIZE, FILTERS)).astype(np.float32)
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.output = np.full(len(WIDTHS) * FILTERS, 0.3, np.float32)
        self.base, self.cuts = 0.0, np.zeros(len(FUNCTION_WORDS), np.float32)
        y = np.array(labels, np.float32)
        if not 0 < y.sum() < len(y):
            self.base = 20.0 if len(y) and y[0] else -20.0  # nothing to tell apart
            self.output[:] = 0
            self.table = self._table()
            return
        ids = [word_ids(t) for t in texts]
        self._start(ids, y, random)
        checked = np.arange(len(y)) % 5 == 0  # for the thresholds
        self._train(ids, y, np.flatnonzero(~checked), epochs, rate, random)
        self.table = self._table()
        logits = np.array([self.logit(i) for i in ids])
        self._calibrate(logits, y, checked, np.array([self.language(i) for i in ids]))

    def _start(self, ids: list[np.ndarray], y: np.ndarray, random: np.random.Generator) -> None:
        """Give words seen in enough texts a small random vector that leans to the label they go with."""
        seen = np.zeros((2, 2 << BITS))
        for i, label in zip(ids, y.astype(int), strict=True):
            seen[label, np.unique(i)] += 1
        known = seen.sum(0) >= LEAST_TEXTS
        self.known = known
        odds = np.log((seen[1] + 1) / (y.sum() + 2)) - np.log((seen[0] + 1) / (len(y) - y.sum() + 2))
        self.embedding[known] = random.normal(0, 0.05, (known.sum(), SIZE))
        self.embedding[known, 0] = odds[known] / 2
        self.filters[:, 0] = np.abs(self.filters[:, 0]) + 0.3

    def _train(self, ids: list[np.ndarray], y: np.ndarray, rows: np.ndarray, epochs: int, rate: float, random) -> None:
        """Stochastic gradient descent with a step size of its own for every parameter."""
        parts = [self.embedding, self.filters, self.bias, self.output]
        sums = [np.full_like(p, 1e-2) for p in parts]
        n_filters = np.arange(FILTERS)
        for _ in range(epochs):
            for r in random.permutation(rows):
                own = ids[r]
                if own.shape[1] == 0:
                    continue
                best, at = self._respond(own)
                active = np.maximum(best, 0)
                error = 1 / (1 + np.exp(-(active @ self.output + self.base))) - y[r]
                back = error * self.output * (best > 0)
                grads = [None, np.zeros_like(self.filters), back, error * active]
                touched, vectors = [], []
                for k, (width, offset) in enumerate(self.offsets):
                    f = WIDTHS.index(width) * FILTERS + n_filters
                    place = at[f] + offset
                    inside = place < own.shape[1]
                    words = own[:, np.minimum(place, own.shape[1] - 1)]
                    x = self.embedding[words].sum(0) * inside[:, None]
                    grads[1][k] = (x * back[f][:, None]).T
                    use = inside & (back[f] != 0)
                    for half in words:
                        touched.append(half[use])
                        vectors.append((self.filters[k] * back[f]).T[use])
                for p, s, g in list(zip(parts, sums, grads, strict=True))[1:]:
                    s += g * g
                    p -= rate * g / np.sqrt(s)
                touched, vectors = np.concatenate(touched), np.concatenate(vectors)
                use = self.known[touched]
                words, where = np.unique(touched[use], return_inverse=True)
                g = np.zeros((len(words), SIZE), np.float32)
                np.add.at(g, where, vectors[use])
                sums[0][words] += g * g
                self.embedding[words] -= rate * g / np.sqrt(sums[0][words])
                self.base -= 0.01 * rate * error

    def _respond(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response and where it starts, from the embeddings as they are."""
        x = self.embedding[ids].sum(0)
        return self._pool([x @ f for f in self.filters])

    def _pool(self, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        best, at = [], []
        for i, width in enumerate(WIDTHS):
            response = parts[self.offsets.index((width, 0))].copy()
            for offset in range(1, width):
                part = parts[self.offsets.index((width, offset))]
                response[: len(response) - offset] += part[offset:]
            at.append(response.argmax(0))
            best.append(response[at[-1], np.arange(FILTERS)] + self.bias[i * FILTERS : (i + 1) * FILTERS])
        return np.concatenate(best), np.concatenate(at)

    def _table(self) -> np.ndarray:
        """What each word adds to each filter at each offset, so scoring needs no products."""
        return np.concatenate([self.embedding @ f for f in self.filters], axis=1)

    def logit(self, ids: np.ndarray) -> float:
        if ids.shape[1] == 0:
            return self.base
        x = self.table[ids[0]] + self.table[ids[1]]
        best, _ = self._pool(np.split(x, len(self.offsets), axis=1))
        return float(np.maximum(best, 0) @ self.output + self.base)

    def language(self, ids: np.ndarray) -> int:
        return int(self.votes[ids[0]].sum(0).argmax())

    def _calibrate(self, logits: np.ndarray, y: np.ndarray, checked: np.ndarray, language: np.ndarray) -> None:
        """Put each language's threshold where fewest of the texts that were held back are misjudged."""

        def cut(rows: np.ndarray) -> float:
            order = rows[np.argsort(logits[rows])]
            wrong = np.append(0, np.cumsum(y[order])) + np.append(np.cumsum((1 - y[order])[::-1])[::-1], 0)
            least = np.flatnonzero(wrong == wrong.min())
            middle = int(least[len(least) // 2])
            edges = np.concatenate([[logits[order[0]] - 1], logits[order], [logits[order[-1]] + 1]])
            return float((edges[middle] + edges[middle + 1]) / 2)

        self.cuts[:] = cut(np.flatnonzero(checked))
        for i in range(len(self.cuts)):
            rows = np.flatnonzero(checked & (language == i))
            if 20 <= y[rows].sum() <= len(rows) - 20:
                self.cuts[i] = cut(rows)

    def score(self, text: np.ndarray) -> float:
        ids = word_ids(text)
        return float(1 / (1 + np.exp(np.clip(self.cuts[self.language(ids)] - self.logit(ids), -30, 30))))


def toxicity_scorer(docs: DataFrame, labels: DataFrame, rows: int = 3000, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text"):
    """Train on at most ``rows`` labelled documents of each label and return a function from a text column to its score.

    The score lies between 0 and 1, and texts of 0.5 or more count as toxic.
    It depends on the text alone.  Null and empty texts get the score of a text
    without any word.  Without examples of both labels, every text gets the
    only label known, or 0.
    """
    model = ToxicityModel(*labelled_sample(docs, labels, label, rows, id_col=id_col, text_col=text_col))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array([sent.value.score(t) for t in texts_of(text)], pa.float64())

    return score
