"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are weighted by TF-IDF over n-grams of their UTF-8 bytes, of up to four
bytes, where each run of other characters than letters is one blank.  The
weights follow the regularised leader with an elastic-net penalty, so most of
them stay zero, and a temperature fitted to texts held back makes the scores
honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starloom.llm.samples import labelled_sample
from starloom.llm.words import LOWER, texts_of

BITS = 15
UNKNOWN = "und"
LETTER = np.array([chr(b).isalpha() for b in range(128)] + [True] * 128)


def ngrams(text: np.ndarray, most: int = 4) -> np.ndarray:
    """How often a text holds each n-gram, by its number below ``2 ** BITS``."""
    letters = LETTER[text]
    text = np.where(letters, LOWER[text], 32)[letters | np.append(True, letters[:-1])].astype(np.uint32)
    code, found = np.zeros(len(text), np.uint32), []
    for n in range(min(most, len(text))):
        code = (code[: len(text) - n] << np.uint32(8)) | text[n:]
        found.append(((code + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.bincount(np.concatenate(found), minlength=1 << BITS) if found else np.zeros(1 << BITS, int)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n = np.zeros(1 << BITS, np.int64), 0
    for batch in batches:
        for text in texts_of(batch["text"]):
            held += ngrams(text) > 0
            n += 1
    at = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([np.append(at, -1), np.append(held[at], n)], ["ngram", "n"])


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """The log of all texts over those that hold each n-gram, counted over the whole table in one pass."""
    counts = texts.mapInArrow(_count_texts, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    rows = counts.toArrow()
    held = dict(zip(rows["ngram"].to_pylist(), rows["n"].to_pylist(), strict=True))
    total = held.pop(-1, 0)
    found = np.zeros(1 << BITS)
    found[list(held)] = list(held.values())
    return np.log((1 + total) / (1 + found)) + 0.1


class LanguageModel:
    """Weights of each n-gram for each language."""

    def __init__(self, texts: list[np.ndarray], labels: list[str], idf: np.ndarray, epochs: int = 3, seed: int = 2):
        self.languages, self.idf, self.heat = sorted(set(labels)), idf, 1.0
        self.weights = np.zeros((1 << BITS, len(self.languages)))
        y = np.array([self.languages.index(x) for x in labels], int)
        rows = []
        for text in texts:
            x = self._weigh(text)
            at = np.flatnonzero(x)
            rows.append((at, x[at]))
        checked = np.arange(len(y)) % 5 == 0
        self._fit(rows, y, np.flatnonzero(~checked), epochs, seed)
        logits = np.array([x @ self.weights[at] for (at, x), c in zip(rows, checked, strict=True) if c])
        if len(logits):
            heats = np.geomspace(0.05, 20, 60)
            losses = [-np.log(_softmax(logits / h)[np.arange(len(logits)), y[checked]] + 1e-12).mean() for h in heats]
            self.heat = float(heats[np.argmin(losses)])

    def _weigh(self, text: np.ndarray) -> np.ndarray:
        x = np.log1p(ngrams(text)) * self.idf
        return x / max(1e-9, np.sqrt(x @ x))

    def _fit(
        self, rows: list, y: np.ndarray, used: np.ndarray, epochs: int, seed: int,
        rate: float = 1.0, beta: float = 1.0, lasso: float = 0.01, ridge: float = 0.01,
    ) -> None:
        """Follow the regularised leader: each weight is solved from its summed gradients when it is needed."""
        random = np.random.default_rng(seed)
        pull, squares = np.zeros_like(self.weights), np.zeros_like(self.weights)

        def solve(at: np.ndarray | slice) -> np.ndarray:
            z = pull[at]
            return np.where(np.abs(z) <= lasso, 0, (np.sign(z) * lasso - z) / ((beta + np.sqrt(squares[at])) / rate + ridge))

        for _ in range(epochs):
            for i in random.permutation(used):
                at, x = rows[i]
                weights = solve(at)
                error = _softmax(x @ weights)
                error[y[i]] -= 1
                grad = x[:, None] * error
                more = squares[at] + grad**2
                pull[at] += grad - (np.sqrt(more) - np.sqrt(squares[at])) / rate * weights
                squares[at] = more
        self.weights = solve(slice(None))

    def predict(self, text: np.ndarray) -> tuple[str, float]:
        chances = _softmax(self._weigh(text) @ self.weights / self.heat)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def identify_languages(
    docs: DataFrame, known: DataFrame, rows: int = 800, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Predict the language of every text from examples in ``known``, a table of ids, texts and languages.

    At most ``rows`` texts of each language are used to fit the weights; n-gram
    frequencies are counted over all texts of ``known``.  Returns ``id_col,
    lang_pred, score`` with a row per input row: a language of ``known``, or
    ``und`` with the score 0 where the text is null or has no letter or nothing
    is known, and the estimated probability.  Only the named columns are read.
    """
    known = known.where(F.col(lang_col).isNotNull()).select(id_col, F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    texts, labels = labelled_sample(known, known, "lang", rows, id_col=id_col)
    has_letter: Column = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    if not labels:
        return docs.select(id_col, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(LanguageModel(texts, labels, inverse_frequencies(known.select("text"))))

    @arrow_udf("struct<lang:string,score:double>")
    def predict(text: pa.Array) -> pa.Array:
        return pa.array([sent.value.predict(t) for t in texts_of(text)], pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    found = docs.select(F.col(id_col), has_letter.alias("has_letter"), predict(F.col(text_col)).alias("found"))
    return found.select(
        id_col,
        F.when(F.col("has_letter"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("found.score")).otherwise(0.0).alias("score"),
    )
