"""Removing passages that repeat anywhere in a corpus, by relative Lempel-Ziv parsing.

The corpus is its own reference.  It is cut into overlapping phrases at places
that depend on the words alone, so equal passages are cut alike wherever they
stand, and the phrases are indexed in blocks by hash.  Each document is parsed
greedily against that index: a phrase whose every occurrence reads alike
extends the current factor by all of its windows, however many copies there
are.  Where occurrences of a phrase differ, a factor ends inside it, and each
window there is looked up by itself.  Windows found in both ways are exactly
those that occur more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import Spans, keyed_texts, signed, smallest_in_windows, texts_of, word_hashes

SEED_WORDS = 8
WINDOWS_AT_ONCE = 500_000
KEYS = ["id_key", "text_key"]


def _phrases(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cut a text into phrases: runs of windows that hold the same smallest seed.

    Returns each phrase's seed, hash, first window, number of windows, and
    whether the seed occurs in it twice, as only then can a window repeat
    within the phrase.
    """
    spans = Spans(words)
    seed_words = min(SEED_WORDS, window)
    seeds = spans.windows(seed_words)
    smallest = smallest_in_windows(seeds, window - seed_words + 1)
    starts = np.flatnonzero(np.diff(smallest, prepend=~smallest[:1]))
    ends = np.append(starts[1:], len(smallest))
    hashes = spans.hashes(starts, ends + window - 1)
    looped = np.zeros(len(starts), bool)
    ordered = np.sort(seeds)
    if (ordered[1:] == ordered[:-1]).any():
        order = np.argsort(seeds, kind="stable")
        low, high = (np.searchsorted(ordered, smallest[starts], side) for side in ("left", "right"))
        for i in np.flatnonzero(high - low > 1):
            at = order[low[i] : high[i]]
            looped[i] = np.count_nonzero((at >= starts[i]) & (at < ends[i] + window - seed_words)) > 1
    return smallest[starts], hashes, starts, ends - starts, looped


def _indexed(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text in enumerate(texts_of(batch["text"])):
                words = word_hashes(text)
                if len(words) >= window:
                    rows.append((i, _phrases(words, window)))
            if rows:
                at = np.repeat([i for i, _ in rows], [len(x[0]) for _, x in rows])
                seed, phrase, first, windows, looped = (np.concatenate(x) for x in zip(*(x for _, x in rows)))
                yield pa.RecordBatch.from_arrays(
                    [batch[k].take(pa.array(at)) for k in KEYS]
                    + [signed(seed), signed(phrase), first.astype(np.int32), windows.astype(np.int32), looped],
                    [*KEYS, "seed", "phrase", "first", "windows", "looped"],
                )

    return run


def _runs(column: pa.ListArray) -> Iterator[dict[str, np.ndarray] | None]:
    """The arrays of fields of each row of a column of lists of structs."""
    for row in column:
        fields = row.values
        yield None if fields is None else {
            f.name: fields.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(fields.type)
        }


def _starts(first: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Every window of some runs of windows."""
    before = np.cumsum(windows) - windows
    return np.repeat(first - before, windows) + np.arange(windows.sum())


def _doubtful(window: int):
    """Hashes of the windows at which factors end inside a phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, hashes, first, held = [], [], [], 0
            for i, (text, runs) in enumerate(zip(texts_of(batch["text"]), _runs(batch["found"]), strict=True)):
                part = ~runs["whole"].astype(bool)
                starts = _starts(runs["first"][part].astype(np.int64), runs["windows"][part])
                at.append(np.full(len(starts), i))
                hashes.append(signed(Spans(word_hashes(text)).hashes(starts, starts + window)))
                first.append(starts.astype(np.int32))
                held += len(starts)
                if held > WINDOWS_AT_ONCE or i + 1 == batch.num_rows:
                    keys = [batch[k].take(pa.array(np.concatenate(at))) for k in KEYS]
                    yield pa.RecordBatch.from_arrays(
                        [*keys, np.concatenate(hashes), np.concatenate(first)], [*KEYS, "hash", "first"]
                    )
                    at, hashes, first, held = [], [], [], 0

    return run


def _parsed(window: int, spans_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, gone, spans, kept = [], [], [], []
            columns = texts_of(batch["text"]), _runs(batch["found"]), batch["single"]
            for text, runs, single in zip(*columns, strict=True):
                words = text.tobytes().split()
                change = np.zeros(len(words) + 1, np.int64)
                if runs is not None:
                    whole = runs["whole"].astype(bool)
                    first = runs["first"][whole].astype(np.int64)
                    np.add.at(change, first, 1)
                    np.add.at(change, first + runs["windows"][whole] + window - 1, -1)
                if single.is_valid:
                    first = single.values.to_numpy().astype(np.int64)
                    np.add.at(change, first, 1)
                    np.add.at(change, first + window, -1)
                covered = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
                total.append(len(words))
                gone.append(int(covered.sum()))
                spans.append([{"first": a, "past": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(b" ".join(w for w, c in zip(words, covered.tolist(), strict=True) if not c) if len(edges) else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(spans, spans_type), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "removed", "kept_text"],
            )

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a passage of ``window`` words found more than once.

    Words are runs of characters other than blank, tab and line breaks.  A
    window of consecutive words of one document counts as repeated if the same
    words also start anywhere else, in another document or in the same one, so
    every copy of a passage goes, the first one too.  Windows are judged on the
    input, not on what earlier removals leave.

    Returns ``id_col, n_words, n_removed, removed, kept_text`` with a row per
    input row; ``removed`` lists the spans of words removed, first and past the
    last, counted from 0.  A null text has no words and gives an empty text;
    texts shorter than a window stay whole.  Rows that repeat an id and its
    text are copies of each other.  Only the two named columns are read.
    """
    phrases = keyed_texts(docs, id_col, text_col).mapInArrow(
        _indexed(window),
        "id_key long, text_key long, seed long, phrase long, first int, windows int, looped boolean",
    )
    index = phrases.groupBy("seed").agg(
        F.count("*").alias("n"), F.min("phrase").alias("low"), F.max("phrase").alias("high"), F.max("looped").alias("loops")
    )
    index = index.where("n > 1 OR loops").select("seed", (F.expr("low = high AND NOT loops")).alias("whole"))
    found = phrases.join(index, "seed").groupBy(*KEYS).agg(F.collect_list(F.struct("first", "windows", "whole")).alias("found"))
    rows = docs.select(
        F.xxhash64(id_col).alias("id_key"), F.xxhash64(text_col).alias("text_key"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )
    marked = rows.join(found, KEYS, "left")
    doubtful = marked.where(F.exists("found", lambda x: ~x["whole"])).select(*KEYS, "id", "text", "found")
    doubtful = doubtful.mapInArrow(_doubtful(window), "id_key long, text_key long, hash long, first int")
    repeated = doubtful.groupBy("hash").count().where("count > 1").select("hash")
    single = doubtful.join(repeated, "hash").groupBy(*KEYS).agg(F.collect_list("first").alias("single"))
    id_type = docs.schema[id_col].dataType.simpleString()
    span = pa.list_(pa.struct([("first", pa.int32()), ("past", pa.int32())]))
    parsed = marked.join(single, KEYS, "left").select("id", "text", "found", "single").mapInArrow(
        _parsed(window, span),
        f"id {id_type}, n_words long, n_removed long, removed array<struct<first:int,past:int>>, kept_text string",
    )
    return parsed.withColumnRenamed("id", id_col)
