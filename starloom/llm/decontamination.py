"""Finding benchmark passages in training documents by spaced-seed hashing.

A mask marks the positions of a short window of words that are hashed; the
others may differ.  The masks are chosen so that a passage always gives an equal
hash under one of them, whichever of its words were replaced.  Hashes of all
windows of the benchmark are looked up for every window of every document.
Where enough words near a hit are equal, the overlap is compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starloom.llm.words import LETTERS, mix, texts_of, word_hashes

HITS_AT_ONCE = 50_000
BYTES_AT_ONCE = 16_000_000
FOUND = pa.list_(pa.struct([("item_id", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("similarity", pa.float64())]))
FOUND_SQL = "array<struct<item_id:{},first_word:int,n_words:int,similarity:double>>"


def _masked(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of every window of a text under one mask."""
    count = max(0, len(words) - len(mask) + 1)
    total = np.full(count, int(mask, 2), np.uint64)
    for i in (i for i, used in enumerate(mask) if used == "1"):
        total += words[i : i + count] * np.uint64(0x9E3779B97F4A7C15 * (2 * i + 3) % 2**64)
    return mix(total)


def masks_for(shortest: int, longest: int, least: float) -> tuple[str, ...]:
    """Masks of which one hits every stretch of ``shortest`` to ``longest`` words with a share of ``least`` equal; 1 marks a hashed word.

    Replaced words cut a stretch into runs of equal words.  The longest run has
    at least the mean length, rounded up.  If it is no longer than an exact
    mean, all runs are that long and one replaced word apart.
    """
    lengths = np.arange(shortest, longest + 1)
    equal = -(-lengths * round(least * 1000) // 1000)
    runs = lengths - equal + 1
    sure = -(-equal // runs)
    run = max(1, int(sure.min()))
    tight = sure == run
    if ((equal == run * runs) & (runs > 1))[tight].all():
        return "1" * (run + 1), "1" * run + "01"
    return ("1" * run,)


class SeedIndex:
    """The hashed windows of some benchmark items."""

    def __init__(self, texts: list[np.ndarray], least_words: int, least: float):
        self.items = [word_hashes(t, LETTERS, lower=True) for t in texts]
        self.least_words, self.least = least_words, least
        self.sizes = np.array([len(w) for w in self.items], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.words = np.concatenate([np.zeros(0, np.uint64), *self.items])
        masks = {n: masks_for(min(least_words, n), n, least) for n in set(self.sizes.tolist()) if n}
        self.masks = sorted({m for some in masks.values() for m in some})
        hashes, items, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, words in enumerate(self.items):
            for mask in masks.get(len(words), ()):
                hashes.append(_masked(words, mask))
                places.append(np.arange(len(hashes[-1])))
                items.append(np.full(len(hashes[-1]), i))
        order = np.argsort(np.concatenate(hashes))
        self.hashes, self.at, self.places = (np.concatenate(x)[order] for x in (hashes, items, places))
        self.shift = np.uint64(64 - max(16, len(order).bit_length() + 5))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)  # a quick test before the exact one
        self.seen[self.hashes >> self.shift] = True

    def overlaps(self, text: np.ndarray) -> dict[int, tuple[int, int, float]]:
        """For each item found in a text, the first word, length and share of equal words of its longest overlap."""
        words = word_hashes(text, LETTERS, lower=True)
        tries: set[tuple[int, int]] = set()
        for mask in self.masks:
            hashes = _masked(words, mask)
            likely = np.flatnonzero(self.seen[hashes >> self.shift])
            low, high = (np.searchsorted(self.hashes, hashes[likely], side) for side in ("left", "right"))
            ends = np.cumsum(high - low)
            for first in range(0, int(ends[-1]) if len(ends) else 0, HITS_AT_ONCE):
                hit = np.arange(first, min(first + HITS_AT_ONCE, int(ends[-1])))
                window = np.searchsorted(ends, hit, side="right")
                entry = high[window] - ends[window] + hit
                tries |= self._promising(words, likely[window], self.at[entry], self.places[entry])
        best: dict[int, tuple[int, int, float]] = {}
        for item, shift in sorted(tries):
            found = self._longest(words, self.items[item], shift)
            if found and (item not in best or found[1] > best[item][1]):
                best[item] = found
        return best

    def _promising(self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, places: np.ndarray) -> set[tuple[int, int]]:
        """Items and the words they are laid at, for hits with enough equal words around them.

        A quotation of twice the least length or more has a shorter one in it, so no word further away counts.
        """
        sizes = self.sizes[items]
        equal = np.zeros(len(items), np.int64)
        for step in range(2 - 2 * self.least_words, 2 * self.least_words - 1):
            at, place = starts + step, places + step
            inside = (at >= 0) & (at < len(words)) & (place >= 0) & (place < sizes)
            equal[inside] += words[at[inside]] == self.words[(self.begins[items] + place)[inside]]
        enough = equal * 1000 >= np.minimum(self.least_words, sizes) * round(self.least * 1000)
        return set(zip(items[enough].tolist(), (starts - places)[enough].tolist(), strict=True))

    def _longest(self, words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, float] | None:
        """The longest stretch, with the item laid at word ``shift``, in which the share of equal words is high enough."""
        first, past = max(0, shift), min(len(words), shift + len(item))
        equal = words[first:past] == item[first - shift : past - shift]
        gain = np.append(0, np.cumsum(equal * 1000 - round(self.least * 1000)))
        # A stretch qualifies if the gain at its end is not below that at its start.
        lowest = np.minimum.accumulate(gain)
        highest = np.maximum.accumulate(gain[::-1])[::-1]
        ends = np.searchsorted(-highest, -lowest, side="right") - 1
        start = int(np.argmax(ends - np.arange(len(gain))))
        length = int(ends[start]) - start
        if length < min(self.least_words, len(item)):
            return None
        return first + start, length, float(equal[start : start + length].mean())


def _item_blocks(items: DataFrame, id_col: str, text_col: str):
    """The benchmark's ids and texts in blocks of about ``BYTES_AT_ONCE`` bytes."""
    size = items.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = size // BYTES_AT_ONCE + 1
    rows = items.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    for block in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()


def _finder(sent: Broadcast) -> Callable[[Column], Column]:
    @arrow_udf(FOUND_SQL.format("string"))
    def find(text: pa.Array) -> pa.Array:
        ids, index = sent.value
        return pa.array([[(ids[i], *found) for i, found in index.overlaps(t).items()] for t in texts_of(text)], FOUND)

    return find


def _finders(items: DataFrame, least_words: int, least: float, item_id_col: str, text_col: str) -> Iterator[Callable[[Column], Column]]:
    """For each block of the benchmark, a function from a text column to the overlaps found."""
    for block in _item_blocks(items, item_id_col, text_col):
        ids = [None if r["id"] is None else str(r["id"]) for r in block]
        index = SeedIndex([np.frombuffer(r["text"].encode(), np.uint8) for r in block], least_words, least)
        yield _finder(items.sparkSession.sparkContext.broadcast((ids, index)))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    least_words: int = 12,
    least: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every benchmark item that a document quotes, with the place of the longest quotation.

    A quotation is a stretch of at least ``least_words`` words, or the whole
    item if that is shorter, in which at least ``least`` of the words equal the
    item's; other words may be replaced but not added or left out.  Words are
    runs of letters and digits, with A to Z lower-cased.

    Returns ``id_col, item_id, first_word, n_words, similarity`` with a row for
    each row of ``docs`` and item found in it; clean documents have none.  Null
    and empty texts, and items without words, match nothing.  Only the named
    columns are read.

    The benchmark is sent to all tasks in blocks of about 16 MB of text, each
    of which is held against all documents, so its size is not limited.
    """
    kind = items.schema[item_id_col].dataType.simpleString()
    parts = [
        docs.select(F.col(id_col), find(F.col(text_col)).cast(FOUND_SQL.format(kind)).alias("found"))
        for find in _finders(items, least_words, least, item_id_col, item_text_col)
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.select(F.col(id_col), F.inline("found"))


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    least_words: int = 12,
    least: float = 0.8,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs``, with all columns, that quote no benchmark item; see ``find_leaks``."""
    for find in _finders(items, least_words, least, item_id_col, item_text_col):
        docs = docs.where(F.size(find(F.col(text_col))) == 0)
    return docs
