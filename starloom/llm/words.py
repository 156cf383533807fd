"""Words of UTF-8 texts as 64-bit hashes, computed with numpy inside Arrow batches.

A text is one array of bytes.  Its words are runs of bytes that belong to a
character class, and a span of words is hashed from prefix sums, so hashing
every window of a text costs the same as hashing every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)

#: Bytes of words that end only at blanks.
ANY_BUT_SPACE = np.ones(256, bool)
ANY_BUT_SPACE[SPACES] = False
#: Bytes of words made of letters and digits; every byte of a non-ASCII character counts as a letter.
LETTERS = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])
LETTERS[0x80:] = True
#: Lower-cases A to Z.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for every ``i`` below ``size``; kept and doubled as texts get longer."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        full = np.full(1 << max(12, size.bit_length()), base, np.uint64)
        full[0] = 1
        table = _powers[base] = np.multiply.accumulate(full)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the well-mixed high bits of products over the whole integers, in place."""
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class Spans:
    """Hashes of any spans of one sequence of positive integers, equal for equal spans."""

    def __init__(self, values: np.ndarray):
        weighted = values.astype(np.uint64) * _power_table(_BASE, len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(weighted, out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _power_table(_INVERSE, len(self.sums))[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` values."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * _power_table(_INVERSE, len(self.sums))[:count])


def word_bounds(text: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of every run of ``letters`` in a text."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = letters[text]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(text: np.ndarray, letters: np.ndarray = ANY_BUT_SPACE, lower: bool = False) -> np.ndarray:
    """The hash of every word of a text."""
    starts, ends = word_bounds(text, letters)
    return Spans((LOWER[text] if lower else text).astype(np.uint64) + np.uint64(1)).hashes(starts, ends)


def smallest_in_windows(values: np.ndarray, length: int) -> np.ndarray:
    """The minimum of every window of ``length`` values, by doubling."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def texts_of(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of every text of an Arrow column, without copying them; null counts as empty."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return (data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))


def signed(values: np.ndarray) -> np.ndarray:
    """Hashes as Spark's ``bigint``."""
    return values.view(np.int64)


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_key, text_key, text`` of every row, to join results back to rows.

    The keys are hashes of the id and the text, never null; together they tell
    rows apart even where ids repeat or are missing, and rows that are equal in
    both get equal results.
    """
    return docs.select(
        F.xxhash64(id_col).alias("id_key"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")
    )


def learns(id_col: str = "doc_id", folds: int = 5) -> Column:
    """True for rows that models may learn from; one fold in ``folds``, by the id's checksum, is held out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds != 0
