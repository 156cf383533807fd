"""Compressing vectors to short codes: one codebook per part of the vector, fitted by dual-tree Lloyd rounds.

Vectors are made integers and cut into equal parts, and every part is replaced
by the number of its nearest codebook entry.  Lloyd rounds improve the entries:
assign every part to its nearest entry, then move each entry to the mean of its
parts.  All arithmetic is on integers, so results are exact and the same for any
split of the rows into tasks.

Rows are packed into blocks once.  In a block, the parts of each position form a
binary tree that halves them along their widest side, with the bounding box and
the sum of every node.  In a round, the codebook forms a tree as well.  Pairs of
a part node and an entry node are split further and further; a pair is dropped
once its boxes are further apart than another entry node can be.  A part node
left with a single entry goes to it as a whole, by its stored sum.  Only parts in
leaves that several entries may win are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import work_folder

BLOCK = 2048  # vectors in a block
LEAF = 16  # parts in a leaf, at most twice as many
LIMIT = 1 << 24  # integers beyond are cut to this size, so squared distances fit 64 bits

BLOCK_SCHEMA = "ids binary, id_nulls binary, labels binary, label_nulls binary, points binary, places binary, low binary, high binary, sums binary"


class Forest(NamedTuple):
    """One tree over the parts of each position; node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    ``points`` holds the parts in tree order and ``places`` their rows in the
    block.  Nodes of a level share the points out evenly, in order.
    """

    points: np.ndarray  # position, point, component
    places: np.ndarray  # position, point
    low: np.ndarray  # position, node, component
    high: np.ndarray
    sums: np.ndarray


def node_starts(points: int, level: int) -> np.ndarray:
    """The first point of every node of a level, and the end of the last one."""
    return (np.arange((1 << level) + 1, dtype=np.int64) * points) >> level


def grow(parts: np.ndarray) -> Forest:
    """Build the trees for parts given by position, row and component."""
    positions, count, size = parts.shape
    levels = max(0, (count // LEAF).bit_length() - 1)
    places = np.tile(np.arange(count), (positions, 1))
    low, high, sums = [], [], []
    for level in range(levels + 1):
        starts = node_starts(count, level)
        low.append(np.minimum.reduceat(parts, starts[:-1], axis=1))
        high.append(np.maximum.reduceat(parts, starts[:-1], axis=1))
        sums.append(np.add.reduceat(parts, starts[:-1], axis=1))
        if level < levels:
            node = np.repeat(np.arange(1 << level), np.diff(starts))
            widest = (high[-1] - low[-1]).argmax(axis=2)[:, node, None]
            along = np.take_along_axis(parts, widest, axis=2)[:, :, 0]
            order = np.argsort(along + node * (4 * LIMIT), axis=1, kind="stable")
            parts = np.take_along_axis(parts, order[:, :, None], axis=1)
            places = np.take_along_axis(places, order, axis=1)
    return Forest(parts, places, *(np.concatenate(x, axis=1) for x in (low, high, sums)))


def entry_levels(book: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A tree over the entries of one codebook: per level, the entry numbers of each node and its box.

    The last level has one entry per node.
    """
    nodes = [np.arange(len(book))]
    levels = []
    while True:
        levels.append((nodes, np.array([book[n].min(axis=0) for n in nodes]), np.array([book[n].max(axis=0) for n in nodes])))
        if all(len(n) == 1 for n in nodes):
            return levels
        halves = []
        for n in nodes:
            side = np.ptp(book[n], axis=0).argmax()
            n = n[np.argsort(book[n][:, side], kind="stable")]
            halves += [n[: len(n) // 2], n[len(n) // 2 :]] if len(n) > 1 else [n]
        nodes = halves


def _children(nodes: list[np.ndarray], below: list[np.ndarray]) -> list[np.ndarray]:
    """For each entry node, the nodes of the next level that hold its entries."""
    first = {int(e): i for i, n in enumerate(below) for e in n}
    return [np.unique([first[int(e)] for e in n]) for n in nodes]


def assign(forest: Forest, position: int, book: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The nearest entry of every part of a position, in tree order, ties going to the lower entry.

    Also returns what to add to the entries' sums: entries, sums and counts.
    """
    points, low, high, sums = (x[position] for x in (forest.points, forest.low, forest.high, forest.sums))
    count = len(points)
    depth = (len(low) + 1).bit_length() - 2
    entries = entry_levels(book)
    nearest = np.zeros(count, np.int64)
    added = []

    node, other, level, at = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0
    while len(node):
        _, book_low, book_high = entries[at]
        place = node + (1 << level) - 1
        apart = np.maximum(0, np.maximum(low[place] - book_high[other], book_low[other] - high[place]))
        reach = np.maximum(high[place] - book_low[other], book_high[other] - low[place])
        least, most = (apart * apart).sum(axis=1), (reach * reach).sum(axis=1)
        first = np.flatnonzero(np.diff(node, prepend=-1))
        runs = np.diff(first, append=len(node))
        kept = least <= np.repeat(np.minimum.reduceat(most, first), runs)
        node, other = node[kept], other[kept]
        first = np.flatnonzero(np.diff(node, prepend=-1))
        runs = np.diff(first, append=len(node))
        starts = node_starts(count, level)

        if at == len(entries) - 1:
            alone = first[runs == 1]
            winner = np.array([n[0] for n in entries[at][0]])[other[alone]]
            for n, e in zip(node[alone].tolist(), winner.tolist(), strict=True):
                nearest[starts[n] : starts[n + 1]] = e
            added.append((winner, sums[node[alone] + (1 << level) - 1], np.diff(starts)[node[alone]]))
            unsure = np.repeat(runs > 1, runs)
            node, other = node[unsure], other[unsure]
            if level == depth:
                break
        if at < len(entries) - 1:
            below = _children(entries[at][0], entries[at + 1][0])
            fan = np.array([len(b) for b in below])
            node, other = np.repeat(node, fan[other]), np.concatenate([below[o] for o in other.tolist()] or [other])
            at += 1
        if level < depth:
            order = np.argsort(np.concatenate([2 * node, 2 * node + 1]), kind="stable")
            node, other = np.concatenate([2 * node, 2 * node + 1])[order], np.concatenate([other, other])[order]
            level += 1

    if len(node):  # leaves that several entries may win
        numbers = np.array([n[0] for n in entries[-1][0]])[other]
        starts = node_starts(count, depth)
        allowed = np.zeros((1 << depth, len(book)), bool)
        allowed[node, numbers] = True
        leaf = np.unique(node)
        sizes = np.diff(starts)[leaf]
        point = np.repeat(starts[leaf] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        gaps = points[point][:, None, :] - book[None]
        squared = np.where(allowed[np.repeat(leaf, sizes)], (gaps * gaps).sum(axis=2), np.iinfo(np.int64).max)
        nearest[point] = squared.argmin(axis=1)
        added.append((nearest[point], points[point], np.ones(len(point), np.int64)))
    return nearest, added


def _pack(parts: int, size: int):
    """Vectors to blocks of integer parts with their trees."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                block = batch.slice(start, BLOCK)
                lists = block["vector"]
                lengths = np.diff(np.asarray(lists.offsets))
                values = np.floor(np.asarray(lists.flatten()) * 4096.0).clip(-LIMIT, LIMIT)
                whole = np.zeros((len(block), parts * size), np.int64)
                whole[np.arange(parts * size) < lengths[:, None]] = values
                forest = grow(np.ascontiguousarray(whole.reshape(len(block), parts, size).transpose(1, 0, 2)))
                columns = []
                for name in ("id", "label"):
                    columns += [np.asarray(block[name].fill_null(0)), np.asarray(block[name].is_null())]
                narrow = (forest.points, forest.places, forest.low, forest.high)
                columns += [*(x.astype(np.int32) for x in narrow), forest.sums]
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], BLOCK_SCHEMA.replace(" binary", "").split(", "))

    return run


def _forests(batch: pa.RecordBatch, parts: int, size: int) -> Iterator[tuple[dict[str, np.ndarray], Forest]]:
    """The ids and labels of each stored block, and its trees."""
    kinds = {"ids": np.int64, "id_nulls": bool, "labels": np.int64, "label_nulls": bool}
    for row in batch.to_pylist():
        narrow = {k: np.frombuffer(row[k], np.int32).astype(np.int64) for k in ("points", "places", "low", "high")}
        points = narrow["points"].reshape(parts, -1, size)
        boxes = (x.reshape(parts, -1, size) for x in (narrow["low"], narrow["high"], np.frombuffer(row["sums"], np.int64)))
        yield {k: np.frombuffer(row[k], t) for k, t in kinds.items()}, Forest(points, narrow["places"].reshape(parts, -1), *boxes)


def _moved(books: np.ndarray):
    """Per task: the sum and number of the parts that each entry wins."""
    parts, entries, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, forest in _forests(batch, parts, size):
                for p in range(parts):
                    for won, values, number in assign(forest, p, books[p])[1]:
                        np.add.at(sums[p], won, values)
                        np.add.at(counts[p], won, number)
        p, e = np.nonzero(counts)
        values = pa.array(list(sums[p, e]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(p), pa.array(e), pa.array(counts[p, e]), values], ["part", "entry", "n", "sums"])

    return run


def _coded(books: np.ndarray):
    """The code and squared distance of every vector."""
    parts, _, size = books.shape
    digits = np.array([f"{i:02x}" for i in range(256)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, forest in _forests(batch, parts, size):
                codes = np.empty((len(rows["ids"]), parts), np.int64)
                error = np.zeros(len(rows["ids"]), np.int64)
                for p in range(parts):
                    nearest, _ = assign(forest, p, books[p])
                    codes[forest.places[p], p] = nearest
                    gaps = forest.points[p] - books[p][nearest]
                    error[forest.places[p]] += (gaps * gaps).sum(axis=1)
                ids = pa.array(rows["ids"], mask=rows["id_nulls"])
                labels = pa.array(rows["labels"], mask=rows["label_nulls"])
                texts = pa.array(["".join(c) for c in digits[codes].tolist()])
                yield pa.RecordBatch.from_arrays([ids, labels, texts, pa.array(error)], ["id", "label", "code", "error"])

    return run


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, list[list[list[int]]]]:
    """Fit a codebook of at most 256 ``entries`` for each of the ``parts`` of all vectors, and code every vector.

    A component x becomes the integer floor(4096 x).  A codebook starts as that
    part of the vectors with the smallest ids.  A nearest entry has the least
    squared distance, ties going to the lower one; entries then move to the mean
    of their parts, rounded down, and unused ones stay.

    Returns the coded vectors, ``id_col, label_col, code, error``, and the
    codebooks by part, entry and component.  ``code`` has two hexadecimal digits
    per part, and ``error`` is the squared distance between vector and entries.

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors count as padded with zeros, as do all if their length isn't
    a multiple of ``parts``.  Components over 4,096 count as 4,096.  Null ids are
    larger than any other; vectors with equal ids start in the order of their
    components.  Ids and labels are integers.  With fewer vectors than
    ``entries``, there are as many entries as vectors; without any, the codebooks
    are empty and no row is returned.

    Only the codebooks and their sums, of fixed size, pass through the driver.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "vector-codes")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    length = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    size = max(1, -(-length // parts))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = np.zeros((parts, len(first), size), np.int64)
    for e, row in enumerate(first):
        whole = np.zeros(parts * size, np.int64)
        whole[: len(row.vector)] = np.floor(np.array(row.vector) * 4096.0).clip(-LIMIT, LIMIT)
        books[:, e] = whole.reshape(parts, size)

    coded_schema = "id long, label long, code string, error long"
    if not first:
        coded = spark.createDataFrame([], coded_schema)
    else:
        rows.mapInArrow(_pack(parts, size), BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")
        blocks = spark.read.parquet(f"{folder}/blocks")
        for _ in range(rounds):
            won = blocks.mapInArrow(_moved(books), "part long, entry long, n long, sums array<long>")
            totals = won.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
            books = books.copy()
            for r in totals.collect():  # a row per entry
                books[r.part, r.entry] = [s // r.n for s in r.sums]
        blocks.mapInArrow(_coded(books), coded_schema).write.parquet(f"{folder}/codes")
        coded = spark.read.parquet(f"{folder}/codes")
    return coded.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error"), books.tolist()


def codebook_digest(books: list[list[list[int]]]) -> str:
    """The SHA-256 of all components as decimal numbers, joined by commas, by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()


def with_label_errors(coded: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all vectors with the same label; vectors without one are together.

    The sum is null if it is too large for 64 bits.
    """
    totals = coded.groupBy(F.col(label_col).alias("same")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(totals, F.col(label_col).eqNullSafe(F.col("same")), "left").drop("same")
