"""Grouping near-duplicate documents by Order MinHash and banded alignment.

A document is its sequence of shingles of five words, each labelled with how
often it occurred before, so repeats count.  A sketch takes the few shingles
that a random order puts first and hashes them in the order of the text, so two
documents share it only if they hold those shingles in the same order.
Documents that share any of several sketches are candidates.  Aligning their
shingles decides.

A sketch may be shared by a third of all documents, so candidates are never
paired with each other at once.  In every round, each sketch has a new leader: of
the documents that share it, the one that shares most sketches with others, as an
original does with its edited copies.  Every other document is compared with one
leader that is not yet in its class.  After a few rounds the large classes have
formed.

Some sketches are then still shared by several classes, mostly because their
texts have a passage in common.  For these documents, shingles are ranked by how
many of them hold each.  Two texts that are alike enough must share one of their
rarest shingles, so every pair of different classes that does is aligned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import LETTERS, Spans, mix, signed, texts_of, word_hashes
from starloom.session import work_folder


def shingles(text: np.ndarray, length: int) -> np.ndarray:
    """The labelled shingles of a text in order; all of its words make one if there are fewer than ``length``.

    Words are runs of letters and digits, with A to Z lower-cased.
    """
    words = word_hashes(text, LETTERS, lower=True)
    found = Spans(words).windows(min(length, len(words))) if len(words) else words
    ordered = np.sort(found)
    if (ordered[1:] == ordered[:-1]).any():
        order = np.argsort(found, kind="stable")
        firsts = np.searchsorted(ordered, ordered)
        label = np.empty(len(found), np.uint64)
        label[order] = np.arange(len(found)) - firsts
        found = mix(found + label * np.uint64(0x9E3779B97F4A7C15))
    return found


def sketches(found: np.ndarray, count: int, picks: int) -> np.ndarray:
    """``count`` hashes, each of the ``picks`` shingles that one random order puts first, in the order of the text."""
    picks = min(picks, len(found))
    salts = mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
    first = []
    for some in np.array_split(salts, min(count, 1 + len(found) // 4096)):  # bounds the memory for long texts
        ranks = (found ^ some[:, None]) * np.uint64(0x9FB21C651E98DF25)
        ranks ^= ranks >> np.uint64(29)
        first.append(np.argpartition(ranks, picks - 1, axis=1)[:, :picks])
    for column in found[np.sort(np.concatenate(first), axis=1)].T:
        salts = mix(salts * np.uint64(0x9E3779B97F4A7C15) + column)
    return salts & ~np.uint64(255) | np.arange(count, dtype=np.uint64)  # the last byte numbers the sketches


def _sketched(length: int, count: int, picks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = [], []
            for i, text in enumerate(texts_of(batch["text"])):
                found = shingles(text, length)
                if len(found):
                    at.append(i)
                    values.append(sketches(found, count, picks))
            if at:
                node = batch["node"].take(pa.array(np.repeat(at, count)))
                yield pa.RecordBatch.from_arrays([node, signed(np.concatenate(values))], ["node", "sketch"])

    return run


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """The share of shingles that two texts have in common in the same order; 0 if it is below ``least``.

    It is the longest common subsequence over the union.  With a share of at
    least ``least``, no common shingle can stand further apart in the two texts
    than the shingles they lack, so the alignment looks only at that band.
    """
    total = len(a) + len(b)
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    places = order[at]
    same = b[places] == a
    band = total * (1 - least) / (1 + least)
    same &= np.abs(places - np.arange(len(a))) <= band
    matched = places[same]
    common = len(matched)
    if common < least * (total - common):
        return 0.0
    if (np.diff(matched) < 0).any():
        tails: list[int] = []
        for place in matched.tolist():
            i = bisect_left(tails, place)
            tails[i : i + 1] = [place]
        common = len(tails)
    similarity = common / (total - common)
    return similarity if similarity >= least else 0.0


def _aligned(length: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                aligned_similarity(shingles(a, length), shingles(b, length), least)
                for a, b in zip(texts_of(batch["text"]), texts_of(batch["leader_text"]), strict=True)
            ]
            yield batch.drop_columns(["text", "leader_text"]).append_column("similarity", pa.array(values, pa.float64()))

    return run


def _listed(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(texts_of(batch["text"])):
                found = shingles(text, length)
                node = batch["node"].take(pa.array(np.full(len(found), i)))
                size = pa.array(np.full(len(found), len(found), np.int32))
                yield pa.RecordBatch.from_arrays([node, size, signed(found)], ["node", "size", "shingle"])

    return run


def rare_pairs(listed: DataFrame, classes: DataFrame, least: float, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``node, leader`` of all pairs of different classes whose similarity can reach ``least``.

    ``listed`` has ``node, size, shingle`` for each of the ``size`` shingles of
    a node, ``classes`` has ``node, class``; ``stored`` writes a table and reads it.

    Texts of ``a`` and ``b`` shingles that are similar have at least
    ``(a + b) * least / (1 + least)`` in common.  In any order of all shingles,
    at least that many stand in both texts from the first common one on.  With
    the rarest first, a passage that many texts hold brings two together only if
    they have little else.
    """
    listed = stored(listed, "shingles")
    counted = listed.join(listed.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shingle")
    ranked = counted.groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("rare"))
    # Whatever the other text's size, at least ``least`` of this one's shingles are common.
    early = F.expr(f"slice(rare, 1, greatest(0, size(rare) + 1 - cast(ceil(size * {least!r}D - 1e-6D) as int)))")
    ranked = ranked.select("node", "size", F.size("rare").alias("n"), F.posexplode(early).alias("place", "rare"))
    ranked = ranked.select("node", "size", F.expr("n - place").alias("following"), "rare.shingle")
    ranked = stored(ranked.join(classes, "node"), "rare")

    # The members of a shingle's largest class need not meet each other, only the rest.
    held = ranked.groupBy("shingle", "class").agg(F.count("*").alias("n")).groupBy("shingle")
    held = held.agg(F.max(F.struct("n", "class"))["class"].alias("largest"), F.count("*").alias("n")).where("n > 1").drop("n")
    a, b = ranked.join(held, "shingle").where("class <> largest").alias("a"), ranked.alias("b")
    enough = f"least(a.following, b.following) >= (a.size + b.size) * {least / (1 + least)!r}D - 1e-6D"
    pairs = a.join(b, F.expr(f"a.shingle = b.shingle AND a.class <> b.class AND {enough}"))
    return pairs.select(F.expr("least(a.node, b.node)").alias("node"), F.expr("greatest(a.node, b.node)").alias("leader")).distinct()


def connected(links: DataFrame, folder: str) -> DataFrame:
    """``node, class`` of every linked node: the smallest node it is connected to.

    Every node takes the smallest class among its neighbours and itself, then
    the class of that class, until nothing changes; each step is written to
    ``folder``, so lost executors cost one step at most.
    """
    spark = links.sparkSession
    both = links.select("node", "leader").union(links.select("leader", "node")).distinct()
    both.write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    classes = edges.groupBy("node").agg(F.least("node", F.min("leader")).alias("class"))
    step, moving = 0, True
    while moving:
        near = edges.join(classes.select(F.col("node").alias("leader"), "class"), "leader")
        near = near.groupBy("node").agg(F.min("class").alias("near"))
        up = classes.select(F.col("node").alias("class"), F.col("class").alias("up"))
        moved = classes.join(near, "node").join(up, "class")
        moved = moved.select("node", F.least("near", "up").alias("class"), F.expr("least(near, up) <> class").alias("moved"))
        moved.write.parquet(f"{folder}/classes-{step}")
        classes = spark.read.parquet(f"{folder}/classes-{step}")
        moving = not classes.where("moved").isEmpty()
        step += 1
    return classes.select("node", "class")


def group_near_duplicates(
    docs: DataFrame,
    least: float = 0.8,
    length: int = 5,
    count: int = 16,
    picks: int = 3,
    rounds: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Put documents that are linked by near-duplicate texts into one class.

    Two texts are linked if at least ``least`` of their shingles of ``length``
    words are common and in the same order.  Returns ``id_col, class_id,
    class_size, kept`` with a row per input row: the smallest id of its class,
    the rows of the class, and whether the row is the one that stays, the one
    with that id.  Equal texts are always in one class.  A null text counts as
    empty; empty texts are equal.  Texts without letters or digits are linked
    to equal texts only.  Null ids are larger than any other; a class without
    any id has a null ``class_id`` and keeps all rows, as do rows that repeat
    the kept id.  Only the two named columns are read.

    ``rounds`` of leaders come before pairs are aligned one by one.  They change
    how many pairs are left, not which documents are linked.

    With ``count`` sketches of ``picks`` shingles, a linked pair shares one
    with a probability over 0.9999 at a similarity of 0.8.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "near-dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("id_key"), text.alias("text"), F.unhex(F.md5(text)).alias("node"))
    ids = stored(rows.select("id", "id_key", "node"), "ids")
    sketched = rows.select("node", "text").mapInArrow(_sketched(length, count, picks), "node binary, sketch long")
    sketched = stored(sketched.distinct(), "sketches")
    shared = sketched.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(sketched.join(shared, "sketch"), "shared")
    scores = shared.groupBy("node").agg(F.sum("n").alias("score"))
    buckets = stored(shared.drop("n").join(scores, "node"), "buckets")

    # One row stands for all copies of a text, and only texts that share a sketch are compared.
    standing = ids.groupBy("node").agg(F.min("id_key").alias("id_key")).join(scores, "node").drop("score")
    texts = stored(rows.join(standing, ["node", "id_key"]).select("node", "text"), "texts")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        leader_texts = texts.select(F.col("node").alias("leader"), F.col("text").alias("leader_text"))
        compared = pairs.join(leader_texts, "leader").join(texts, "node").select(*pairs.columns, "text", "leader_text")
        found = compared.mapInArrow(_aligned(length, least), pairs.withColumn("similarity", F.lit(0.0)).schema)
        return stored(found.where("similarity > 0"), name)

    links = []
    open_rows = buckets.select("sketch", "node", "score", F.col("node").alias("class"), F.lit(None).cast("struct<score: bigint, node: binary>").alias("led"))
    for number in range(rounds):
        # Leaders are taken from the highest score down, so those below the last one have not led yet.
        fresh = F.when(F.col("led").isNull() | (F.struct("score", "node") < F.col("led")), F.struct("score", "node", "class"))
        several = open_rows.groupBy("sketch").agg(F.max(fresh).alias("lead"), F.expr("min(class) <> max(class)").alias("several"))
        led = open_rows.drop("led").join(several.where("several AND lead IS NOT NULL").drop("several"), "sketch")
        led = stored(led, f"led-{number}")
        pairs = led.where("class <> lead.class").groupBy("node").agg(F.max("lead").alias("lead"), F.first("class").alias("class"))
        if number == 1:  # only texts that are still to be compared
            texts = stored(texts.join(led.select("node").distinct(), "node"), "open-texts")
        found = linked(pairs.select("node", F.col("lead.node").alias("leader"), "class", F.col("lead.class").alias("leader_class")), f"links-{number}")
        links.append(found.select("node", "leader"))
        if found.isEmpty():
            break
        merged = connected(found.select(F.col("class").alias("node"), F.col("leader_class").alias("leader")), f"{folder}/merged-{number}")
        merged = merged.select(F.col("node").alias("class"), F.col("class").alias("joined"))
        open_rows = led.join(merged, "class", "left").select(
            "sketch", "node", "score", F.coalesce("joined", "class").alias("class"), F.struct("lead.score", "lead.node").alias("led")
        )

    several = open_rows.groupBy("sketch").agg(F.expr("min(class) <> max(class)").alias("several")).where("several")
    unsettled = stored(open_rows.join(several, "sketch").select("node", "class").distinct(), "unsettled")
    listed = texts.join(unsettled, "node").select("node", "text").mapInArrow(_listed(length), "node binary, size int, shingle long")
    more = linked(rare_pairs(listed, unsettled, least, stored), "more-links")
    classes = connected(reduce(DataFrame.union, links, more.select("node", "leader")), f"{folder}/all")

    ids = ids.join(classes, "node", "left").select("id", F.coalesce("class", "node").alias("class"))
    sizes = ids.groupBy("class").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return ids.join(sizes, "class").select(
        F.col("id").alias(id_col), "class_id", "class_size", F.expr("id <=> class_id").alias("kept")
    )
