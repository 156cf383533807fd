"""Exact dedup of whole texts through an extendible-hash index stored as shared files.

Texts are keyed by a 64-bit hash.  A directory over the leading bits of the
keys doubles, one more bit at a time, while some bucket holds more entries
than a task should own; only overfull buckets split.  Each bucket is thus a
range of keys.  The texts of a bucket are chained by key and told apart by
their bytes, and one entry for each different text is stored.  Every document
then finds its entry in the stored index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import work_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_buckets(counts: dict[int, int], capacity: int, max_depth: int) -> list[tuple[int, int]]:
    """The directory: ``(prefix, depth)`` of each bucket, split until none is overfull or ``max_depth`` is reached.

    ``counts`` holds the number of entries for each prefix of ``max_depth`` bits.
    """
    buckets, depth = [], 0
    open_prefixes = {0}
    while open_prefixes:
        held: dict[int, int] = dict.fromkeys(open_prefixes, 0)
        for prefix, n in counts.items():
            at = prefix >> (max_depth - depth)
            if at in held:
                held[at] += n
        overfull = {p for p, n in held.items() if n > capacity and depth < max_depth}
        buckets += [(p, depth) for p in sorted(open_prefixes - overfull)]
        open_prefixes = {2 * p + bit for p in overfull for bit in (0, 1)}
        depth += 1
    return buckets


def _bucket_of(prefix: Column, buckets: list[tuple[int, int]], max_depth: int) -> Column:
    """The number of the bucket that owns a prefix, looked up in the directory."""
    firsts = sorted(p << (max_depth - depth) for p, depth in buckets)
    directory: list[int] = []
    for number, (first, past) in enumerate(zip(firsts, [*firsts[1:], 1 << max_depth], strict=True)):
        directory += [number] * (past - first)
    return F.element_at(F.lit(directory), prefix.cast("int") + 1)


def dedup_exact(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 5_000, max_depth: int = 12
) -> DataFrame:
    """Group documents whose texts are equal but for the case of A to Z, and keep one of each group.

    Returns ``id_col, keep_id, group_size, kept, text_sha256`` with a row per
    input row.  The row with the largest id stays (a null id is smaller than
    any other; where no row of a group has an id, all of them stay).  Rows that
    repeat the kept id and its text all count as kept.  A null text counts as
    empty, and empty texts are equal.  ``text_sha256`` is the digest of the
    lower-cased text.  Only the two named columns are read.

    A bucket splits beyond ``capacity`` entries.  The directory has at most
    ``2 ** max_depth`` prefixes however large the input is, and buckets of that
    depth may hold more.  Copies never fill a bucket, as they share one entry.
    The index is written below the session's shared folder.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "exact-dedup")
    # Texts that differ only in case share a key; full lower-casing is fast, and the bytes decide later.
    key = F.xxhash64(F.lower(F.coalesce(F.col(text_col), F.lit(""))))
    digest = F.unhex(F.sha2(lower_ascii(F.col(text_col)), 256))
    docs.select(F.col(id_col).alias("id"), key.alias("key"), digest.alias("digest")).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")

    chains = keys.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("keep_id"), F.min("digest").alias("digest"))
    prefix = F.shiftrightunsigned("key", 64 - max_depth)
    counts = {r["prefix"]: r["count"] for r in chains.groupBy(prefix.alias("prefix")).count().collect()}
    buckets = split_buckets(counts, capacity, max_depth)

    alone = chains.where("n = 1").select("key", "digest", "keep_id", F.lit(1).cast("long").alias("group_size"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), key.alias("key"))
    chained = texts.join(chains.where("n > 1").select("key"), "key")
    chained = chained.groupBy("key", lower_ascii(F.col("text")).alias("text")).agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    chained = chained.select("key", F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
    entries = alone.unionByName(chained).withColumn("bucket", _bucket_of(prefix, buckets, max_depth))
    entries = entries.repartition(len(buckets), "bucket").sortWithinPartitions("bucket", "key")
    entries.write.partitionBy("bucket").parquet(f"{folder}/index")

    index = spark.read.schema(entries.schema).parquet(f"{folder}/index").drop("bucket")
    return keys.join(index, ["key", "digest"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.expr("id <=> keep_id").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
