"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order.  A document's virtual
finish time is the number of words its source has queued up to and including
it, divided by the source's target.  Serving all queues in order of finish time
gives each source its share at any moment, and the mix ends where the total
budget is spent.  A source whose target exceeds its size queues again from the
start, so documents repeat evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import work_folder

ROWS_IN_BLOCK = 5_000


def word_count(text: Column) -> Column:
    """Runs of characters other than blank, tab and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, queue, source_size, n_docs, target`` from the size of each source.

    Sources take ``weights`` in order of code points, null last, over and over.
    They divide ``share`` times all words by weight; a target stops at ``most``
    times its source's size and the others divide the excess.  In order of the
    ratio of limit to weight, a source reaches its limit exactly if its even
    share of what is left by the earlier ones exceeds it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", left / weight_left)
    # Levels rise while sources reach their limits; the first that does not sets the level for all after it.
    ranked = ranked.withColumn("open", F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
    level = F.first("open", ignorenulls=True).over(by_ratio.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    target = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return ranked.select("source", F.row_number().over(order).alias("queue"), "source_size", "n_docs", target.alias("target"))


def _running_total(rows: DataFrame, group: list[str], block: str, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` up to each row of its group, ties included.

    ``block`` numbers stretches of the order that hold a bounded number of
    rows.  Rows are summed within their block, and blocks within their group,
    so no task sees a whole group.
    """
    blocks = rows.groupBy(*group, block).agg(F.sum(value).alias("in_block"))
    before = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*group, block, F.coalesce(F.sum("in_block").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy(*group, block).orderBy(*order)
    return rows.withColumn("inside", F.sum(value).over(inside)).join(blocks, [*group, block]).withColumn(
        name, F.col("before") + F.col("inside")
    ).drop("before", "inside")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Plan a mix of whole documents in which each source's words come near its target.

    Returns ``id_col, text_key, size, source_size, target, copies, taken,
    finish`` with a row per input row: a hash of its text, its words, its
    source's words and target, how often the mix takes it (0 to ``most``
    times), the words so taken, and the virtual time at which its first copy is
    served.  The order of a queue is a hash of ``seed``, id and text, so reruns
    agree; rows equal in both are served together.  A null text has no words,
    and a source without words has the target 0 and takes no part.  A null
    source is one like any other.  Only the three named columns are read.
    Sizes are written below the session's shared folder, so texts are read once.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "source-mix")
    text_key = F.xxhash64(text_col)
    docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        text_key.alias("text_key"),
        F.xxhash64(F.lit(seed), F.col(id_col), text_key).alias("place"),
        word_count(F.col(text_col)).alias("size"),
    ).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sizes, weights, share, most)
    queued = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop("source")
    position = F.col("place") / F.lit(2.0**64) + F.lit(0.5)
    queued = queued.withColumn("block", F.floor(position * F.ceil(F.col("n_docs") / ROWS_IN_BLOCK)))
    queued = _running_total(queued, ["queue"], "block", [F.col("place")], "size", "queued")
    queued = queued.withColumn("finish", F.try_divide("queued", "target")).withColumn(
        "round", F.try_divide("source_size", "target")
    )
    queued.drop("block", "place", "queued", "n_docs", "queue").write.parquet(f"{folder}/queues")
    queued = spark.read.parquet(f"{folder}/queues")

    # Serve all queues in order of finish time until the budget is spent.
    finishes = F.array(*[F.col("finish") + F.col("round") * n for n in range(most)])
    served = queued.where("size > 0").select("size", F.explode(finishes).alias("finish"))
    blocks = -(-queued.count() // ROWS_IN_BLOCK)
    served = served.withColumn("block", F.floor(F.col("finish") * F.lit(blocks)))
    served = _running_total(served, [], "block", [F.col("finish")], "size", "total")
    budget = targets.agg(F.round(F.sum("target"))).first()[0] or 0.0
    end = served.where(F.col("total") <= F.lit(budget)).agg(F.max("finish")).first()[0] or 0.0

    copies = F.coalesce(F.size(F.filter(finishes, lambda at: at <= F.lit(end))), F.lit(0))
    return queued.withColumn("copies", F.when(F.col("finish").isNull(), 0).otherwise(copies)).select(
        F.col("id").alias(id_col),
        "text_key",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("size") * F.col("copies")).alias("taken"),
        "finish",
    )
