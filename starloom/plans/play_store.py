"""All plays in one store that answers lookups by session, by user and by song from a part of its files each.

A table sorted by one column serves only lookups of that column.  Here plays are
ordered along a curve that fills the space of all three columns, so plays that
are close in every column share a file, and each file covers a small range of
each column.  Parquet statistics then rule out most files for any of the lookups.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import user_id_from_text
from starloom.plans.listening import song_plays

ROWS_IN_BLOCK = 2_000_000


def _ordinal(column: str, kind: str) -> Column:
    """A number that grows with the column: itself, or the first seven bytes of a text."""
    if kind != "string":
        return F.col(column).cast("bigint")
    return F.conv(F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("bigint")


def along_curve(rows: DataFrame, columns: list[str], bits: int) -> Column:
    """The place of a row on a Z-order curve through ``columns``, each cut into ``2 ** bits`` parts with equally many rows.

    Nulls lie in the first part.
    """
    kinds = dict(rows.dtypes)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = rows.agg(*[F.percentile_approx(_ordinal(c, kinds[c]), shares, 10_000).alias(c) for c in columns]).first()
    place = F.lit(0).cast("bigint")
    for at, column in enumerate(columns):
        part = sum((F.when(_ordinal(column, kinds[column]) > cut, 1).otherwise(0) for cut in cuts[column] or []), F.lit(0))
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(part, bit).bitwiseAND(F.lit(1)).cast("bigint"), bit * len(columns) + at)
    return place


def store_plays(log: DataFrame, path: str, least_blocks: int = 128) -> DataFrame:
    """Write all plays to ``path``, one file per block, and read them back.

    Returns ``session_id, item_in_session, user_id, song, block`` with a row per
    play; copies of a play count once, and a user id that isn't numeric is null.
    Blocks hold about equally many plays, ``ROWS_IN_BLOCK`` at most but for few
    plays.  A session, user or song with a large share of all plays spreads over
    many blocks.
    """
    plays = song_plays(log).select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"), user_id_from_text("userId").alias("user_id"), "song"
    )
    blocks = max(least_blocks, -(-plays.count() // ROWS_IN_BLOCK))
    bits = math.ceil(math.log2(blocks) / 3)
    placed = plays.withColumn("place", along_curve(plays, ["session_id", "user_id", "song"], bits))
    placed = placed.repartitionByRange(blocks, "place", "session_id", "item_in_session").withColumn("block", F.spark_partition_id())
    placed.drop("place").write.mode("errorifexists").parquet(path)
    return log.sparkSession.read.parquet(path)


def find_plays(spark: SparkSession, path: str, column: str, value: int | str) -> DataFrame:
    """The stored plays of one ``session_id``, ``user_id`` or ``song``; Spark skips files that cannot hold it."""
    return spark.read.parquet(path).where(F.col(column) == F.lit(value))
