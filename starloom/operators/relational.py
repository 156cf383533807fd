"""Relational building blocks: dedup by key, numbering, stacking and clustering.

Every dedup and numbering is deterministic: Spark has no arrival order, so
each "last write wins" takes an explicit total order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import col
from starloom.session import work_folder

ColumnOrStr = Column | str


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrStr]) -> DataFrame:
    """One row per key: the row with the greatest ``order``, other columns breaking ties.

    Implemented as ``max`` over a struct, which Spark aggregates partially on
    the map side, so a hot key never gathers its raw rows in one task.  Columns
    keep their original order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_exprs = [col(o) for o in order]
    packed = F.struct(
        *[o.alias(f"_ord{i}") for i, o in enumerate(order_exprs)],
        *[F.col(c).alias(c) for c in rest],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def sequence_id(df: DataFrame, order: Sequence[str], id_col: str, start: int = 1) -> DataFrame:
    """Add a gap-free ``id_col`` numbering rows ``start .. start+N-1`` by ``order``.

    Numbers are non-decreasing in ``order`` (ascending, nulls last); rows that
    tie on every order column get consecutive numbers in an unspecified order.
    ``start`` is the first number, such as a stored maximum plus one.

    Rows are first written below the session's shared folder, as drawing range
    bounds takes a pass of its own and would repeat an expensive input.  They
    are then range-partitioned and sorted once, and written with their
    partition and position, which fixes both.  A row's
    number is its position plus the rows of all earlier partitions.  Range
    bounds also take in the input partition, so rows that share one order value,
    exact copies included, still spread over many tasks.  Only the table of
    partition sizes is broadcast; it has one row per partition.
    """
    split, place = "_input_partition", "_place"
    ascending = [F.col(c).asc_nulls_last() for c in order]
    spark, folder = df.sparkSession, work_folder(df.sparkSession, "numbering")
    df.write.parquet(f"{folder}/input")
    placed = (
        spark.read.schema(df.schema).parquet(f"{folder}/input")
        .withColumn(split, F.spark_partition_id())
        .repartitionByRange(*ascending, F.col(split))
        .sortWithinPartitions(*ascending)
        .withColumn(place, F.monotonically_increasing_id())
        .drop(split)
    )
    placed.write.parquet(f"{folder}/placed")
    stored = spark.read.schema(placed.schema).parquet(f"{folder}/placed")

    # monotonically_increasing_id holds the partition above bit 33 and the position below it.
    partition = F.shiftright(place, 33)
    sizes = stored.groupBy(partition.alias("_partition")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_partition", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    position = F.col(place).bitwiseAND(F.lit((1 << 33) - 1))
    ident = (F.lit(int(start)) + F.col("_offset") + position).cast("bigint")
    numbered = stored.join(F.broadcast(offsets), partition == F.col("_partition"), "left")
    return numbered.select(ident.alias(id_col), *df.columns)


def union_roles(df: DataFrame, groups: Sequence[Mapping[str, str]]) -> DataFrame:
    """Stack several column groups (such as trip start and end) into rows in one scan.

    ``groups`` holds one ``{output name: input column}`` mapping per role, all
    with the same output names.  Equal to a ``UNION ALL`` of projections but
    reads the input once.
    """
    names = list(groups[0].keys())
    structs = [F.struct(*[F.col(g[n]).alias(n) for n in names]) for g in groups]
    return df.select(F.inline(F.array(*structs)))


def cluster_rows(df: DataFrame, partition_keys: Sequence[str], clustering_keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows by the full key (partition key, then clustering key).

    Stored this way, Parquet row-group statistics let a lookup on the
    partition key, or on the whole key, skip almost every row group.  Range
    bounds are drawn over the full key, so a partition key that holds a third
    of the rows is still split over several tasks and files.  Readers still
    need ``orderBy`` for a guaranteed order.
    """
    keys = [*partition_keys, *clustering_keys]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def unpivot_metrics(row: DataFrame, names: Sequence[str], label: str, value: str) -> DataFrame:
    """Turn a one-row frame of metrics into one row per metric."""
    return row.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias(label), F.col(n).alias(value)) for n in names]))
    )
