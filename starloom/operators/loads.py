"""Load modes for Parquet tables: append, replace, upsert, insert-ignore, keyed.

Parquet folders have no transactions, and Spark refuses to overwrite a path
it is reading.  Tables that are rewritten (upsert, replace, staging refresh)
are therefore *versioned*: each load writes a complete new version folder
``v=<n>`` and readers take the highest committed one, so a failed load leaves
the previous version in place and no load deletes files.  One writer per
table is assumed.  Appends and insert-ignore only add files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.relational import cluster_rows, dedupe_by_key
from starloom.session import list_children, path_exists

LOAD_MODES = ("append", "replace")


class VersionedTable:
    """A Parquet table stored as version folders ``v=<n>`` below ``root``.

    A version is current once its write has committed (its ``_SUCCESS``
    marker exists); readers take the highest current version.  Replacing
    the table writes a new version and leaves earlier ones in place, so a
    failed load never damages the table and nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self) -> list[int]:
        """Every version number with a folder, committed or not."""
        return sorted(int(n[2:]) for n in list_children(self.spark, self.root) if n.startswith("v=") and n[2:].isdigit())

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        return [v for v in self._numbers() if path_exists(self.spark, f"{self.root}/v={v:06d}/_SUCCESS")]

    def current_path(self) -> str | None:
        """Folder of the newest committed version, or None."""
        v = self.versions()
        return f"{self.root}/v={v[-1]:06d}" if v else None

    def read(self) -> DataFrame | None:
        """The newest committed version, or None before the first load."""
        path = self.current_path()
        return self.spark.read.parquet(path) if path else None

    def commit(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as a new version; it becomes current only once complete."""
        taken = self._numbers()
        path = f"{self.root}/v={(taken[-1] + 1 if taken else 1):06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append(self, df: DataFrame) -> str:
        """Add rows to the current version (creating the first version if none exists)."""
        path = self.current_path()
        if path is None:
            return self.commit(df)
        df.write.mode("append").parquet(path)
        return path


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of a versioned table, or None before its first load."""
    return VersionedTable(spark, root).read()


def load_append(df: DataFrame, path: str, columns: Sequence[str] | None = None, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a plain Parquet table, renaming by position to ``columns`` if given."""
    out = df.toDF(*columns) if columns else df
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_replace(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Replace a versioned table's content with ``df``; returns the new version's path.

    ``df`` may read the table's current version: the new rows go to a new
    version folder, never over the files being read.
    """
    return VersionedTable(df.sparkSession, root).commit(df, partition_by)


def load_dimension(df: DataFrame, root: str, mode: str) -> str:
    """Load a versioned dimension in ``append`` or ``replace`` mode; any other mode is an error."""
    table = VersionedTable(df.sparkSession, root)
    if mode == "append":
        return table.append(df)
    if mode == "replace":
        return table.commit(df)
    raise ValueError(f"unknown load mode {mode!r}; use one of {LOAD_MODES}")


def upsert_last_wins(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Merge a batch into a table: new keys are inserted, known keys fully replaced.

    The batch is first reduced to its latest row per key by ``order`` (then by
    the remaining columns, so the result is deterministic).  Replacement copies
    every column, nulls included.  ``order`` columns not in ``target`` are
    dropped from the result.
    """
    latest = dedupe_by_key(batch, keys, order)
    out_cols = target.columns if target is not None else [c for c in batch.columns if c not in order or c in keys]
    latest = latest.select(*out_cols)
    if target is None:
        return latest
    return target.join(latest.select(*keys), list(keys), "left_anti").unionByName(latest)


def merge_latest(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Merge a batch into a table that stores the ``order`` columns: the greatest row of each key wins.

    The result does not depend on the order in which batches are loaded, and
    loading one again changes nothing.
    """
    rows = batch if target is None else target.unionByName(batch, allowMissingColumns=True)
    return dedupe_by_key(rows, keys, order)


def insert_ignore(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``target``; one per key, the first by ``order``.

    The result is what an insert-ignore load appends.  Null keys compare equal,
    so a replayed batch adds nothing.  The stored keys that the batch also
    holds are found first with a semi join, whose build side is the batch's
    keys (broadcast when the planner measures them small, as for an
    incremental load), so the stored table is scanned but not shuffled; the
    batch is then anti-joined against those few hits.
    """
    keys = list(keys)
    ranked = _first_by(batch, keys, order)
    if target is None:
        return ranked
    batch_keys = ranked.select(*[F.col(k).alias(f"_b_{k}") for k in keys])
    stored = target.select(*keys)
    hits = stored.join(batch_keys, _null_safe(stored, keys, batch_keys, [f"_b_{k}" for k in keys]), "left_semi").distinct()
    return ranked.join(hits, _null_safe(ranked, keys, hits, keys), "left_anti")


def _null_safe(left: DataFrame, left_keys: Sequence[str], right: DataFrame, right_keys: Sequence[str]):
    """A join condition equating the key columns pairwise, with null equal to null."""
    cond = None
    for a, b in zip(left_keys, right_keys):
        term = left[a].eqNullSafe(right[b])
        cond = term if cond is None else cond & term
    return cond


def _first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` then by the other columns."""
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(o).alias(f"_ord{i}") for i, o in enumerate(order)], *[F.col(c).alias(c) for c in rest])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def keyed_table(
    df: DataFrame,
    partition_keys: Sequence[str],
    clustering_keys: Sequence[str],
    order: Sequence[str],
    stored: bool = True,
) -> DataFrame:
    """A query-shaped table: one row per full key, the greatest by ``order`` wins.

    This is how a repeated insert into a wide-column table behaves: the last
    write of a key overwrites earlier ones.  Rows come back range-partitioned
    by the partition key and sorted by all keys, ready to be written so key
    lookups read few row groups.  ``order`` columns not among the keys are
    dropped.  With ``stored=False`` rows are neither partitioned nor sorted: a
    single lookup then filters its key before any row is shuffled.
    """
    keys = [*partition_keys, *clustering_keys]
    latest = dedupe_by_key(df, keys, order)
    keep = [c for c in df.columns if c in keys or c not in order]
    table = latest.select(*keep)
    return cluster_rows(table, partition_keys, clustering_keys) if stored else table
