"""Sinks: CSV with a header, partitioned Parquet, versioned table sets, external catalog tables."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import local_path, path_exists

# Options that make a CSV round trip lossless for text with commas, quotes,
# leading or trailing blanks and non-ASCII letters: quotes are escaped by
# doubling, blanks are kept, null is an empty field and the empty string is "".
CSV_COMMON = {
    "header": True,
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
}
CSV_WRITE = {**CSV_COMMON, "emptyValue": '""'}
# On read, an unquoted empty field is null and a quoted empty field is the
# empty string.  Spark compares each value with ``nullValue`` after parsing,
# so an empty ``nullValue`` would turn "" into null as well; a character that
# never occurs in the data keeps the two apart.
# Text may hold line breaks, so lines alone do not delimit records.
CSV_READ = {**CSV_COMMON, "nullValue": "\u0000", "emptyValue": "", "multiLine": True}

# Characters that Spark writes as %XX in the name of a partition folder.
ESCAPED_IN_FOLDERS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
ROW_GROUP_ROWS = 100_000


def sink_csv(df: DataFrame, path: str, quote_all: bool = False, mode: str = "errorifexists") -> None:
    """Write CSV files with a header; fields that need it (or all) are quoted."""
    df.write.mode(mode).options(**CSV_WRITE, quoteAll=quote_all).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``sink_csv`` back with its schema."""
    return spark.read.schema(schema).options(**CSV_READ, mode="FAILFAST").csv(path)


def sink_parquet_partitioned(
    df: DataFrame, path: str, by: Sequence[str], within: Sequence[str] = (), spread: int = 16
) -> None:
    """Write Parquet partitioned by ``by``; fails if ``path`` exists.

    Rows are clustered so each task writes few folders, without sending a
    whole partition value to one task: with ``within`` (columns that order
    rows inside a partition, such as a time) rows are range-partitioned on
    ``by`` plus ``within`` and sorted, so a large value spans several tasks
    and files stay ordered; otherwise each value is hashed into up to
    ``spread`` groups.
    """
    if by and within:
        out = df.repartitionByRange(*by, *within).sortWithinPartitions(*within)
    elif by:
        out = df.repartition(*by, F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread)))
    else:
        out = df
    writer = out.write.mode("errorifexists")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def _folder_writer(root: str, by: Sequence[str], keys: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that writes rows, sorted by ``keys``, to one Parquet file in each partition folder below ``root``.

    ``keys`` hold the values of the partition columns ``by`` as text and are not stored.
    """

    def name_of(values: Sequence[str | None]) -> str:
        # As Spark names partitions; null and empty text share one.
        escaped = [ESCAPED_IN_FOLDERS.sub(lambda c: f"%{ord(c[0]):02X}", v) if v else "__HIVE_DEFAULT_PARTITION__" for v in values]
        return "/".join(f"{column}={value}" for column, value in zip(by, escaped))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            stored, start = batch.drop_columns(keys), 0
            for values, run in groupby(zip(*[batch.column(k).to_pylist() for k in keys])):
                n = sum(1 for _ in run)
                yield name_of(values), stored.slice(start, n)
                start += n

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that runs again replaces its own files, each only once it is whole.
        file = f"part-{TaskContext.get().partitionId():05d}.snappy.parquet"
        for name, parts in groupby(pieces(batches), key=lambda piece: piece[0]):
            folder, held = f"{root}/{name}", [next(parts)[1]]
            draft = f"{folder}/.{uuid.uuid4().hex}"
            os.makedirs(folder, exist_ok=True)
            with pq.ParquetWriter(draft, held[0].schema, compression="snappy", store_schema=False) as writer:
                for _, part in parts:
                    if sum(p.num_rows for p in held) >= ROW_GROUP_ROWS:
                        writer.write_table(pa.Table.from_batches(held))
                        held = []
                    held.append(part)
                writer.write_table(pa.Table.from_batches(held))
            os.replace(draft, f"{folder}/{file}")
        yield from ()

    return write


def sink_parquet_small_folders(df: DataFrame, path: str, by: Sequence[str], within: Sequence[str], tasks: int) -> None:
    """Write Parquet partitioned by ``by`` into very many small folders; fails if ``path`` exists.

    Each folder gets one file, its rows ordered by ``within``.  On a local or
    mounted disk, Hadoop's client may start a process for every file and
    folder to set its permissions, which takes far longer than writing a few
    rows.  There the tasks write their files with Arrow, below a hidden folder
    that gets its final name when all are done.  Other file systems are
    written by Spark.
    """
    spark = df.sparkSession
    rows = df.repartition(tasks, *by).sortWithinPartitions(*by, *within)
    target = local_path(spark, path)
    if target is None:
        rows.write.mode("errorifexists").partitionBy(*by).parquet(path)
        return
    if path_exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    parent, name = os.path.split(target)
    unfinished = f"{parent}/.{name}-{uuid.uuid4().hex}"
    os.makedirs(unfinished)
    keys = [f"_folder_{c}" for c in by]
    stored = [c for c in df.columns if c not in by]
    named = rows.select(*stored, *[F.col(c).cast("string").alias(k) for c, k in zip(by, keys)])
    named.mapInArrow(_folder_writer(unfinished, by, keys), "written long").write.format("noop").mode("overwrite").save()
    open(f"{unfinished}/_SUCCESS", "w").close()
    os.rename(unfinished, target)


def sink_parquet_overwrite(tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Replace a named set of versioned Parquet tables below ``root``; returns their new paths.

    Each table gets a new committed version; earlier versions stay in place
    and readers take the newest (``starloom.operators.loads.read_current``).
    """
    from starloom.operators.loads import load_replace

    return {name: load_replace(df, f"{root.rstrip('/')}/{name}") for name, df in tables.items()}


def reset_tables(spark: SparkSession, database: str, specs: Mapping[str, T.StructType], location: str) -> dict[str, str]:
    """Create a database if needed and point each named table at a new, empty Parquet folder.

    Tables are external, each version in its own folder below
    ``<location>/<table>``, so replacing a table's definition drops only
    catalog metadata and never deletes data.  Returns the new folders.
    """
    from starloom.operators.loads import VersionedTable

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    folders = {}
    for name, schema in specs.items():
        folder = VersionedTable(spark, f"{location.rstrip('/')}/{name}").commit(spark.createDataFrame([], schema))
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        if spark.catalog.tableExists(f"{database}.{name}"):
            kind = spark.catalog.getTable(f"{database}.{name}").tableType
            if kind != "EXTERNAL":
                raise ValueError(f"{database}.{name} is a {kind.lower()} table; dropping it would delete its data")
            spark.sql(f"DROP TABLE `{database}`.`{name}`")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({columns}) USING parquet LOCATION '{folder}'")
        folders[name] = folder
    return folders


def run_concurrently(actions: Mapping[str, Callable[[], object]], max_workers: int | None = None) -> dict[str, object]:
    """Run independent Spark actions (such as table writes) as concurrent jobs.

    Each action is submitted from its own driver thread, so small tables do
    not wait behind large ones and the cluster stays busy.  All actions run to
    completion; the first error, in the given order, is raised afterwards.
    """
    if not actions:
        return {}
    with ThreadPoolExecutor(max_workers=max_workers or len(actions)) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
    errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]
    return {name: f.result() for name, f in futures.items()}
