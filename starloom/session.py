"""Session helpers: where jobs may write, and how to read the input tables.

Jobs that persist intermediate or final tables need a folder every executor
can reach.  On a cluster that folder is the one named by the
``spark.checkpoint.dir`` setting (or set with ``SparkContext.setCheckpointDir``),
so this module reads it from the running session instead of inventing a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """The shared folder jobs write below.

    This is the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).  When the session names none, the
    warehouse folder (``spark.sql.warehouse.dir``), which a cluster keeps on
    shared storage, is used instead.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_starloom"
    return folder.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/starloom/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``, with a declared schema if one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def hadoop_path(spark: SparkSession, path: str):
    """Return ``(FileSystem, Path)`` for a path through the JVM's Hadoop client."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder exists at ``path`` (any Hadoop file system)."""
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def local_path(spark: SparkSession, path: str) -> str | None:
    """The plain path if ``path`` is on a local or mounted disk; None on any other file system."""
    fs, p = hadoop_path(spark, path)
    return fs.makeQualified(p).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty if it does not exist."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
