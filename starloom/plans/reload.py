"""Loading log files chosen by a path pattern, and loading them again when they were corrected.

Plays are stored by the folder of the file they came from, such as one month's
folder.  Loading files again writes a new version of their folders' tables, with
what those files hold now, and leaves the tables of all other folders alone.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import epoch_millis_to_timestamp, user_id_from_text
from starloom.operators.loads import VersionedTable
from starloom.plans.listening import song_plays
from starloom.schemas import LOG_FIELDS_WITH_FILE
from starloom.session import hadoop_path, list_children
from starloom.sources.files import scan_json_glob
from starloom.sources.sinks import run_concurrently


def matching_files(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Paths below ``root``, relative to it, that match ``pattern``; ``*`` stands for any text without a slash."""
    fs, base = hadoop_path(spark, root)
    start = len(str(fs.makeQualified(base).toUri().getPath()).rstrip("/")) + 1
    found = fs.globStatus(hadoop_path(spark, f"{root.rstrip('/')}/{pattern}")[1]) or []
    return sorted(str(status.getPath().toUri().getPath())[start:] for status in found if status.isFile())


def _folder_table(spark: SparkSession, store: str, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{store.rstrip('/')}/{folder.replace('/', '.')}")


def reload_files(spark: SparkSession, root: str, pattern: str, store: str) -> list[str]:
    """Load the log files that match; their plays replace all that were loaded from the same files before.

    Files hold JSON lines whose ``file_name`` is their path below ``root``.  A
    file that has become empty removes its plays.  Returns the folders whose
    tables have a new version.
    """
    files = defaultdict(list)
    for name in matching_files(spark, root, pattern):
        files[name.rpartition("/")[0]].append(name)
    if not files:
        return []
    plays = song_plays(scan_json_glob(spark, f"{root.rstrip('/')}/{pattern}", LOG_FIELDS_WITH_FILE)).select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        epoch_millis_to_timestamp("ts").alias("start_time"),
        user_id_from_text("userId").alias("user_id"),
        "level",
        "song",
        "file_name",
    )

    def load(folder: str) -> None:
        table = _folder_table(spark, store, folder)
        rows, stored = plays.where(F.col("file_name").startswith(f"{folder}/")), table.read()
        if stored is not None:
            replaced = spark.createDataFrame([(name,) for name in files[folder]], "file_name string")
            rows = stored.join(replaced, "file_name", "left_anti").select(*rows.columns).unionByName(rows)
        table.commit(rows)

    run_concurrently({folder: lambda folder=folder: load(folder) for folder in files})
    return sorted(files)


def read_reloaded(spark: SparkSession, store: str) -> DataFrame:
    """All stored plays, from the current version of every folder's table."""
    tables = [VersionedTable(spark, f"{store.rstrip('/')}/{name}").current_path() for name in list_children(spark, store)]
    return spark.read.parquet(*[path for path in tables if path])
