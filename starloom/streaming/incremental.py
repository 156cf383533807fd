"""Incremental load of listening-log files into a typed play table.

A file stream (``readStream.json``) tracks which files have been processed in
its checkpoint, so each run with ``trigger(availableNow=True)`` takes only
files it has not seen, and a run that stops part-way resumes from the last
committed batch.  Each micro-batch is written idempotently: it inserts only
plays whose key is in no other stored batch, into a fresh attempt folder
``stream=<id>/batch_id=n/attempt=<id>``.  The stream's id belongs to its
checkpoint, so a new checkpoint, which counts batches from 0 again, never
takes an old batch for its own.  A batch replayed after a restart finds its
committed attempt and writes nothing; readers take one committed attempt per
batch, so nothing is ever overwritten or deleted.

Plays lie in one folder per day, below ``plays``.  Beside them, ``sessions``
lists the sessions of each day, a small fraction of the plays.  A batch looks up
its sessions there and compares its plays only with the days that hold one of
them, so a load costs about the same however long the history is.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.columns import epoch_millis_to_timestamp, user_id_from_text
from starloom.operators.loads import insert_ignore
from starloom.plans.listening import song_plays
from starloom.schemas import LOG_FIELDS_WITH_FILE
from starloom.session import list_children, path_exists

PLAY_KEY = ["session_id", "item_in_session"]
PLAY_TABLE_COLUMNS = [
    "session_id", "item_in_session", "start_time", "user_id", "level", "song", "artist", "length", "file_name",
]
STORED_PLAYS = """session_id bigint, item_in_session int, start_time timestamp_ntz, user_id bigint, level string,
    song string, artist string, length double, file_name string, day string"""
STORED_SESSIONS = "session_id bigint, day string"


def play_table_rows(events: DataFrame) -> DataFrame:
    """Typed play rows as the incremental table stores them (kept once per key on insert)."""
    plays = song_plays(events, dedupe=False)
    return plays.select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        epoch_millis_to_timestamp("ts").alias("start_time"),
        user_id_from_text("userId").alias("user_id"),
        "level",
        "song",
        "artist",
        "length",
        "file_name",
    )


def _committed_batches(spark: SparkSession, table_path: str) -> dict[tuple[str, int], str]:
    """Stream id and batch id to the folder of the batch's first committed attempt; its sessions are written last."""
    root = f"{table_path.rstrip('/')}/sessions"
    out = {}
    for stream in list_children(spark, root):
        for name in list_children(spark, f"{root}/{stream}") if stream.startswith("stream=") else []:
            if not name.startswith("batch_id=") or not name[9:].isdigit():
                continue
            for attempt in list_children(spark, f"{root}/{stream}/{name}"):
                if attempt.startswith("attempt=") and path_exists(spark, f"{root}/{stream}/{name}/{attempt}/_SUCCESS"):
                    out[stream[7:], int(name[9:])] = f"{stream}/{name}/{attempt}"
                    break
    return out


def _read_attempts(spark: SparkSession, table_path: str, part: str, attempts: Iterable[str], schema: str) -> DataFrame:
    root = f"{table_path.rstrip('/')}/{part}"
    found = spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/{attempt}" for attempt in sorted(attempts)])
    return found.select(*T.StructType.fromDDL(schema).names)


def read_play_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The loaded plays (one committed attempt per batch), or None before the first batch."""
    attempts = _committed_batches(spark, table_path).values()
    return _read_attempts(spark, table_path, "plays", attempts, STORED_PLAYS).select(*PLAY_TABLE_COLUMNS) if attempts else None


def plays_of_same_days(plays: DataFrame, table_path: str) -> DataFrame | None:
    """Stored plays of the days that hold a session of ``plays``; None before the first batch.

    No play with a key of ``plays`` lies on another day.  Only the names of
    those days are collected.
    """
    spark = plays.sparkSession
    attempts = _committed_batches(spark, table_path).values()
    if not attempts:
        return None
    low, high = plays.agg(F.min("session_id"), F.max("session_id")).first()
    stored = _read_attempts(spark, table_path, "sessions", attempts, STORED_SESSIONS)
    stored = stored.where(F.col("session_id").between(F.lit(low), F.lit(high)) | F.col("session_id").isNull())
    wanted = plays.select(F.col("session_id").alias("wanted")).distinct()
    days = stored.join(wanted, F.col("session_id").eqNullSafe(F.col("wanted")), "left_semi").select("day").distinct()
    names = sorted(r["day"] for r in days.collect())
    return _read_attempts(spark, table_path, "plays", attempts, STORED_PLAYS).where(F.col("day").isin(names))


def write_batch(batch: DataFrame, table_path: str, stream_id: str, batch_id: int) -> None:
    """Store the new plays of one micro-batch, unless an earlier attempt already did."""
    spark = batch.sparkSession
    if (stream_id, batch_id) in _committed_batches(spark, table_path):
        return
    attempt = f"stream={stream_id}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
    plays = play_table_rows(batch).persist()
    new = insert_ignore(plays_of_same_days(plays, table_path), plays, PLAY_KEY, ["file_name", "start_time"])
    day = F.coalesce(F.to_date("start_time").cast("string"), F.lit("unknown"))
    # Rebalancing writes few files per day and still splits a day that is too large for one task.
    new.withColumn("day", day).hint("rebalance", "day").write.partitionBy("day").parquet(f"{table_path.rstrip('/')}/plays/{attempt}")
    plays.unpersist()
    sessions = _read_attempts(spark, table_path, "plays", [attempt], STORED_PLAYS).select("session_id", "day").distinct()
    sessions.sortWithinPartitions("session_id").write.parquet(f"{table_path.rstrip('/')}/sessions/{attempt}")


def load_log_incremental(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    schema: T.StructType = LOG_FIELDS_WITH_FILE,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load every log file under ``source`` not loaded before, then stop.

    ``source`` is a folder (searched recursively) of JSON-lines log files
    whose records carry their ``file_name``.  Plays are kept once per
    ``(session_id, item_in_session)``; the first stored row of a key wins.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.json(source)
    stream_id: Future[str] = Future()  # known once the stream has started
    query = (
        stream.writeStream.foreachBatch(lambda batch, n: write_batch(batch, table_path, stream_id.result(), n))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    stream_id.set_result(query.id)
    query.awaitTermination()
