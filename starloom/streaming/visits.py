"""Summaries of listening sessions that stay right while log files arrive in any order.

The stream's state holds each session's running summary, so a late file corrects
a session however old it is.  Every batch appends the new summaries of the
sessions it touched.  A session's newest summary is the one with the most
events, so writing a batch twice after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.columns import epoch_millis_to_timestamp, user_id_from_text
from starloom.operators.relational import dedupe_by_key
from starloom.plans.listening import PLAY_COPY_KEY, PLAY_PAGE
from starloom.schemas import LOG_FIELDS_WITH_FILE


def summarise_sessions(log: DataFrame) -> DataFrame:
    """One row per session: its span, events, plays and seconds listened, and the user, level and page of its last event.

    Works on tables and on streams.  Events with the same session and position
    are copies and count once.  Events without a session id form one session.
    """
    played = F.col("page") == PLAY_PAGE
    sessions = log.dropDuplicates(PLAY_COPY_KEY).groupBy(F.col("sessionId").alias("session_id")).agg(
        F.max(F.struct("ts", "itemInSession", "userId", "level", "page")).alias("last"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("events"),
        F.count_if(played).alias("plays"),
        F.sum(F.when(played, F.coalesce("length", F.lit(0.0))).otherwise(0.0)).alias("seconds_listened"),
    )
    return sessions.select(
        "session_id",
        user_id_from_text("last.userId").alias("user_id"),
        "last.level",
        epoch_millis_to_timestamp("first_ts").alias("started"),
        epoch_millis_to_timestamp("last_ts").alias("ended"),
        "events",
        "plays",
        "seconds_listened",
        F.col("last.page").alias("last_page"),
    )


def follow_sessions(
    spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
    schema: T.StructType = LOG_FIELDS_WITH_FILE, max_files_per_trigger: int | None = None,
) -> None:
    """Bring the summaries in ``table_path`` up to date with all log files under ``source``, then stop.

    The checkpoint remembers which files were taken and holds the state, which
    grows with the number of events.  For a state larger than the executors'
    memory, set Spark's RocksDB state store.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        summarise_sessions(reader.json(source)).writeStream.outputMode("update")
        .foreachBatch(lambda changed, _: changed.write.mode("append").parquet(table_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest summary of every session."""
    return dedupe_by_key(spark.read.parquet(table_path), ["session_id"], ["events"])
