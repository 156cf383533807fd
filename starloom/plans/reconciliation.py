"""Load the listening star from trees of JSON files and account for every file's records.

A load that reads folders of files can lose a file without an error: one that
is empty, misspelt or overtaken by later files looks the same from the star's
tables.  The account has one row per file and says how many of its records
arrived, repeated others, and stand in the star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.listening import song_plays, start_time
from starloom.plans.stars import run_upsert_star, stage_refresh
from starloom.schemas import LOG_FIELDS_WITH_FILE, SONG_FIELDS_WITH_FILE
from starloom.sources.files import many_files_per_task, scan_json_tree


def load_star_from_json(spark: SparkSession, catalogue_root: str, log_root: str, out_root: str) -> DataFrame:
    """Load all ``*.json`` files below both roots into the star below ``out_root``; returns the account of the files.

    Records carry their ``file_name``, and catalogue records their ``line_no``.
    Files are parsed once, with declared schemas, into staging tables that
    every later step reads.
    """
    root = out_root.rstrip("/")
    with many_files_per_task(spark):
        catalogue = stage_refresh(scan_json_tree(spark, catalogue_root, SONG_FIELDS_WITH_FILE), f"{root}/staging_catalogue")
        log = stage_refresh(scan_json_tree(spark, log_root, LOG_FIELDS_WITH_FILE), f"{root}/staging_log")
    paths = run_upsert_star(spark, catalogue, log, root)
    return account_for_files(catalogue, log, spark.read.parquet(paths["songs"]), spark.read.parquet(paths["songplays"]))


def file_records(records: DataFrame) -> DataFrame:
    """Records of each file, and how many of them repeat another record in full."""
    copies = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("file_name").agg(
        F.sum("_copies").alias("records"), F.sum(F.col("_copies") - 1).alias("repeats")
    )


def account_for_files(catalogue: DataFrame, log: DataFrame, songs: DataFrame, songplays: DataFrame) -> DataFrame:
    """One row per kind of file and file name: records, repeats, rows loaded and plays matched to a song.

    A catalogue file counts the songs whose latest record it holds.  A log
    file counts the stored plays it holds; a play that stands in several files
    counts for the first by name, so the files' rows add up to the tables'.
    ``matched`` is null for catalogue files.
    """
    plays = song_plays(log, dedupe=False).select(
        start_time("millis").alias("_time"), F.col("sessionId").alias("_session"), F.col("itemInSession").alias("_item"), "file_name"
    )
    origin = plays.groupBy("_time", "_session", "_item").agg(F.min("file_name").alias("file_name"))
    same_play = (
        songplays["start_time"].eqNullSafe(F.col("_time"))
        & songplays["session_id"].eqNullSafe(F.col("_session"))
        & songplays["item_in_session"].eqNullSafe(F.col("_item"))
    )
    loaded_plays = songplays.join(origin, same_play).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("loaded"), F.count("song_id").alias("matched")
    )
    loaded_songs = songs.groupBy("file_name").agg(F.count(F.lit(1)).alias("loaded"), F.lit(None).cast("long").alias("matched"))

    def account(kind: str, records: DataFrame, loaded: DataFrame, matched: str) -> DataFrame:
        files, loaded = file_records(records), loaded.withColumnRenamed("file_name", "_file")
        return files.join(loaded, files["file_name"].eqNullSafe(F.col("_file")), "left").select(
            F.lit(kind).alias("kind"), "file_name", "records", "repeats",
            F.coalesce("loaded", F.lit(0)).alias("loaded"), F.expr(matched).alias("matched"),
        )

    return account("catalogue", catalogue, loaded_songs, "matched").unionByName(
        account("log", log, loaded_plays, "coalesce(matched, 0)")
    )
