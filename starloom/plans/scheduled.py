"""Scheduled warehouse load: one run per folder of log files, with a history of the runs.

Runs go one after the other, as a scheduler would start them.  Each stages its
folder's log and the catalogue afresh, appends plays and new dimension rows to
typed catalog tables, checks all tables, and adds a row to the history.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.loads import load_append
from starloom.operators.quality import TableChecks, check_suite
from starloom.plans.listening import artists_distinct, song_plays, songs_distinct, time_rows, users_distinct_levels
from starloom.plans.stars import stage_refresh, stage_songs
from starloom.schemas import LOG_FIELDS
from starloom.session import path_exists
from starloom.sources.files import sql_over_views, stage_json_by_paths
from starloom.sources.sinks import reset_tables

LOG_PATHS = [f"$.{field.name}" for field in LOG_FIELDS.fields]

TABLES = {
    "songplays": "songplay_id string, start_time timestamp_ntz, user_id bigint, level string, song_id string, "
    "artist_id string, session_id bigint, location string, user_agent string, log_folder string",
    "users": "user_id bigint, first_name string, last_name string, gender string, level string",
    "songs": "song_id string, title string, artist_id string, year int, duration double",
    "artists": "artist_id string, name string, location string, latitude double, longitude double",
    "time": "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int",
}

HISTORY = (
    "run_no int, log_folder string, staged_events bigint, new_songplays bigint, total_songplays bigint, "
    "total_users bigint, total_times bigint, passed boolean"
)

#: Plays keyed by session and start second, from the views ``staging_events`` and ``staging_songs``.
HASHED_PLAYS_SQL = """
WITH plays AS (
  SELECT *, TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, floor(ts / 1000)) AS start_time
  FROM (SELECT DISTINCT * FROM staging_events WHERE page = 'NextSong')),
candidates AS (SELECT DISTINCT song_id, title, artist_id, artist_name, duration FROM staging_songs)
SELECT md5(concat(CAST(p.sessionId AS STRING), CAST(p.start_time AS STRING))) AS songplay_id, p.start_time,
       try_cast(p.userId AS BIGINT) AS user_id, p.level, c.song_id, c.artist_id, p.sessionId AS session_id,
       p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN candidates c
  ON p.song = c.title AND p.artist = c.artist_name
 AND try_cast(p.length AS BIGINT) = try_cast(c.duration AS BIGINT)
"""


def run_scheduled_loads(
    spark: SparkSession, catalogue: DataFrame, log_folders: Mapping[str, str], fact_sql: str, database: str, out_root: str
) -> DataFrame:
    """Start with empty tables in ``database``, load every log folder in order of its name, and return the history.

    ``log_folders`` maps each folder's name to the path of its JSON-lines
    files.  ``fact_sql`` fills the fact; it reads the views ``staging_events``
    and ``staging_songs``.  A run that fails its checks does not stop later ones.
    """
    root = out_root.rstrip("/")
    folders = reset_tables(spark, database, {name: T.StructType.fromDDL(ddl) for name, ddl in TABLES.items()}, root)
    for number, name in enumerate(sorted(log_folders, key=str.encode), 1):
        load_folder(spark, catalogue, number, name, log_folders[name], fact_sql, database, folders, root)
    return spark.read.schema(HISTORY).parquet(f"{root}/history")


def load_folder(
    spark: SparkSession, catalogue: DataFrame, number: int, name: str, path: str, fact_sql: str, database: str,
    folders: Mapping[str, str], root: str,
) -> None:
    """One run.  Repeating it adds nothing: stored plays name their log folder, and only new dimension rows are added.

    Rows are counted while they are written, and stored rows by the checks, so no table is read only to count it.
    """
    history = f"{root}/history"
    if path_exists(spark, history) and not spark.read.schema(HISTORY).parquet(history).where(F.col("run_no") == number).isEmpty():
        return
    rows, staged, added = F.count(F.lit(1)).alias("rows"), Observation(), Observation()
    events = stage_refresh(stage_json_by_paths(spark, path, LOG_PATHS, LOG_FIELDS).observe(staged, rows), f"{root}/staging_events")
    songs = stage_refresh(stage_songs(catalogue), f"{root}/staging_songs")

    def stored(table: str) -> DataFrame:
        return spark.table(f"`{database}`.`{table}`")

    def insert(rows: DataFrame, table: str) -> None:
        rows.select(*stored(table).columns).write.insertInto(f"`{database}`.`{table}`")

    own_plays = F.col("log_folder") == name
    new = stored("songplays").where(own_plays).count()
    if not new:
        plays = sql_over_views(spark, {"staging_events": events, "staging_songs": songs}, fact_sql)
        insert(plays.withColumn("log_folder", F.lit(name)).observe(added, rows), "songplays")
        new = added.get["rows"]
    starts = stored("songplays").where(own_plays).select("start_time").distinct()
    dimensions = {
        "users": users_distinct_levels(song_plays(events, dedupe=False)),
        "songs": songs_distinct(songs),
        "artists": artists_distinct(songs),
        "time": time_rows(starts, "sunday0"),
    }
    for table, found in dimensions.items():
        insert(found.select(*stored(table).columns).subtract(stored(table)), table)

    report = check_suite(spark, {table: TableChecks(folder) for table, folder in folders.items()}).collect()
    total = {r["table_name"]: r["observed"] for r in report if r["check_name"] == "min_rows"}
    passed = all(r["passed"] for r in report)
    run = (number, name, staged.get["rows"], new, total["songplays"], total["users"], total["time"], passed)
    load_append(spark.createDataFrame([run], HISTORY), history)
