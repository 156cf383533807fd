"""Listening-star jobs: merge, warehouse, lake and checked loads.

Each job goes from raw frames (catalogue records and log events) to stored
Parquet tables below an output root and returns the paths it wrote.  The
four jobs differ in how they deduplicate dimensions, match plays to songs,
key the fact and behave on a second run:

* ``run_upsert_star`` merges: dimensions are last-write-wins, plays are
  inserted only when their natural key is new, so a rerun changes nothing.
* ``run_warehouse_star`` stages both inputs as typed tables, then appends.
* ``run_lake_star`` writes partitioned Parquet once and refuses an existing path.
* ``run_checked_star`` stages, loads in append or replace mode and gates the
  load with existence and row-count checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import hash_key, user_id_from_text
from starloom.operators.loads import (
    LOAD_MODES,
    VersionedTable,
    insert_ignore,
    load_append,
    load_dimension,
    load_replace,
    merge_latest,
    read_current,
)
from starloom.operators.quality import TableChecks, check_suite, raise_on_failure
from starloom.operators.relational import sequence_id
from starloom.plans.listening import (
    FILE_ORDER,
    PLAY_ORDER,
    SONG_COLUMNS,
    STAGED_SONG_COLUMNS,
    artist_records,
    user_rows,
    artists_distinct,
    artists_one_per_key,
    match_exact,
    match_first_against,
    match_rounded,
    match_whole_seconds,
    song_plays,
    songplay_rows,
    songplays_numbered,
    songs_distinct,
    start_time,
    time_dimension,
    time_rows,
    users_distinct_levels,
    users_one_per_key,
)
from starloom.schemas import LOG_FIELDS
from starloom.session import path_exists
from starloom.sources.sinks import run_concurrently, sink_parquet_small_folders

STAR_TABLES = ["songplays", "users", "songs", "artists", "time"]


# ---------------------------------------------------------------- staging ---

def stage_events(log: DataFrame) -> DataFrame:
    """The eighteen log fields in lower case, typed; ``userid`` becomes a bigint."""
    cols = []
    for f in LOG_FIELDS.fields:
        c = user_id_from_text(f.name) if f.name == "userId" else F.col(f.name).cast(f.dataType)
        cols.append(c.alias(f.name.lower()))
    return log.select(*cols)


def unstage_events(staged: DataFrame) -> DataFrame:
    """Staged events back under the log's own field names (``userId`` as text)."""
    cols = []
    for f in LOG_FIELDS.fields:
        c = F.col(f.name.lower())
        cols.append((c.cast("string") if f.name == "userId" else c).alias(f.name))
    return staged.select(*cols)


def stage_songs(catalogue: DataFrame) -> DataFrame:
    """The catalogue record without its file lineage, as a staging table holds it."""
    return catalogue.select(*STAGED_SONG_COLUMNS)


def stage_refresh(df: DataFrame, root: str) -> DataFrame:
    """Clear a staging table and load it again; returns the freshly staged rows.

    The staging table is versioned: each refresh commits a complete new
    version, which readers then take as the whole table.
    """
    load_replace(df, root)
    return read_current(df.sparkSession, root)


# ------------------------------------------------------------------ merge ---

def _next_id(spark: SparkSession, path: str, id_col: str) -> int:
    """One more than the largest stored id (a single aggregate value), or 1 for a new table."""
    if not path_exists(spark, path):
        return 1
    top = spark.read.parquet(path).agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1


def run_upsert_star(spark: SparkSession, catalogue: DataFrame, log: DataFrame, out_root: str) -> dict[str, str]:
    """Merge catalogue records and log events into five tables below ``out_root``.

    Songs, artists and users are last-write-wins: the latest row of a key (by
    file then line, or by play time) is kept in full, whichever load brought
    it; the tables store the columns of that order.
    Time rows and plays are inserted only when their key is new.  Play ids
    continue after the stored maximum.  Running it again on the same input
    leaves every table's content unchanged.
    """
    root = out_root.rstrip("/")
    songs = VersionedTable(spark, f"{root}/songs")
    artists = VersionedTable(spark, f"{root}/artists")
    users = VersionedTable(spark, f"{root}/users")
    artist_rows = artist_records(catalogue).drop("song_id")
    run_concurrently({
        "songs": lambda: songs.commit(
            merge_latest(songs.read(), catalogue.select(*SONG_COLUMNS, *FILE_ORDER), ["song_id"], FILE_ORDER)
        ),
        "artists": lambda: artists.commit(merge_latest(artists.read(), artist_rows, ["artist_id"], FILE_ORDER)),
        "users": lambda: users.commit(
            merge_latest(users.read(), user_rows(song_plays(log, dedupe=False)), ["user_id"], PLAY_ORDER)
        ),
    })

    # Plays are kept once per natural key below, which also removes exact
    # repeats, so no whole-row distinct (and its shuffle) is needed first.
    play_rows = song_plays(log, dedupe=False)
    time_path = f"{root}/time"
    stored_time = _read_or_none(spark, time_path)
    new_times = insert_ignore(stored_time, time_dimension(play_rows, "millis", "monday0"), ["start_time"], [])

    matched = match_first_against(
        play_rows, songs.read().select("song_id", "title", "artist_id", "duration"), artists.read().select("artist_id", "name")
    )
    rows = matched.select(
        start_time("millis").alias("start_time"),
        user_id_from_text("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        F.col("itemInSession").alias("item_in_session"),
    )
    fact_path = f"{root}/songplays"
    stored_fact = _read_or_none(spark, fact_path)
    natural_key = ["start_time", "session_id", "item_in_session"]
    new_plays = insert_ignore(stored_fact.drop("songplay_id") if stored_fact is not None else None, rows, natural_key, [])
    first = _next_id(spark, fact_path, "songplay_id")
    numbered = sequence_id(new_plays, natural_key, "songplay_id", start=first)
    run_concurrently({
        "time": lambda: load_append(new_times, time_path),
        "songplays": lambda: load_append(
            numbered.select("songplay_id", *[c for c in rows.columns]).sortWithinPartitions("start_time"), fact_path
        ),
    })
    return {
        "songplays": fact_path,
        "users": users.current_path(),
        "songs": songs.current_path(),
        "artists": artists.current_path(),
        "time": time_path,
    }


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before it is first written."""
    return spark.read.parquet(path) if path_exists(spark, path) else None


# -------------------------------------------------------------- warehouse ---

def run_warehouse_star(spark: SparkSession, catalogue: DataFrame, log: DataFrame, out_root: str) -> dict[str, str]:
    """Stage both inputs as typed tables, then append the fact and four dimensions.

    Plays match distinct staged catalogue rows on title, artist name and
    duration rounded to cents, fanning out over every matching row; play ids
    are gap-free in (start time, session) order.  Dimensions are distinct
    rows with non-null keys.  A second run appends again.
    """
    root = out_root.rstrip("/")
    staged_tables = run_concurrently({
        "events": lambda: stage_refresh(stage_events(log), f"{root}/staging_events"),
        "songs": lambda: stage_refresh(stage_songs(catalogue), f"{root}/staging_songs"),
    })
    events = unstage_events(staged_tables["events"])
    staged = staged_tables["songs"]

    plays = song_plays(events)
    play_rows = song_plays(events, dedupe=False)
    extra = [c for c in STAGED_SONG_COLUMNS if c not in ("song_id", "artist_id")]
    cands = staged.distinct().select(
        "song_id", "title", "artist_id", "artist_name", "duration",
        *[F.col(c).alias(f"_st_{c}") for c in extra],
    )
    matched = match_rounded(plays, cands, 2, keep=[f"_st_{c}" for c in extra], one_row_per_ids=False)
    fact = songplays_numbered(matched, "seconds", ["start_time", "session_id"], start=_next_id(spark, f"{root}/songplays", "songplay_id"))
    run_concurrently({
        "songplays": lambda: load_append(fact.sortWithinPartitions("start_time"), f"{root}/songplays"),
        "users": lambda: load_append(users_distinct_levels(play_rows), f"{root}/users"),
        "songs": lambda: load_append(songs_distinct(staged), f"{root}/songs"),
        "artists": lambda: load_append(artists_distinct(staged), f"{root}/artists"),
        "time": lambda: load_append(time_dimension(play_rows, "seconds", "sunday0", drop_null=True), f"{root}/time"),
    })
    return {t: f"{root}/{t}" for t in STAR_TABLES}


# ------------------------------------------------------------------- lake ---

def run_lake_star(
    spark: SparkSession,
    catalogue: DataFrame,
    log: DataFrame,
    out_root: str,
    song_partitions: Sequence[str] = ("year", "artist_id"),
) -> dict[str, str]:
    """Write five Parquet tables once; fails if any output path already exists.

    Songs are partitioned by ``song_partitions`` (year and artist by
    default; one folder per artist and year means many small files, so a
    large catalogue may prefer ``("year",)``, files then sorted by artist),
    time and songplays by year and month of the start time.  Plays match
    songs on exact title, artist name and duration, fanning out; play ids
    are gap-free in start-time order.
    """
    root = out_root.rstrip("/")
    for t in STAR_TABLES:
        if path_exists(spark, f"{root}/{t}"):
            raise FileExistsError(f"{root}/{t} already exists; the lake load writes new tables only")
    songs = catalogue.select(*SONG_COLUMNS)
    # One folder per year and artist means many small files; spread them over
    # several tasks per core so no task opens thousands of writers in turn.
    writers = max(8 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    play_rows = song_plays(log, dedupe=False)
    time = time_dimension(play_rows, "seconds", "name")
    fact = songplays_numbered(match_exact(song_plays(log), catalogue), "seconds", ["start_time"])
    fact = fact.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))

    def by_month(df: DataFrame) -> DataFrame:
        # Range bounds over (year, month, start time): a month is split over
        # several tasks, each writing one time-ordered file per month it covers.
        return df.repartitionByRange("year", "month", "start_time").sortWithinPartitions("start_time")

    def write(df: DataFrame, name: str, by: tuple = ()) -> None:
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(*by) if by else writer).parquet(f"{root}/{name}")

    run_concurrently({
        "songs": lambda: sink_parquet_small_folders(
            songs, f"{root}/songs", song_partitions, ["artist_id", "song_id"], writers
        ),
        "artists": lambda: write(artists_one_per_key(catalogue), "artists"),
        "users": lambda: write(users_one_per_key(play_rows), "users"),
        "time": lambda: write(by_month(time), "time", ("year", "month")),
        "songplays": lambda: write(by_month(fact), "songplays", ("year", "month")),
    })
    return {t: f"{root}/{t}" for t in STAR_TABLES}


# ---------------------------------------------------------------- checked ---

def songplays_hashed(plays: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Songplays keyed by the MD5 of session id and start second.

    Plays match distinct staged (song id, title, artist id, artist name,
    duration) rows on durations truncated to whole seconds, fanning out once
    per matching row.  Plays that share a session and second, or fan out,
    share a key; ``songplay_key_uniqueness`` reports it.
    """
    cands = staged_songs.select("song_id", "title", "artist_id", "artist_name", "duration").distinct()
    matched = match_whole_seconds(plays, cands, one_row_per_ids=False)
    rows = songplay_rows(matched, "seconds")
    return rows.select(hash_key("session_id", "start_time").alias("songplay_id"), *rows.columns)


def run_checked_star(
    spark: SparkSession,
    catalogue: DataFrame,
    log: DataFrame,
    out_root: str,
    mode: str = "append",
    raise_on_fail: bool = True,
) -> DataFrame:
    """Stage, load the fact then the four dimensions, and gate the load.

    ``mode`` is ``append`` or ``replace`` for the dimensions (anything else
    is an error, raised before any work).  Each table must exist and hold at
    least one row.  The report is written to ``<out_root>/quality_report``
    (a versioned table) and returned; with ``raise_on_fail`` a failed check
    raises afterwards.  Dimensions are versioned tables: ``replace`` commits
    a new version, ``append`` adds to the current one.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; use one of {LOAD_MODES}")
    root = out_root.rstrip("/")
    staged_tables = run_concurrently({
        "events": lambda: stage_refresh(stage_events(log), f"{root}/staging_events"),
        "songs": lambda: stage_refresh(stage_songs(catalogue), f"{root}/staging_songs"),
    })
    events = unstage_events(staged_tables["events"])
    staged = staged_tables["songs"]
    load_append(songplays_hashed(song_plays(events), staged), f"{root}/songplays")
    fact = spark.read.parquet(f"{root}/songplays")
    starts = fact.select("start_time").where(F.col("start_time").isNotNull()).distinct()
    run_concurrently({
        "users": lambda: load_dimension(users_distinct_levels(song_plays(events, dedupe=False)), f"{root}/users", mode),
        "songs": lambda: load_dimension(songs_distinct(staged), f"{root}/songs", mode),
        "artists": lambda: load_dimension(artists_distinct(staged), f"{root}/artists", mode),
        "time": lambda: load_dimension(time_rows(starts, "sunday0"), f"{root}/time", mode),
    })

    paths = {t: f"{root}/{t}" if t == "songplays" else (VersionedTable(spark, f"{root}/{t}").current_path() or f"{root}/{t}")
             for t in STAR_TABLES}
    report = check_suite(spark, {t: TableChecks(paths[t]) for t in STAR_TABLES})
    load_replace(report, f"{root}/quality_report")
    report = read_current(spark, f"{root}/quality_report")
    if raise_on_fail:
        raise_on_failure(report)
    return report


# ------------------------------------------------------- reference SQL ---
# DuckDB statements for the hashed songplays and the checked load's report,
# over the raw tables registered as views under their own names.

SONGPLAYS_HASHED_SQL = """
WITH plays AS (
  SELECT *, epoch_ms(ts - ((ts % 1000) + 1000) % 1000) AS start_time
  FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong')),
cands AS (SELECT DISTINCT song_id, title, artist_id, artist_name, duration FROM song_catalogue)
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level, c.song_id, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN cands c
  ON p.song = c.title AND p.artist = c.artist_name
 AND CAST(trunc(p.length) AS BIGINT) = CAST(trunc(c.duration) AS BIGINT)
"""

SONGPLAY_KEY_UNIQUENESS_SQL = f"""
WITH s AS ({SONGPLAYS_HASHED_SQL}),
m AS (SELECT count(DISTINCT songplay_id) + CAST(count(*) FILTER (WHERE songplay_id IS NULL) > 0 AS BIGINT) AS observed,
             count(*) AS expected FROM s)
SELECT 'songplays' AS table_name, 'unique_key' AS check_name, CAST(observed AS BIGINT) AS observed,
       CAST(expected AS BIGINT) AS expected, observed = expected AS passed FROM m
"""

CHECKED_LISTENING_STAR_SQL = f"""
WITH plays AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
counts AS (
  SELECT 'songplays' AS table_name, (SELECT count(*) FROM ({SONGPLAYS_HASHED_SQL})) AS n
  UNION ALL SELECT 'users', (SELECT count(*) FROM (
    SELECT DISTINCT TRY_CAST(userId AS BIGINT), firstName, lastName, gender, level FROM plays
    WHERE TRY_CAST(userId AS BIGINT) IS NOT NULL))
  UNION ALL SELECT 'songs', (SELECT count(*) FROM (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalogue WHERE song_id IS NOT NULL))
  UNION ALL SELECT 'artists', (SELECT count(*) FROM (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM song_catalogue WHERE artist_id IS NOT NULL))
  UNION ALL SELECT 'time', (SELECT count(DISTINCT start_time) FROM ({SONGPLAYS_HASHED_SQL})))
SELECT table_name, 'exists' AS check_name, CAST(1 AS BIGINT) AS observed, CAST(1 AS BIGINT) AS expected, true AS passed
FROM counts
UNION ALL
SELECT table_name, 'min_rows', CAST(n AS BIGINT), CAST(1 AS BIGINT), n >= 1 FROM counts
"""

# Songplay rows of the merge, warehouse and lake loads without their open key.

UPSERT_SONGPLAYS_ROWS_SQL = """
WITH plays AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
names AS (
  SELECT artist_id, artist_name AS name FROM song_catalogue
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_name DESC, line_no DESC) = 1),
songs AS (
  SELECT song_id, title, artist_id, duration FROM song_catalogue
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_name DESC, line_no DESC) = 1),
cands AS (
  SELECT s.title, n.name, round(CAST(s.duration AS DECIMAL(38,10)), 0) AS d, s.song_id, s.artist_id
  FROM songs s JOIN names n ON s.artist_id = n.artist_id
  QUALIFY row_number() OVER (PARTITION BY s.title, n.name, d ORDER BY s.song_id, s.artist_id) = 1)
SELECT epoch_ms(p.ts) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level, c.song_id, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN cands c
  ON p.song = c.title AND p.artist = c.name AND round(CAST(p.length AS DECIMAL(38,10)), 0) = c.d
"""

WAREHOUSE_SONGPLAYS_ROWS_SQL = """
WITH plays AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
staged AS (
  SELECT DISTINCT num_songs, artist_id, artist_name, artist_latitude, artist_longitude, artist_location,
         song_id, title, duration, year FROM song_catalogue)
SELECT epoch_ms(p.ts - ((p.ts % 1000) + 1000) % 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id,
       p.level, s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN staged s
  ON p.song = s.title AND p.artist = s.artist_name
 AND round(CAST(p.length AS DECIMAL(38,10)), 2) = round(CAST(s.duration AS DECIMAL(38,10)), 2)
"""

LAKE_SONGPLAYS_ROWS_SQL = """
WITH plays AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
names AS (
  SELECT artist_id, artist_name AS name FROM song_catalogue
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id DESC, file_name DESC, line_no DESC) = 1),
cands AS (
  SELECT DISTINCT s.title, n.name, s.duration, s.song_id, s.artist_id
  FROM (SELECT DISTINCT song_id, title, artist_id, duration FROM song_catalogue) s
  JOIN names n ON s.artist_id = n.artist_id)
SELECT epoch_ms(p.ts - ((p.ts % 1000) + 1000) % 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id,
       p.level, c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
FROM plays p LEFT JOIN cands c ON p.song = c.title AND p.artist = c.name AND p.length = c.duration
"""
