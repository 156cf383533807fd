"""Listening star schema: plays, dimensions, song matching and songplays facts.

Inputs are a song catalogue (one JSON record per song file, with its
``file_name`` and ``line_no``) and a listening log (JSON-lines events with the
``file_name`` they arrived in).  A *play* is a log event whose page is exactly
``NextSong``; exact repeats of an event count once.

Four dimension styles are offered because loads differ in what "the" row of a
key is: last write wins (by file order), one row per key chosen by song id,
or whole-row distinct.  Four match rules tie a play to a catalogue song on
title, artist name and duration: rounded to whole seconds (at most one
match), rounded to cents, exact, or truncated to whole seconds (these three
fan out).  All builders are lazy DataFrame transformations; jobs in
``starloom.plans.stars`` write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import (
    date_parts,
    epoch_millis_to_second,
    epoch_millis_to_timestamp,
    round_half_away,
    truncate_to_long,
    user_id_from_text,
    weekday,
)
from starloom.operators.relational import dedupe_by_key, sequence_id
from starloom.schemas import LOG_FIELDS_WITH_FILE, SONG_FIELDS_WITH_FILE
from starloom.session import read_table

PLAY_PAGE = "NextSong"
SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]
SONGPLAY_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
]
MATCH_COLUMNS = ["session_id", "item_in_session", "song_id", "artist_id"]
# Latest play of a user or key: greatest time, then session, then position.
PLAY_COPY_KEY = ["sessionId", "itemInSession"]
PLAY_ORDER = ["ts", "sessionId", "itemInSession"]
# Last written catalogue record: greatest file, then line.
FILE_ORDER = ["file_name", "line_no"]
# Staged catalogue columns (the catalogue record without its file lineage).
STAGED_SONG_COLUMNS = [
    "num_songs", "artist_id", "artist_name", "artist_latitude", "artist_longitude",
    "artist_location", "song_id", "title", "duration", "year",
]


def read_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song catalogue records of a tables folder."""
    return read_table(spark, tables_dir, "song_catalogue", SONG_FIELDS_WITH_FILE)


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listening-log events of a tables folder."""
    return read_table(spark, tables_dir, "listen_log", LOG_FIELDS_WITH_FILE)


def song_plays(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Log events whose page is exactly ``NextSong``.

    With ``dedupe`` repeats collapse to one row: events with the same session
    and position are copies, so only those two columns and the ones used later
    are read and shuffled.  Builders whose result does not depend on repeats
    (latest-per-key, distinct values) skip it.
    """
    plays = log.where(F.col("page") == PLAY_PAGE)
    return plays.dropDuplicates(PLAY_COPY_KEY) if dedupe else plays


# ----------------------------------------------------------------- songs ---

def songs_latest(catalogue: DataFrame) -> DataFrame:
    """One row per song id from its last written record (greatest file, line)."""
    rows = catalogue.select(*SONG_COLUMNS, *FILE_ORDER)
    return dedupe_by_key(rows, ["song_id"], FILE_ORDER).select(*SONG_COLUMNS)


def songs_distinct(catalogue: DataFrame) -> DataFrame:
    """Distinct song rows with a non-null id; a song with two variants keeps both."""
    return catalogue.where(F.col("song_id").isNotNull()).select(*SONG_COLUMNS).distinct()


def songs_with_artist_names(catalogue: DataFrame) -> DataFrame:
    """Distinct song tuples with their artist's name from the record with the greatest song id."""
    songs = catalogue.select(*SONG_COLUMNS).distinct()
    names = artists_one_per_key(catalogue).select("artist_id", F.col("name").alias("artist_name"))
    return songs.join(names, "artist_id", "left").select(*SONG_COLUMNS, "artist_name")


# --------------------------------------------------------------- artists ---

def artist_records(catalogue: DataFrame) -> DataFrame:
    """Artist columns of each catalogue record, renamed, with the record's lineage."""
    lineage = [c for c in ("song_id", *FILE_ORDER) if c in catalogue.columns]
    return catalogue.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
        *lineage,
    )


def artists_latest(catalogue: DataFrame) -> DataFrame:
    """One row per artist from its last written record (greatest file, line)."""
    return dedupe_by_key(artist_records(catalogue), ["artist_id"], FILE_ORDER).select(*ARTIST_COLUMNS)


def artists_one_per_key(catalogue: DataFrame) -> DataFrame:
    """One row per artist from its record with the greatest song id (then file, line)."""
    return dedupe_by_key(artist_records(catalogue), ["artist_id"], ["song_id", *FILE_ORDER]).select(*ARTIST_COLUMNS)


def artists_distinct(catalogue: DataFrame) -> DataFrame:
    """Distinct artist rows with a non-null id; an artist spelled two ways keeps both."""
    return artist_records(catalogue).where(F.col("artist_id").isNotNull()).select(*ARTIST_COLUMNS).distinct()


# ----------------------------------------------------------------- users ---

def user_rows(plays: DataFrame) -> DataFrame:
    """Numeric user id, name, gender and level of each play, with its play order; null ids dropped."""
    return plays.select(
        user_id_from_text("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *PLAY_ORDER,
    ).where(F.col("user_id").isNotNull())


def users_latest(plays: DataFrame) -> DataFrame:
    """One row per numeric user id with every attribute from the user's latest play."""
    return dedupe_by_key(user_rows(plays), ["user_id"], PLAY_ORDER).select(*USER_COLUMNS)


def users_one_per_key(plays: DataFrame) -> DataFrame:
    """One row per non-empty raw user id text, attributes from its latest play."""
    rows = plays.where(F.col("userId") != "").select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *PLAY_ORDER,
    )
    return dedupe_by_key(rows, ["user_id"], PLAY_ORDER).select(*USER_COLUMNS)


def users_distinct_levels(plays: DataFrame) -> DataFrame:
    """Distinct user rows; a user who changed level keeps one row per level."""
    return user_rows(plays).select(*USER_COLUMNS).distinct()


# ------------------------------------------------------------------ time ---

def start_time(precision: str):
    """Play start time from epoch milliseconds: ``millis`` keeps them, ``seconds`` floors."""
    if precision == "millis":
        return epoch_millis_to_timestamp("ts")
    if precision == "seconds":
        return epoch_millis_to_second("ts")
    raise ValueError(f"unknown precision {precision!r}; use 'millis' or 'seconds'")


def time_rows(start_times: DataFrame, weekday_convention: str) -> DataFrame:
    """Calendar parts for a frame of distinct ``start_time`` values."""
    parts = date_parts("start_time")
    return start_times.select(
        "start_time",
        *[parts[p].alias(p) for p in ("hour", "day", "week", "month", "year")],
        weekday("start_time", weekday_convention).alias("weekday"),
    )


def time_dimension(plays: DataFrame, precision: str, weekday_convention: str, drop_null: bool = False) -> DataFrame:
    """One row per distinct play start time with hour, day, ISO week, month, year, weekday.

    Distinct values are taken before the calendar parts are computed, so the
    shuffle carries one narrow column.
    """
    starts = plays.select(start_time(precision).alias("start_time"))
    if drop_null:
        starts = starts.where(F.col("start_time").isNotNull())
    return time_rows(starts.distinct(), weekday_convention)


# -------------------------------------------------------------- matching ---

def _play_keys(plays: DataFrame, duration_key) -> DataFrame:
    """Plays with the duration key used for matching in ``_m_len``."""
    return plays.withColumn("_m_len", duration_key(F.col("length")))


def _join_candidates(plays: DataFrame, candidates: DataFrame, duration_key) -> DataFrame:
    """Left join plays to candidates on title, artist name and a duration key.

    ``candidates`` has ``_m_title, _m_name, _m_len, song_id, artist_id`` plus
    any extra columns.  Equality never matches nulls.  The join is an equi
    join, so the planner broadcasts the catalogue side when it is small and
    otherwise shuffles both sides; adaptive execution splits a hot key.
    """
    p = _play_keys(plays, duration_key)
    cond = (
        (p["song"] == candidates["_m_title"])
        & (p["artist"] == candidates["_m_name"])
        & (p["_m_len"] == candidates["_m_len"])
    )
    joined = p.join(candidates, cond, "left")
    extra = [c for c in candidates.columns if c not in ("_m_title", "_m_name", "_m_len")]
    return joined.select(*[p[c] for c in plays.columns], *[candidates[c] for c in extra])


def match_first_against(plays: DataFrame, songs: DataFrame, artist_names: DataFrame) -> DataFrame:
    """Each play with at most one song: duration rounded to whole seconds, smallest song id.

    ``songs`` holds ``song_id, title, artist_id, duration`` and
    ``artist_names`` one ``name`` per ``artist_id``.  The candidate side is
    reduced to one row per match key before the join, so the join keeps the
    play count.
    """
    cands = songs.join(artist_names, "artist_id").select(
        F.col("title").alias("_m_title"),
        F.col("name").alias("_m_name"),
        round_half_away("duration", 0).alias("_m_len"),
        "song_id",
        "artist_id",
    )
    best = cands.groupBy("_m_title", "_m_name", "_m_len").agg(
        F.min(F.struct("song_id", "artist_id")).alias("_m_best")
    ).select("_m_title", "_m_name", "_m_len", "_m_best.song_id", "_m_best.artist_id")
    return _join_candidates(plays, best, lambda c: round_half_away(c, 0))


def match_first(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``match_first_against`` the catalogue's distinct songs and each artist's last written name."""
    names = artists_latest(catalogue).select("artist_id", "name")
    songs = catalogue.select("song_id", "title", "artist_id", "duration").distinct()
    return match_first_against(plays, songs, names)


def _fan_out(
    plays: DataFrame, candidates: DataFrame, duration_key, name_col: str, keep: list[str] | None, one_row_per_ids: bool
) -> DataFrame:
    """Join plays to every candidate on title, name and a duration key (optionally one row per distinct ids)."""
    cands = candidates.select(
        F.col("title").alias("_m_title"),
        F.col(name_col).alias("_m_name"),
        duration_key(F.col("duration")).alias("_m_len"),
        "song_id",
        "artist_id",
        *(keep or []),
    )
    if one_row_per_ids:
        cands = cands.distinct()
    return _join_candidates(plays, cands, duration_key)


def match_rounded(
    plays: DataFrame, candidates: DataFrame, scale: int = 2, keep: list[str] | None = None, one_row_per_ids: bool = True
) -> DataFrame:
    """Each play joined to every candidate whose duration rounded to ``scale`` places matches.

    ``candidates`` has ``song_id, title, artist_id, artist_name, duration``.
    With ``one_row_per_ids`` a play gets one row per distinct matching
    ``(song_id, artist_id)``; otherwise one per candidate row (``keep`` names
    candidate columns carried along).  Reducing the small candidate side
    before the join avoids a distinct over the joined rows.
    """
    return _fan_out(plays, candidates, lambda c: round_half_away(c, scale), "artist_name", keep, one_row_per_ids)


def match_whole_seconds(
    plays: DataFrame, candidates: DataFrame, keep: list[str] | None = None, one_row_per_ids: bool = True
) -> DataFrame:
    """Each play joined to every candidate whose duration truncated to whole seconds matches."""
    return _fan_out(plays, candidates, truncate_to_long, "artist_name", keep, one_row_per_ids)


def match_exact(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each play joined to every distinct song whose title, artist name and duration are equal.

    The artist name comes from the artist's record with the greatest song id.
    Durations compare as doubles, exactly.
    """
    names = artists_one_per_key(catalogue).select("artist_id", F.col("name").alias("artist_name"))
    songs = catalogue.select("song_id", "title", "artist_id", "duration").distinct()
    return _fan_out(plays, songs.join(names, "artist_id"), lambda c: c, "artist_name", None, True)


def staged_song_candidates(catalogue: DataFrame) -> DataFrame:
    """Distinct ``(song_id, title, artist_id, artist_name, duration)`` catalogue rows."""
    return catalogue.select("song_id", "title", "artist_id", "artist_name", "duration").distinct()


def match_result(matched: DataFrame) -> DataFrame:
    """Project matched plays to their key and matched ids."""
    return matched.select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "song_id",
        "artist_id",
    )


def listening_by_hour_and_level(plays: DataFrame) -> DataFrame:
    """Plays and distinct listeners per UTC hour of day for free and paid users.

    ``plays`` are distinct play events.  Listeners are distinct numeric user
    ids; the distinct count is planned as a two-step aggregate, so one heavy
    user does not gather in a single task.
    """
    rows = plays.select(
        F.hour(start_time("millis")).alias("hour"),
        "level",
        user_id_from_text("userId").alias("user_id"),
    )
    return rows.groupBy("hour", "level").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def level_switches(plays: DataFrame) -> DataFrame:
    """Free-to-paid and paid-to-free switches per user between consecutive plays.

    Plays of a user are ordered by (ts, sessionId, itemInSession).  A window
    over all of one user's plays would put a heavy user in a single task, so
    switches are first counted inside (user, hour) buckets, each bucket also
    keeping its first and last level; the switches across bucket boundaries
    then come from a window over those per-hour summaries, which hold at most
    one row per user and hour.
    """
    order = ["ts", "sessionId", "itemInSession"]
    rows = user_rows(plays).select("user_id", "level", *order).distinct().withColumn(
        "_hour", F.floor(F.col("ts") / F.lit(3_600_000)).cast("bigint")
    )
    in_hour = Window.partitionBy("user_id", "_hour").orderBy(*order)
    marked = rows.withColumn("_prev", F.lag("level").over(in_hour))
    position = F.struct(*[F.col(c) for c in order])
    hours = marked.groupBy("user_id", "_hour").agg(
        F.count_if((F.col("_prev") == "free") & (F.col("level") == "paid")).alias("_to_paid"),
        F.count_if((F.col("_prev") == "paid") & (F.col("level") == "free")).alias("_to_free"),
        F.min_by("level", position).alias("_first"),
        F.max_by("level", position).alias("_last"),
    )
    across = Window.partitionBy("user_id").orderBy("_hour")
    joined = hours.withColumn("_before", F.lag("_last").over(across))
    return joined.groupBy("user_id").agg(
        (F.sum("_to_paid") + F.count_if((F.col("_before") == "free") & (F.col("_first") == "paid"))).alias("to_paid"),
        (F.sum("_to_free") + F.count_if((F.col("_before") == "paid") & (F.col("_first") == "free"))).alias("to_free"),
    )


def weekly_retention(plays: DataFrame) -> DataFrame:
    """Share of each week's new listeners who play again in each later week, by the level they started on.

    Weeks are named by their Monday.  Plays shrink to one row per user and week
    before a user's weeks meet, and everything after that has at most one row
    per cohort and week.  Weeks in which nobody played are left out.
    """
    day = F.to_date(epoch_millis_to_timestamp("ts"))
    weeks = (
        user_rows(plays)
        .withColumn("week", F.date_sub(day, F.weekday(day)))
        .groupBy("user_id", "week")
        .agg(F.min_by("level", F.struct(*PLAY_ORDER)).alias("level"))
    )
    of_user = Window.partitionBy("user_id").orderBy("week")
    active = (
        weeks.select("week", F.first("week").over(of_user).alias("cohort_week"), F.first("level").over(of_user).alias("first_level"))
        .groupBy("cohort_week", "first_level", "week")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    cohorts = active.groupBy("cohort_week", "first_level").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "users"))).alias("users_by_week")
    )
    played = active.groupBy("week").agg(F.count(F.lit(1)).alias("_cohorts"))
    last_week = F.max(F.array_max(F.map_keys("users_by_week"))).over(Window.partitionBy(F.lit(0)))
    grid = cohorts.withColumn("last_week", last_week).withColumn(
        "week", F.explode(F.expr("sequence(cohort_week, last_week, INTERVAL 7 DAYS)"))
    )
    cohort_users = F.col("users_by_week")[F.col("cohort_week")]
    active_users = F.coalesce(F.try_element_at("users_by_week", F.col("week")), F.lit(0))
    return grid.join(played, "week", "left_semi").select(
        "cohort_week",
        "first_level",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        cohort_users.alias("cohort_users"),
        active_users.alias("active_users"),
        (active_users / cohort_users).alias("retention"),
    )


# ------------------------------------------------------------- songplays ---

def songplay_rows(matched: DataFrame, precision: str) -> DataFrame:
    """Songplay columns (without the key) from matched plays."""
    return matched.select(
        start_time(precision).alias("start_time"),
        user_id_from_text("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def songplays_numbered(matched: DataFrame, precision: str, order: list[str], start: int = 1) -> DataFrame:
    """Songplays with a gap-free ``songplay_id`` non-decreasing in ``order``."""
    return sequence_id(songplay_rows(matched, precision), order, "songplay_id", start=start)


# ------------------------------------------------------- reference SQL ---
# DuckDB SQL stating what the builders above return, over the raw tables
# registered as views under their own names.  Tests compare each builder
# with its statement.  Rounding goes through DECIMAL so that halves round
# away from zero on the decimal value, as Spark's round does.

DISTINCT_PLAYS_SQL = "SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'"
PLAY_ROWS_SQL = "SELECT * FROM listen_log WHERE page = 'NextSong'"

SONGS_LATEST_SQL = """
SELECT song_id, title, artist_id, year, duration FROM song_catalogue
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_name DESC, line_no DESC) = 1
"""

SONGS_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalogue WHERE song_id IS NOT NULL
"""

ARTISTS_LATEST_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalogue
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_name DESC, line_no DESC) = 1
"""

ARTISTS_ONE_PER_KEY_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalogue
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id DESC, file_name DESC, line_no DESC) = 1
"""

ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalogue WHERE artist_id IS NOT NULL
"""

SONGS_WITH_ARTIST_NAMES_SQL = """
WITH names AS (
  SELECT artist_id, artist_name FROM song_catalogue
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id DESC, file_name DESC, line_no DESC) = 1)
SELECT s.song_id, s.title, s.artist_id, s.year, s.duration, n.artist_name
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalogue) s
LEFT JOIN names n ON s.artist_id = n.artist_id
"""

USERS_LATEST_SQL = f"""
SELECT TRY_CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM ({PLAY_ROWS_SQL}) WHERE TRY_CAST(userId AS BIGINT) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY TRY_CAST(userId AS BIGINT) ORDER BY ts DESC, sessionId DESC, itemInSession DESC) = 1
"""

USERS_ONE_PER_KEY_SQL = f"""
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM ({PLAY_ROWS_SQL}) WHERE userId <> ''
QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC) = 1
"""

USERS_DISTINCT_LEVELS_SQL = f"""
SELECT DISTINCT TRY_CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM ({PLAY_ROWS_SQL}) WHERE TRY_CAST(userId AS BIGINT) IS NOT NULL
"""

_SECONDS = "epoch_ms(ts - ((ts % 1000) + 1000) % 1000)"


def _time_sql(start: str, weekday_sql: str, where: str = "") -> str:
    """DuckDB statement for a time dimension with the given start-time and weekday expressions."""
    return f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, {weekday_sql} AS weekday
FROM (SELECT DISTINCT {start} AS start_time FROM listen_log WHERE page = 'NextSong' {where})
"""


PLAY_TIME_MILLIS_SQL = _time_sql("epoch_ms(ts)", "CAST(isodow(start_time) - 1 AS INTEGER)")
PLAY_TIME_SECONDS_SQL = _time_sql(_SECONDS, "CAST(dayofweek(start_time) AS INTEGER)", "AND ts IS NOT NULL")
LAKE_TIME_DIMENSION_SQL = _time_sql(_SECONDS, "strftime(start_time, '%a')")

_LATEST_NAMES = """
  SELECT artist_id, artist_name AS name FROM song_catalogue
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_name DESC, line_no DESC) = 1"""


def _round_sql(c: str, scale: int) -> str:
    """DuckDB rounding half away from zero on the decimal value, as Spark rounds."""
    return f"round(CAST({c} AS DECIMAL(38,10)), {scale})"


MATCH_FIRST_ROUNDED_SQL = f"""
WITH plays AS ({DISTINCT_PLAYS_SQL}),
names AS ({_LATEST_NAMES}),
cands AS (
  SELECT s.title, n.name, {_round_sql('s.duration', 0)} AS d, s.song_id, s.artist_id
  FROM (SELECT DISTINCT song_id, title, artist_id, duration FROM song_catalogue) s
  JOIN names n ON s.artist_id = n.artist_id),
best AS (
  SELECT * FROM cands QUALIFY row_number() OVER (PARTITION BY title, name, d ORDER BY song_id, artist_id) = 1)
SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session, b.song_id, b.artist_id
FROM plays p LEFT JOIN best b
  ON p.song = b.title AND p.artist = b.name AND {_round_sql('p.length', 0)} = b.d
"""

MATCH_ROUNDED_CENTS_SQL = f"""
WITH plays AS ({DISTINCT_PLAYS_SQL}),
cands AS (
  SELECT DISTINCT title, artist_name, {_round_sql('duration', 2)} AS d, song_id, artist_id
  FROM (SELECT DISTINCT song_id, title, artist_id, artist_name, duration FROM song_catalogue))
SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session, c.song_id, c.artist_id
FROM plays p LEFT JOIN cands c
  ON p.song = c.title AND p.artist = c.artist_name AND {_round_sql('p.length', 2)} = c.d
"""

MATCH_EXACT_DURATION_SQL = """
WITH plays AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
names AS (
  SELECT artist_id, artist_name AS name FROM song_catalogue
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id DESC, file_name DESC, line_no DESC) = 1),
cands AS (
  SELECT DISTINCT s.title, n.name, s.duration, s.song_id, s.artist_id
  FROM (SELECT DISTINCT song_id, title, artist_id, duration FROM song_catalogue) s
  JOIN names n ON s.artist_id = n.artist_id)
SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session, c.song_id, c.artist_id
FROM plays p LEFT JOIN cands c ON p.song = c.title AND p.artist = c.name AND p.length = c.duration
"""

MATCH_WHOLE_SECONDS_SQL = f"""
WITH plays AS ({DISTINCT_PLAYS_SQL}),
cands AS (
  SELECT DISTINCT title, artist_name, CAST(trunc(duration) AS BIGINT) AS d, song_id, artist_id
  FROM (SELECT DISTINCT song_id, title, artist_id, artist_name, duration FROM song_catalogue))
SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session, c.song_id, c.artist_id
FROM plays p LEFT JOIN cands c
  ON p.song = c.title AND p.artist = c.artist_name AND CAST(trunc(p.length) AS BIGINT) = c.d
"""

PLAY_EVENTS_SQL = PLAY_ROWS_SQL

LISTENING_BY_HOUR_AND_LEVEL_SQL = f"""
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, level, count(*) AS plays,
       count(DISTINCT TRY_CAST(userId AS BIGINT)) AS listeners
FROM ({DISTINCT_PLAYS_SQL}) GROUP BY 1, 2
"""

LEVEL_SWITCHES_SQL = """
WITH p AS (
  SELECT DISTINCT TRY_CAST(userId AS BIGINT) AS user_id, level, ts, sessionId, itemInSession
  FROM listen_log WHERE page = 'NextSong' AND TRY_CAST(userId AS BIGINT) IS NOT NULL),
l AS (
  SELECT user_id, level, lag(level) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS prev FROM p)
SELECT user_id, count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS to_paid,
       count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS to_free
FROM l GROUP BY user_id
"""

WEEKLY_RETENTION_SQL = """
WITH p AS (
  SELECT TRY_CAST(userId AS BIGINT) AS user_id, level, ts, sessionId, itemInSession,
         CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
  FROM listen_log WHERE page = 'NextSong' AND TRY_CAST(userId AS BIGINT) IS NOT NULL),
u AS (
  SELECT user_id, week AS cohort_week, level AS first_level FROM p
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) = 1),
c AS (SELECT cohort_week, first_level, count(*) AS cohort_users FROM u GROUP BY ALL),
a AS (
  SELECT cohort_week, first_level, week, count(DISTINCT user_id) AS active_users
  FROM u JOIN p USING (user_id) GROUP BY ALL)
SELECT c.cohort_week, c.first_level, CAST((w.week - c.cohort_week) // 7 AS INTEGER) AS weeks_since, c.cohort_users,
       coalesce(a.active_users, 0) AS active_users, coalesce(a.active_users, 0) / c.cohort_users AS retention
FROM c JOIN (SELECT DISTINCT week FROM p) w ON w.week >= c.cohort_week
LEFT JOIN a ON a.cohort_week = c.cohort_week AND a.first_level = c.first_level AND a.week = w.week
"""
