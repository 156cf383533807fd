"""Ready-to-run questions and jobs over a folder of input tables.

Every function here takes ``(spark, tables_dir)`` where ``tables_dir`` holds
the raw inputs as Parquet (``song_catalogue``, ``listen_log``,
``event_csv_lines``, ``trip_raw``, ``weather_response``) and returns a
DataFrame.  Functions that run a job write below a fresh folder inside the
session's shared checkpoint folder and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import epoch_millis_to_timestamp, user_id_from_text
from starloom.operators.loads import insert_ignore, load_append
from starloom.operators.parted import PartedTable
from starloom.operators.quality import (
    QualityCheckFailed,
    check_foreign_key,
    max_length,
    not_null,
    table_report,
    union_reports,
    unique_key,
)
from starloom.plans import listening as L
from starloom.plans import lookups as K
from starloom.plans import recordings
from starloom.plans import stars as S
from starloom.plans import trips as T
from starloom.plans.churn import churn_forecasts
from starloom.plans.demand import forecast_departures, opening_stock
from starloom.plans.play_store import store_plays
from starloom.plans.reach import add_listeners
from starloom.plans.reach import listener_reach as reach_from_summaries
from starloom.plans.recommendations import recommend_songs
from starloom.plans.repair import repair_unmatched_plays
from starloom.session import work_folder
from starloom.sources.files import weather_days
from starloom.sources.sinks import sink_parquet_partitioned

# Loads split by log file date: the first load holds files dated up to this day.
FIRST_LOAD_END = "2024-06-30"

CATALOGUE_RECORD_COLUMNS = [
    "file_name", "song_id", "title", "artist_id", "artist_name", "artist_location",
    "artist_latitude", "artist_longitude", "duration", "year",
]


def _inputs(spark: SparkSession, tables_dir: str):
    """The song catalogue and listening log of a tables folder."""
    return L.read_catalogue(spark, tables_dir), L.read_log(spark, tables_dir)


def file_date(c: str = "file_name"):
    """The date written in a log file's name (``.../2024-06-01-events-000.json``)."""
    return F.try_to_date(F.regexp_extract(F.col(c), r"(\d{4}-\d{2}-\d{2})", 1))


def first_load_files(log: DataFrame) -> DataFrame:
    """Log rows from files dated up to the end of the first load."""
    return log.where(file_date() <= F.lit(FIRST_LOAD_END).cast("date"))


def later_load_files(log: DataFrame) -> DataFrame:
    """All other log rows: from files with a later date, or with none in their name."""
    return log.where(F.coalesce(file_date() > F.lit(FIRST_LOAD_END).cast("date"), F.lit(True)))


# ------------------------------------------------------------ listening ----

def upsert_listening_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songplays after merging every catalogue and log file into the five-table star."""
    cat, log = _inputs(spark, tables_dir)
    paths = S.run_upsert_star(spark, cat, log, work_folder(spark, "upsert_star"))
    return spark.read.parquet(paths["songplays"]).select(*L.SONGPLAY_COLUMNS)


def star_foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan references of the merged songplays to users, songs, artists and time."""
    cat, log = _inputs(spark, tables_dir)
    paths = S.run_upsert_star(spark, cat, log, work_folder(spark, "upsert_star_fk"))
    fact = spark.read.parquet(paths["songplays"])
    parents = {
        "user_id": (paths["users"], "user_id"),
        "song_id": (paths["songs"], "song_id"),
        "artist_id": (paths["artists"], "artist_id"),
        "start_time": (paths["time"], "start_time"),
    }
    return union_reports([
        check_foreign_key(fact, spark.read.parquet(path), {ref: key}, "songplays", ref)
        for ref, (path, key) in parents.items()
    ])


def warehouse_listening_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songplays of the staged warehouse load (cent-rounded matching, numbered in time order)."""
    cat, log = _inputs(spark, tables_dir)
    paths = S.run_warehouse_star(spark, cat, log, work_folder(spark, "warehouse_star"))
    return spark.read.parquet(paths["songplays"]).select(*L.SONGPLAY_COLUMNS)


def lake_listening_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songplays of the partitioned lake load (exact matching), as written."""
    cat, log = _inputs(spark, tables_dir)
    paths = S.run_lake_star(spark, cat, log, work_folder(spark, "lake_star"))
    return spark.read.parquet(paths["songplays"]).select(*L.SONGPLAY_COLUMNS, "year", "month")


def checked_listening_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality report of one checked load into empty tables."""
    cat, log = _inputs(spark, tables_dir)
    return S.run_checked_star(spark, cat, log, work_folder(spark, "checked_star"), mode="append")


def catalogue_first_record_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first record of each catalogue file, as a per-file loader reads it."""
    cat = L.read_catalogue(spark, tables_dir)
    return cat.where(F.col("line_no") == 1).select(*CATALOGUE_RECORD_COLUMNS).distinct()


def event_log_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log staged into an eighteen-column typed table (cleared before the load)."""
    root = f"{work_folder(spark, 'event_log_staging')}/staging_events"
    return S.stage_refresh(S.stage_events(L.read_log(spark, tables_dir)), root)


def play_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song-play events of the raw log, unchanged, repeats kept."""
    return L.song_plays(L.read_log(spark, tables_dir), dedupe=False)


def users_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users dimension: each numeric user id with the attributes of its latest play."""
    return L.users_latest(L.song_plays(L.read_log(spark, tables_dir), dedupe=False))


def users_one_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users dimension keyed by the raw user id text, from each id's latest play."""
    return L.users_one_per_key(L.song_plays(L.read_log(spark, tables_dir), dedupe=False))


def users_distinct_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users dimension as distinct user rows; a user who changed level keeps both rows."""
    return L.users_distinct_levels(L.song_plays(L.read_log(spark, tables_dir), dedupe=False))


def play_time_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension at millisecond precision, weekday counted from Monday = 0."""
    return L.time_dimension(L.song_plays(L.read_log(spark, tables_dir), dedupe=False), "millis", "monday0")


def play_time_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension at whole seconds, weekday counted from Sunday = 0."""
    return L.time_dimension(L.song_plays(L.read_log(spark, tables_dir), dedupe=False), "seconds", "sunday0", drop_null=True)


def lake_time_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake time table, written partitioned by year and month and read back."""
    time = L.time_dimension(L.song_plays(L.read_log(spark, tables_dir), dedupe=False), "seconds", "name")
    path = f"{work_folder(spark, 'lake_time')}/time"
    sink_parquet_partitioned(time, path, ["year", "month"], within=["start_time"])
    return spark.read.parquet(path).select(*L.TIME_COLUMNS)


def songs_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs dimension: each song id from its last written catalogue record."""
    return L.songs_latest(L.read_catalogue(spark, tables_dir))


def songs_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs dimension as distinct catalogue rows with a song id."""
    return L.songs_distinct(L.read_catalogue(spark, tables_dir))


def songs_with_artist_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct catalogue songs with their artist's name."""
    return L.songs_with_artist_names(L.read_catalogue(spark, tables_dir))


def artists_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists dimension: each artist from its last written catalogue record."""
    return L.artists_latest(L.read_catalogue(spark, tables_dir))


def artists_one_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists dimension: each artist from its record with the greatest song id."""
    return L.artists_one_per_key(L.read_catalogue(spark, tables_dir))


def artists_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists dimension as distinct catalogue artist rows with an artist id."""
    return L.artists_distinct(L.read_catalogue(spark, tables_dir))


def match_first_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play's song and artist by title, artist name and whole-second duration; at most one match."""
    cat, log = _inputs(spark, tables_dir)
    return L.match_result(L.match_first(L.song_plays(log), cat))


def catalogue_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recording that each catalogue song belongs to, and under how many ids it was released."""
    return recordings.catalogue_recordings(L.read_catalogue(spark, tables_dir))


def listener_churn_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each listener was to stop in the log's last two weeks, and who did; the next two weeks' forecast is stored."""
    return churn_forecasts(L.read_log(spark, tables_dir), work_folder(spark, "churn"))


def song_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten songs for each listener that they never played, by which songs share sessions."""
    cat, log = _inputs(spark, tables_dir)
    return recommend_songs(log, cat)


def unmatched_play_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played songs that the catalogue match misses, with the catalogue song they most likely mean."""
    cat, log = _inputs(spark, tables_dir)
    return repair_unmatched_plays(log, cat)


def listener_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners reached in the last 7 and 28 days of every day, from daily summaries stored in two loads."""
    log = L.read_log(spark, tables_dir)
    path = f"{work_folder(spark, 'listener_reach')}/daily"
    for files in (first_load_files(log), later_load_files(log)):
        add_listeners(files, path)
    return reach_from_summaries(spark, path)


def clustered_play_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All plays stored so that lookups by session, user or song each read few of the blocks."""
    return store_plays(L.read_log(spark, tables_dir), f"{work_folder(spark, 'play_store')}/plays")


def station_opening_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes and free docks that each station needs at midnight of each day."""
    return opening_stock(T.clean_trips(T.read_trip_raw(spark, tables_dir)))


def station_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected and actual departures of each station on the last 28 days."""
    trips = T.trip_rows(T.clean_trips(T.read_trip_raw(spark, tables_dir)))
    return forecast_departures(trips, T.read_weather(spark, tables_dir))


def match_rounded_cents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays joined to every catalogue song matching on title, artist name and duration to the cent."""
    cat, log = _inputs(spark, tables_dir)
    return L.match_result(L.match_rounded(L.song_plays(log), L.staged_song_candidates(cat), 2))


def match_exact_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays joined to every catalogue song matching on title, artist name and exact duration."""
    cat, log = _inputs(spark, tables_dir)
    return L.match_result(L.match_exact(L.song_plays(log), cat))


def match_whole_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays joined to every catalogue song matching on title, artist name and truncated duration."""
    cat, log = _inputs(spark, tables_dir)
    return L.match_result(L.match_whole_seconds(L.song_plays(log), L.staged_song_candidates(cat)))


def songplays_hashed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songplays keyed by the MD5 of session and start second, matched on truncated durations."""
    cat, log = _inputs(spark, tables_dir)
    return S.songplays_hashed(L.song_plays(log), S.stage_songs(cat))


def songplay_key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the hashed songplay key is unique (plays in one session and second share it)."""
    return table_report(songplays_hashed(spark, tables_dir), "songplays", [unique_key(["songplay_id"])])


def song_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and distinct listeners per matched song, with its title and artist name."""
    cat, log = _inputs(spark, tables_dir)
    matched = L.match_first(L.song_plays(log), cat).where(F.col("song_id").isNotNull())
    counts = matched.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(user_id_from_text("userId")).alias("listeners"),
    )
    songs = L.songs_latest(cat).select("song_id", "title", "artist_id")
    names = L.artists_latest(cat).select("artist_id", F.col("name").alias("artist_name"))
    return counts.join(songs, "song_id", "left").join(names, "artist_id", "left").select(
        "song_id", "title", "artist_name", "plays", "listeners"
    )


def listening_by_hour_and_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and distinct listeners per hour of day for free and paid users."""
    return L.listening_by_hour_and_level(L.song_plays(L.read_log(spark, tables_dir)))


def level_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-to-paid and paid-to-free switches per user between consecutive plays."""
    return L.level_switches(L.song_plays(L.read_log(spark, tables_dir), dedupe=False))


def weekly_listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each week's new listeners who return in later weeks, for free and paid starters."""
    return L.weekly_retention(L.song_plays(L.read_log(spark, tables_dir), dedupe=False))


def approx_daily_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact plays and estimated distinct listeners per UTC day (HyperLogLog, 1% error)."""
    plays = L.song_plays(L.read_log(spark, tables_dir))
    return plays.groupBy(F.to_date(epoch_millis_to_timestamp("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.approx_count_distinct(user_id_from_text("userId"), 0.01).cast("double").alias("approx_listeners"),
    )


def users_upsert_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users stored from June's files, then merged with a batch from all later files."""
    log = L.read_log(spark, tables_dir)
    table = PartedTable(spark, f"{work_folder(spark, 'users_upsert')}/users", ["user_id"])
    for files in (first_load_files, later_load_files):
        table.merge(L.user_rows(L.song_plays(files(log), dedupe=False)), L.PLAY_ORDER)
    return table.read()


def plays_insert_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays inserted by natural key from June's files, then later files, then later files again."""
    log = L.read_log(spark, tables_dir)
    path = f"{work_folder(spark, 'plays_insert_ignore')}/plays"
    keys = ["session_id", "item_in_session"]

    def rows(events: DataFrame) -> DataFrame:
        # Insert-ignore keeps one row per key, which also drops exact repeats.
        return L.song_plays(events, dedupe=False).select(
            F.col("sessionId").alias("session_id"),
            F.col("itemInSession").alias("item_in_session"),
            epoch_millis_to_timestamp("ts").alias("start_time"),
            user_id_from_text("userId").alias("user_id"),
            "level",
            "file_name",
        )

    stored = None
    for load in (first_load_files(log), later_load_files(log), later_load_files(log)):
        load_append(insert_ignore(stored, rows(load), keys, ["file_name", "start_time"]), path)
        stored = spark.read.parquet(path)
    return stored


def staging_text_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged catalogue text against not-null and 256-byte limits."""
    cat = L.read_catalogue(spark, tables_dir)
    return table_report(cat, "staging_songs", [
        max_length("song_id", 256), not_null("song_id"),
        max_length("title", 256),
        max_length("artist_id", 256), not_null("artist_id"),
        max_length("artist_name", 256),
        max_length("artist_location", 256),
    ])


# --------------------------------------------------------------- lookups ---

def keyed_play_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the CSV extract and the three keyed lookup tables the job writes."""
    return K.run_keyed_tables(spark, K.read_event_lines(spark, tables_dir), work_folder(spark, "keyed_tables"))


def event_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV event lines parsed into typed events; malformed lines are set aside and counted per file."""
    return K.set_malformed_aside(K.read_event_lines(spark, tables_dir), work_folder(spark, "event_csv_scan"))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed events of a tables folder's well-formed CSV lines."""
    return K.scan_event_lines(K.read_event_lines(spark, tables_dir))[0]


def event_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven extract columns of CSV events that name an artist."""
    return K.event_extract(_events(spark, tables_dir))


def _extract_with_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event extract of a tables folder, keeping file name and line number."""
    return K.event_extract(_events(spark, tables_dir), keep_lineage=True)


def _stored_keyed_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Build one keyed table, store it sorted by key below the shared folder, and read it back."""
    path = f"{work_folder(spark, name)}/{name}"
    K.KEYED_TABLES[name](_extract_with_lineage(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def plays_by_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup table: song at each (session, position), the last line of a key winning; stored sorted by key."""
    return _stored_keyed_table(spark, tables_dir, "song_plays_by_session")


def plays_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup table: a user's plays within a session, stored clustered by position."""
    return _stored_keyed_table(spark, tables_dir, "song_plays_by_user")


def users_by_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup table: the users who played each song, one row per song and user; stored sorted by key."""
    return _stored_keyed_table(spark, tables_dir, "users_by_song")


def song_at_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The artist, song and length at an example session and position."""
    return K.song_at_position(K.plays_by_session(_extract_with_lineage(spark, tables_dir), stored=False), K.EXAMPLE_SESSION_ID, K.EXAMPLE_ITEM_IN_SESSION)


def session_playlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An example user's songs in one session, in play order."""
    return K.session_playlist(K.plays_by_user(_extract_with_lineage(spark, tables_dir), stored=False), K.EXAMPLE_SESSION_ID, K.EXAMPLE_USER_ID)


def song_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users who played an example song."""
    return K.song_listeners(K.users_by_song(_extract_with_lineage(spark, tables_dir), stored=False), K.EXAMPLE_SONG_NAME)


def extract_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event extract written as CSV with a header and read back."""
    path = f"{work_folder(spark, 'extract_csv')}/extract"
    return K.export_extract_csv(spark, K.read_event_lines(spark, tables_dir), path)


# ----------------------------------------------------------------- trips ---

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips of a tables folder (a narrow projection of the scan)."""
    return T.clean_trips(T.read_trip_raw(spark, tables_dir))


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips typed once from their text, implausible birth years nulled, no row dropped."""
    return _clean(spark, tables_dir)


def trip_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact with a gap-free key in start-time order and start and stop dates."""
    return T.trip_fact(_clean(spark, tables_dir), T.load_time())


def daily_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per start date."""
    return T.daily_trip_counts(_clean(spark, tables_dir))


def trips_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded average, minimum and maximum daily trips per weekday, busiest first."""
    return T.trips_by_weekday(_clean(spark, tables_dir))


def trips_by_freezing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded average daily trips on freezing days and on other days."""
    return T.trips_by_freezing(_clean(spark, tables_dir), T.read_weather(spark, tables_dir))


def popular_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most travelled station-to-station routes."""
    return T.popular_routes(_clean(spark, tables_dir))


def station_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and net inflow per station and day."""
    return T.station_flow(_clean(spark, tables_dir))


def station_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations from both trip ends, keeping the greatest name per id."""
    return T.station_dimension(_clean(spark, tables_dir), T.load_time())


def bike_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes with their last stop time and trip count."""
    return T.bike_dimension(_clean(spark, tables_dir), T.load_time())


def gender_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender codes present in the trips with their labels."""
    return T.gender_dimension(_clean(spark, tables_dir), T.load_time())


def calendar_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates seen in weather, trip starts and trip stops, with calendar parts."""
    return T.calendar_dimension(_clean(spark, tables_dir), T.read_weather(spark, tables_dir), T.load_time())


def weather_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed daily weather readings."""
    return T.weather_dimension(T.read_weather(spark, tables_dir), T.load_time())


def weather_series_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather responses unnested to one row per day."""
    return weather_days(T.read_weather(spark, tables_dir))


def weather_input_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw weather checks: missing values per series and the number of distinct days."""
    return T.weather_input_gate(T.read_weather(spark, tables_dir))


def trip_cleaning_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows before and after cleaning, with implausible and missing birth years."""
    return T.trip_cleaning_counts(T.read_trip_raw(spark, tables_dir))


def trip_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (null, empty or 'NaN' text) per raw trip column."""
    return T.trip_missing_values(T.read_trip_raw(spark, tables_dir))


def trip_duration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of duration and birth year."""
    return T.trip_duration_profile(_clean(spark, tables_dir))


def trip_duration_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated quartiles of duration and birth year."""
    return T.trip_duration_quartiles(_clean(spark, tables_dir))


def approx_trip_duration_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartile estimates of duration and birth year from one scan."""
    return T.approx_trip_duration_quartiles(_clean(spark, tables_dir))


def trip_weather_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output check report of the trip warehouse load (the load itself raises on failures)."""
    raw, weather = T.read_trip_raw(spark, tables_dir), T.read_weather(spark, tables_dir)
    try:
        return T.run_trip_warehouse(spark, raw, weather, work_folder(spark, "trip_warehouse"))
    except QualityCheckFailed as failed:
        return failed.report.where(~F.col("check_name").endswith(".type"))


def monthly_trip_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact after appending every archive, numbered after the stored maximum."""
    path = f"{work_folder(spark, 'trip_refresh')}/trip_f"
    T.append_trip_archives(spark, T.read_trip_raw(spark, tables_dir), path)
    return spark.read.parquet(path).select(
        "trip_id", "source_file", *[c for c in T.FACT_COLUMNS if c != "trip_id"]
    )


# ------------------------------------------------------- reference SQL ---
# DuckDB statements for the composed questions above, over the raw tables
# registered as views under their own names.

CATALOGUE_FIRST_RECORD_PER_FILE_SQL = """
SELECT DISTINCT file_name, song_id, title, artist_id, artist_name, artist_location,
       artist_latitude, artist_longitude, duration, year
FROM song_catalogue WHERE line_no = 1
"""

EVENT_LOG_STAGING_SQL = """
SELECT artist, auth, firstName AS firstname, gender, itemInSession AS iteminsession, lastName AS lastname,
       length, level, location, method, page, registration, sessionId AS sessionid, song, status, ts,
       userAgent AS useragent, TRY_CAST(userId AS BIGINT) AS userid
FROM listen_log
"""

SONG_PLAY_COUNTS_SQL = f"""
WITH m AS ({L.MATCH_FIRST_ROUNDED_SQL.replace(
    "SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session, b.song_id, b.artist_id",
    "SELECT p.userId, b.song_id")}),
songs AS ({L.SONGS_LATEST_SQL}),
artists AS ({L.ARTISTS_LATEST_SQL}),
counts AS (
  SELECT song_id, count(*) AS plays, count(DISTINCT TRY_CAST(userId AS BIGINT)) AS listeners
  FROM m WHERE song_id IS NOT NULL GROUP BY song_id)
SELECT c.song_id, s.title, a.name AS artist_name, c.plays, c.listeners
FROM counts c LEFT JOIN songs s ON c.song_id = s.song_id LEFT JOIN artists a ON s.artist_id = a.artist_id
"""

_FILE_DATE = r"TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE)"

USERS_UPSERT_LAST_WINS_SQL = f"""
WITH plays AS (
  SELECT *, TRY_CAST(userId AS BIGINT) AS uid, {_FILE_DATE} AS fdate
  FROM listen_log WHERE page = 'NextSong'),
stored AS (
  SELECT uid AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM plays
  WHERE uid IS NOT NULL AND fdate <= DATE '{FIRST_LOAD_END}'
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts DESC, sessionId DESC, itemInSession DESC) = 1),
batch AS (
  SELECT uid AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM plays
  WHERE uid IS NOT NULL AND coalesce(fdate > DATE '{FIRST_LOAD_END}', true)
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts DESC, sessionId DESC, itemInSession DESC) = 1)
SELECT * FROM batch
UNION ALL
SELECT * FROM stored WHERE user_id NOT IN (SELECT user_id FROM batch)
"""

PLAYS_INSERT_IGNORE_SQL = f"""
WITH plays AS (
  SELECT DISTINCT sessionId AS session_id, itemInSession AS item_in_session, epoch_ms(ts) AS start_time,
         TRY_CAST(userId AS BIGINT) AS user_id, level, file_name,
         CASE WHEN {_FILE_DATE} <= DATE '{FIRST_LOAD_END}' THEN 1 ELSE 2 END AS load_no
  FROM listen_log WHERE page = 'NextSong')
SELECT session_id, item_in_session, start_time, user_id, level, file_name FROM plays
QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session
                           ORDER BY load_no, file_name, start_time, user_id, level) = 1
"""

STAGING_TEXT_LIMITS_SQL = """
WITH m AS (
  SELECT
    count(*) FILTER (WHERE strlen(song_id) > 256) AS song_id_len,
    count(*) FILTER (WHERE song_id IS NULL) AS song_id_null,
    count(*) FILTER (WHERE strlen(title) > 256) AS title_len,
    count(*) FILTER (WHERE strlen(artist_id) > 256) AS artist_id_len,
    count(*) FILTER (WHERE artist_id IS NULL) AS artist_id_null,
    count(*) FILTER (WHERE strlen(artist_name) > 256) AS artist_name_len,
    count(*) FILTER (WHERE strlen(artist_location) > 256) AS artist_location_len
  FROM song_catalogue),
r AS (
  SELECT 'song_id.max_length' AS check_name, song_id_len AS observed FROM m
  UNION ALL SELECT 'song_id.not_null', song_id_null FROM m
  UNION ALL SELECT 'title.max_length', title_len FROM m
  UNION ALL SELECT 'artist_id.max_length', artist_id_len FROM m
  UNION ALL SELECT 'artist_id.not_null', artist_id_null FROM m
  UNION ALL SELECT 'artist_name.max_length', artist_name_len FROM m
  UNION ALL SELECT 'artist_location.max_length', artist_location_len FROM m)
SELECT 'staging_songs' AS table_name, check_name, CAST(observed AS BIGINT) AS observed,
       CAST(0 AS BIGINT) AS expected, observed = 0 AS passed
FROM r
"""

STAR_FOREIGN_KEY_CHECK_SQL = f"""
WITH plays AS ({L.DISTINCT_PLAYS_SQL}),
m AS ({L.MATCH_FIRST_ROUNDED_SQL.replace(
    "SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session, b.song_id, b.artist_id",
    "SELECT TRY_CAST(p.userId AS BIGINT) AS user_id, b.song_id, b.artist_id, epoch_ms(p.ts) AS start_time")}),
users AS ({L.USERS_LATEST_SQL}),
songs AS ({L.SONGS_LATEST_SQL}),
artists AS ({L.ARTISTS_LATEST_SQL}),
times AS ({L.PLAY_TIME_MILLIS_SQL}),
r AS (
  SELECT 'user_id' AS check_name, count(*) FILTER (
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)) AS observed FROM m
  UNION ALL SELECT 'song_id', count(*) FILTER (
    WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs)) FROM m
  UNION ALL SELECT 'artist_id', count(*) FILTER (
    WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists)) FROM m
  UNION ALL SELECT 'start_time', count(*) FILTER (
    WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM times)) FROM m)
SELECT 'songplays' AS table_name, check_name, CAST(observed AS BIGINT) AS observed,
       CAST(0 AS BIGINT) AS expected, observed = 0 AS passed
FROM r
"""
