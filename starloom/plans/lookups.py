"""Query-shaped keyed tables from CSV event exports, and their lookups.

CSV files arrive as text lines (``file_name``, ``line_no``, ``line``).  Lines
are parsed in the JVM into typed events, with malformed lines set aside.
Three tables are each shaped for one question - which song played at a
position of a session, a user's playlist within a session, who played a song
- and hold one row per key, where a later line of the same key overwrites an
earlier one, as repeated inserts into a wide-column table do.  Tables are
stored range-partitioned and sorted by key, so a lookup reads few row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.loads import keyed_table
from starloom.schemas import EVENT_CSV_FIELDS, EXTRACT_COLUMNS
from starloom.session import read_table
from starloom.sources.files import parse_csv_lines
from starloom.sources.sinks import read_csv, run_concurrently, sink_csv

LINE_ORDER = ["file_name", "line_no"]

# Example lookup parameters: a session and position, a session and user, a song title.
EXAMPLE_SESSION_ID = 500008
EXAMPLE_ITEM_IN_SESSION = 4
EXAMPLE_USER_ID = 42
EXAMPLE_SONG_NAME = "Velvet"
EXTRACT_SCHEMA = T.StructType([EVENT_CSV_FIELDS[c] for c in EXTRACT_COLUMNS])


def read_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV event export lines (file name, line number, text) of a tables folder."""
    return read_table(spark, tables_dir, "event_csv_lines")


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line except each file's header (line 1)."""
    return lines.where(F.col("line_no") != 1)


def scan_event_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed events and the quarantine of malformed lines, both with file name and line number."""
    return parse_csv_lines(data_lines(lines), EVENT_CSV_FIELDS, "line", keep=LINE_ORDER)


def set_malformed_aside(lines: DataFrame, out_root: str) -> DataFrame:
    """Write the malformed lines, and each file's number of data and malformed lines; returns the typed events.

    ``malformed_lines`` keeps the file name, the line number and the text;
    ``line_counts`` has ``file_name, data_lines, malformed``, headers excluded.
    """
    root = out_root.rstrip("/")
    events, malformed = scan_event_lines(lines)
    malformed.write.mode("errorifexists").parquet(f"{root}/malformed_lines")
    bad = lines.sparkSession.read.schema(malformed.schema).parquet(f"{root}/malformed_lines")
    counts = data_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
    bad = bad.groupBy("file_name").agg(F.count(F.lit(1)).alias("malformed"))
    counts = counts.join(bad, "file_name", "left").select("file_name", "data_lines", F.coalesce("malformed", F.lit(0)).alias("malformed"))
    counts.write.mode("errorifexists").parquet(f"{root}/line_counts")
    return events


def event_extract(events: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """The eleven extract columns of events that name an artist (non-null, non-empty)."""
    cols = [*(LINE_ORDER if keep_lineage else []), *EXTRACT_COLUMNS]
    return events.where(F.col("artist") != "").select(*cols)


def _keyed_rows(extract: DataFrame) -> DataFrame:
    """Extract rows renamed and typed as the keyed tables store them, with their line lineage."""
    return extract.select(
        F.col("sessionId").try_cast("int").alias("session_id"),
        F.col("itemInSession").try_cast("int").alias("item_in_session"),
        F.col("userId").try_cast("int").alias("user_id"),
        F.col("firstName").alias("user_first_name"),
        F.col("lastName").alias("user_last_name"),
        F.col("artist").alias("artist_name"),
        F.col("song").alias("song_name"),
        F.col("length").cast("float").alias("song_length"),
        *LINE_ORDER,
    )


def plays_by_session(extract: DataFrame, stored: bool = True) -> DataFrame:
    """Artist, song and length keyed by (session_id, item_in_session)."""
    rows = _keyed_rows(extract).select("session_id", "item_in_session", "artist_name", "song_name", "song_length", *LINE_ORDER)
    return keyed_table(rows, ["session_id"], ["item_in_session"], LINE_ORDER, stored)


def plays_by_user(extract: DataFrame, stored: bool = True) -> DataFrame:
    """Plays keyed by (session_id, user_id), clustered by item_in_session."""
    rows = _keyed_rows(extract).where(F.col("user_id").isNotNull()).select(
        "session_id", "user_id", "item_in_session", "user_first_name", "user_last_name",
        "artist_name", "song_name", *LINE_ORDER,
    )
    return keyed_table(rows, ["session_id", "user_id"], ["item_in_session"], LINE_ORDER, stored)


def users_by_song(extract: DataFrame, stored: bool = True) -> DataFrame:
    """One row per (song_name, user_id); repeat plays collapse, namesakes stay apart."""
    rows = _keyed_rows(extract).where(F.col("song_name").isNotNull() & F.col("user_id").isNotNull()).select(
        "song_name", "user_id", "user_first_name", "user_last_name", *LINE_ORDER
    )
    return keyed_table(rows, ["song_name"], ["user_id"], LINE_ORDER, stored)


def song_at_position(table: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """Artist, song and length played at one position of one session (at most one row)."""
    return table.where(
        (F.col("session_id") == session_id) & (F.col("item_in_session") == item_in_session)
    ).select("artist_name", "song_name", "song_length")


def session_playlist(table: DataFrame, session_id: int, user_id: int) -> DataFrame:
    """A user's songs in one session, in play order, with the user's name."""
    return table.where((F.col("session_id") == session_id) & (F.col("user_id") == user_id)).select(
        "item_in_session", "artist_name", "song_name", "user_first_name", "user_last_name"
    ).orderBy("item_in_session")


def song_listeners(table: DataFrame, song_name: str) -> DataFrame:
    """Every user who played a song (exact text match), one row per user id."""
    return table.where(F.col("song_name") == song_name).select("user_id", "user_first_name", "user_last_name")


KEYED_TABLES = {
    "song_plays_by_session": plays_by_session,
    "song_plays_by_user": plays_by_user,
    "users_by_song": users_by_song,
}


def run_keyed_tables(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Parse CSV event lines, write the extract (CSV), three keyed tables and the malformed lines, counted per file.

    Returns the row count of each output (``table_name``, ``row_count``),
    read from what was written; ``event_rows`` counts data lines of every
    file, headers excluded.
    """
    out_root = out_root.rstrip("/")
    set_malformed_aside(lines, out_root).write.mode("errorifexists").parquet(f"{out_root}/events")
    stored = spark.read.parquet(f"{out_root}/events")
    extract = event_extract(stored, keep_lineage=True)
    writes = {"extract_csv": lambda: sink_csv(extract.select(*EXTRACT_COLUMNS), f"{out_root}/extract_csv")}
    writes.update({
        name: (lambda build=build, name=name: build(extract).write.mode("errorifexists").parquet(f"{out_root}/{name}"))
        for name, build in KEYED_TABLES.items()
    })
    run_concurrently(writes)
    outputs = {
        "event_rows": data_lines(lines),
        "extract": read_csv(spark, f"{out_root}/extract_csv", EXTRACT_SCHEMA),
        **{name: spark.read.parquet(f"{out_root}/{name}") for name in KEYED_TABLES},
    }
    # Counted one by one, as an output without rows has a count too.
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in outputs.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_extract_csv(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write the event extract as CSV with a header to ``path`` and read it back."""
    events, _ = scan_event_lines(lines)
    sink_csv(event_extract(events), path)
    return read_csv(spark, path, EXTRACT_SCHEMA)


# ------------------------------------------------------- reference SQL ---
# DuckDB statements for the CSV scan, the extract and the keyed tables.  The
# line is validated with the same well-formedness pattern and split into
# fields with a field-matching regex, then unquoted and cast.

_FIELD = '"(?:[^"]|"")*"|[^,"]*'
_LINE_OK = f"^(?:{_FIELD})(?:,(?:{_FIELD})){{16}}$"
_CSV_COLUMNS = [
    ("artist", "VARCHAR"), ("auth", "VARCHAR"), ("firstName", "VARCHAR"), ("gender", "VARCHAR"),
    ("itemInSession", "INTEGER"), ("lastName", "VARCHAR"), ("length", "DOUBLE"), ("level", "VARCHAR"),
    ("location", "VARCHAR"), ("method", "VARCHAR"), ("page", "VARCHAR"), ("registration", "DOUBLE"),
    ("sessionId", "BIGINT"), ("song", "VARCHAR"), ("status", "INTEGER"), ("ts", "BIGINT"), ("userId", "BIGINT"),
]

EVENT_CSV_SCAN_SQL = f"""
WITH f AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(',' || line, ',({_FIELD})', 1),
           lambda x: CASE WHEN x = '' THEN NULL
                     WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(x[2:-2], '""', '"')
                     ELSE x END) AS v
  FROM event_csv_lines
  WHERE line_no <> 1 AND regexp_full_match(line, '{_LINE_OK}'))
SELECT file_name, line_no,
  {", ".join(f"v[{i + 1}] AS {n}" if t == "VARCHAR" else f"TRY_CAST(v[{i + 1}] AS {t}) AS {n}" for i, (n, t) in enumerate(_CSV_COLUMNS))}
FROM f
"""

EVENT_EXTRACT_SQL = f"""
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM ({EVENT_CSV_SCAN_SQL}) WHERE artist <> ''
"""

_EXTRACT_ROWS = f"""
SELECT TRY_CAST(sessionId AS INTEGER) AS session_id, TRY_CAST(itemInSession AS INTEGER) AS item_in_session,
       TRY_CAST(userId AS INTEGER) AS user_id, firstName AS user_first_name, lastName AS user_last_name,
       artist AS artist_name, song AS song_name, CAST(length AS FLOAT) AS song_length, file_name, line_no
FROM ({EVENT_CSV_SCAN_SQL}) WHERE artist <> ''
"""

PLAYS_BY_SESSION_SQL = f"""
SELECT session_id, item_in_session, artist_name, song_name, song_length FROM ({_EXTRACT_ROWS})
QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY file_name DESC, line_no DESC) = 1
"""

PLAYS_BY_USER_SQL = f"""
SELECT session_id, user_id, item_in_session, user_first_name, user_last_name, artist_name, song_name
FROM ({_EXTRACT_ROWS}) WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id, user_id, item_in_session ORDER BY file_name DESC, line_no DESC) = 1
"""

USERS_BY_SONG_SQL = f"""
SELECT song_name, user_id, user_first_name, user_last_name
FROM ({_EXTRACT_ROWS}) WHERE user_id IS NOT NULL AND song_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_name, user_id ORDER BY file_name DESC, line_no DESC) = 1
"""

SONG_AT_POSITION_SQL = f"""
SELECT artist_name, song_name, song_length FROM ({PLAYS_BY_SESSION_SQL})
WHERE session_id = {EXAMPLE_SESSION_ID} AND item_in_session = {EXAMPLE_ITEM_IN_SESSION}
"""

SESSION_PLAYLIST_SQL = f"""
SELECT item_in_session, artist_name, song_name, user_first_name, user_last_name FROM ({PLAYS_BY_USER_SQL})
WHERE session_id = {EXAMPLE_SESSION_ID} AND user_id = {EXAMPLE_USER_ID} ORDER BY item_in_session
"""

SONG_LISTENERS_SQL = f"""
SELECT user_id, user_first_name, user_last_name FROM ({USERS_BY_SONG_SQL})
WHERE song_name = '{EXAMPLE_SONG_NAME.replace("'", "''")}'
"""

KEYED_PLAY_LOOKUPS_SQL = f"""
SELECT 'event_rows' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM event_csv_lines WHERE line_no <> 1
UNION ALL SELECT 'extract', CAST(count(*) AS BIGINT) FROM ({EVENT_EXTRACT_SQL})
UNION ALL SELECT 'song_plays_by_session', CAST(count(*) AS BIGINT) FROM ({PLAYS_BY_SESSION_SQL})
UNION ALL SELECT 'song_plays_by_user', CAST(count(*) AS BIGINT) FROM ({PLAYS_BY_USER_SQL})
UNION ALL SELECT 'users_by_song', CAST(count(*) AS BIGINT) FROM ({USERS_BY_SONG_SQL})
"""
