"""Input schemas and column lists shared by readers and builders.

Giving readers an explicit schema skips inference (one fewer pass over the
files) and keeps types stable from one load to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One JSON record per catalogue song file.
SONG_FIELDS = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("num_songs", T.LongType()),
])

# Catalogue records that carry the file and line they came from.
SONG_FIELDS_WITH_FILE = T.StructType([
    *SONG_FIELDS.fields, T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
])

# Listening-log event fields, in the log's own order and casing.
LOG_FIELDS = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.IntegerType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

LOG_FIELDS_WITH_FILE = T.StructType(LOG_FIELDS.fields + [T.StructField("file_name", T.StringType())])

# CSV event export: header names in file order and the type each parses to.
EVENT_CSV_FIELDS = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.IntegerType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userId", T.LongType()),
])

# The eleven extract columns, in order.
EXTRACT_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "sessionId", "song", "userId",
]

# Raw trip archive columns (CSV header fields in snake case), all text.
TRIP_TEXT_COLUMNS = [
    "tripduration", "starttime", "stoptime", "start_station_id", "start_station_name",
    "start_station_latitude", "start_station_longitude", "end_station_id", "end_station_name",
    "end_station_latitude", "end_station_longitude", "bikeid", "usertype", "birth_year", "gender",
]

WEATHER_DAILY = T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
    T.StructField("precipitation_sum", T.ArrayType(T.DoubleType())),
    T.StructField("precipitation_hours", T.ArrayType(T.DoubleType())),
])
