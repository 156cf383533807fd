"""Every query with a fully determined result equals its DuckDB statement.

Run on one scale of the generated tables and on the small tables with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from starloom.plans import demand, listening, lookups, recommendations, stars, trips
from starloom.plans import queries as q
from tests.conftest import same_as_sql

CASES = {
    "catalogue_first_record_per_file": (q.catalogue_first_record_per_file, q.CATALOGUE_FIRST_RECORD_PER_FILE_SQL),
    "event_log_staging": (q.event_log_staging, q.EVENT_LOG_STAGING_SQL),
    "song_play_counts": (q.song_play_counts, q.SONG_PLAY_COUNTS_SQL),
    "users_upsert_last_wins": (q.users_upsert_last_wins, q.USERS_UPSERT_LAST_WINS_SQL),
    "plays_insert_ignore": (q.plays_insert_ignore, q.PLAYS_INSERT_IGNORE_SQL),
    "staging_text_limits": (q.staging_text_limits, q.STAGING_TEXT_LIMITS_SQL),
    "star_foreign_key_check": (q.star_foreign_key_check, q.STAR_FOREIGN_KEY_CHECK_SQL),
    "checked_listening_star": (q.checked_listening_star, stars.CHECKED_LISTENING_STAR_SQL),
    "songplays_hashed": (q.songplays_hashed, stars.SONGPLAYS_HASHED_SQL),
    "songplay_key_uniqueness": (q.songplay_key_uniqueness, stars.SONGPLAY_KEY_UNIQUENESS_SQL),
    "play_events": (q.play_events, listening.PLAY_EVENTS_SQL),
    "songs_latest": (q.songs_latest, listening.SONGS_LATEST_SQL),
    "songs_distinct": (q.songs_distinct, listening.SONGS_DISTINCT_SQL),
    "songs_with_artist_names": (q.songs_with_artist_names, listening.SONGS_WITH_ARTIST_NAMES_SQL),
    "artists_latest": (q.artists_latest, listening.ARTISTS_LATEST_SQL),
    "artists_one_per_key": (q.artists_one_per_key, listening.ARTISTS_ONE_PER_KEY_SQL),
    "artists_distinct": (q.artists_distinct, listening.ARTISTS_DISTINCT_SQL),
    "users_latest": (q.users_latest, listening.USERS_LATEST_SQL),
    "users_one_per_key": (q.users_one_per_key, listening.USERS_ONE_PER_KEY_SQL),
    "users_distinct_levels": (q.users_distinct_levels, listening.USERS_DISTINCT_LEVELS_SQL),
    "play_time_millis": (q.play_time_millis, listening.PLAY_TIME_MILLIS_SQL),
    "play_time_seconds": (q.play_time_seconds, listening.PLAY_TIME_SECONDS_SQL),
    "lake_time_dimension": (q.lake_time_dimension, listening.LAKE_TIME_DIMENSION_SQL),
    "match_first_rounded": (q.match_first_rounded, listening.MATCH_FIRST_ROUNDED_SQL),
    "match_rounded_cents": (q.match_rounded_cents, listening.MATCH_ROUNDED_CENTS_SQL),
    "match_exact_duration": (q.match_exact_duration, listening.MATCH_EXACT_DURATION_SQL),
    "match_whole_seconds": (q.match_whole_seconds, listening.MATCH_WHOLE_SECONDS_SQL),
    "event_csv_scan": (q.event_csv_scan, lookups.EVENT_CSV_SCAN_SQL),
    "event_extract": (q.event_extract, lookups.EVENT_EXTRACT_SQL),
    "extract_csv_export": (q.extract_csv_export, lookups.EVENT_EXTRACT_SQL),
    "plays_by_session": (q.plays_by_session, lookups.PLAYS_BY_SESSION_SQL),
    "plays_by_user": (q.plays_by_user, lookups.PLAYS_BY_USER_SQL),
    "users_by_song": (q.users_by_song, lookups.USERS_BY_SONG_SQL),
    "song_at_position": (q.song_at_position, lookups.SONG_AT_POSITION_SQL),
    "song_listeners": (q.song_listeners, lookups.SONG_LISTENERS_SQL),
    "keyed_play_lookups": (q.keyed_play_lookups, lookups.KEYED_PLAY_LOOKUPS_SQL),
    "clean_trips": (q.clean_trips, trips.CLEAN_TRIPS_SQL),
    "daily_trip_counts": (q.daily_trip_counts, trips.DAILY_TRIP_COUNTS_SQL),
    "trips_by_freezing": (q.trips_by_freezing, trips.TRIPS_BY_FREEZING_SQL),
    "popular_routes": (q.popular_routes, trips.POPULAR_ROUTES_SQL),
    "trip_cleaning_counts": (q.trip_cleaning_counts, trips.TRIP_CLEANING_COUNTS_SQL),
    "trip_missing_values": (q.trip_missing_values, trips.TRIP_MISSING_VALUES_SQL),
    "trip_duration_profile": (q.trip_duration_profile, trips.TRIP_DURATION_PROFILE_SQL),
    "trip_duration_quartiles": (q.trip_duration_quartiles, trips.TRIP_DURATION_QUARTILES_SQL),
    "weather_series_unnest": (q.weather_series_unnest, trips.WEATHER_SERIES_UNNEST_SQL),
    "weather_input_gate": (q.weather_input_gate, trips.WEATHER_INPUT_GATE_SQL),
    "trip_weather_warehouse": (q.trip_weather_warehouse, trips.TRIP_WEATHER_WAREHOUSE_SQL),
    "station_opening_stock": (q.station_opening_stock, demand.STATION_OPENING_STOCK_SQL),
    "station_flow": (q.station_flow, trips.STATION_FLOW_SQL),
    "listening_by_hour_and_level": (q.listening_by_hour_and_level, listening.LISTENING_BY_HOUR_AND_LEVEL_SQL),
    "weekly_listener_retention": (q.weekly_listener_retention, listening.WEEKLY_RETENTION_SQL),
    "level_switches": (q.level_switches, listening.LEVEL_SWITCHES_SQL),
}
ORDERED = {
    "trips_by_weekday": (q.trips_by_weekday, trips.TRIPS_BY_WEEKDAY_SQL),
    "session_playlist": (q.session_playlist, lookups.SESSION_PLAYLIST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    query, sql = CASES[name]
    same_as_sql(query(spark, tables), tables, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_tables, name):
    query, sql = CASES[name]
    same_as_sql(query(spark, odd_tables), odd_tables, sql)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_results(spark, tables, name):
    query, sql = ORDERED[name]
    same_as_sql(query(spark, tables), tables, sql, ordered=True)
