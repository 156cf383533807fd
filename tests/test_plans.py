"""Physical-plan properties: no Python in the hot path, filters reach the scan."""

from __future__ import annotations

import pytest

from starloom.plans import lookups as K
from starloom.plans import queries as q
from starloom.session import work_folder

# Questions built lazily from the input tables (jobs that write are covered elsewhere).
LAZY = [
    q.catalogue_first_record_per_file, q.play_events, q.users_latest, q.users_one_per_key,
    q.users_distinct_levels, q.play_time_millis, q.play_time_seconds, q.songs_latest, q.songs_distinct,
    q.songs_with_artist_names, q.artists_latest, q.artists_one_per_key, q.artists_distinct,
    q.match_first_rounded, q.match_rounded_cents, q.match_exact_duration, q.match_whole_seconds,
    q.songplays_hashed, q.songplay_key_uniqueness, q.song_play_counts, q.approx_daily_listeners,
    q.listening_by_hour_and_level, q.level_switches, q.staging_text_limits, q.event_csv_scan, q.event_extract,
    q.song_at_position, q.session_playlist, q.song_listeners, q.clean_trips, q.trip_fact, q.daily_trip_counts, q.trips_by_weekday,
    q.trips_by_freezing, q.popular_routes, q.station_dimension, q.station_flow, q.bike_dimension,
    q.gender_dimension, q.calendar_dimension, q.weather_dimension, q.weather_series_unnest,
    q.weather_input_gate, q.trip_cleaning_counts, q.trip_missing_values, q.trip_duration_profile,
    q.trip_duration_quartiles, q.approx_trip_duration_quartiles,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("query", LAZY, ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, tables, query):
    plan = query(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, tables):
    plan = q.daily_trip_counts(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<starttime:string>" in plan
    plan = q.popular_routes(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<start_station_id:string,end_station_id:string>" in plan


def test_lookups_on_stored_tables_push_key_filters(spark, tables):
    out = work_folder(spark, "plan_lookups")
    K.run_keyed_tables(spark, K.read_event_lines(spark, tables), out).collect()
    checks = [
        (K.song_at_position(spark.read.parquet(f"{out}/song_plays_by_session"), 500003, 2),
         ["EqualTo(session_id,500003)", "IsNotNull(item_in_session)"]),
        (K.session_playlist(spark.read.parquet(f"{out}/song_plays_by_user"), 500003, 1026),
         ["EqualTo(session_id,500003)", "EqualTo(user_id,1026)"]),
        (K.song_listeners(spark.read.parquet(f"{out}/users_by_song"), "Ember Winter"),
         ["EqualTo(song_name,Ember Winter)"]),
    ]
    for df, filters in checks:
        plan = df._jdf.queryExecution().executedPlan().toString()
        pushed = plan[plan.index("PushedFilters"):]
        assert all(f in pushed for f in filters)


@pytest.mark.parametrize("query", [q.station_dimension, q.bike_dimension, q.users_latest, q.songs_latest,
                                   q.station_flow, q.popular_routes, q.daily_trip_counts],
                         ids=lambda f: f.__name__)
def test_hot_keys_are_combined_before_the_shuffle(spark, tables, query):
    plan = query(spark, tables)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "partial_" in before_shuffle


@pytest.mark.parametrize("query, key", [(q.song_at_position, f"= {K.EXAMPLE_SESSION_ID}"), (q.session_playlist, f"= {K.EXAMPLE_SESSION_ID}"),
                                        (q.song_listeners, f"= {K.EXAMPLE_SONG_NAME}")], ids=["position", "playlist", "listeners"])
def test_single_lookups_filter_their_key_before_any_shuffle(spark, tables, query, key):
    plan = query(spark, tables)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.rindex("Exchange"):]
    assert key in before_shuffle[before_shuffle.index("Filter"):]
