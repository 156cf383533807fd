"""Results with an open key or a load time: every other column equals its DuckDB statement."""

from __future__ import annotations

import pytest

from starloom.plans import queries as q
from starloom.plans import stars, trips
from tests.conftest import same_as_sql

CASES = {
    "trip_fact": (q.trip_fact, ["trip_id", "insert_ts"], trips.TRIP_FACT_ROWS_SQL),
    "monthly_trip_refresh": (q.monthly_trip_refresh, ["trip_id"], trips.MONTHLY_TRIP_REFRESH_ROWS_SQL),
    "station_dimension": (q.station_dimension, ["insert_ts"], trips.STATION_DIMENSION_ROWS_SQL),
    "bike_dimension": (q.bike_dimension, ["insert_ts"], trips.BIKE_DIMENSION_ROWS_SQL),
    "gender_dimension": (q.gender_dimension, ["insert_ts"], trips.GENDER_DIMENSION_ROWS_SQL),
    "calendar_dimension": (q.calendar_dimension, ["insert_ts"], trips.CALENDAR_DIMENSION_ROWS_SQL),
    "weather_dimension": (q.weather_dimension, ["insert_ts"], trips.WEATHER_DIMENSION_ROWS_SQL),
    "upsert_listening_star": (q.upsert_listening_star, ["songplay_id"], stars.UPSERT_SONGPLAYS_ROWS_SQL),
    "warehouse_listening_star": (q.warehouse_listening_star, ["songplay_id"], stars.WAREHOUSE_SONGPLAYS_ROWS_SQL),
    "lake_listening_star": (q.lake_listening_star, ["songplay_id"], stars.LAKE_SONGPLAYS_ROWS_SQL),
}


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_rows_match_without_open_columns(spark, request, which, name):
    tables = request.getfixturevalue(which)
    query, open_columns, sql = CASES[name]
    same_as_sql(query(spark, tables).drop(*open_columns), tables, sql)
