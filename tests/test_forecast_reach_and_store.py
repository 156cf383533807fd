"""Departure forecasts, listener reach and the clustered play store against the raw tables; altered rows are made up."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.plans import queries as q
from starloom.plans import trips as T
from starloom.plans.demand import day_factors, fit_counts, forecast_departures
from starloom.plans.listening import read_log, song_plays
from starloom.plans.play_store import find_plays, store_plays
from starloom.plans.reach import add_listeners, listener_reach
from starloom.session import work_folder
from tests.conftest import DATA_DIR


def exact_reach(spark, path, days):
    heard = defaultdict(set)
    for r in song_plays(read_log(spark, path)).select("ts", "userId").distinct().collect():
        heard[dt.datetime.fromtimestamp(r.ts / 1000, dt.UTC).date()] |= {int(r.userId)} if (r.userId or "").isdigit() else set()
    first, last = min(heard), max(heard)
    every = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    return {d: len(set().union(*(heard.get(d - dt.timedelta(n), set()) for n in range(days)))) for d in every}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_reach_is_close_for_every_day(spark, folder):
    path = f"{DATA_DIR}/{folder}"
    got = q.listener_reach(spark, path).collect()
    for days in (7, 28):
        want = exact_reach(spark, path, days)
        assert {r.day for r in got} == set(want) and len(got) == len(want)
        assert all(abs(r[f"reach_{days}"] - want[r.day]) <= 0.05 * want[r.day] for r in got)


def test_loading_files_again_changes_no_estimate(spark, tables):
    log, path = read_log(spark, tables), f"{work_folder(spark, 'reach-test')}/daily"
    add_listeners(log, path)
    once = {tuple(r) for r in listener_reach(spark, path, (3,)).collect()}
    add_listeners(log, path)
    assert {tuple(r) for r in listener_reach(spark, path, (3,)).collect()} == once
    empty = f"{work_folder(spark, 'reach-test')}/daily"
    add_listeners(log.limit(0), empty)
    assert listener_reach(spark, empty).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_each_lookup_reads_part_of_the_store(spark, folder):
    log = read_log(spark, f"{DATA_DIR}/{folder}")
    path = f"{work_folder(spark, 'store-test')}/plays"
    store = store_plays(log, path).cache()
    plays = song_plays(log).select("sessionId", "itemInSession", "song")
    assert store.select("session_id", "item_in_session", "song").exceptAll(plays).count() == 0 and store.count() == plays.count()
    sizes = [r["count"] for r in store.groupBy("block").count().collect()]
    if sum(sizes) < 400:
        return
    assert len(sizes) >= 64 and max(sizes) <= sum(sizes) / 32
    for column in ("session_id", "user_id", "song"):
        bounds = store.groupBy("block").agg(F.min(column).alias("low"), F.max(column).alias("high"))
        wanted = store.select(column).dropna().distinct()
        read = wanted.join(F.broadcast(bounds), F.col(column).between(F.col("low"), F.col("high"))).count()
        assert read <= 0.5 * len(sizes) * wanted.count(), column
    one = store.where("song IS NOT NULL").first()
    assert find_plays(spark, path, "song", one.song).count() == store.where(F.col("song") == one.song).count()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecasts_beat_the_mean_of_each_station(spark, folder):
    path = f"{DATA_DIR}/{folder}"
    trips = T.trip_rows(T.clean_trips(T.read_trip_raw(spark, path))).cache()
    weather = T.read_weather(spark, path)
    got = forecast_departures(trips, weather).toPandas()
    days = sorted(r[0] for r in trips.select("start_dt").dropna().distinct().collect())
    counts = trips.dropna(subset=["start_dt", "start_station_id"]).groupBy("start_station_id", "start_dt").count().toPandas()
    past = counts[counts.start_dt < days[-28]].groupby("start_station_id")["count"].sum() / len(days[:-28])
    assert len(got) == 28 * len(past) and not got.duplicated(["station_id", "day"]).any()
    actual = counts.set_index(["start_station_id", "start_dt"])["count"]
    assert all(actual.get((s, d), 0) == n for s, d, n in got[["station_id", "day", "departures"]].itertuples(index=False))
    error = np.sqrt(((got.forecast - got.departures) ** 2).mean())
    usual = np.sqrt(((got.station_id.map(past) - got.departures) ** 2).mean())
    assert (got.forecast >= 0).all() and error <= usual, (error, usual)

    # Nothing is learned from the test days: doubling one station's trips there changes no forecast.
    more = trips.unionAll(trips.where((F.col("start_dt") >= F.lit(days[-28])) & (F.col("start_station_id") == int(got.station_id[0]))))
    again = forecast_departures(more, weather).toPandas()
    assert again.sort_values(["station_id", "day"]).forecast.tolist() == got.sort_values(["station_id", "day"]).forecast.tolist()


def test_forecast_of_odd_tables(spark, odd_tables):
    trips = T.trip_rows(T.clean_trips(T.read_trip_raw(spark, odd_tables)))
    weather = T.read_weather(spark, odd_tables)
    got = forecast_departures(trips, weather)
    assert got.where("forecast IS NULL OR forecast < 0 OR isnan(forecast)").count() == 0
    assert forecast_departures(trips.limit(0), weather).count() == 0
    one = trips.where(F.col("start_dt") == F.lit(trips.select("start_dt").dropna().first()[0]))
    assert forecast_departures(one, weather).count() == 0  # a single day has no earlier one


def test_regression_learns_the_week():
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(140)]
    totals = {d: 300 if d.weekday() < 5 else 100 for d in days[:112]}
    factors = day_factors(totals, {}, days[112:])
    assert max(factors[:5]) - min(factors[:5]) < 0.02 and factors[0] > 2.5 * factors[6]
    weights = fit_counts(np.column_stack([np.ones(50), np.arange(50) % 2]), np.where(np.arange(50) % 2, 20.0, 10.0), decay=1e-6)
    assert np.exp(weights[1]) == pytest.approx(2, abs=1e-3)
