"""What each station needs: a forecast of its departures, and the bikes and free docks to start a day with."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.relational import union_roles
from starloom.plans.trips import CLEAN_TRIPS_SQL
from starloom.sources.files import weather_days

Weather = dict[dt.date, tuple[float, float]]


def _features(days: list[dt.date], weather: Weather, known: list[dt.date]) -> np.ndarray:
    """Weekday, temperature and rain of each day, scaled as on the ``known`` days and kept within their range."""
    readings = np.array([weather[d] for d in known if d in weather] or [(0.0, 0.0)])
    usual, spread = readings.mean(axis=0), readings.std(axis=0) + 1e-9
    today = np.array([weather.get(d, usual) for d in days]).clip(readings.min(axis=0), readings.max(axis=0))
    today = (today - usual) / spread
    week = np.eye(7)[[d.weekday() for d in days]]
    return np.column_stack([np.ones(len(days)), week, today, today[:, 0] ** 2])


def fit_counts(features: np.ndarray, counts: np.ndarray, decay: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of a Poisson regression with a log link, by Newton steps; ``decay`` pulls all but the first to 0."""
    scale = max(counts.mean(), 1e-9)
    weights = np.zeros(features.shape[1])
    pull = np.diag([1e-6] + [decay] * (len(weights) - 1))
    for _ in range(steps):
        expected = np.exp((features @ weights).clip(-20, 20))
        slope = features.T @ (counts / scale - expected) - pull @ weights
        step = np.linalg.solve(features.T @ (features * expected[:, None]) + pull, slope)
        weights += step.clip(-1, 1)
        if np.abs(step).max() < 1e-9:
            break
    return weights


def day_factors(totals: dict[dt.date, int], weather: Weather, ahead: list[dt.date], check: int = 28) -> list[float]:
    """How busy each day ``ahead`` will be, compared with the mean of the days in ``totals``.

    The regression is trusted as far as it would have helped on the last
    ``check`` known days, fitted without them; with too few known days, every
    factor is 1.
    """
    known = sorted(totals)
    counts = np.array([totals[d] for d in known], float)

    def expected(past: list[dt.date], numbers: np.ndarray, days: list[dt.date]) -> np.ndarray:
        weights = fit_counts(_features(past, weather, past), numbers)
        fitted = np.exp(_features(past, weather, past) @ weights)
        return np.exp(_features(days, weather, past) @ weights).clip(fitted.min(), fitted.max()) / fitted.mean()

    if len(known) < 2 * check:
        return [1.0] * len(ahead)
    past, recent = known[:-check], known[-check:]
    tried = expected(past, counts[:-check], recent) - 1
    actual = counts[-check:] / counts[:-check].mean() - 1
    trust = float(np.clip(tried @ actual / max(tried @ tried, 1e-9), 0, 1))
    return (1 + trust * (expected(known, counts, ahead) - 1)).tolist()


def forecast_departures(trips: DataFrame, responses: DataFrame, horizon: int = 28) -> DataFrame:
    """Expected and actual departures of every station on the last ``horizon`` days with trips.

    ``trips`` has ``start_dt, start_station_id``; rows without either are
    ignored.  A station's mean on the earlier days is scaled by how busy its
    day should be, judged by a count regression over the city's daily totals.
    Nothing is learned from the last days but that they exist.  A day without
    weather counts as one with the usual weather; of several readings the mean
    counts.  Stations need an earlier trip; without earlier days there are no
    rows.  Only daily totals and weather reach the driver, a row per calendar day.
    """
    spark = trips.sparkSession
    counts = trips.where("start_dt IS NOT NULL AND start_station_id IS NOT NULL").groupBy(
        F.col("start_station_id").alias("station_id"), F.col("start_dt").alias("day")
    ).agg(F.count("*").alias("departures"))
    totals = {r.day: r.n for r in counts.groupBy("day").agg(F.sum("departures").alias("n")).collect()}
    days = sorted(totals)
    past, ahead = days[:-horizon], days[-horizon:]
    if not past:
        return spark.createDataFrame([], "station_id int, day date, departures bigint, forecast double")
    readings = weather_days(responses).groupBy("cal_dt").agg(
        F.avg("temperature_2m_max").alias("warm"), F.avg("precipitation_hours").alias("wet")
    ).where("warm IS NOT NULL AND wet IS NOT NULL AND NOT isnan(warm) AND NOT isnan(wet)")
    weather = {r.cal_dt: (r.warm, r.wet) for r in readings.collect()}
    factors = day_factors({d: totals[d] for d in past}, weather, ahead)

    stations = counts.where(F.col("day") <= F.lit(past[-1])).groupBy("station_id").agg((F.sum("departures") / len(past)).alias("usual"))
    table = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(f).alias("factor")) for d, f in zip(ahead, factors, strict=True)])
    expected = stations.select("station_id", "usual", F.inline(table))
    actual = counts.where(F.col("day") >= F.lit(ahead[0]))
    return expected.join(actual, ["station_id", "day"], "left").select(
        "station_id", "day", F.coalesce("departures", F.lit(0)).alias("departures"), (F.col("usual") * F.col("factor")).alias("forecast")
    )


def opening_stock(trips: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needs at midnight, so that nobody finds it empty or full that day.

    Returns ``station_id, day, departures, arrivals, bikes_needed, docks_needed``
    for each station and day with a departure or arrival.  ``bikes_needed`` is
    the greatest lead of departures over arrivals since midnight, and
    ``docks_needed`` the reverse; what happens at the same time counts as one
    moment.  Each end of a trip belongs to the day of its own time, and an end
    without a station or time is ignored.
    """
    sides = trips.select("start_station_id", "start_ts", "end_station_id", "stop_ts", F.lit(1).alias("out"), F.lit(0).alias("none"))
    ends = union_roles(sides, [
        {"station_id": "start_station_id", "at": "start_ts", "left": "out", "came": "none"},
        {"station_id": "end_station_id", "at": "stop_ts", "left": "none", "came": "out"},
    ]).where("station_id IS NOT NULL AND at IS NOT NULL")
    moments = ends.groupBy("station_id", "at").agg(F.sum("left").alias("left"), F.sum("came").alias("came"))
    moments = moments.withColumn("day", F.to_date("at"))
    so_far = Window.partitionBy("station_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return moments.withColumn("lead", F.sum(F.col("left") - F.col("came")).over(so_far)).groupBy("station_id", "day").agg(
        F.sum("left").alias("departures"),
        F.sum("came").alias("arrivals"),
        F.greatest(F.max("lead"), F.lit(0)).alias("bikes_needed"),
        F.greatest(F.max(-F.col("lead")), F.lit(0)).alias("docks_needed"),
    )


STATION_OPENING_STOCK_SQL = f"""
WITH trips AS ({CLEAN_TRIPS_SQL}),
ends AS (
  SELECT start_station_id AS station_id, start_ts AS moment, 1 AS gone, 0 AS came FROM trips
  UNION ALL SELECT end_station_id, stop_ts, 0, 1 FROM trips),
moments AS (
  SELECT station_id, moment, CAST(moment AS DATE) AS day, sum(gone) AS gone, sum(came) AS came
  FROM ends WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL),
leads AS (SELECT *, sum(gone - came) OVER (PARTITION BY station_id, day ORDER BY moment) AS lead FROM moments)
SELECT station_id, day, CAST(sum(gone) AS BIGINT) AS departures, CAST(sum(came) AS BIGINT) AS arrivals,
       CAST(greatest(max(lead), 0) AS BIGINT) AS bikes_needed, CAST(greatest(max(-lead), 0) AS BIGINT) AS docks_needed
FROM leads GROUP BY station_id, day
"""
