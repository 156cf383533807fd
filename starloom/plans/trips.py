"""Bike-trip and weather star schema: cleaning, fact, dimensions, profiles, analyses.

Trips arrive as text (every archive column a string) and are typed once in
``clean_trips``; every other builder starts from that projection, so Catalyst
prunes the scan to the columns each result needs.  Weather arrives as API
responses holding parallel daily arrays and is unnested with one generator.

No builder drops a trip row.  Keys are gap-free (``trip_fact``) without a
single-partition window, and grouped results rely on partial aggregation, so
a hot station or bike is combined on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import (
    birth_year,
    decode_codes,
    flag_below,
    int_text,
    is_missing_text,
    long_text,
    number_text,
    parse_month_first,
    weekday,
)
from starloom.operators.quality import (
    TableChecks,
    check_key_type,
    check_suite,
    exact_distinct,
    literal_report,
    no_missing_number,
    profile_basic,
    profile_quartiles,
    raise_on_failure,
    rank_quartiles,
    table_report,
    union_reports,
)
from starloom.operators.relational import sequence_id, union_roles, unpivot_metrics
from starloom.schemas import TRIP_TEXT_COLUMNS
from starloom.session import path_exists, read_table
from starloom.sources.files import weather_days
from starloom.operators.loads import load_append, load_replace, read_current
from starloom.sources.sinks import run_concurrently

# Gender codes to short and long labels; 0 (unknown) and other codes have none.
GENDER_SHORT = {1: "m", 2: "f"}
GENDER_LONG = {1: "male", 2: "female"}
# Birth years before this are implausible and become null.
LOWEST_BIRTH_YEAR = 1916
# A day is freezing when its maximum temperature is under this (°C).
FREEZING_BELOW = 0

CLEAN_COLUMNS = [
    "trip_duration_in_seconds", "start_ts", "stop_ts", "start_station_id", "start_station_name",
    "start_station_latitude", "start_station_longitude", "end_station_id", "end_station_name",
    "end_station_latitude", "end_station_longitude", "bike_id", "user_type", "user_birth_year",
    "gender_id", "source_file",
]
FACT_COLUMNS = [
    "trip_id", "start_ts", "start_dt", "stop_ts", "stop_dt", "trip_duration_in_seconds",
    "start_station_id", "end_station_id", "bike_id", "user_type", "user_birth_year", "gender_id",
]


def load_time() -> dt.datetime:
    """One load time for every table of a run."""
    return dt.datetime.now(dt.timezone.utc)


def read_trip_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip archive rows (all text) of a tables folder."""
    return read_table(spark, tables_dir, "trip_raw")


def read_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather API responses of a tables folder."""
    return read_table(spark, tables_dir, "weather_response")


# --------------------------------------------------------------- cleaning ---

def clean_trips(raw: DataFrame) -> DataFrame:
    """Type the raw trip text once; no row is dropped, exact repeats are kept.

    Times parse month first (``M/d/yyyy H:mm[:ss]``) to zone-free timestamps;
    other forms and impossible dates become null.  Ids parse as integer text,
    coordinates as decimal text, and birth years as numbers with values under
    1916 nulled.
    """
    return raw.select(
        long_text("tripduration").alias("trip_duration_in_seconds"),
        parse_month_first("starttime").alias("start_ts"),
        parse_month_first("stoptime").alias("stop_ts"),
        int_text("start_station_id").alias("start_station_id"),
        F.col("start_station_name"),
        number_text("start_station_latitude").alias("start_station_latitude"),
        number_text("start_station_longitude").alias("start_station_longitude"),
        int_text("end_station_id").alias("end_station_id"),
        F.col("end_station_name"),
        number_text("end_station_latitude").alias("end_station_latitude"),
        number_text("end_station_longitude").alias("end_station_longitude"),
        int_text("bikeid").alias("bike_id"),
        F.col("usertype").alias("user_type"),
        birth_year("birth_year", LOWEST_BIRTH_YEAR).alias("user_birth_year"),
        int_text("gender").alias("gender_id"),
        F.col("source_file"),
    )


def trip_rows(clean: DataFrame) -> DataFrame:
    """Cleaned trips with their start and stop dates (fact rows before numbering)."""
    return clean.withColumn("start_dt", F.to_date("start_ts")).withColumn("stop_dt", F.to_date("stop_ts"))


def trip_fact(clean: DataFrame, loaded_at: dt.datetime, start: int = 1) -> DataFrame:
    """The trip fact: every cleaned row with a gap-free ``trip_id`` in start-time order.

    Ids run ``start .. start+N-1``, non-decreasing in ``start_ts`` with
    unparsed times last.
    """
    numbered = sequence_id(trip_rows(clean).select(*FACT_COLUMNS[1:]), ["start_ts"], "trip_id", start=start)
    return numbered.select(*FACT_COLUMNS, F.lit(loaded_at).alias("insert_ts"))


def trip_cleaning_counts(raw: DataFrame) -> DataFrame:
    """Rows before and after cleaning, with implausible and missing birth years, in one pass."""
    year = number_text("birth_year")
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(year < LOWEST_BIRTH_YEAR).alias("birth_year_below_1916"),
        F.count_if(is_missing_text("birth_year")).alias("birth_year_missing"),
        F.count(F.lit(1)).alias("rows_after_cleaning"),
    )


def trip_missing_values(raw: DataFrame) -> DataFrame:
    """Missing values (null, empty or 'NaN' text) per raw column, one aggregate pass."""
    names = raw.columns
    counts = raw.agg(*[F.count_if(is_missing_text(F.col(f"`{c}`"))).alias(c) for c in names])
    return unpivot_metrics(counts, names, "column_name", "missing")


PROFILED = ["trip_duration_in_seconds", "user_birth_year"]


def trip_duration_profile(clean: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of duration and birth year."""
    return profile_basic(clean, PROFILED)


def trip_duration_quartiles(clean: DataFrame) -> DataFrame:
    """Exact interpolated quartiles (position (n-1)p) of duration and birth year."""
    return profile_quartiles(clean, PROFILED, exact=True)


def approx_trip_duration_quartiles(clean: DataFrame) -> DataFrame:
    """Quartile estimates of duration and birth year from one scan of the trips.

    Each estimate is an observed value whose rank is as close to p * n as
    the data allows, which holds even where thousands of trips share one
    birth year (a rank sketch can land a whole tie block away).
    """
    return rank_quartiles(clean, PROFILED)


# ------------------------------------------------------------- dimensions ---

def station_dimension(clean: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Stations from both trip ends, one row per id, keeping the greatest name.

    Both ends are stacked in one scan; coordinates become 32-bit floats
    rounded to 6 places; ties on the name go to the greatest latitude, then
    longitude.  The choice is a ``max`` over a struct, aggregated partially,
    so a station that starts a tenth of all trips costs no more than others.
    """
    ends = union_roles(clean, [
        {"station_id": "start_station_id", "name": "start_station_name",
         "lat": "start_station_latitude", "lon": "start_station_longitude"},
        {"station_id": "end_station_id", "name": "end_station_name",
         "lat": "end_station_latitude", "lon": "end_station_longitude"},
    ])
    typed = ends.where(F.col("station_id").isNotNull()).select(
        "station_id",
        F.col("name").alias("station_name"),
        F.round(F.col("lat").cast("float"), 6).alias("station_lat"),
        F.round(F.col("lon").cast("float"), 6).alias("station_long"),
    )
    best = typed.groupBy("station_id").agg(
        F.max(F.struct("station_name", "station_lat", "station_long")).alias("b")
    )
    return best.select(
        "station_id", "b.station_name", "b.station_lat", "b.station_long", F.lit(loaded_at).alias("insert_ts")
    )


def bike_dimension(clean: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Per bike id (null forms one row): last parsed stop time and trip count."""
    return clean.groupBy("bike_id").agg(
        F.max("stop_ts").alias("bike_trip_last_ts"),
        F.count(F.lit(1)).cast("int").alias("bike_trip_cnt"),
    ).select("bike_id", "bike_trip_last_ts", "bike_trip_cnt", F.lit(loaded_at).alias("insert_ts"))


def gender_dimension(clean: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Gender codes present in the trips with short and long labels."""
    codes = clean.select("gender_id").distinct()
    return codes.select(
        "gender_id",
        decode_codes("gender_id", GENDER_SHORT).alias("gender_name_short"),
        decode_codes("gender_id", GENDER_LONG).alias("gender_name_long"),
        F.lit(loaded_at).alias("insert_ts"),
    )


def weather_dimension(responses: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Distinct typed daily readings; two different readings of one day both survive."""
    days = weather_days(responses)
    return days.select(
        "cal_dt",
        F.col("precipitation_hours").cast("float").alias("precipitation_hours"),
        F.col("precipitation_sum").cast("float").alias("precipitation_sum_in_mm"),
        F.col("temperature_2m_max").cast("float").alias("temperature_max_in_celsius"),
    ).distinct().withColumn("insert_ts", F.lit(loaded_at))


def calendar_dimension(clean: DataFrame, responses: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Dates seen in weather, trip starts or trip stops, with their calendar parts.

    Start and stop dates come from one scan of the two time columns; gaps
    between dates are not filled.
    """
    trip_dates = clean.select(F.explode(F.array(F.to_date("start_ts"), F.to_date("stop_ts"))).alias("cal_dt"))
    weather_dates = weather_days(responses).select("cal_dt")
    dates = trip_dates.unionByName(weather_dates).where(F.col("cal_dt").isNotNull()).distinct()
    return dates.select(
        "cal_dt",
        F.year("cal_dt").alias("cal_year"),
        F.quarter("cal_dt").alias("cal_quarter"),
        F.month("cal_dt").alias("cal_month"),
        F.dayofmonth("cal_dt").alias("cal_day"),
        weekday("cal_dt", "sunday1").alias("cal_day_of_week"),
        F.lit(loaded_at).alias("insert_ts"),
    )


def weather_input_gate(responses: DataFrame) -> DataFrame:
    """Raw weather checks: no null or NaN per series, exactly 366 distinct days."""
    days = weather_days(responses)
    return table_report(days, "weather", [
        no_missing_number("temperature_2m_max"),
        no_missing_number("precipitation_sum"),
        no_missing_number("precipitation_hours"),
        exact_distinct("cal_dt", 366, "day_count"),
    ])


# --------------------------------------------------------------- analyses ---

def daily_trip_counts(clean: DataFrame) -> DataFrame:
    """Trips per start date (the null date forms one row).

    Counted from the cleaned rows directly: the trip key does not change the
    counts, so no numbering is needed here.
    """
    starts = clean.select(F.to_date("start_ts").alias("start_dt"))
    return starts.groupBy("start_dt").agg(F.count(F.lit(1)).alias("cnt_trips"))


def join_on_date(daily: DataFrame, dim: DataFrame, day_col: str = "start_dt", dim_col: str = "cal_dt") -> DataFrame:
    """Attach date-keyed dimension columns (calendar or weather) to per-day rows.

    A left join: days without a dimension row keep nulls, and a day with two
    dimension rows joins both.  Both sides hold at most one row per day (or a
    few), so the planner broadcasts whichever side it measures small.
    """
    return daily.join(dim, daily[day_col] == dim[dim_col], "left")


def trips_by_weekday(clean: DataFrame) -> DataFrame:
    """Rounded average, minimum and maximum daily trips per weekday, busiest first.

    The calendar holds every non-null start date with its weekday (Sunday = 1),
    so joining daily counts to it equals taking the weekday of the start date
    itself; the null date keeps a null weekday.  Doing that directly avoids
    building the calendar.  Days without trips are not counted.
    """
    daily = daily_trip_counts(clean)
    by_day = daily.select(weekday("start_dt", "sunday1").alias("cal_day_of_week"), "cnt_trips")
    return by_day.groupBy("cal_day_of_week").agg(
        F.round(F.avg("cnt_trips"), 0).alias("avg_trips"),
        F.min("cnt_trips").alias("min_trips"),
        F.max("cnt_trips").alias("max_trips"),
    ).orderBy(F.col("avg_trips").desc(), F.col("cal_day_of_week").asc_nulls_last())


def trips_by_freezing(clean: DataFrame, responses: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Rounded average daily trips on freezing days and on other days, higher first.

    Daily counts are left-joined to the weather dimension: a day with two
    readings counts once per reading, and a day without weather is not
    freezing.  Both sides hold one row per day, so the join is small and the
    planner broadcasts one side.
    """
    daily = daily_trip_counts(clean)
    weather = weather_dimension(responses, loaded_at or load_time()).select("cal_dt", "temperature_max_in_celsius")
    joined = join_on_date(daily, weather)
    flagged = joined.select(flag_below("temperature_max_in_celsius", FREEZING_BELOW).alias("is_freezing"), "cnt_trips")
    return flagged.groupBy("is_freezing").agg(F.round(F.avg("cnt_trips"), 0).alias("avg_trips")).orderBy(
        F.col("avg_trips").desc(), "is_freezing"
    )


def popular_routes(clean: DataFrame, top: int = 10) -> DataFrame:
    """The most travelled start-to-end station routes, ranked (a round trip counts).

    Routes are counted with a partial aggregate; the ranking is a top-k over
    the route counts, not a global sort.
    """
    ends = clean.select("start_station_id", "end_station_id")
    routes = ends.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()).groupBy(
        "start_station_id", "end_station_id"
    ).agg(F.count(F.lit(1)).alias("trips"))
    best = routes.orderBy(F.col("trips").desc(), "start_station_id", "end_station_id").limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(
            Window.orderBy(
                F.col("trips").desc(), "start_station_id", "end_station_id"
            )
        ).cast("int")
    )
    return ranked.select("rank", "start_station_id", "end_station_id", "trips")


def station_flow(clean: DataFrame) -> DataFrame:
    """Departures, arrivals and net inflow per station and day.

    A trip departs from its start station on its start date and arrives at
    its end station on its stop date; trips with no station id or date on an
    end are not counted at that end.  Both ends come from one scan and are
    summed with a partial aggregate, so a busy station stays cheap.
    """
    ends = union_roles(trip_rows(clean).select(
        "start_station_id", "start_dt", "end_station_id", "stop_dt",
        F.lit(1).alias("one"), F.lit(0).alias("zero"),
    ), [
        {"station_id": "start_station_id", "day": "start_dt", "departures": "one", "arrivals": "zero"},
        {"station_id": "end_station_id", "day": "stop_dt", "departures": "zero", "arrivals": "one"},
    ])
    counted = ends.where(F.col("station_id").isNotNull() & F.col("day").isNotNull()).groupBy("station_id", "day").agg(
        F.sum("departures").cast("bigint").alias("departures"), F.sum("arrivals").cast("bigint").alias("arrivals")
    )
    return counted.withColumn("net_inflow", F.col("arrivals") - F.col("departures"))


# ------------------------------------------------------------------- jobs ---

TRIP_TABLES = {
    # name: (key column, minimum rows)
    "trip_f": ("trip_id", 1000),
    "bike_d": ("bike_id", 10),
    "station_d": ("station_id", 10),
    "calendar_d": ("cal_dt", 366),
    "weather_d": ("cal_dt", 366),
    "gender_d": ("gender_id", 3),
}
# Expected key types of the stored tables.
TRIP_KEY_TYPES = {
    "trip_f": "bigint", "bike_d": "int", "station_d": "int",
    "calendar_d": "date", "weather_d": "date", "gender_d": "int",
}


def run_trip_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    responses: DataFrame,
    out_root: str,
    loaded_at: dt.datetime | None = None,
    raise_on_fail: bool = True,
) -> DataFrame:
    """Clean trips and weather, build the fact and five dimensions, replace and check them.

    Every table below ``out_root`` is versioned: a run commits a complete new
    version of each, which readers (``read_current``) then see in full.
    Trips are typed once and staged as Parquet, so every table reads the
    typed copy instead of re-parsing text.  The weather input gate is
    evaluated and written (``weather_input_gate``) but does not stop the
    load.  All six tables carry one load time.  The output report (exists,
    minimum rows, unique key per table) and the key-type checks are written
    below ``out_root``; the report is returned, and with ``raise_on_fail`` a
    failed check raises ``QualityCheckFailed`` after it has been written.
    """
    root = out_root.rstrip("/")
    loaded_at = loaded_at or load_time()
    run_concurrently({
        "gate": lambda: load_replace(weather_input_gate(responses), f"{root}/weather_input_gate"),
        "clean": lambda: load_replace(clean_trips(raw), f"{root}/clean_trips"),
    })
    clean = read_current(spark, f"{root}/clean_trips")
    tables = {
        # Files sorted by start time give row groups narrow time ranges, so
        # date filters on the stored fact skip most of them (a local sort).
        "trip_f": trip_fact(clean, loaded_at).sortWithinPartitions("start_ts"),
        "bike_d": bike_dimension(clean, loaded_at),
        "station_d": station_dimension(clean, loaded_at),
        "calendar_d": calendar_dimension(clean, responses, loaded_at),
        "weather_d": weather_dimension(responses, loaded_at),
        "gender_d": gender_dimension(clean, loaded_at),
    }
    paths = run_concurrently({
        name: (lambda df=df, name=name: load_replace(df, f"{root}/{name}")) for name, df in tables.items()
    })
    report = check_suite(spark, {
        name: TableChecks(paths[name], min_rows=min_rows, key=[key])
        for name, (key, min_rows) in TRIP_TABLES.items()
    })
    load_replace(report, f"{root}/quality_report")
    key_types = literal_report(spark, [
        check_key_type(spark.read.parquet(paths[name]), name, TRIP_TABLES[name][0], dtype)
        for name, dtype in TRIP_KEY_TYPES.items()
    ])
    load_replace(key_types, f"{root}/key_type_report")
    report = read_current(spark, f"{root}/quality_report")
    if raise_on_fail:
        raise_on_failure(union_reports([report, read_current(spark, f"{root}/key_type_report")]))
    return report


def archive_names(raw: DataFrame) -> list[str]:
    """Distinct archive names in ``raw``, ascending (one per monthly archive, a short list)."""
    return [r[0] for r in raw.select("source_file").distinct().orderBy("source_file").collect()]


def loaded_archives(spark: SparkSession, fact_path: str) -> DataFrame:
    """``source_file, last_id``: every archive in the trip fact, with its greatest ``trip_id``.

    The list is a small table beside the fact, ``<fact_path>_archives``.  Trips
    beyond its last id are of a load that stopped before it was listed; they are
    added first.  Ids grow from load to load, so that filter skips all other files.
    """
    path = f"{fact_path.rstrip('/')}_archives"
    schema = "source_file string, last_id bigint"
    listed = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    if path_exists(spark, fact_path):
        last = listed.agg(F.max("last_id")).first()[0] or 0
        beyond = spark.read.parquet(fact_path).where(F.col("trip_id") > F.lit(last))
        if not beyond.isEmpty():
            load_append(beyond.groupBy("source_file").agg(F.max("trip_id").alias("last_id")), path)
            listed = spark.read.schema(schema).parquet(path)
    return listed


def append_trip_archives(spark: SparkSession, raw: DataFrame, fact_path: str, loaded_at: dt.datetime | None = None) -> list[str]:
    """Append archives not loaded before to a stored trip fact; returns the archives loaded.

    New trips are numbered after the stored maximum ``trip_id``, gap-free,
    ordered by archive name and then start time (unparsed times last).
    Loading several new archives in one call therefore equals loading them
    one at a time in name order.  Archives already in the fact are skipped by
    the table of ``loaded_archives``, so neither the fact nor a list of its
    archives is read again.
    """
    loaded_at = loaded_at or load_time()
    known = loaded_archives(spark, fact_path)
    last = known.agg(F.max("last_id")).first()[0] or 0
    fresh = raw.where(F.col("source_file").isNotNull()).join(known.select("source_file"), "source_file", "left_anti")
    new = archive_names(fresh)
    if not new:
        return []
    rows = trip_rows(clean_trips(fresh)).select("source_file", *FACT_COLUMNS[1:])
    numbered = sequence_id(rows, ["source_file", "start_ts"], "trip_id", start=last + 1)
    out = numbered.select(*FACT_COLUMNS[:1], "source_file", *FACT_COLUMNS[1:], F.lit(loaded_at).alias("insert_ts"))
    out.sortWithinPartitions("start_ts").write.mode("append").parquet(fact_path)
    loaded_archives(spark, fact_path)
    return new


# ------------------------------------------------------- reference SQL ---
# DuckDB statements for the trip results whose content is fully determined
# (tables stamped with a load time, or numbered among ties, have none), over
# the raw tables registered as views under their own names.


def _month_first_sql(c: str) -> str:
    """DuckDB expression parsing month-first trip time text like ``parse_month_first``."""
    rx = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?$"

    def part(i: int) -> str:
        return f"regexp_extract({c}, '{rx}', {i})"

    text = (
        f"{part(3)} || '-' || lpad({part(1)}, 2, '0') || '-' || lpad({part(2)}, 2, '0') || ' ' || "
        f"lpad({part(4)}, 2, '0') || ':' || {part(5)} || ':' || coalesce(nullif({part(6)}, ''), '00')"
    )
    return f"CASE WHEN regexp_full_match({c}, '{rx}') THEN TRY_CAST({text} AS TIMESTAMP) END"


def _number_sql(c: str) -> str:
    """DuckDB expression reading decimal text as a double, NaN and infinities as null."""
    d = f"TRY_CAST({c} AS DOUBLE)"
    return f"CASE WHEN isnan({d}) OR isinf({d}) THEN NULL ELSE {d} END"


CLEAN_TRIPS_SQL = f"""
SELECT TRY_CAST(tripduration AS BIGINT) AS trip_duration_in_seconds,
       {_month_first_sql('starttime')} AS start_ts,
       {_month_first_sql('stoptime')} AS stop_ts,
       TRY_CAST(start_station_id AS INTEGER) AS start_station_id, start_station_name,
       {_number_sql('start_station_latitude')} AS start_station_latitude,
       {_number_sql('start_station_longitude')} AS start_station_longitude,
       TRY_CAST(end_station_id AS INTEGER) AS end_station_id, end_station_name,
       {_number_sql('end_station_latitude')} AS end_station_latitude,
       {_number_sql('end_station_longitude')} AS end_station_longitude,
       TRY_CAST(bikeid AS INTEGER) AS bike_id, usertype AS user_type,
       CASE WHEN TRY_CAST(trunc({_number_sql('birth_year')}) AS INTEGER) >= {LOWEST_BIRTH_YEAR}
            THEN TRY_CAST(trunc({_number_sql('birth_year')}) AS INTEGER) END AS user_birth_year,
       TRY_CAST(gender AS INTEGER) AS gender_id, source_file
FROM trip_raw
"""

DAILY_TRIP_COUNTS_SQL = f"""
SELECT CAST(start_ts AS DATE) AS start_dt, count(*) AS cnt_trips FROM ({CLEAN_TRIPS_SQL}) GROUP BY 1
"""

TRIPS_BY_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek(start_dt) + 1 AS INTEGER) AS cal_day_of_week, round(avg(cnt_trips), 0) AS avg_trips,
       min(cnt_trips) AS min_trips, max(cnt_trips) AS max_trips
FROM ({DAILY_TRIP_COUNTS_SQL}) GROUP BY 1 ORDER BY avg_trips DESC, cal_day_of_week NULLS LAST
"""

WEATHER_SERIES_UNNEST_SQL = """
SELECT TRY_CAST(unnest(daily.time) AS DATE) AS cal_dt, unnest(daily.temperature_2m_max) AS temperature_2m_max,
       unnest(daily.precipitation_sum) AS precipitation_sum, unnest(daily.precipitation_hours) AS precipitation_hours
FROM weather_response
"""

TRIPS_BY_FREEZING_SQL = f"""
WITH w AS (
  SELECT DISTINCT cal_dt, CAST(precipitation_hours AS FLOAT) AS h, CAST(precipitation_sum AS FLOAT) AS s,
         CAST(temperature_2m_max AS FLOAT) AS t
  FROM ({WEATHER_SERIES_UNNEST_SQL}))
SELECT coalesce(w.t < {FREEZING_BELOW}, false) AS is_freezing, round(avg(d.cnt_trips), 0) AS avg_trips
FROM ({DAILY_TRIP_COUNTS_SQL}) d LEFT JOIN w ON d.start_dt = w.cal_dt
GROUP BY 1 ORDER BY avg_trips DESC, is_freezing
"""

POPULAR_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank,
       start_station_id, end_station_id, trips
FROM (SELECT start_station_id, end_station_id, count(*) AS trips FROM ({CLEAN_TRIPS_SQL})
      WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 10
"""

TRIP_CLEANING_COUNTS_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE {_number_sql('birth_year')} < {LOWEST_BIRTH_YEAR}) AS birth_year_below_1916,
       count(*) FILTER (WHERE birth_year IS NULL OR birth_year = '' OR birth_year = 'NaN') AS birth_year_missing,
       count(*) AS rows_after_cleaning
FROM trip_raw
"""

_RAW_TRIP_COLUMNS = ["archive_row", *TRIP_TEXT_COLUMNS, "source_file"]

TRIP_MISSING_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c} = '' OR {c} = 'NaN') AS missing FROM trip_raw"
    for c in _RAW_TRIP_COLUMNS
)

TRIP_DURATION_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean,
       stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max
FROM ({CLEAN_TRIPS_SQL})"""
    for c in PROFILED
)

TRIP_DURATION_QUARTILES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, q[1] AS q25, q[2] AS q50, q[3] AS q75
FROM (SELECT quantile_cont(CAST({c} AS DOUBLE), [0.25, 0.5, 0.75]) AS q FROM ({CLEAN_TRIPS_SQL}))"""
    for c in PROFILED
)

WEATHER_INPUT_GATE_SQL = f"""
WITH d AS ({WEATHER_SERIES_UNNEST_SQL}),
r AS (
  SELECT 'missing.temperature_2m_max' AS check_name,
         count(*) FILTER (WHERE temperature_2m_max IS NULL OR isnan(temperature_2m_max)) AS observed, 0 AS expected FROM d
  UNION ALL SELECT 'missing.precipitation_sum',
         count(*) FILTER (WHERE precipitation_sum IS NULL OR isnan(precipitation_sum)), 0 FROM d
  UNION ALL SELECT 'missing.precipitation_hours',
         count(*) FILTER (WHERE precipitation_hours IS NULL OR isnan(precipitation_hours)), 0 FROM d
  UNION ALL SELECT 'day_count', count(DISTINCT cal_dt), 366 FROM d)
SELECT 'weather' AS table_name, check_name, CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected,
       observed = expected AS passed
FROM r
"""

TRIP_WEATHER_WAREHOUSE_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
w AS ({WEATHER_SERIES_UNNEST_SQL}),
stations AS (
  SELECT station_id FROM (
    SELECT start_station_id AS station_id FROM c UNION ALL SELECT end_station_id FROM c)
  WHERE station_id IS NOT NULL),
calendar AS (
  SELECT CAST(start_ts AS DATE) AS d FROM c UNION SELECT CAST(stop_ts AS DATE) FROM c UNION SELECT cal_dt FROM w),
weather AS (
  SELECT DISTINCT cal_dt, CAST(precipitation_hours AS FLOAT), CAST(precipitation_sum AS FLOAT),
         CAST(temperature_2m_max AS FLOAT) FROM w),
m AS (
  SELECT 'trip_f' AS table_name, 1000 AS min_rows, (SELECT count(*) FROM c) AS n, (SELECT count(*) FROM c) AS k
  UNION ALL SELECT 'bike_d', 10, (SELECT count(DISTINCT bike_id) + max(CASE WHEN bike_id IS NULL THEN 1 ELSE 0 END) FROM c),
                   (SELECT count(DISTINCT bike_id) + max(CASE WHEN bike_id IS NULL THEN 1 ELSE 0 END) FROM c)
  UNION ALL SELECT 'station_d', 10, (SELECT count(DISTINCT station_id) FROM stations),
                   (SELECT count(DISTINCT station_id) FROM stations)
  UNION ALL SELECT 'calendar_d', 366, (SELECT count(*) FROM calendar WHERE d IS NOT NULL),
                   (SELECT count(*) FROM calendar WHERE d IS NOT NULL)
  UNION ALL SELECT 'weather_d', 366, (SELECT count(*) FROM weather),
                   (SELECT count(DISTINCT cal_dt) + max(CASE WHEN cal_dt IS NULL THEN 1 ELSE 0 END) FROM weather)
  UNION ALL SELECT 'gender_d', 3, (SELECT count(DISTINCT gender_id) + max(CASE WHEN gender_id IS NULL THEN 1 ELSE 0 END) FROM c),
                   (SELECT count(DISTINCT gender_id) + max(CASE WHEN gender_id IS NULL THEN 1 ELSE 0 END) FROM c))
SELECT table_name, 'exists' AS check_name, CAST(1 AS BIGINT) AS observed, CAST(1 AS BIGINT) AS expected, true AS passed FROM m
UNION ALL SELECT table_name, 'min_rows', CAST(n AS BIGINT), CAST(min_rows AS BIGINT), n >= min_rows FROM m
UNION ALL SELECT table_name, 'unique_key', CAST(k AS BIGINT), CAST(n AS BIGINT), k = n FROM m
"""

STATION_FLOW_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
ends AS (
  SELECT start_station_id AS station_id, CAST(start_ts AS DATE) AS day, 1 AS departures, 0 AS arrivals FROM c
  UNION ALL
  SELECT end_station_id, CAST(stop_ts AS DATE), 0, 1 FROM c)
SELECT station_id, day, CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals,
       CAST(sum(arrivals) - sum(departures) AS BIGINT) AS net_inflow
FROM ends WHERE station_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
"""

# Rows of the results that carry an open key or a load time, without that column.

TRIP_FACT_ROWS_SQL = f"""
SELECT start_ts, CAST(start_ts AS DATE) AS start_dt, stop_ts, CAST(stop_ts AS DATE) AS stop_dt,
       trip_duration_in_seconds, start_station_id, end_station_id, bike_id, user_type, user_birth_year, gender_id
FROM ({CLEAN_TRIPS_SQL})
"""

MONTHLY_TRIP_REFRESH_ROWS_SQL = f"""
SELECT source_file, start_ts, CAST(start_ts AS DATE) AS start_dt, stop_ts, CAST(stop_ts AS DATE) AS stop_dt,
       trip_duration_in_seconds, start_station_id, end_station_id, bike_id, user_type, user_birth_year, gender_id
FROM ({CLEAN_TRIPS_SQL})
"""

STATION_DIMENSION_ROWS_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
ends AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name,
         round(CAST(start_station_latitude AS FLOAT), 6) AS station_lat,
         round(CAST(start_station_longitude AS FLOAT), 6) AS station_long FROM c
  UNION ALL
  SELECT end_station_id, end_station_name, round(CAST(end_station_latitude AS FLOAT), 6),
         round(CAST(end_station_longitude AS FLOAT), 6) FROM c)
SELECT station_id, station_name, CAST(station_lat AS FLOAT) AS station_lat, CAST(station_long AS FLOAT) AS station_long
FROM ends WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY station_name DESC NULLS LAST,
                           station_lat DESC NULLS LAST, station_long DESC NULLS LAST) = 1
"""

BIKE_DIMENSION_ROWS_SQL = f"""
SELECT bike_id, max(stop_ts) AS bike_trip_last_ts, CAST(count(*) AS INTEGER) AS bike_trip_cnt
FROM ({CLEAN_TRIPS_SQL}) GROUP BY bike_id
"""

GENDER_DIMENSION_ROWS_SQL = f"""
SELECT gender_id,
       CASE gender_id WHEN 1 THEN 'm' WHEN 2 THEN 'f' END AS gender_name_short,
       CASE gender_id WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS gender_name_long
FROM (SELECT DISTINCT gender_id FROM ({CLEAN_TRIPS_SQL}))
"""

CALENDAR_DIMENSION_ROWS_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
d AS (
  SELECT CAST(start_ts AS DATE) AS cal_dt FROM c UNION SELECT CAST(stop_ts AS DATE) FROM c
  UNION SELECT cal_dt FROM ({WEATHER_SERIES_UNNEST_SQL}))
SELECT cal_dt, CAST(year(cal_dt) AS INTEGER) AS cal_year, CAST(quarter(cal_dt) AS INTEGER) AS cal_quarter,
       CAST(month(cal_dt) AS INTEGER) AS cal_month, CAST(day(cal_dt) AS INTEGER) AS cal_day,
       CAST(dayofweek(cal_dt) + 1 AS INTEGER) AS cal_day_of_week
FROM d WHERE cal_dt IS NOT NULL
"""

WEATHER_DIMENSION_ROWS_SQL = f"""
SELECT DISTINCT cal_dt, CAST(precipitation_hours AS FLOAT) AS precipitation_hours,
       CAST(precipitation_sum AS FLOAT) AS precipitation_sum_in_mm,
       CAST(temperature_2m_max AS FLOAT) AS temperature_max_in_celsius
FROM ({WEATHER_SERIES_UNNEST_SQL})
"""
