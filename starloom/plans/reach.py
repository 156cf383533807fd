"""How many different listeners any range of days reached, from one small summary per day.

A summary is a HyperLogLog sketch of the day's listeners.  Sketches of several
days merge into one that counts a listener once, so no range needs the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import epoch_millis_to_timestamp, user_id_from_text
from starloom.operators.loads import load_append
from starloom.plans.listening import song_plays

PRECISION = 14  # 2 ** 14 registers: a standard error under 1 %


def daily_listeners(log: DataFrame) -> DataFrame:
    """``day, listeners``: a sketch of the numeric user ids with a play on each UTC day; days of plays without any have one too."""
    plays = song_plays(log, dedupe=False)
    days = plays.select(F.to_date(epoch_millis_to_timestamp("ts")).alias("day"), user_id_from_text("userId").alias("user_id"))
    return days.groupBy("day").agg(F.hll_sketch_agg("user_id", PRECISION).alias("listeners"))


def add_listeners(log: DataFrame, path: str) -> None:
    """Add the summaries of new log files to those stored at ``path``, which are not read.

    A day may so have several summaries, as when rows arrive late.  Loading a
    file again changes no estimate.
    """
    load_append(daily_listeners(log), path)


def listener_reach(spark: SparkSession, path: str, ranges: tuple[int, ...] = (7, 28)) -> DataFrame:
    """``day, reach_<n>``: the estimated listeners of each day and the days before it, n days in all.

    Reads the summaries at ``path`` alone.  There is a row for every day from the
    first to the last summary; ranges that start earlier have fewer days.
    """
    stored = spark.read.parquet(path)
    span = stored.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"), "last")
    ahead = stored.select(F.posexplode(F.sequence("day", F.date_add("day", max(ranges) - 1))).alias("age", "day"), "listeners")
    merged = ahead.groupBy("day").agg(
        *[F.hll_union_agg(F.when(F.col("age") < n, F.col("listeners"))).alias(f"reach_{n}") for n in ranges]
    )
    counts = [F.coalesce(F.hll_sketch_estimate(f"reach_{n}").cast("double"), F.lit(0.0)).alias(f"reach_{n}") for n in ranges]
    return days.join(merged, "day", "left").select("day", *counts)
