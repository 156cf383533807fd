"""Which listeners will stop playing: a forecast learned from who stopped before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import epoch_millis_to_timestamp, user_id_from_text
from starloom.plans.listening import song_plays


def active_days(log: DataFrame) -> DataFrame:
    """``user_id, day``: the UTC days on which each listener played a song; plays without a user id or time are ignored."""
    days = song_plays(log, dedupe=False).select(user_id_from_text("userId").alias("user_id"), F.to_date(epoch_millis_to_timestamp("ts")).alias("day"))
    return days.where("user_id IS NOT NULL AND day IS NOT NULL").distinct()


def forecast_churn(active: DataFrame, until: dt.date, horizon: int = 14, periods: int = 4, weight: float = 20) -> DataFrame:
    """The chance that each listener known by the day ``until`` plays nothing in the ``horizon`` days after it.

    Returns ``user_id, churned, churn_probability``; ``churned`` says what
    happened.  Listeners are compared by the days since their last play and the
    number of days they played on lately.  Their chance is the share that stopped
    among those who stood alike at the end of up to ``periods`` earlier periods,
    drawn towards the share of all listeners as if ``weight`` more had been seen.
    Nothing after ``until`` is learned from.  Without an earlier period every
    chance is one half.
    """
    ends = F.array(*[F.lit(until - dt.timedelta(days=horizon * back)) for back in range(periods + 1)])
    since = F.datediff("end", "day")  # below 0 after the end
    standing = active.withColumn("end", F.explode(ends)).groupBy("user_id", "end").agg(
        F.min(F.when(since >= 0, F.least(since, F.lit(2 * horizon)))).alias("quiet"),
        F.count_if((since >= 0) & (since < horizon)).alias("recent"),
        (F.count_if((since < 0) & (since >= -horizon)) == 0).alias("churned"),
    ).where("quiet IS NOT NULL")
    past = standing.where(F.col("end") < F.lit(until)).groupBy("quiet", "recent").agg(F.count("*").alias("seen"), F.count_if("churned").alias("stopped"))
    # One row for each standing, whatever the number of listeners.
    share = past.agg((F.sum("stopped") / F.sum("seen")).alias("share"))
    now = standing.where(F.col("end") == F.lit(until)).join(F.broadcast(past), ["quiet", "recent"], "left")
    chance = (F.coalesce("stopped", F.lit(0)) + weight * F.lit(share.first()["share"])) / (F.coalesce("seen", F.lit(0)) + weight)
    return now.select("user_id", "churned", F.coalesce(chance, F.lit(0.5)).alias("churn_probability"))


def churn_forecasts(log: DataFrame, folder: str, horizon: int = 14) -> DataFrame:
    """Store who is likely to stop after the log's end in ``folder``, and return the same forecast for its last days.

    The stored table has ``user_id, churn_probability`` for every listener.  The
    returned one is made as of ``horizon`` days before the last day with a play,
    so that ``churned`` shows how good it was.
    """
    spark = log.sparkSession
    active_days(log).write.parquet(f"{folder}/active_days")
    active = spark.read.parquet(f"{folder}/active_days")
    last = active.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    forecast_churn(active, last, horizon).drop("churned").write.parquet(f"{folder}/forecast")
    return forecast_churn(active, last - dt.timedelta(days=horizon), horizon)
