"""Catalogue songs that are one recording, released under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import round_half_away
from starloom.operators.components import connected_components
from starloom.plans.repair import plain_text


def catalogue_recordings(catalogue: DataFrame) -> DataFrame:
    """The recording of every song id, named by its smallest song id, and its number of song ids.

    Releases are one recording if title and artist name agree but for case,
    white space and Unicode form, and durations agree in whole seconds.  As an id
    may have several catalogue rows, this can join ids in chains.  Rows without an
    id are ignored; those without a title, artist name or duration agree with none.
    """
    rows = catalogue.where("song_id IS NOT NULL").select("song_id", "title", "artist_name", "duration").distinct()
    release = rows.select(
        "song_id", plain_text("title").alias("title"), plain_text("artist_name").alias("name"), round_half_away("duration", 0).alias("seconds")
    )
    # Each id is linked with the smallest one of its release, not with all others.
    release = release.where("title IS NOT NULL AND name IS NOT NULL AND seconds IS NOT NULL").distinct()
    first = release.groupBy("title", "name", "seconds").agg(F.min("song_id").alias("first"))
    links = release.join(first, ["title", "name", "seconds"]).select(F.col("song_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links.union(rows.select("song_id", "song_id")))
    sizes = found.groupBy("component").agg(F.count("*").alias("releases"))
    return found.join(sizes, "component").select(F.col("node").alias("song_id"), F.col("component").alias("recording_id"), "releases")
