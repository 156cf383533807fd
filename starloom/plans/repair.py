"""Naming the catalogue song that a misspelled play most likely means.

Every unmatched title and artist is compared with the whole catalogue by edit
distance, without pairing everything.  Title and artist make one text, which is
cut into so few parts that one of them must be almost unchanged in any song
close enough: it has at most one edit, or none.  Parts are therefore looked up
by equality: whole, or where an edit is allowed, once without each of a few
cuts, as the edit is in one of them.  Only texts that share such a key are
compared.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans.listening import match_first, song_plays

PIECE, OUTER = 10, 15  # characters of the inner pieces of a long text, and of its first and last piece
CUTS = 5  # of a part that may have an edit: more of them make more keys, but fewer texts share one


@F.pandas_udf(T.StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """Unicode form NFC in lower case, with one blank for runs of white space and none at the ends."""
    return texts.map(lambda t: re.sub(r"\s+", " ", unicodedata.normalize("NFC", t).lower()).strip(), na_action="ignore")


def _near(kind: str, part: str, size: str) -> str:
    """SQL for the keys that ``part`` shares with a part of ``size`` characters if at most one edit lies between them.

    Each key leaves out one cut, and so holds what stands before and after it.
    """
    before, after = f"int({size} * i / {CUTS})", f"{size} - int({size} * (i + 1) / {CUTS})"
    return f"transform(sequence(0, {CUTS - 1}), i -> xxhash64('{kind}', i, left({part}, {before}), right({part}, {after})))"


def _places(keys: str) -> str:
    return f"transform({keys}, k -> struct(k AS key, 0 AS place))"


def _piece(start: str) -> str:
    return f"struct(xxhash64('piece', substr(text, {start} + 1, {PIECE})) AS key, {start} AS place)"


# A text of 10 k characters may have k edits.  With one, it is a part of its own.
# With two, its first half has none or its second half at most one.  With k >= 3,
# the first or last piece has at most one edit, or one of k - 3 pieces after the
# first is unchanged and at most k places away.
_WANTED_PARTS = f"""concat({_places(f"""CASE
    WHEN most = 0 THEN array(xxhash64('whole', text))
    WHEN most = 1 THEN {_near("near", "text", "size")}
    WHEN most = 2 THEN concat(array(xxhash64('start', left(text, int(size / 2)))), {_near("end", "right(text, int(size / 2))", "int(size / 2)")})
    ELSE concat({_near("first", f"left(text, {OUTER})", f"{OUTER}")}, {_near("last", f"right(text, {OUTER})", f"{OUTER}")}) END""")},
    if(most < 4, array(), transform(sequence(0, most - 4), i -> {_piece(f"({OUTER} + i * {PIECE})")})))"""

# A song does not know the size of the text looked up, so it has the keys for all sizes in reach.
_HALVES = "array_distinct(transform(filter(sequence(size - 2, size + 2), s -> s BETWEEN 21 AND 30), s -> int(s / 2)))"
_SONG_PARTS = f"""concat({_places(f"""array_distinct(concat(
    if(size > 10, array(), array(xxhash64('whole', text))),
    flatten(transform(filter(sequence(size - 1, size + 1), s -> s BETWEEN 11 AND 20), s -> {_near("near", "text", "s")})),
    transform({_HALVES}, h -> xxhash64('start', left(text, h))),
    flatten(transform({_HALVES}, h -> flatten(transform(sequence(h - 1, h + 1), n -> {_near("end", "right(text, n)", "h")})))),
    if(size < 28, array(), flatten(transform(sequence({OUTER - 1}, {OUTER + 1}), n -> concat(
        {_near("first", "left(text, n)", f"{OUTER}")}, {_near("last", "right(text, n)", f"{OUTER}")}))))))""")},
    if(size < 37, array(), transform(sequence(0, size - {PIECE}), i -> {_piece("i")})))"""


def _keys(rows: DataFrame, parts: str) -> DataFrame:
    """``rows`` with a ``key`` and ``place`` for each of their ``parts``."""
    # A line break stands in no plain text, so it keeps title and artist apart.
    texts = rows.withColumn("text", F.concat_ws("\n", "title", "name")).withColumn("size", F.length("text"))
    return texts.select(*rows.columns, F.inline(F.expr(parts)))


def nearest_songs(wanted: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The catalogue song with the fewest edits to each title and artist.

    ``wanted`` has distinct ``title, name`` and ``catalogue`` ``title, name,
    song_id``, all in ``plain_text`` form.  Returns ``title, name, song_id,
    edits`` for those with a song whose edits are at most a tenth of their
    characters; ties go to the smaller song id.
    """
    songs = catalogue.groupBy("title", "name").agg(F.min("song_id").alias("song_id"))
    looked_up = _keys(wanted.select("title", "name", F.expr("int((length(title) + length(name)) / 10)").alias("most")), _WANTED_PARTS)
    looked_up = looked_up.withColumnsRenamed({"title": "song", "name": "artist", "place": "at"})
    # Size estimates leave out that a song has many keys, so a broadcast would be far larger than planned.
    pairs = looked_up.join(_keys(songs.select("title", "name"), _SONG_PARTS).hint("merge"), "key").where("abs(place - at) <= most")
    pairs = pairs.where("abs(length(song) - length(title)) + abs(length(artist) - length(name)) <= most")
    # With a limit, the distance is -1 beyond it and costs far less on long texts.
    pairs = pairs.withColumn("in_name", F.expr("levenshtein(artist, name, most)")).where("in_name >= 0")
    pairs = pairs.withColumn("in_title", F.expr("levenshtein(song, title, most)")).where("in_title >= 0")
    found = pairs.withColumn("edits", F.expr("in_name + in_title")).where("edits <= most")
    found = found.select("song", "artist", "title", "name", "edits").distinct().join(songs, ["title", "name"])
    found = found.groupBy("song", "artist").agg(F.min(F.struct("edits", "song_id")).alias("best"))
    return found.select(F.col("song").alias("title"), F.col("artist").alias("name"), "best.song_id", "best.edits")


def repair_unmatched_plays(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The likely catalogue song of every title and artist that plays name and the catalogue match misses.

    One row per distinct ``song, artist`` of plays without a match, with the
    number of such plays; ``song_id`` and ``edits`` are null if no song is close
    enough.  Plays without a title or artist are ignored.
    """
    missed = match_first(song_plays(log), catalogue).where("song_id IS NULL AND song IS NOT NULL AND artist IS NOT NULL")
    missed = missed.groupBy("song", "artist").agg(F.count("*").alias("plays"))
    missed = missed.withColumn("title", plain_text("song")).withColumn("name", plain_text("artist"))
    rows = catalogue.select("song_id", "title", "artist_name").distinct().where("song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL")
    rows = rows.select("song_id", plain_text("title").alias("title"), plain_text("artist_name").alias("name"))
    nearest = nearest_songs(missed.select("title", "name").distinct(), rows)
    return missed.join(nearest, ["title", "name"], "left").select("song", "artist", "plays", "song_id", "edits")
