"""Songs that a listener may like, from the songs that are played together."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import user_id_from_text
from starloom.operators.relational import sequence_id
from starloom.plans.listening import MATCH_FIRST_ROUNDED_SQL, match_first, song_plays, songs_latest
from starloom.session import work_folder

#: Songs of a session that one task pairs with as many others.
SONGS_IN_BLOCK = 1000
#: Pairs of alike songs, and songs of listeners, that one task scores at a time.
ALIKE_IN_BLOCK = 2_000_000
PLAYED_IN_BLOCK = 8_000_000
#: Scores are compared and returned in whole billionths.
PLACES = 10**9


def songs_in_common(heard: DataFrame, block: int = SONGS_IN_BLOCK) -> DataFrame:
    """``song_id, other_id, together``: in how many sessions both songs were played, for every ordered pair.

    ``heard`` has distinct ``session_id, song_id``.  The songs of a long session
    are dealt over blocks, and each pair of blocks is a group of its own, so a
    session with a large share of all plays is paired by many tasks.
    """
    sizes = heard.groupBy("session_id").agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("blocks"))
    rows = heard.join(sizes, "session_id").withColumn("own", F.pmod(F.hash("song_id"), "blocks"))
    left = rows.select("session_id", F.col("own").alias("low"), F.explode(F.expr("sequence(own, blocks - 1)")).alias("high"), "song_id")
    right = rows.select(
        "session_id", F.explode(F.expr("sequence(0, own)")).alias("low"), F.col("own").alias("high"), F.col("song_id").alias("other_id")
    )
    pairs = left.join(right, ["session_id", "low", "high"]).where("low < high OR song_id < other_id")
    # The smaller id first, so a pair is counted in one place whichever block its songs fell in.
    counted = pairs.groupBy(F.least("song_id", "other_id").alias("a"), F.greatest("song_id", "other_id").alias("b"))
    counted = counted.agg(F.count("*").alias("together"))
    both = F.array(F.struct(F.col("a").alias("song_id"), F.col("b").alias("other_id")), F.struct(F.col("b").alias("song_id"), F.col("a").alias("other_id")))
    return counted.select(F.inline(both), "together")


def best_places(score: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` greatest scores of at least one, equal ones in the order of their places."""
    columns = 8 * top
    least = 1
    if len(score) >= 2 * columns:
        # No more than ``top`` - 1 columns hold a greater score than the one found here, so the best reach it.
        greatest = score[: len(score) // columns * columns].reshape(-1, columns).max(axis=0)
        least = max(1, np.partition(greatest, -top)[-top])
    best = np.flatnonzero(score >= least)
    return best[np.argsort(-score[best], kind="stable")][:top]


def scorer(top: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """A function that scores some songs for some listeners and keeps the ``top`` of each listener.

    It takes ``user_id, songs`` of the listeners and ``song, other, likeness`` with
    all songs that are like the ``other`` ones.
    """

    def places(values: np.ndarray, songs: np.ndarray) -> np.ndarray:
        found = np.searchsorted(values, songs)
        return found[values[np.minimum(found, len(values) - 1)] == songs]

    def best_of_block(key: tuple, listeners: pa.Table, alike: pa.Table) -> pa.Table:
        users, ranked, points = [], [np.empty(0, "int32")], [np.empty(0)]
        if len(listeners) and len(alike):
            song = alike["song"].to_numpy()
            by_song = np.argsort(song, kind="stable")
            others, place = np.unique(alike["other"].to_numpy(), return_inverse=True)
            place, likeness = place[by_song], alike["likeness"].to_numpy()[by_song]
            known, start = np.unique(song[by_song], return_index=True)
            spans = [slice(a, b) for a, b in zip(start.tolist(), [*start[1:].tolist(), len(song)])]
            for user, songs in zip(listeners["user_id"].to_pylist(), listeners["songs"]):
                songs = songs.values.to_numpy()
                mine = [spans[i] for i in places(known, songs).tolist()]
                if mine:
                    score = np.bincount(np.concatenate([place[s] for s in mine]), np.concatenate([likeness[s] for s in mine]), len(others))
                    score[places(others, songs)] = 0
                    score = np.floor(score * PLACES + 0.5)
                    best = best_places(score, top)
                    users += [user] * len(best)
                    ranked.append(others[best])
                    points.append(score[best] / PLACES)
        return pa.table({"user_id": pa.array(users, pa.int64()), "song": np.concatenate(ranked), "score": np.concatenate(points)})

    return best_of_block


def best_by_block(played: DataFrame, alike: DataFrame, top: int, song_blocks: int, user_blocks: int) -> DataFrame:
    """``user_id, song, score``: the ``top`` songs of every listener in each block of songs.

    ``played`` has distinct ``user_id, song`` and ``alike`` ``song, other,
    likeness``.  A popular song is like most others and known to most listeners,
    so there are far more scores than rows.  Each song's whole score is therefore
    summed where its likenesses are, and only the best ones leave the task.
    """
    listeners = played.groupBy("user_id").agg(F.sort_array(F.collect_list("song")).alias("songs")).select(
        F.pmod(F.hash("user_id"), F.lit(user_blocks)).alias("users"), F.explode(F.sequence(F.lit(0), F.lit(song_blocks - 1))).alias("others"), "user_id", "songs"
    )
    alike = alike.select(
        F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))).alias("users"), F.pmod(F.hash("other"), F.lit(song_blocks)).alias("others"), "song", "other", "likeness"
    )
    by = ["users", "others"]
    return listeners.groupBy(*by).cogroup(alike.groupBy(*by)).applyInArrow(scorer(top), "user_id long, song int, score double")


def recommend_songs(log: DataFrame, catalogue: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` songs that each listener never played and that are most like those they did.

    Two songs are alike by the sessions that played both, over the geometric
    mean of the sessions that played either.  A song's score is the sum of its
    likeness to every song of the listener, rounded to 9 places; ties go to the
    smaller song id.  Plays that match no catalogue song are ignored, and
    listeners without a numeric id get no songs.  Fewer than ``top`` rows come
    back if fewer songs score.

    Matched plays are stored once below the session's shared folder, and songs
    are numbered in the order of their ids, as numbers take less room in pairs.
    """
    spark, folder = log.sparkSession, work_folder(log.sparkSession, "recommendations")
    plays = match_first(song_plays(log), catalogue).where("song_id IS NOT NULL")
    plays = plays.select(F.col("sessionId").alias("session_id"), user_id_from_text("userId").alias("user_id"), "song_id").distinct()
    plays.write.parquet(f"{folder}/plays")
    plays = spark.read.schema(plays.schema).parquet(f"{folder}/plays")
    sessions = plays.select("session_id", "song_id").distinct().groupBy("song_id").agg(F.count("*").cast("int").alias("n"))
    songs = sequence_id(sessions, ["song_id"], "song").withColumn("song", F.col("song").cast("int"))
    plays.join(songs, "song_id").select("session_id", "user_id", "song", "n").write.parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")

    heard = numbered.select("session_id", F.struct("song", "n").alias("song_id")).distinct()
    played = numbered.where("user_id IS NOT NULL").select("user_id", "song").distinct()
    alike = songs_in_common(heard).select(
        "song_id.song", F.col("other_id.song").alias("other"),
        (F.col("together") / F.sqrt(F.col("song_id.n").cast("long") * F.col("other_id.n"))).alias("likeness"),
    )
    pairs = heard.groupBy("session_id").agg(F.count("*").alias("n")).agg(F.sum(F.col("n") * (F.col("n") - 1))).first()[0] or 0
    best = best_by_block(played, alike, top, 1 + pairs // ALIKE_IN_BLOCK, 1 + played.count() // PLAYED_IN_BLOCK)
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "song")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(songs, "song")
    titles = songs_latest(catalogue).select("song_id", "title")
    return best.join(titles, "song_id").select("user_id", "rank", "song_id", "title", "score")


SONG_RECOMMENDATIONS_SQL = f"""
WITH plays AS (
  SELECT m.session_id, m.song_id, u.user_id
  FROM ({MATCH_FIRST_ROUNDED_SQL}) m
  JOIN (SELECT DISTINCT sessionId, itemInSession, TRY_CAST(NULLIF(userId, '') AS BIGINT) AS user_id
        FROM listen_log WHERE page = 'NextSong') u
    ON u.sessionId = m.session_id AND u.itemInSession = m.item_in_session
  WHERE m.song_id IS NOT NULL),
heard AS (SELECT DISTINCT session_id, song_id FROM plays),
n AS (SELECT song_id, count(*) AS n FROM heard GROUP BY ALL),
alike AS (
  SELECT a.song_id, b.song_id AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS likeness
  FROM heard a JOIN heard b ON a.session_id = b.session_id AND a.song_id <> b.song_id
  JOIN n x ON x.song_id = a.song_id JOIN n y ON y.song_id = b.song_id GROUP BY ALL),
mine AS (SELECT DISTINCT user_id, song_id FROM plays WHERE user_id IS NOT NULL),
scores AS (
  SELECT m.user_id, a.other AS song_id, round(sum(a.likeness), 9) AS score FROM mine m JOIN alike a ON m.song_id = a.song_id
  WHERE NOT EXISTS (SELECT 1 FROM mine k WHERE k.user_id = m.user_id AND k.song_id = a.other) GROUP BY ALL),
titles AS (
  SELECT song_id, title FROM song_catalogue QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT s.user_id, CAST(s.rank AS INTEGER) AS rank, s.song_id, t.title, s.score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, song_id) AS rank FROM scores WHERE score > 0) s
JOIN titles t ON s.song_id = t.song_id WHERE s.rank <= 10
"""
