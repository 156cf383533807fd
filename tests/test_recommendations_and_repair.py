"""Recommendations and the repair of misspelled plays against comparing everything with everything; all names are made up."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from starloom.plans.listening import match_first, read_catalogue, read_log, song_plays
from starloom.plans.recommendations import best_by_block, songs_in_common
from starloom.plans.repair import _SONG_PARTS, _WANTED_PARTS, _keys, nearest_songs, plain_text, repair_unmatched_plays


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_blocks_of_a_long_session_meet_once(spark, block):
    draw = random.Random(block)
    sessions = {s: sorted(draw.sample(range(30), n)) for s, n in enumerate([1, 2, 7, 25, 30, 3])}
    heard = spark.createDataFrame([(s, f"song{x:02d}") for s, songs in sessions.items() for x in songs], "session_id long, song_id string")
    want = Counter((f"song{a:02d}", f"song{b:02d}") for songs in sessions.values() for a, b in permutations(songs, 2))
    got = songs_in_common(heard, block).collect()
    assert {(r.song_id, r.other_id): r.together for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("song_blocks, user_blocks", [(1, 1), (5, 3)])
def test_only_the_best_scores_leave_a_block(spark, song_blocks, user_blocks):
    draw, top = random.Random(8), 3
    played = {(u, 0) for u in range(20)} | {(u, draw.randrange(400)) for u in range(20) for _ in range(u)}
    # Song 0 is like every other one; quarters make many equal scores.
    alike = {(0, s): 0.25 for s in range(1, 400)}
    alike |= {(draw.randrange(1, 400), draw.randrange(400)): draw.randint(1, 4) / 4 for _ in range(3000)}
    scores = {u: Counter() for u in range(20)}
    for (song, other), likeness in alike.items():
        for u in range(20):
            if (u, song) in played and (u, other) not in played:
                scores[u][other] += likeness
    want = {(u, *x) for u in scores for x in sorted(scores[u].items(), key=lambda x: (-x[1], x[0]))[:top]}
    got = best_by_block(
        spark.createDataFrame(sorted(played), "user_id long, song int"),
        spark.createDataFrame([(*k, v) for k, v in alike.items()], "song int, other int, likeness double"), top, song_blocks, user_blocks,
    ).collect()
    assert len(got) <= 20 * top * song_blocks
    best = {u: sorted((r for r in got if r.user_id == u), key=lambda r: (-r.score, r.song))[:top] for u in scores}
    assert {(u, r.song, r.score) for u in best for r in best[u]} == want


def compared_with_everything(wanted, songs):
    pairs = wanted.crossJoin(songs.select(F.col("title").alias("t"), F.col("name").alias("n"), "song_id"))
    pairs = pairs.withColumn("edits", F.levenshtein("title", "t") + F.levenshtein("name", "n"))
    close = pairs.where("10 * edits <= length(title) + length(name)")
    return {(r.title, r.name): tuple(r.best)[::-1] for r in close.groupBy("title", "name").agg(F.min(F.struct("edits", "song_id")).alias("best")).collect()}


def test_no_close_song_is_lost(spark):
    draw = random.Random(6)
    songs = ["".join(draw.choices("abé ", k=draw.randint(0, 40))) for _ in range(300)]
    songs = [(s[: len(s) // 3], s[len(s) // 3 :], f"S{i:03d}") for i, s in enumerate(songs)]
    wanted = set()
    for title, name, _ in songs * 4:
        text = list(f"{title}|{name}")
        for _ in range(draw.randint(0, 1 + len(text) // 9)):
            at = draw.randrange(len(text) + 1)
            text[at : at + draw.randint(0, 1)] = draw.choices("abé", k=draw.randint(0, 1))
        cut = "".join(text).split("|")
        wanted.add((cut[0], cut[-1]))
    wanted = spark.createDataFrame(sorted(wanted), "title string, name string")
    table = spark.createDataFrame(songs, "title string, name string, song_id string")
    got = {(r.title, r.name): (r.song_id, r.edits) for r in nearest_songs(wanted, table).collect()}
    assert got == compared_with_everything(wanted, table)


def test_few_pairs_are_compared_and_long_texts_found(spark):
    draw = random.Random(9)
    words = [f"{a}{b}" for a in ("ember", "river", "stone", "light") for b in ("", "s", "fall", "song", "way")]
    songs = [(" ".join(draw.choices(words, k=draw.choice([1, 2, 3, 4, 6, 12]))), draw.choice(["zan", "yelsa", "kaxawen", "torhux feat. mar"]), f"S{i:04d}") for i in range(600)]
    wanted = set()
    for title, name, _ in songs:
        text = list(f"{title}|{name}")
        for _ in range(draw.randint(1, len(text) // 10 + 1)):
            at = draw.randrange(text.index("|"))
            text[at : at + draw.randint(0, 1)] = draw.choices("aeé", k=draw.randint(0, 1))
        wanted.add(tuple("".join(text).split("|")))
    wanted = spark.createDataFrame(sorted(wanted), "title string, name string")
    table = spark.createDataFrame(songs, "title string, name string, song_id string")
    got = {(r.title, r.name): (r.song_id, r.edits) for r in nearest_songs(wanted, table).collect()}
    assert got == compared_with_everything(wanted, table)
    # Common words alone must not bring texts together.
    looked_up = _keys(wanted.withColumn("most", F.expr("int((length(title) + length(name)) / 10)")), _WANTED_PARTS)
    met = looked_up.select("key", F.struct("title", "name").alias("text")).join(_keys(table.select("title", "name"), _SONG_PARTS), "key")
    assert met.select("text", "title", "name").distinct().count() < wanted.count() * table.count() / 10


def test_texts_have_few_keys(spark):
    # Every key takes its text through a shuffle, so their number must not grow with the characters of a part.
    texts = spark.range(1, 31).select(F.expr("left('abcdefghijklmnopqrstuvwxyz0123456789', int(id))").alias("title"), F.lit("zan").alias("name"))
    wanted = texts.withColumn("most", F.expr("int((length(title) + length(name)) / 10)"))
    most = [_keys(rows, parts).groupBy("title").count().agg(F.max("count")).first()[0] for rows, parts in ((wanted, _WANTED_PARTS), (texts, _SONG_PARTS))]
    # Ten for two parts with an edit; a song has three or fewer halves of 14 keys, and two outer pieces of 13.
    assert most[0] <= 10 and most[1] <= 68


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_repair_equals_comparing_with_the_whole_catalogue(spark, folder, request):
    path = request.getfixturevalue(folder)
    catalogue, log = read_catalogue(spark, path), read_log(spark, path)
    got = repair_unmatched_plays(log, catalogue).collect()
    missed = match_first(song_plays(log), catalogue).where("song_id IS NULL AND song IS NOT NULL AND artist IS NOT NULL")
    assert Counter({(r.song, r.artist): r.plays for r in got}) == Counter((r.song, r.artist) for r in missed.collect())
    pairs = missed.select("song", "artist").distinct().select("*", plain_text("song").alias("title"), plain_text("artist").alias("name"))
    songs = catalogue.dropna(subset=["song_id", "title", "artist_name"]).select("song_id", plain_text("title").alias("title"), plain_text("artist_name").alias("name"))
    pairs, songs = pairs.cache(), songs.distinct().cache()
    want = compared_with_everything(pairs.select("title", "name").distinct(), songs)
    plain = {(r.song, r.artist): (r.title, r.name) for r in pairs.collect()}
    assert {(r.song, r.artist): (r.song_id, r.edits) for r in got} == {k: want.get(v, (None, None)) for k, v in plain.items()}
    assert any(r.song_id for r in got)


def test_plain_text(spark):
    rows = spark.createDataFrame([("  Étude\t\n No  1 ",), (None,), ("",)], "t string").select(plain_text("t")).collect()
    assert [r[0] for r in rows] == ["étude no 1", None, ""]
