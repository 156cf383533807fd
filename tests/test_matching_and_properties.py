"""Song matching on hand-made rows, and load properties over random batches."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.operators.loads import insert_ignore, upsert_last_wins
from starloom.plans import listening as L

CATALOGUE = "song_id string, title string, artist_id string, artist_name string, artist_location string, " \
            "artist_latitude double, artist_longitude double, duration double, year int, num_songs bigint, " \
            "file_name string, line_no int"
PLAYS = "artist string, song string, length double, sessionId bigint, itemInSession int, userId string, page string"


def _catalogue(spark, rows):
    return spark.createDataFrame(
        [(sid, title, aid, name, None, None, None, dur, 0, 1, f"f{i}", 1) for i, (sid, title, aid, name, dur) in enumerate(rows)],
        CATALOGUE,
    )


def _plays(spark, rows):
    return spark.createDataFrame([(a, s, ln, 1, i, "7", "NextSong") for i, (a, s, ln) in enumerate(rows)], PLAYS)


def _ids(df):
    return sorted((r["itemInSession"], r["song_id"]) for r in df.select("itemInSession", "song_id").collect())


def test_match_rules_on_durations(spark):
    cat = _catalogue(spark, [
        ("S1", "Song", "A1", "Band", 200.4),
        ("S2", "Song", "A1", "Band", 201.2),
        ("S3", "Exact", "A1", "Band", 123.45678),
        ("S4", "Twice", "A1", "Band", 180.25),
        ("S5", "Twice", "A1", "Band", 180.25),
    ])
    plays = _plays(spark, [("Band", "Song", 200.6), ("Band", "Exact", 123.45678), ("Band", "Twice", 180.25),
                           ("band", "Song", 200.6), ("Band", None, 200.6)])
    # Rounded to whole seconds: 200.6 -> 201 matches 201.2 only; one row per play, smallest id.
    assert _ids(L.match_first(plays, cat)) == [(0, "S2"), (1, "S3"), (2, "S4"), (3, None), (4, None)]
    # Truncated: 200.6 -> 200 matches 200.4 only; both copies of a title fan out.
    cands = L.staged_song_candidates(cat)
    assert _ids(L.match_whole_seconds(plays, cands)) == [(0, "S1"), (1, "S3"), (2, "S4"), (2, "S5"), (3, None), (4, None)]
    assert _ids(L.match_rounded(plays, cands, 2)) == [(0, None), (1, "S3"), (2, "S4"), (2, "S5"), (3, None), (4, None)]
    assert _ids(L.match_exact(plays, cat)) == [(0, None), (1, "S3"), (2, "S4"), (2, "S5"), (3, None), (4, None)]


def test_match_first_keeps_the_play_count(spark, tables):
    plays = L.song_plays(L.read_log(spark, tables))
    assert L.match_first(plays, L.read_catalogue(spark, tables)).count() == plays.count()


ROW = st.tuples(st.integers(0, 4), st.sampled_from(["free", "paid", None]), st.integers(0, 50))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25, unique_by=lambda r: (r[0], r[2])), cut=st.integers(0, 50))
def test_two_ordered_upserts_equal_one(spark, rows, cut):
    schema = "k int, level string, ts int"
    early = [r for r in rows if r[2] < cut]
    late = [r for r in rows if r[2] >= cut]
    whole = upsert_last_wins(None, spark.createDataFrame(rows, schema), ["k"], ["ts"])
    first = upsert_last_wins(None, spark.createDataFrame(early, schema), ["k"], ["ts"]) if early else None
    stepped = upsert_last_wins(first, spark.createDataFrame(late, schema), ["k"], ["ts"]) if late else first
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, stepped.collect()), key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_insert_ignore_replay_adds_nothing(spark, rows):
    batch = spark.createDataFrame(rows, "k int, level string, ts int")
    first = insert_ignore(None, batch, ["k"], ["ts"])
    assert insert_ignore(first, batch, ["k"], ["ts"]).count() == 0
    assert first.count() == len({r[0] for r in rows})


def test_level_switches_across_hour_boundaries(spark):
    def play(user, level, ts, item, session=9):
        return ("A", "Logged In", "F", "F", item, "L", 1.0, level, "X", "PUT", "NextSong", 1.0, session, "S", 200, ts, "", user, "f")

    hour = 3_600_000
    rows = [
        play("1", "free", 10 * hour + 10, 0), play("1", "free", 10 * hour + 20, 1),
        play("1", "paid", 11 * hour + 5, 2),      # switch across an hour boundary
        play("1", "free", 11 * hour + 9, 3),      # switch inside an hour
        play("1", "paid", 30 * hour, 4),           # switch after a gap of many hours
        play("2", "paid", 5, 0, 10), play("2", "paid", 5, 0, 10),  # an exact copy changes nothing
        play("", "free", 7, 0, 11),                 # no numeric user id
    ]
    log = spark.createDataFrame(rows,
                                "artist string, auth string, firstName string, gender string, itemInSession int, "
                                "lastName string, length double, level string, location string, method string, "
                                "page string, registration double, sessionId bigint, song string, status int, ts bigint, "
                                "userAgent string, userId string, file_name string")
    got = {r["user_id"]: (r["to_paid"], r["to_free"]) for r in L.level_switches(L.song_plays(log)).collect()}
    assert got == {1: (2, 1), 2: (0, 0)}
