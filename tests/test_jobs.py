"""End-to-end jobs: reruns, restarts, refusals, gates and key properties."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.operators.loads import read_current
from starloom.operators.quality import QualityCheckFailed
from starloom.plans import listening as L
from starloom.plans import lookups as K
from starloom.plans import queries as Qy
from starloom.plans import stars as S
from starloom.plans import trips as T
from starloom.session import local_path, work_folder
from starloom.streaming.incremental import PLAY_TABLE_COLUMNS, load_log_incremental, read_play_table
from tests.conftest import rows_of


def _snapshot(spark, paths):
    return {name: rows_of(spark.read.parquet(p)) for name, p in paths.items()}


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_upsert_star_rerun_changes_no_table(spark, which, request):
    tables = request.getfixturevalue(which)
    cat, log = L.read_catalogue(spark, tables), L.read_log(spark, tables)
    root = work_folder(spark, "upsert_rerun")
    first = _snapshot(spark, S.run_upsert_star(spark, cat, log, root))
    second = _snapshot(spark, S.run_upsert_star(spark, cat, log, root))
    assert first == second
    fact = spark.read.parquet(f"{root}/songplays")
    n = fact.count()
    assert fact.select("songplay_id").distinct().count() == n
    assert fact.agg(F.min("songplay_id"), F.max("songplay_id")).first() == (1, n)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_upsert_star_second_load_continues_keys(spark, which, request):
    tables = request.getfixturevalue(which)
    cat, log = L.read_catalogue(spark, tables), L.read_log(spark, tables)
    root = work_folder(spark, "upsert_two_loads")
    S.run_upsert_star(spark, cat, Qy.first_load_files(log), root)
    S.run_upsert_star(spark, cat, Qy.later_load_files(log), root)
    fact = spark.read.parquet(f"{root}/songplays")
    n = fact.count()
    assert n == L.song_plays(log).select("ts", "sessionId", "itemInSession").distinct().count()
    assert sorted(r[0] for r in fact.select("songplay_id").collect()) == list(range(1, n + 1))


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_warehouse_and_lake_numbering(spark, which, request):
    tables = request.getfixturevalue(which)
    cat, log = L.read_catalogue(spark, tables), L.read_log(spark, tables)
    for run, order in ((S.run_warehouse_star, ["start_time", "session_id"]), (S.run_lake_star, ["start_time"])):
        paths = run(spark, cat, log, work_folder(spark, run.__name__))
        rows = sorted(spark.read.parquet(paths["songplays"]).collect(), key=lambda r: r["songplay_id"])
        assert [r["songplay_id"] for r in rows] == list(range(1, len(rows) + 1))
        keys = [tuple(r[c] for c in order) for r in rows]
        assert keys == sorted(keys)


def test_lake_refuses_an_existing_output(spark, tables):
    cat, log = L.read_catalogue(spark, tables), L.read_log(spark, tables)
    root = work_folder(spark, "lake_twice")
    S.run_lake_star(spark, cat, log, root)
    with pytest.raises(FileExistsError):
        S.run_lake_star(spark, cat, log, root)
    parts = spark.read.parquet(f"{root}/songplays").select("year", "month").distinct().collect()
    assert {(r[0], r[1]) for r in parts} <= {(2024, 6), (2024, 7), (2024, 8)}


def test_lake_songs_have_one_plain_file_per_year_and_artist(spark, tables):
    cat, log = L.read_catalogue(spark, tables), L.read_log(spark, tables)
    root = work_folder(spark, "lake_songs")
    S.run_lake_star(spark, cat, log, root)
    songs = spark.read.parquet(f"{root}/songs").select(*L.SONG_COLUMNS)
    assert songs.exceptAll(cat.select(*L.SONG_COLUMNS)).isEmpty() and songs.count() == cat.count()
    folder = Path(local_path(spark, f"{root}/songs"))
    files = [f for f in folder.rglob("*") if f.is_file() and f.name != "_SUCCESS"]
    # Hadoop's client would add a checksum file to each, and start processes for both.
    assert len(files) == cat.select("year", "artist_id").distinct().count()
    assert {f.relative_to(folder).parts[0].split("=")[0] for f in files} == {"year"}


def test_checked_star_modes_and_gate(spark, tables):
    cat, log = L.read_catalogue(spark, tables), L.read_log(spark, tables)
    with pytest.raises(ValueError):
        S.run_checked_star(spark, cat, log, work_folder(spark, "checked_bad_mode"), mode="merge")
    root = work_folder(spark, "checked_replace")
    S.run_checked_star(spark, cat, log, root, mode="replace")
    users = read_current(spark, f"{root}/users").count()
    S.run_checked_star(spark, cat, log, root, mode="replace")
    assert read_current(spark, f"{root}/users").count() == users
    S.run_checked_star(spark, cat, log, root, mode="append")
    assert read_current(spark, f"{root}/users").count() == 2 * users
    no_plays = log.where(F.lit(False))
    with pytest.raises(QualityCheckFailed) as failed:
        S.run_checked_star(spark, cat, no_plays, work_folder(spark, "checked_empty"))
    assert {r["table_name"] for r in failed.value.failures} == {"songplays", "users", "time"}


def test_trip_warehouse_reports_then_raises(spark, tables):
    raw, weather = T.read_trip_raw(spark, tables), T.read_weather(spark, tables)
    root = work_folder(spark, "trip_warehouse")
    with pytest.raises(QualityCheckFailed) as failed:
        T.run_trip_warehouse(spark, raw, weather, root)
    # Two readings of one day both survive, so the weather key is not unique.
    assert {(r["table_name"], r["check_name"]) for r in failed.value.failures} == {("weather_d", "unique_key")}
    stamps = {read_current(spark, f"{root}/{t}").select("insert_ts").distinct().first()[0] for t in T.TRIP_TABLES}
    assert len(stamps) == 1
    fact = read_current(spark, f"{root}/trip_f")
    assert fact.count() == raw.count()
    gate = {r["check_name"]: r["passed"] for r in read_current(spark, f"{root}/weather_input_gate").collect()}
    assert gate["day_count"] is False


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_trip_fact_keys(spark, which, request):
    tables = request.getfixturevalue(which)
    fact = Qy.trip_fact(spark, tables).collect()
    fact.sort(key=lambda r: r["trip_id"])
    assert [r["trip_id"] for r in fact] == list(range(1, len(fact) + 1))
    starts = [r["start_ts"] for r in fact]
    known = [s for s in starts if s is not None]
    assert known == sorted(known) and starts[: len(known)] == known


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_monthly_refresh_in_steps_equals_one_load(spark, which, request):
    tables = request.getfixturevalue(which)
    raw = T.read_trip_raw(spark, tables)
    archives = T.archive_names(raw)
    stepwise = f"{work_folder(spark, 'refresh_steps')}/trip_f"
    for i in (3, 7, len(archives)):
        T.append_trip_archives(spark, raw.where(F.col("source_file").isin(archives[:i])), stepwise)
    assert T.append_trip_archives(spark, raw, stepwise) == []
    a = spark.read.parquet(stepwise)
    assert a.count() == raw.count()
    ranges = a.groupBy("source_file").agg(F.min("trip_id").alias("lo"), F.max("trip_id").alias("hi")).orderBy("source_file").collect()
    assert all(x["hi"] < y["lo"] for x, y in zip(ranges, ranges[1:]))
    # Ties in start time make ids among equal rows open; compare everything else.
    assert rows_of(a.drop("trip_id", "insert_ts")) == rows_of(Qy.monthly_trip_refresh(spark, tables).drop("trip_id", "insert_ts"))


def test_keyed_tables_are_stored_sorted_and_lookups_push_filters(spark, tables):
    out = work_folder(spark, "keyed")
    counts = {r[0]: r[1] for r in K.run_keyed_tables(spark, K.read_event_lines(spark, tables), out).collect()}
    assert counts["song_plays_by_session"] == spark.read.parquet(f"{out}/song_plays_by_session").count()
    stored = spark.read.parquet(f"{out}/song_plays_by_user")
    by_file: dict = {}
    for r in stored.select(F.input_file_name().alias("f"), "session_id", "user_id", "item_in_session").collect():
        by_file.setdefault(r["f"], []).append((r["session_id"], r["user_id"], r["item_in_session"]))
    assert by_file and all(keys == sorted(keys) for keys in by_file.values())
    playlist = K.session_playlist(stored, 500003, 1026)
    plan = playlist._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(session_id), IsNotNull(user_id), EqualTo(session_id,500003), EqualTo(user_id,1026)]" in plan
    items = [r["item_in_session"] for r in playlist.collect()]
    assert items == sorted(items) and items
    assert spark.read.parquet(f"{out}/malformed_lines").count() == counts["event_rows"] - spark.read.parquet(f"{out}/events").count()


def _write_log_file(folder, name, rows):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(json.dumps(r) + "\n" for r in rows))


def _event(session, item, ts, file_name, page="NextSong"):
    return {"artist": "A", "auth": "Logged In", "firstName": "F", "gender": "F", "itemInSession": item, "lastName": "L",
            "length": 1.5, "level": "free", "location": "X, Y", "method": "PUT", "page": page, "registration": 1.0,
            "sessionId": session, "song": "S", "status": 200, "ts": ts, "userAgent": "u", "userId": "7",
            "file_name": file_name}


def test_incremental_load_survives_restarts(spark, tmp_path):
    src, table, ckpt = tmp_path / "src", str(tmp_path / "plays"), str(tmp_path / "ckpt")
    _write_log_file(src / "d1", "a.json", [_event(1, 0, 1000, "a"), _event(1, 0, 1000, "a"), _event(1, 1, 2000, "a", "Home")])
    _write_log_file(src / "d1", "b.json", [_event(1, 2, 3000, "b")])
    load_log_incremental(spark, str(src), table, ckpt, max_files_per_trigger=1)
    assert read_play_table(spark, table).count() == 2
    # A late file repeats a stored key and adds a new one.
    _write_log_file(src / "d2", "c.json", [_event(1, 2, 3000, "c"), _event(2, 0, 4000, "c")])
    load_log_incremental(spark, str(src), table, ckpt)
    load_log_incremental(spark, str(src), table, ckpt)
    got = sorted((r["session_id"], r["item_in_session"], r["file_name"]) for r in read_play_table(spark, table).collect())
    assert got == [(1, 0, "a"), (1, 2, "b"), (2, 0, "c")]
    assert read_play_table(spark, table).columns == PLAY_TABLE_COLUMNS


def test_lake_songs_can_use_a_coarser_layout(spark, tables):
    cat, log = L.read_catalogue(spark, tables), L.read_log(spark, tables)
    root = work_folder(spark, "lake_by_year")
    S.run_lake_star(spark, cat, log, root, song_partitions=("year",))
    songs = spark.read.parquet(f"{root}/songs")
    assert songs.count() == cat.count()
    assert set(songs.columns) == {"song_id", "title", "artist_id", "duration", "year"}


def test_example_lookups_find_rows(spark, tables):
    assert [f(spark, tables).count() for f in (Qy.song_at_position, Qy.session_playlist, Qy.song_listeners)] == [1, 10, 2]


def test_malformed_lines_are_set_aside_and_counted(spark, tables):
    lines = K.read_event_lines(spark, tables)
    out = work_folder(spark, "aside")
    events = K.set_malformed_aside(lines, out)
    counts = spark.read.parquet(f"{out}/line_counts").agg(F.sum("data_lines").alias("lines"), F.sum("malformed").alias("bad")).first()
    aside = spark.read.parquet(f"{out}/malformed_lines")
    assert aside.columns == ["file_name", "line_no", "line"] and aside.count() == counts.bad > 0
    assert counts.lines == lines.where("line_no <> 1").count() == events.count() + counts.bad


def test_a_load_that_stopped_before_it_was_listed_is_not_loaded_again(spark, tables):
    raw = T.read_trip_raw(spark, tables)
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    path = f"{work_folder(spark, 'stopped')}/trip_f"
    first = raw.where(F.col("source_file").isin(names[:2]))
    assert T.append_trip_archives(spark, first, path) == names[:2]
    unlisted = f"{work_folder(spark, 'stopped')}/trip_f"  # the same fact without its list of archives
    spark.read.parquet(path).write.parquet(unlisted)
    assert T.append_trip_archives(spark, first, unlisted) == []
    assert T.append_trip_archives(spark, raw.where(F.col("source_file").isin(names[1:3])), unlisted) == names[2:3]
    fact = spark.read.parquet(unlisted)
    assert fact.count() == fact.select("trip_id").distinct().count() == raw.where(F.col("source_file").isin(names[:3])).count()
    assert {r.source_file for r in T.loaded_archives(spark, unlisted).collect()} == set(names[:3])
