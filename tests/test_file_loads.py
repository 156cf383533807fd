"""Stars loaded from JSON files: the account of every file, and scheduled runs that are repeated.

All plays and songs are made up for these tests.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql.classic.dataframe import DataFrame

from starloom.operators.loads import VersionedTable
from starloom.plans.reconciliation import load_star_from_json
from starloom.plans.scheduled import HASHED_PLAYS_SQL, load_folder, run_scheduled_loads
from starloom.schemas import SONG_FIELDS_WITH_FILE

SONG = {"song_id": "S1", "title": "Tide", "artist_id": "A1", "artist_name": "Mara", "duration": 200.2, "year": 2001, "num_songs": 1}


def _play(file, item, ts, **other):
    return {
        "page": "NextSong", "sessionId": 7, "itemInSession": item, "ts": ts, "userId": "3", "firstName": "Io", "level": "free",
        "song": "Tide", "artist": "Mara", "length": 200.4, "file_name": file, **other,
    }


def _write(path, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(json.dumps(r) + "\n" for r in records))


def test_every_file_is_accounted_for(spark, tmp_path):
    old, new = {**SONG, "file_name": "a", "line_no": 1}, {**SONG, "file_name": "b", "line_no": 1}
    _write(tmp_path / "songs/x/a.json", [old])
    _write(tmp_path / "songs/x/deep/b.json", [new, new])
    play, unmatched, home = _play("d1", 0, 1000), _play("d2", 1, 2000, song="Other"), _play("d3", 2, 3000, page="Home")
    _write(tmp_path / "log/d1.json", [play, play])
    _write(tmp_path / "log/m/d2.json", [unmatched])
    _write(tmp_path / "log/m/d3.json", [home])
    want = [
        ("catalogue", "a", 1, 0, 0, None), ("catalogue", "b", 2, 1, 1, None),
        ("log", "d1", 2, 1, 1, 1), ("log", "d2", 1, 0, 1, 0), ("log", "d3", 1, 0, 0, 0),
    ]
    for _ in range(2):  # a second load changes nothing
        account = load_star_from_json(spark, str(tmp_path / "songs"), str(tmp_path / "log"), str(tmp_path / "star"))
        assert sorted(tuple(r) for r in account.collect()) == want


def test_a_repeated_scheduled_run_adds_nothing(spark, tmp_path):
    catalogue = spark.createDataFrame([{**SONG, "file_name": "a", "line_no": 1}], SONG_FIELDS_WITH_FILE)
    _write(tmp_path / "log/1/a.json", [_play("1/a", 0, 1000), _play("1/a", 0, 1000)])
    _write(tmp_path / "log/2/b.json", [_play("2/b", 1, 5000), _play("2/b", 2, 9000, level="paid", userId="")])
    logs = {"2": str(tmp_path / "log/2"), "1": str(tmp_path / "log/1")}
    database, root = f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse")
    history = run_scheduled_loads(spark, catalogue, logs, HASHED_PLAYS_SQL, database, root)
    want = [(1, "1", 2, 1, 1, 1, 1, True), (2, "2", 2, 2, 3, 1, 3, True)]
    assert sorted(tuple(r) for r in history.collect()) == want
    tables = ["songplays", "users", "songs", "artists", "time"]
    folders = {t: VersionedTable(spark, f"{root}/{t}").current_path() for t in tables}
    before = {t: spark.table(f"{database}.{t}").count() for t in tables}
    # The same folder under a new run number, as after a stop before its history was written.
    load_folder(spark, catalogue, 3, "2", logs["2"], HASHED_PLAYS_SQL, database, folders, root)
    assert {t: spark.table(f"{database}.{t}").count() for t in tables} == before
    assert (3, "2", 2, 2, 3, 1, 3, True) in {tuple(r) for r in spark.read.parquet(f"{root}/history").collect()}
    assert {r["song_id"] for r in spark.table(f"{database}.songplays").collect()} == {"S1"}


def test_a_scheduled_run_reads_no_table_to_count_it(spark, tmp_path, monkeypatch):
    catalogue = spark.createDataFrame([{**SONG, "file_name": "a", "line_no": 1}], SONG_FIELDS_WITH_FILE)
    _write(tmp_path / "log/1/a.json", [_play("1/a", 0, 1000, page="Home"), _play("1/a", 1, 2000, page=None)])
    _write(tmp_path / "log/2/b.json", [_play("2/b", 1, 5000), _play("2/b", 1, 5000), _play("2/b", None, None, userId=None)])
    logs = {name: str(tmp_path / "log" / name) for name in ("1", "2")}
    counted, count = [], DataFrame.count
    monkeypatch.setattr(DataFrame, "count", lambda self: counted.append(self) or count(self))
    history = run_scheduled_loads(spark, catalogue, logs, HASHED_PLAYS_SQL, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))
    # A folder without plays fails its checks, and the next one is loaded all the same.
    assert sorted(tuple(r) for r in history.collect()) == [(1, "1", 2, 0, 0, 0, 0, False), (2, "2", 3, 2, 2, 1, 2, True)]
    # Only a folder's own plays are looked up, in case that an earlier try has stored them.
    assert len(counted) == 2 and all("log_folder" in frame.columns for frame in counted)


def test_a_task_reads_many_small_files(spark, tmp_path):
    for i in range(1000):
        _write(tmp_path / f"songs/{i % 10}/{i}.json", [{**SONG, "song_id": f"S{i}", "file_name": str(i), "line_no": 1}])
    _write(tmp_path / "log/d1.json", [_play("d1", 0, 1000)])
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    account = load_star_from_json(spark, str(tmp_path / "songs"), str(tmp_path / "log"), str(tmp_path / "star"))
    assert account.where("kind = 'catalogue' AND records = 1 AND loaded = 1").count() == 1000
    staged = VersionedTable(spark, str(tmp_path / "star/staging_catalogue")).read()
    assert len(staged.inputFiles()) <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before
