"""Session summaries from a stream of log files; the log rows are made up for the test."""

import json

from starloom.streaming.visits import follow_sessions, read_sessions


def write(folder, name, events):
    folder.mkdir(exist_ok=True)
    rows = [{"sessionId": s, "itemInSession": i, "ts": ts, "page": page, "length": length, "userId": user, "level": "free"} for s, i, ts, page, length, user in events]
    (folder / name).write_text("".join(json.dumps(r) + "\n" for r in rows))


def test_late_files_correct_sessions(spark, tmp_path):
    source, table, progress = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "progress")

    def run():
        follow_sessions(spark, str(source), table, progress, max_files_per_trigger=1)
        return {r.session_id: (r.user_id, r.events, r.plays, r.seconds_listened, r.last_page, r.ended.microsecond) for r in read_sessions(spark, table).collect()}

    write(source, "b.json", [(1, 1, 5_001, "NextSong", 2.5, "7"), (1, 1, 5_001, "NextSong", 2.5, "7"), (2, 0, 9, "Home", None, "")])
    assert run() == {1: (7, 1, 1, 2.5, "NextSong", 1000), 2: (None, 1, 0, 0.0, "Home", 9000)}
    write(source, "a.json", [(1, 0, 1, "NextSong", None, "7"), (1, 2, 5_001, "Logout", None, "")])
    write(source, "c.json", [(1, 1, 5_001, "NextSong", 2.5, "7")])  # a copy in another file
    assert run() == {1: (None, 3, 2, 2.5, "Logout", 1000), 2: (None, 1, 0, 0.0, "Home", 9000)}
    before = spark.read.parquet(table).count()
    assert run()[1][1] == 3 and spark.read.parquet(table).count() == before
