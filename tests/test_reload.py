"""Loading corrected files again replaces only what they had brought; the log rows are made up for the test."""

import json

from starloom.plans.reload import matching_files, read_reloaded, reload_files


def write(root, name, plays):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    rows = [{"page": "NextSong", "sessionId": s, "itemInSession": i, "ts": 1000 * i, "song": song, "userId": "7", "file_name": name} for s, i, song in plays]
    path.write_text("".join(json.dumps(r) + "\n" for r in rows))


def test_corrected_files_replace_their_own_plays(spark, tmp_path):
    root, store = tmp_path / "files", str(tmp_path / "store")
    june, july, late = "log/2024/06/a.json", "log/2024/07/b.json", "log/2024/07/c.json"
    write(root, june, [(1, 0, "x"), (1, 0, "x"), (1, 1, "y")])
    write(root, july, [(2, 0, "x"), (2, 1, "y")])
    write(root, late, [(3, 0, "z")])
    write(root, "log/other.json", [(9, 9, "no")])
    assert matching_files(spark, str(root), "log/*/*/*.json") == [june, july, late]
    assert reload_files(spark, str(root), "log/*/*/*.json", store) == ["log/2024/06", "log/2024/07"]
    before = sorted(p.name for p in (tmp_path / "store" / "log.2024.06").rglob("*"))

    write(root, july, [(2, 1, "corrected")])
    write(root, late, [])
    for _ in range(2):  # a second reload changes nothing
        assert reload_files(spark, str(root), "log/2024/07/*.json", store) == ["log/2024/07"]
        got = sorted((r.session_id, r.item_in_session, r.song) for r in read_reloaded(spark, store).collect())
        assert got == [(1, 0, "x"), (1, 1, "y"), (2, 1, "corrected")]
    assert sorted(p.name for p in (tmp_path / "store" / "log.2024.06").rglob("*")) == before
    assert reload_files(spark, str(root), "nothing/*.json", store) == []
