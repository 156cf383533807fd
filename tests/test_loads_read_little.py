"""Loads into large stored tables read and rewrite only what the new rows can touch; all rows are made up for the test."""

from starloom.operators.loads import merge_latest
from starloom.operators.parted import PartedTable
from starloom.streaming.incremental import play_table_rows, plays_of_same_days, read_play_table, write_batch

DAY = 86_400_000


def files_of(df):
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def test_merge_rewrites_only_touched_parts(spark, tmp_path):
    schema = "id bigint, at int, name string"
    table = PartedTable(spark, str(tmp_path / "t"), ["id"], parts=16)
    assert table.read() is None
    assert table.merge(spark.createDataFrame([], schema), ["at"], merge_latest) == []
    table.merge(spark.createDataFrame([(i, 1, "old") for i in range(200)] + [(None, 1, "no id")], schema), ["at"], merge_latest)
    before = files_of(table.read())
    # The id comes as another type, and the number of parts is that of the stored table.
    again = PartedTable(spark, str(tmp_path / "t"), ["id"], parts=3)
    touched = again.merge(spark.createDataFrame([(7, 2, "new"), (7, 0, "late")], "id int, at int, name string"), ["at"], merge_latest)
    assert len(touched) == 1
    assert len(before - files_of(again.read())) == 1
    got = {r.id: r.name for r in again.read().collect()}
    assert got == {None: "no id"} | {i: "new" if i == 7 else "old" for i in range(200)}
    assert again.read().count() == 201


def test_failed_merge_changes_nothing(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path / "t"), ["id"], parts=4)
    table.merge(spark.createDataFrame([(1, 1, "a")], "id int, at int, name string"), ["at"])
    (tmp_path / "t" / "v=2" / "rows" / "part=0").mkdir(parents=True)  # stopped before its list of parts
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]
    table.merge(spark.createDataFrame([(2, 1, "b")], "id int, at int, name string"), ["at"])
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "b")]


def test_batch_is_compared_only_with_days_of_its_sessions(spark, tmp_path):
    def log(rows):
        fields = "sessionId bigint, itemInSession int, ts bigint, page string, userId string, level string, song string, artist string, length double, file_name string"
        return spark.createDataFrame([(s, i, ts, "NextSong", "1", "free", "x", "y", 1.0, "f") for s, i, ts in rows], fields)

    store = str(tmp_path / "plays")
    write_batch(log([]), store, "s", 0)
    write_batch(log([(1, 0, 0), (2, 0, DAY), (3, 0, 2 * DAY), (None, 0, None)]), store, "s", 1)
    late = log([(2, 0, DAY), (2, 1, 5 * DAY), (9, 0, 5 * DAY), (9, 0, 5 * DAY)])
    near = plays_of_same_days(play_table_rows(late), store)
    assert [(r.session_id, r.day) for r in near.collect()] == [(2, "1970-01-02")]
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "1970-01-02" in plan.split("PartitionFilters: [")[1].split("]")[0]
    write_batch(late, store, "s", 2)
    write_batch(log([(None, 0, None)]), store, "s", 3)
    got = sorted((r.session_id or 0, r.item_in_session) for r in read_play_table(spark, store).collect())
    assert got == [(0, 0), (1, 0), (2, 0), (2, 1), (3, 0), (9, 0)]
