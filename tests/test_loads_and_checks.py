"""Load modes and data-quality checks, each with a passing and a failing case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators import quality as Q
from starloom.operators.loads import (
    VersionedTable,
    insert_ignore,
    keyed_table,
    load_append,
    load_dimension,
    load_replace,
    read_current,
    upsert_last_wins,
)

USERS = "user_id int, level string, first_name string, ts int"


def test_upsert_last_wins_replaces_known_keys_in_full(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "users"))
    first = spark.createDataFrame([(1, "free", "Ann", 1), (2, "paid", "Bo", 1)], USERS)
    table.commit(upsert_last_wins(None, first, ["user_id"], ["ts"]))
    # A user goes free, paid, free; a later row with a null name overwrites the old name.
    batch = spark.createDataFrame(
        [(1, "paid", "Ann", 2), (1, "free", "Ann", 3), (3, "free", "Cy", 1), (2, "paid", None, 5)], USERS
    )
    table.commit(upsert_last_wins(table.read(), batch, ["user_id"], ["ts"]))
    got = {r["user_id"]: (r["level"], r["first_name"]) for r in table.read().collect()}
    assert got == {1: ("free", "Ann"), 2: ("paid", None), 3: ("free", "Cy")}
    assert table.read().columns == ["user_id", "level", "first_name"]
    assert table.versions() == [1, 2]


def test_insert_ignore_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "plays")
    batch = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    for _ in range(2):
        stored = spark.read.parquet(path) if (tmp_path / "plays").exists() else None
        load_append(insert_ignore(stored, batch, ["k"], ["v"]), path)
    got = sorted((r["k"] is None, r["k"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [(False, 1, "a"), (False, 2, "c"), (True, None, "d")]


def test_load_dimension_modes(spark, tmp_path):
    path = str(tmp_path / "dim")
    df = spark.createDataFrame([(1,)], "x int")
    load_dimension(df, path, "append")
    load_dimension(df, path, "append")
    assert read_current(spark, path).count() == 2
    load_dimension(df, path, "replace")
    assert read_current(spark, path).count() == 1
    # Replacing reads the current version and writes the next one beside it.
    load_replace(read_current(spark, path).union(df), path)
    assert read_current(spark, path).count() == 2
    assert VersionedTable(spark, path).versions() == [1, 2, 3]
    with pytest.raises(ValueError):
        load_dimension(df, path, "upsert")


def test_keyed_table_last_line_wins(spark):
    rows = spark.createDataFrame(
        [(9, 0, "old", "f1", 2), (9, 0, "new", "f1", 5), (9, 1, "x", "f0", 1)],
        "session_id int, item int, song string, file_name string, line_no int",
    )
    got = keyed_table(rows, ["session_id"], ["item"], ["file_name", "line_no"]).collect()
    assert [tuple(r) for r in got] == [(9, 0, "new"), (9, 1, "x")]


def _report(df):
    return {(r["table_name"], r["check_name"]): (r["observed"], r["expected"], r["passed"]) for r in df.collect()}


def test_unique_key_counts_one_null_as_a_value(spark):
    one_null = spark.createDataFrame([(1,), (None,)], "k int")
    two_nulls = spark.createDataFrame([(1,), (None,), (None,)], "k int")
    assert _report(Q.table_report(one_null, "t", [Q.unique_key(["k"])]))[("t", "unique_key")] == (2, 2, True)
    assert _report(Q.table_report(two_nulls, "t", [Q.unique_key(["k"])]))[("t", "unique_key")] == (2, 3, False)


def test_foreign_key_null_passes_orphan_fails(spark):
    parent = spark.createDataFrame([(1,), (1,)], "id int")
    ok = spark.createDataFrame([(1,), (None,)], "ref int")
    bad = spark.createDataFrame([(1,), (2,)], "ref int")
    assert _report(Q.check_foreign_key(ok, parent, {"ref": "id"}, "c", "ref"))[("c", "ref")] == (0, 0, True)
    assert _report(Q.check_foreign_key(bad, parent, {"ref": "id"}, "c", "ref"))[("c", "ref")] == (1, 0, False)


def test_existence_rows_and_raising(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1,), (2,)], "k int").write.parquet(path)
    good = _report(Q.existence_and_rows(spark, "t", path, 2, ["k"]))
    assert good == {("t", "exists"): (1, 1, True), ("t", "min_rows"): (2, 2, True), ("t", "unique_key"): (2, 2, True)}
    missing = Q.existence_and_rows(spark, "m", str(tmp_path / "nope"), 1)
    assert _report(missing)[("m", "exists")] == (0, 1, False)
    with pytest.raises(Q.QualityCheckFailed) as failed:
        Q.raise_on_failure(Q.union_reports([Q.existence_and_rows(spark, "t", path, 3), missing]))
    assert {(r["table_name"], r["check_name"]) for r in failed.value.failures} == {("t", "min_rows"), ("m", "exists"), ("m", "min_rows")}


def test_text_limits_and_missing_numbers(spark):
    df = spark.createDataFrame([("é" * 129, 1.0), (None, float("nan")), ("ok", None)], "s string, x double")
    got = _report(Q.table_report(df, "s", [Q.max_length("s", 256), Q.not_null("s"), Q.no_missing_number("x")]))
    # 129 two-byte letters are 258 bytes, over the limit.
    assert got[("s", "s.max_length")] == (1, 0, False)
    assert got[("s", "s.not_null")] == (1, 0, False)
    assert got[("s", "missing.x")] == (2, 0, False)


def test_key_type_check(spark):
    df = spark.createDataFrame([(1,)], "k bigint")
    assert Q.check_key_type(df, "t", "k", "bigint")[-1] is True
    assert Q.check_key_type(df, "t", "k", "int")[-1] is False


def test_day_count_check(spark):
    df = spark.range(366).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    assert _report(Q.table_report(df, "w", [Q.exact_distinct("d", 366)]))[("w", "day_count")] == (366, 366, True)
    assert _report(Q.table_report(df.limit(365), "w", [Q.exact_distinct("d", 366)]))[("w", "day_count")][2] is False


def test_check_suite_over_several_tables(spark, tmp_path):
    good, missing = str(tmp_path / "good"), str(tmp_path / "missing")
    spark.createDataFrame([(1, "a"), (2, None), (2, "x" * 300)], "k bigint, s string").write.parquet(good)
    report = _report(Q.check_suite(spark, {
        "good": Q.TableChecks(good, min_rows=3, key=["k"], key_type="bigint", not_null=["s"], max_bytes={"s": 256}),
        "missing": Q.TableChecks(missing),
    }))
    assert report == {
        ("good", "exists"): (1, 1, True), ("good", "min_rows"): (3, 3, True), ("good", "unique_key"): (2, 3, False),
        ("good", "s.not_null"): (1, 0, False), ("good", "s.max_length"): (1, 0, False), ("good", "k.type"): (1, 1, True),
        ("missing", "exists"): (0, 1, False), ("missing", "min_rows"): (0, 1, False),
    }
