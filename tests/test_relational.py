"""Relational helpers: gap-free numbering, keyed dedup, role stacking, clustering."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.relational import (
    cluster_rows,
    dedupe_by_key,
    sequence_id,
    union_roles,
)
from tests.conftest import at


def _tie_heavy_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        kind = rnd.random()
        if kind < 0.3:
            ts = at(2024, 6, 1, 12, 0, 0)  # one hot time shared by a third of the rows
        elif kind < 0.4:
            ts = None
        else:
            ts = at(2024, 6, 1 + rnd.randrange(20), rnd.randrange(24), rnd.randrange(60), rnd.randrange(60))
        rows.append((ts, rnd.randrange(5), "x" if kind < 0.35 else f"r{i}"))
    rows += rows[:200]  # exact copies
    return rows


def _check_numbering(numbered, order_cols):
    got = numbered.collect()
    ids = sorted(r["seq"] for r in got)
    assert ids == list(range(1, len(got) + 1))
    keyed = sorted(got, key=lambda r: r["seq"])
    for a, b in zip(keyed, keyed[1:]):
        ka = tuple((r is None, r) if r is not None else (True, 0) for r in (a[c] for c in order_cols))
        kb = tuple((r is None, r) if r is not None else (True, 0) for r in (b[c] for c in order_cols))
        assert ka <= kb


def test_sequence_id_matches_a_global_row_number(spark):
    df = spark.createDataFrame(_tie_heavy_rows(), "ts timestamp_ntz, s int, tag string").repartition(6)
    numbered = sequence_id(df, ["ts"], "seq")
    _check_numbering(numbered, ["ts"])
    brute = df.select(F.row_number().over(Window.orderBy(F.col("ts").asc_nulls_last())).alias("seq"), "ts")
    counts_a = {r[0]: r[1] for r in numbered.groupBy("ts").agg(F.max("seq")).collect()}
    counts_b = {r[0]: r[1] for r in brute.groupBy("ts").agg(F.max("seq")).collect()}
    assert counts_a == counts_b


def test_sequence_id_with_two_order_columns_and_a_start(spark):
    df = spark.createDataFrame(_tie_heavy_rows(1000, seed=3), "ts timestamp_ntz, s int, tag string")
    numbered = sequence_id(df, ["ts", "s"], "seq", start=101).withColumn("seq", F.col("seq") - 100)
    _check_numbering(numbered, ["ts", "s"])


def test_sequence_id_on_a_scan(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.createDataFrame(_tie_heavy_rows(), "ts timestamp_ntz, s int, tag string").repartition(5).write.parquet(path)
    numbered = sequence_id(spark.read.parquet(path), ["ts"], "seq")
    _check_numbering(numbered, ["ts"])


def test_sequence_id_on_text_order(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("a",), ("c",)], "k string")
    got = sorted((r["seq"], r["k"]) for r in sequence_id(df, ["k"], "seq").collect())
    assert [k for _, k in got] == ["a", "a", "b", "c", None]


def test_sequence_id_plan_has_no_single_partition_exchange_of_rows(spark):
    df = spark.range(1000).select(F.col("id"), F.timestamp_seconds(F.col("id") % 37).cast("timestamp_ntz").alias("ts"))
    plan = sequence_id(df, ["ts"], "seq")._jdf.queryExecution().executedPlan().toString()
    # The only single-partition exchange is the one over partition sizes.
    assert plan.count("SinglePartition") <= 1


def test_dedupe_by_key_takes_latest_and_keeps_nulls(spark):
    df = spark.createDataFrame(
        [(1, "free", 10), (1, "paid", 20), (1, "free", 30), (2, None, 5), (2, "paid", 4)],
        "user_id int, level string, ts int",
    )
    got = {r["user_id"]: r["level"] for r in dedupe_by_key(df, ["user_id"], ["ts"]).collect()}
    assert got == {1: "free", 2: None}


def test_union_roles_reads_both_ends(spark):
    df = spark.createDataFrame([(1, "a", 2, "b")], "s int, sn string, e int, en string")
    got = union_roles(df, [{"id": "s", "name": "sn"}, {"id": "e", "name": "en"}]).collect()
    assert sorted(tuple(r) for r in got) == [(1, "a"), (2, "b")]


def test_cluster_rows_sorts_each_partition(spark):
    df = spark.createDataFrame([(i % 7, 100 - i) for i in range(100)], "p int, c int")
    parts = cluster_rows(df, ["p"], ["c"]).rdd.glom().collect()
    for part in parts:
        keys = [(r["p"], r["c"]) for r in part]
        assert keys == sorted(keys)


def test_sequence_id_ignores_the_session_zone(spark):
    # Wall-clock times around a spring-forward gap in New York, some inside it.
    rows = [(at(2024, 3, 10, 1, 59),), (at(2024, 3, 10, 2, 30),), (at(2024, 3, 10, 2, 45),),
            (at(2024, 3, 10, 3, 15),), (at(2024, 3, 10, 3, 40),)]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(rows, "ts timestamp_ntz")
        got = sorted((r["seq"], r["ts"]) for r in sequence_id(df, ["ts"], "seq").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [t for _, t in got] == [r[0] for r in rows]


def test_sequence_id_after_a_shuffle(spark):
    df = spark.createDataFrame(_tie_heavy_rows(800, seed=11), "ts timestamp_ntz, s int, tag string").distinct()
    _check_numbering(sequence_id(df, ["ts"], "seq"), ["ts"])
