"""Smaller helpers and the two estimate-based queries, checked against exact values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.columns import audit_timestamp
from starloom.operators import quality as Q
from starloom.plans import queries as q
from starloom.plans import trips as Tr
from starloom.sources.files import scan_csv_dir
from tests.conftest import at, duck


def test_csv_folder_scan_skips_each_header(spark, tmp_path):
    for name, rows in (("a.csv", ["x,y", "1,\"p, q\"", "2,r"]), ("b.csv", ["x,y", "3,s"])):
        (tmp_path / "sub").mkdir(exist_ok=True)
        (tmp_path / "sub" / name).write_text("\n".join(rows) + "\n")
    schema = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.StringType())])
    got = sorted(tuple(r) for r in scan_csv_dir(spark, str(tmp_path), schema).collect())
    assert got == [(1, "p, q"), (2, "r"), (3, "s")]


def test_missing_cells_and_audit_stamp(spark):
    df = spark.createDataFrame([("", 1.0, 1), ("NaN", float("nan"), None), ("x", None, 3)], "s string, d double, i int")
    report = {r["check_name"]: r["observed"] for r in Q.table_report(df, "t", Q.no_missing_cells(df)).collect()}
    assert report == {"missing.s": 2, "missing.d": 2, "missing.i": 1}
    stamped = audit_timestamp(df, at(2024, 1, 1)).select("insert_ts").distinct().collect()
    assert len(stamped) == 1


def test_profiles_match_numpy(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    clean = np.array([v for v in values if v is not None])
    prof = Q.profile_basic(df, ["v"]).first()
    assert prof["count"] == 8 and abs(prof["mean"] - clean.mean()) < 1e-12
    assert abs(prof["stddev"] - clean.std(ddof=1)) < 1e-12 and (prof["min"], prof["max"]) == (1.0, 9.0)
    quart = Q.profile_quartiles(df, ["v"]).first()
    assert [quart["q25"], quart["q50"], quart["q75"]] == list(np.quantile(clean, [0.25, 0.5, 0.75]))


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_approx_quartiles_rank_error(spark, which, request):
    tables = request.getfixturevalue(which)
    clean = Tr.clean_trips(Tr.read_trip_raw(spark, tables))
    approx = {r["column_name"]: r for r in q.approx_trip_duration_quartiles(spark, tables).collect()}
    for c in Tr.PROFILED:
        vals = np.sort(np.array([r[0] for r in clean.select(c).where(F.col(c).isNotNull()).collect()], dtype=float))
        n = len(vals)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            at_or_below = np.searchsorted(vals, approx[c][name], side="right")
            assert abs(at_or_below - p * n) <= 0.01 * n


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_approx_daily_listeners_within_five_percent(spark, which, request):
    tables = request.getfixturevalue(which)
    exact = dict(duck(tables).execute(
        "SELECT CAST(epoch_ms(ts) AS DATE), count(DISTINCT TRY_CAST(userId AS BIGINT)) "
        "FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong') GROUP BY 1"
    ).fetchall())
    plays = dict(duck(tables).execute(
        "SELECT CAST(epoch_ms(ts) AS DATE), count(*) FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong') GROUP BY 1"
    ).fetchall())
    got = q.approx_daily_listeners(spark, tables).collect()
    assert {r["day"] for r in got} == set(exact)
    for r in got:
        assert r["plays"] == plays[r["day"]]
        assert abs(r["approx_listeners"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_command_line_lists_every_question(capsys):
    from starloom.__main__ import available, main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(available()) >= 60
    assert any(line.startswith("trips_by_freezing: ") for line in listed)


def test_json_glob(spark, tmp_path):
    from starloom.sources.files import scan_json_glob

    for d in ("x/1", "y/2"):
        (tmp_path / d).mkdir(parents=True)
        (tmp_path / d / "r.json").write_text('{"k": 1, "v": "q"}\n')
    assert scan_json_glob(spark, str(tmp_path / "*" / "*" / "*.json")).count() == 2


def test_quartiles_of_an_empty_column(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0)], "a double, b double")
    got = {r["column_name"]: tuple(r)[1:] for r in Q.profile_quartiles(df, ["a", "b"]).collect()}
    assert got == {"a": (None, None, None), "b": (1.5, 2.0, 2.5)}


def test_command_line_writes_a_result(spark, tables, tmp_path):
    from starloom.__main__ import main

    out = str(tmp_path / "routes")
    assert main(["popular_routes", tables, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["rank", "start_station_id", "end_station_id", "trips"]
    assert written.count() == q.popular_routes(spark, tables).count()


def test_quartiles_over_many_value_ranges(spark):
    import numpy as np

    values = np.random.default_rng(2).normal(size=20_001).round(3)  # many ties, and values in every range
    df = spark.createDataFrame([(float(v), i if i % 2 else None) for i, v in enumerate(values)], "v double, w int").repartition(5)
    got = {r["column_name"]: tuple(r)[1:] for r in Q.profile_quartiles(df, ["v", "w"]).collect()}
    assert got["v"] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]))
    assert got["w"] == pytest.approx(np.quantile(np.arange(1, 20_001, 2), [0.25, 0.5, 0.75]))
