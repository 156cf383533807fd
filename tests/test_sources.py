"""File scans and sinks: round trips through real files in a fresh folder."""

from __future__ import annotations

import io
import json
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starloom.schemas import EVENT_CSV_FIELDS, SONG_FIELDS
from starloom.sources.archives import scan_zipped_csv
from starloom.sources import files as S
from starloom.sources import sinks as K

HEADER = "artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,page,registration,sessionId,song,status,ts,userId"


def _lines(spark, lines):
    return spark.createDataFrame([("f.csv", i + 1, ln) for i, ln in enumerate(lines)], "file_name string, line_no int, line string")


def test_csv_lines_parse_quotes_and_quarantine(spark):
    lines = _lines(spark, [
        HEADER,
        'Dello,Logged In,Hux,M,0,Marlo,252.26102,free,"Ashcombe, ZK",PUT,NextSong,1680048780266.0,500010,"Say ""hi"", now",200,1717282279004,1018',
        ',Logged In,Galka,F,6,Fenbelfen,,paid,"Grantham-Ives, WX",GET,Help,1698148694491.0,500086,,200,1721896370219,1012',
        'Dello,Logged In,Hux,M,0,Marlo,252.26102,free,"Ashcombe',  # truncated inside a quote
        'Dello,Logged In,Hux,M,0',  # too few fields
        'Déjà Vu,Logged In,Zoë,F,1,Ñu,1.5,paid,"x",GET,NextSong,1.0,7,  blanks  ,200,5,',
    ])
    rows, bad = S.parse_csv_lines(lines.where("line_no > 1"), EVENT_CSV_FIELDS, keep=["file_name", "line_no"])
    got = {r["line_no"]: r for r in rows.collect()}
    assert sorted(got) == [2, 3, 6]
    assert got[2]["location"] == "Ashcombe, ZK" and got[2]["song"] == 'Say "hi", now'
    assert got[2]["registration"] == 1680048780266.0 and got[2]["userId"] == 1018
    assert got[3]["artist"] is None and got[3]["length"] is None and got[3]["song"] is None
    assert got[6]["artist"] == "Déjà Vu" and got[6]["song"] == "  blanks  " and got[6]["userId"] is None
    assert sorted(r["line_no"] for r in bad.collect()) == [4, 5]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.DoubleType())])
    rows = [('comma, "quote"', 1.5), (" lead and trail ", None), ("it's Ünïcödé", -0.25), (None, 2.0), ("", 3.0)]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    K.sink_csv(df, path)
    back = K.read_csv(spark, path, schema).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)
    with open(next((tmp_path / "out").glob("part-*.csv")), encoding="utf-8") as fh:
        assert fh.readline().strip() == "a,n"


def test_json_tree_and_first_record_per_file(spark, tmp_path):
    root = tmp_path / "song_data" / "A" / "B"
    root.mkdir(parents=True)
    rec = {"song_id": "S1", "title": "T", "artist_id": "A1", "artist_name": "N", "duration": 1.5, "year": 0, "num_songs": 1}
    (root / "one.json").write_text(json.dumps(rec) + "\n" + json.dumps({**rec, "song_id": "S2"}) + "\n")
    (root / "two.json").write_text(json.dumps({**rec, "song_id": "S3"}) + "\n")
    (root / "notes.txt").write_text("ignored")
    all_rows = S.scan_json_tree(spark, str(tmp_path / "song_data"), SONG_FIELDS, file_column="file_name")
    assert sorted(r["song_id"] for r in all_rows.collect()) == ["S1", "S2", "S3"]
    first = S.first_record_per_file(spark, str(tmp_path / "song_data"), SONG_FIELDS)
    assert sorted(r["song_id"] for r in first.collect()) == ["S1", "S3"]


def test_stage_json_by_name_and_by_paths(spark, tmp_path):
    path = tmp_path / "log"
    path.mkdir()
    (path / "a.json").write_text("\n".join([
        json.dumps({"userId": "7", "sessionId": 1, "nested": {"v": "x"}}),
        json.dumps({"userId": 8, "sessionId": "2", "nested": {"v": "y"}}),
        json.dumps({"userId": "", "sessionId": 3.0}),
    ]) + "\n")
    schema = T.StructType([T.StructField("userId", T.LongType()), T.StructField("sessionId", T.LongType())])
    by_name = S.stage_json_by_name(spark, str(path), schema).collect()
    assert [tuple(r) for r in by_name] == [(7, 1), (8, 2), (None, 3)]
    assert by_name[0].__fields__ == ["userid", "sessionid"]
    paths_schema = T.StructType([T.StructField("user", T.LongType()), T.StructField("v", T.StringType())])
    by_path = S.stage_json_by_paths(spark, str(path), ["$.userId", "$.nested.v"], paths_schema).collect()
    assert [tuple(r) for r in by_path] == [(7, "x"), (8, "y"), (None, None)]


def test_zipped_csv_archives(spark, tmp_path):
    for month, rows in (("01", [("60", "1/1/2024 0:00"), ("61", "1/2/2024 0:00")]), ("02", [("9", "2/1/2024 1:00")])):
        buf = io.StringIO()
        buf.write("tripduration,starttime,birth year\n")
        for r in rows:
            buf.write(",".join(r) + ",\n")
        with zipfile.ZipFile(tmp_path / f"trips-{month}.csv.zip", "w") as zf:
            zf.writestr(f"trips-{month}.csv", buf.getvalue())
    df = scan_zipped_csv(spark, str(tmp_path), ["tripduration", "starttime", "birth_year", "gender"])
    got = sorted(tuple(r) for r in df.collect())
    assert got == [
        ("60", "1/1/2024 0:00", "", None, "trips-01.csv.zip"),
        ("61", "1/2/2024 0:00", "", None, "trips-01.csv.zip"),
        ("9", "2/1/2024 1:00", "", None, "trips-02.csv.zip"),
    ]


def test_weather_series_document(spark, tmp_path):
    doc = {"latitude": 1.0, "daily": {"time": ["2024-01-01", "2024-01-02"], "temperature_2m_max": [-0.1, None],
                                      "precipitation_sum": [0.0, 1.5], "precipitation_hours": [0.0, 2.0]}}
    (tmp_path / "w.json").write_text(json.dumps(doc, indent=2))
    got = [tuple(r) for r in S.scan_json_series(spark, str(tmp_path / "w.json")).collect()]
    import datetime as dt
    assert got == [(dt.date(2024, 1, 1), -0.1, 0.0, 0.0), (dt.date(2024, 1, 2), None, 1.5, 2.0)]


def test_partitioned_sink_refuses_existing_path_and_reads_back(spark, tmp_path):
    df = spark.createDataFrame([(2024, 6, "a"), (2024, 7, "b")], "year int, month int, v string")
    path = str(tmp_path / "t")
    K.sink_parquet_partitioned(df, path, ["year", "month"])
    with pytest.raises(AnalysisException):
        K.sink_parquet_partitioned(df, path, ["year", "month"])
    back = S.scan_parquet(spark, path)
    assert sorted(tuple(r) for r in back.select("v", "year", "month").collect()) == [("a", 2024, 6), ("b", 2024, 7)]
    assert sorted(tuple(r) for r in back.where("month = 7").select("v").collect()) == [("b",)]


def test_small_folders_are_named_and_filled_as_spark_does(spark, tmp_path):
    # Made-up keys with every kind of character that folder names escape.
    keys = ["AR1", "AR 2", "é/ü", "a=b%c", "x:y?*", "[q]{r}^\\", "\"'#\t", "", None]
    rows = [(f"S{i}", 2000 + i % 3 if i % 5 else None, keys[i % len(keys)], i / 7) for i in range(300)]
    df = spark.createDataFrame(rows, "song_id string, year int, artist_id string, duration double")
    ours, sparks = tmp_path / "ours", tmp_path / "sparks"
    K.sink_parquet_small_folders(df, str(ours), ["year", "artist_id"], ["song_id"], 4)
    df.write.partitionBy("year", "artist_id").parquet(str(sparks))
    folders = [{str(f.parent.relative_to(root)) for f in root.rglob("*.parquet")} for root in (ours, sparks)]
    assert folders[0] == folders[1] and (ours / "_SUCCESS").exists()
    back, expected = spark.read.parquet(str(ours)), spark.read.parquet(str(sparks))
    assert back.schema == expected.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, expected.collect()))
    assert [f.name for f in tmp_path.iterdir() if f.name.startswith(".")] == []
    with pytest.raises(FileExistsError):
        K.sink_parquet_small_folders(df, str(ours), ["year", "artist_id"], ["song_id"], 4)


def test_a_large_folder_is_one_ordered_file(spark, tmp_path):
    df = spark.range(250_000).selectExpr("id", "'one' AS part")
    K.sink_parquet_small_folders(df, str(tmp_path / "t"), ["part"], ["id"], 4)
    (file,) = (tmp_path / "t" / "part=one").glob("*.parquet")
    assert pq.read_table(file, partitioning=None)["id"].to_pylist() == list(range(250_000))


def test_overwrite_sink_and_views(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x int")
    paths = K.sink_parquet_overwrite({"a": df, "b": df}, str(tmp_path))
    paths = K.sink_parquet_overwrite({"a": df.union(df)}, str(tmp_path))
    assert spark.read.parquet(paths["a"]).count() == 2
    got = S.sql_over_views(spark, {"t": df}, "SELECT x + 1 AS y FROM t").first()["y"]
    assert got == 2


def test_reset_tables_creates_empty_typed_tables(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    first = K.reset_tables(spark, "starloom_test", {"t": schema}, location=str(tmp_path / "db"))
    spark.createDataFrame([(1, "a")], schema).write.insertInto("starloom_test.t")
    K.reset_tables(spark, "starloom_test", {"t": schema}, location=str(tmp_path / "db"))
    assert spark.table("starloom_test.t").count() == 0
    assert spark.table("starloom_test.t").schema == schema
    # The earlier folder, with its row, is left in place.
    assert spark.read.parquet(first["t"]).count() == 1
    spark.sql("CREATE TABLE starloom_test.managed (k bigint) USING parquet")
    with pytest.raises(ValueError):
        K.reset_tables(spark, "starloom_test", {"managed": schema}, location=str(tmp_path / "db"))
