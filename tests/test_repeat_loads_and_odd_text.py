"""Loads that repeat, restart or arrive out of order, and text at the edges of what parsers accept."""

from pyspark.sql import functions as F

from starloom.functions.columns import number_text, parse_month_first
from starloom.operators.quality import rank_quartiles
from starloom.plans import listening as L
from starloom.plans import queries as Q
from starloom.plans import stars as S
from starloom.session import work_folder
from starloom.sources.files import parse_csv_lines
from starloom.sources.sinks import read_csv, sink_csv
from starloom.streaming.incremental import load_log_incremental, read_play_table, write_batch


def test_new_checkpoint_over_an_existing_table_loses_no_file(spark, tables):
    log = L.read_log(spark, tables)
    root = work_folder(spark, "two_checkpoints")
    Q.first_load_files(log).write.json(f"{root}/source/first")
    load_log_incremental(spark, f"{root}/source", f"{root}/plays", f"{root}/checkpoint-1")
    Q.later_load_files(log).write.json(f"{root}/source/later")
    load_log_incremental(spark, f"{root}/source", f"{root}/plays", f"{root}/checkpoint-2")
    plays = L.song_plays(log).count()
    assert read_play_table(spark, f"{root}/plays").count() == plays
    write_batch(log, f"{root}/plays", "another stream", 0)  # nothing is new
    assert read_play_table(spark, f"{root}/plays").count() == plays


def test_every_file_falls_in_exactly_one_load(spark):
    names = ["a/2023-01-05-x.json", "a/2024-06-30-x.json", "a/2024-07-01-x.json", "a/undated.json", None]
    log = spark.createDataFrame([(n,) for n in names], "file_name string")
    first, later = ([r[0] for r in f(log).collect()] for f in (Q.first_load_files, Q.later_load_files))
    assert first == names[:2] and later == names[2:]


def test_loading_old_files_again_reverts_nothing(spark, tables):
    cat, log = L.read_catalogue(spark, tables), L.read_log(spark, tables)
    root = work_folder(spark, "old_files_again")

    def load(events):
        paths = S.run_upsert_star(spark, cat, events, root)
        return {k: sorted(map(str, spark.read.parquet(p).collect())) for k, p in paths.items()}

    load(Q.first_load_files(log))
    both = load(Q.later_load_files(log))
    assert load(Q.first_load_files(log)) == both


def test_csv_fields_of_any_length(spark):
    long = ["x" * 100_000, '"' * 100_000, 'a,"b"' * 20_000]
    lines = [(1, ",".join('"' + v.replace('"', '""') + '"' for v in long)), (2, '"open,b,c'), (3, "a,b,c\n")]
    schema = spark.createDataFrame([], "a string, b string, c string").schema
    rows, bad = parse_csv_lines(spark.createDataFrame(lines, "n int, line string"), schema, keep=["n"])
    assert {r.n: list(r)[1:] for r in rows.collect()}[1] == long
    assert 2 in [r.n for r in bad.collect()]


def test_csv_round_trip_keeps_line_breaks(spark):
    df = spark.createDataFrame([("a\nb", 1), ("c\r\nd", 2), ("e\rf", 3), (None, 4), ("", 5)], "t string, n int")
    path = f"{work_folder(spark, 'line_breaks')}/csv"
    sink_csv(df, path)
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect()), key=lambda r: r[1]) == [tuple(r) for r in df.collect()]


def test_times_and_numbers_in_other_forms_are_null(spark):
    texts = ["6/1/2024 23:59:59", "6/1/2024 23:59:60", "6/1/2024 23:59:59\n", "1985d", "1985.0F", "1985.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_month_first("t").isNotNull(), number_text("t")).collect()
    assert [r[0] for r in got] == [True] + [False] * 5
    assert [r[1] for r in got] == [None] * 5 + [1985.0]


def test_quartiles_of_a_column_without_values(spark):
    df = spark.range(5).select("id", F.lit(None).cast("int").alias("nothing"))
    assert {r.column_name: r.q50 for r in rank_quartiles(df, ["id", "nothing"]).collect()}["nothing"] is None
