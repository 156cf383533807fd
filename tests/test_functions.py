"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions import columns as C
from tests.conftest import at


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_month_first_times(spark):
    df = one_col(spark, [
        "3/7/2024 08:05:09", "03/07/2024 8:05", "2/30/2024 08:05:09", "2024-03-07 08:05:09",
        "12/31/2024 23:59:59", "1/1/2025 0:00", "", None, "3/7/2024 24:00", "3/7/2024 08:05:09 ",
    ])
    got = [r[0] for r in df.select(C.parse_month_first("v")).collect()]
    assert got == [
        at(2024, 3, 7, 8, 5, 9), at(2024, 3, 7, 8, 5), None, None,
        at(2024, 12, 31, 23, 59, 59), at(2025, 1, 1), None, None, None, None,
    ]


def test_month_first_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2:30 on the day clocks jump forward does not exist locally; the wall clock is kept.
        got = one_col(spark, ["3/10/2024 2:30:00"]).select(C.parse_month_first("v")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == at(2024, 3, 10, 2, 30)


def test_epoch_conversions(spark):
    df = one_col(spark, [1717231553160, 0, 999, None], "bigint")
    got = df.select(C.epoch_millis_to_timestamp("v"), C.epoch_millis_to_second("v"), C.epoch_to_text("v")).collect()
    assert got[0] == (at(2024, 6, 1, 8, 45, 53, 160000), at(2024, 6, 1, 8, 45, 53), "2024-06-01 08:45:53")
    assert got[1] == (at(1970, 1, 1), at(1970, 1, 1), "1970-01-01 00:00:00")
    assert got[2] == (at(1970, 1, 1, 0, 0, 0, 999000), at(1970, 1, 1), "1970-01-01 00:00:00")
    assert got[3] == (None, None, None)


def test_weekday_conventions_and_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2021, 1, 1),)], "d date")
    row = df.select(*[C.weekday("d", c) for c in C.WEEKDAY_CONVENTIONS]).first()
    assert tuple(row) == (6, 0, "Sun", 1)
    parts = C.date_parts("d")
    assert tuple(df.where(F.year("d") == 2021).select(parts["week"], parts["year"]).first()) == (53, 2021)


def test_birth_years_keep_rows(spark):
    df = one_col(spark, ["1885.0", "1916.0", "", "NaN", "1985", "\\N", None, "1970.0"])
    got = [r[0] for r in df.select(C.birth_year("v")).collect()]
    assert got == [None, 1916, None, None, 1985, None, None, 1970]


def test_number_and_integer_text(spark):
    df = one_col(spark, ["40.82172294", "NaN", "Infinity", "", "NULL", "12", " 7 "])
    got = df.select(C.number_text("v"), C.int_text("v")).collect()
    assert [tuple(r) for r in got] == [
        (40.82172294, None), (None, None), (None, None), (None, None), (None, None), (12.0, 12), (7.0, 7),
    ]


def test_missing_text_and_numbers(spark):
    df = one_col(spark, ["", None, "NaN", "nan", "\\N", "x"])
    assert [r[0] for r in df.select(C.is_missing_text("v")).collect()] == [True, True, True, False, False, False]
    nums = spark.createDataFrame([(float("nan"),), (None,), (1.0,)], "v double")
    assert [r[0] for r in nums.select(C.is_missing_number("v")).collect()] == [True, True, False]


def test_flag_below_treats_null_as_false(spark):
    df = spark.createDataFrame([(-0.1,), (0.0,), (None,)], "t float")
    assert [r[0] for r in df.select(C.flag_below("t", 0)).collect()] == [True, False, False]


def test_hash_key_null_part_gives_null(spark):
    df = spark.createDataFrame([(7, at(2024, 6, 1, 8, 0, 1)), (None, at(2024, 6, 1)), (7, None)], "s bigint, t timestamp_ntz")
    got = [r[0] for r in df.select(C.hash_key("s", "t")).collect()]
    import hashlib
    assert got[0] == hashlib.md5(b"72024-06-01 08:00:01").hexdigest()
    assert got[1:] == [None, None]


def test_rounding_half_away_from_zero(spark):
    df = one_col(spark, [2.5, -2.5, 200.6, 1.005, 123.45678], "double")
    got = df.select(C.round_half_away("v", 0), C.round_half_away("v", 2), C.truncate_to_long("v")).collect()
    assert [tuple(r) for r in got] == [
        (3.0, 2.5, 2), (-3.0, -2.5, -2), (201.0, 200.6, 200), (1.0, 1.01, 1), (123.0, 123.46, 123),
    ]


def test_decode_codes(spark):
    df = one_col(spark, [0, 1, 2, 3, None], "int")
    got = [r[0] for r in df.select(C.decode_codes("v", {1: "m", 2: "f"})).collect()]
    assert got == [None, "m", "f", None, None]


def test_user_id_text(spark):
    df = one_col(spark, ["7", "", "abc", "42"])
    assert [r[0] for r in df.select(C.user_id_from_text("v")).collect()] == [7, None, None, 42]


def test_epoch_text_and_hash_key_ignore_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2024-03-10 02:30 UTC falls into New York's spring-forward gap.
        df = spark.createDataFrame([(1710037800000, 5)], "ts bigint, s bigint")
        text, key = df.select(C.epoch_to_text("ts"), C.hash_key("s", C.epoch_millis_to_second("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    import hashlib
    assert text == "2024-03-10 02:30:00"
    assert key == hashlib.md5(b"52024-03-10 02:30:00").hexdigest()
