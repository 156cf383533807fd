"""Shared fixtures: one local Spark session and the input table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (tables with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
INPUT_TABLES = ["song_catalogue", "listen_log", "event_csv_lines", "trip_raw", "weather_response"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = tmp_path_factory.mktemp("checkpoint")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("starloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(checkpoint))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Folder of one scale's input tables."""
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables():
    return f"{DATA_DIR}/odd"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table registered as a view."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def same_as_sql(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    """Assert a DataFrame equals a DuckDB statement: same columns, same rows as a multiset."""
    cur = duck(tables_dir).execute(sql)
    names = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert df.columns == names
    if ordered:
        assert actual == expected
    else:
        assert sorted(actual, key=_sort_key) == sorted(expected, key=_sort_key)


def at(y, mo, d, h=0, mi=0, s=0, us=0) -> dt.datetime:
    return dt.datetime(y, mo, d, h, mi, s, us)
