"""Recordings against a plain union of linked songs, and churn forecasts against what happened."""

import datetime as dt
import random
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.plans import listening as L
from starloom.plans import queries as Q
from starloom.plans.churn import active_days, forecast_churn
from starloom.plans.recordings import catalogue_recordings
from tests.conftest import DATA_DIR


def joined(links):
    """Each node's smallest connected node."""
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in list(root)}


def test_components_of_chains_stars_and_loops(spark):
    r = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1100)]
    r.shuffle(chain)
    links = chain + [(5, i) for i in range(200, 400)] + [(1, 1), (2, 3), (3, 2), (2, 3)] + [(r.randint(400, 900), r.randint(400, 900)) for _ in range(200)]
    got = connected_components(spark.createDataFrame([*links, (None, 1), (7, None)], "a long, b long")).collect()
    assert len(got) == len({x.node for x in got})
    assert {x.node: x.component for x in got} == joined(links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def expected_recordings(rows):
    def plain(text):
        return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text).lower()).strip()

    links = [(r.song_id, r.song_id) for r in rows if r.song_id is not None]
    firsts = {}
    for r in rows:
        if None not in (r.song_id, r.title, r.artist_name, r.duration):
            key = plain(r.title), plain(r.artist_name), Decimal(repr(r.duration)).quantize(Decimal(1), ROUND_HALF_UP)
            links.append((r.song_id, firsts.setdefault(key, r.song_id)))
    found = joined(links)
    sizes = list(found.values())
    return {(song, first, sizes.count(first)) for song, first in found.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_recordings_equal_a_plain_union(spark, folder):
    catalogue = L.read_catalogue(spark, f"{DATA_DIR}/{folder}")
    got = [tuple(r) for r in Q.catalogue_recordings(spark, f"{DATA_DIR}/{folder}").collect()]
    assert len(got) == len(set(got)) and set(got) == expected_recordings(catalogue.collect())


def test_recordings_join_in_chains(spark):
    rows = [("C", "One ", "A", 1.5), ("B", "one", "a", 2.4), ("B", "Two", "a", 9.0), ("A", " TWO", "A", 9.2), ("D", None, "a", 2.0), (None, "one", "a", 2.0)]
    got = catalogue_recordings(spark.createDataFrame(rows, "song_id string, title string, artist_name string, duration double"))
    assert {tuple(r) for r in got.collect()} == {("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_churn_forecast_is_about_as_good_as_the_true_share(spark, folder):
    rows = Q.listener_churn_forecast(spark, f"{DATA_DIR}/{folder}").collect()
    assert len(rows) == len({r.user_id for r in rows}) and all(0 <= r.churn_probability <= 1 for r in rows)
    share = sum(r.churned for r in rows) / len(rows)
    error = sum((r.churn_probability - r.churned) ** 2 for r in rows) / len(rows)
    assert len(rows) < 100 or error <= share * (1 - share) + 0.02


def test_churn_forecast_learns_nothing_from_later_days(spark, tables):
    days = active_days(L.read_log(spark, tables))
    until = dt.date(2024, 7, 15)

    def chances(active):
        return {r.user_id: r.churn_probability for r in forecast_churn(active, until).collect()}

    assert chances(days) == chances(days.where(F.col("day") <= F.lit(until)))
    assert forecast_churn(days.limit(0), until).count() == 0
    assert set(chances(days.where("day = '2024-07-15'")).values()) == {0.5}
