"""Each stage of the corpus pipeline on rows without ids, repeated rows and odd texts; all texts are made up for the test."""

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
R = random.Random(12)
WORDS = ["".join(R.choices("abcdefghijklmnop", k=R.randint(3, 8))) for _ in range(900)]


def prose(n):
    return " ".join(R.choices(WORDS, k=n))


BASE, QUOTED = prose(120), prose(25)
EDITED = " ".join("changed" if k == 60 else w for k, w in enumerate(BASE.split()))
ROWS = [
    (1, BASE), (None, BASE), (None, BASE), (2, EDITED), (2, prose(50)), (3, "Twice"), (3, "Twice"), (4, "tWICE"),
    (5, None), (6, ""), (7, "??"), (8, f"{prose(9)} {QUOTED} {prose(9)}"), (9, prose(20_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", None if n % 4 == 0 else f"s{n % 2}", len(t or "")) for n, (i, t) in enumerate(ROWS)], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    """A folder of tables with these documents, toxic labels and one benchmark item."""
    path = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (8, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, QUOTED)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def texts(df):
    return sorted(r.text or "" for r in df.collect())


def test_exact_copies_leave_one_row_each(spark, docs, folder):
    kept = P.drop_exact_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(t.lower() for t in texts(kept)) == sorted({(t or "").lower() for _, t in ROWS})


def test_near_copies_leave_one_row_each(spark, docs, folder):
    kept = texts(P.drop_near_copies(spark, docs, folder))
    assert len([t for t in kept if t in (BASE, EDITED)]) == 1
    assert sorted(t.lower() for t in kept if t not in (BASE, EDITED)) == sorted({(t or "").lower() for _, t in ROWS} - {BASE, EDITED})


def test_leaks_go_and_all_else_stays(spark, docs, folder):
    assert texts(P.drop_benchmark_leaks(spark, docs, folder)) == sorted(t or "" for _, t in ROWS if QUOTED not in (t or ""))


def test_toxic_documents_go(spark, folder):
    data = [(i, prose(30) + " nastyword" * (i % 3 == 0), "en", "s", 1) for i in range(300)]
    table = spark.createDataFrame(data, SCHEMA)
    path = f"{folder}/toxic"
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    kept = {r.doc_id for r in P.drop_toxic(spark, table, path).collect()}
    assert len(kept ^ {i for i in range(300) if i % 3}) <= 6
    assert P.drop_toxic(spark, table, folder).count() == 300  # no document is labelled toxic


def test_mix_keeps_rows_and_reports_copies(spark, docs, folder):
    mixed = P.mix(spark, docs, folder)
    assert set(docs.columns) < set(mixed.columns) and mixed.where("copies < 1").count() == 0
    assert mixed.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).count() == 0


def test_whole_pipeline(spark, docs, folder, tmp_path):
    got = texts(P.run(spark, folder))
    assert len(got) == len({t.lower() for t in got}) and not any(QUOTED in t for t in got)
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert P.run(spark, str(tmp_path)).count() == 0
