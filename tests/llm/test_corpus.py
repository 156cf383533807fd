"""Corpus operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests.  ``ODD`` holds null, empty, repeated and
very long texts, null and repeated ids, and columns whose names the operators
use themselves.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.decontamination import SeedIndex, drop_leaks, find_leaks
from starloom.llm.exact_dedup import dedup_exact, split_buckets
from starloom.llm.language_id import identify_languages
from starloom.llm.mixing import mix_sources
from starloom.llm.near_dedup import aligned_similarity, group_near_duplicates
from starloom.llm.quality import quality_scorer
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.toxicity import toxicity_scorer
from starloom.llm.url_filters import filter_urls
from starloom.llm.warc import page_id, read_archives, write_archives
from starloom.session import work_folder

R = random.Random(4)
WORDS = ["".join(R.choices("abcdefghijklmnop", k=R.randint(2, 8))) for _ in range(2000)]
SCHEMA = "doc_id long, text string, source string, id string, key int, node int, finish int"


def prose(n):
    return " ".join(R.choices(WORDS, k=n))


SHARED, LONG = prose(60), prose(30_000)
ODD = [
    (1, f"{prose(40)} {SHARED} {prose(9)}"), (2, f"{prose(5)}\t{SHARED}"), (3, None), (4, ""), (5, "  \n"), (6, "!!! ???"),
    (7, LONG), (8, LONG + " end"), (9, LONG.upper()), (10, "na " * 300), (None, "no id"), (None, "no id"), (11, "twice"), (11, "twice"),
    (12, "É one"), (13, "é one"), (14, "É ONE"), (15, prose(34)), (16, "x\x0by\x0cz\u00a0w"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, f"s{n % 3}" if n % 4 else None, "x", 1, 2, 3) for n, (i, t) in enumerate(ODD)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_repeated_passages_match_brute_force(docs, empty):
    texts = [words(t) for _, t in ODD]
    seen = Counter(tuple(w[i : i + 35]) for w in texts for i in range(len(w) - 34))
    want = []
    for i, t in ODD:
        w = words(t)
        gone = {k for s in range(len(w) - 34) if seen[tuple(w[s : s + 35])] > 1 for k in range(s, s + 35)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert rows(remove_repeated_passages(docs), "doc_id", "n_words", "n_removed", "kept_text") == sorted(want, key=str)
    assert remove_repeated_passages(empty).count() == 0


def test_exact_copies_match_brute_force(docs, empty):
    def plain(t):
        return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")

    groups = defaultdict(list)
    for i, t in ODD:
        groups[plain(t)].append(i)
    want = []
    for i, t in ODD:
        ids = groups[plain(t)]
        keep = max((x for x in ids if x is not None), default=None)
        want.append((i, keep, len(ids), i == keep, hashlib.sha256(plain(t).encode()).hexdigest()))
    for capacity in (1, 1000):
        got = dedup_exact(docs, capacity=capacity)
        assert rows(got, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(want, key=str)
    assert dedup_exact(empty).count() == 0


def test_only_overfull_buckets_split():
    assert split_buckets({}, 5, 3) == [(0, 0)]
    assert sorted(split_buckets({0: 6, 1: 1, 7: 2}, 6, 3)) == [(0, 3), (1, 1), (1, 2), (1, 3)]


def test_near_duplicates(spark, docs, empty):
    got = {r.doc_id: r.class_id for r in group_near_duplicates(docs).collect()}
    assert got[7] == got[8] == got[9] == 7 and got[3] == got[4] == 3 and got[11] == 11
    assert len({got[i] for i in (1, 2, 5, 6, 10, 15)}) == 6
    assert group_near_duplicates(empty).count() == 0
    base = prose(300).split()
    copies = [base] + [[*base[:k], "changed", *base[k + 1 :]] for k in range(0, 300, 5)]  # one word of each copy
    near = spark.createDataFrame([(i, " ".join(w), prose(300)) for i, w in enumerate(copies)], "doc_id long, text string, other string")
    assert group_near_duplicates(near).select("class_id").distinct().count() == 1
    assert group_near_duplicates(near, text_col="other").select("class_id").distinct().count() == len(copies)


def test_near_duplicates_among_texts_with_a_common_passage(spark):
    draw = random.Random(11)
    passage, data = draw.choices(WORDS, k=160), []
    for _ in range(300):
        own = draw.choices(WORDS, k=40)
        edited = [w if k % 10 != 5 else "changed" for k, w in enumerate(own)]  # 0.81 similar to the original, other texts 0.66
        data += [" ".join(passage + own), " ".join(passage + edited)]
    got = group_near_duplicates(spark.createDataFrame(list(enumerate(data)), "doc_id long, text string"))
    assert rows(got, "doc_id", "class_id", "class_size") == sorted(((i, i - i % 2, 2) for i in range(600)), key=str)


def test_alignment_needs_the_same_order():
    a = np.arange(100, dtype=np.uint64)
    assert aligned_similarity(a, a, 0.8) == 1
    assert aligned_similarity(a, np.roll(a, 50), 0.8) == 0
    assert aligned_similarity(a, np.append(a, a[:10] + np.uint64(500)), 0.8) == pytest.approx(100 / 110)


def test_mix_meets_targets(spark, docs, empty):
    data = [(i, prose(R.randint(1, 60)), "abcd"[min(3, i % 7)] if i % 50 else None) for i in range(3000)]
    mixed = mix_sources(spark.createDataFrame(data, "doc_id long, text string, source string"))
    again = mix_sources(spark.createDataFrame(data[::-1], "doc_id long, text string, source string"))
    assert rows(mixed, "doc_id", "taken") == rows(again, "doc_id", "taken")
    sums = mixed.groupBy("source_size").agg(F.max("target").alias("target"), F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect()
    total = sum(r.source_size for r in sums)
    assert sum(r.target for r in sums) == pytest.approx(1.5 * total)
    assert all(r.size == r.source_size and abs(r.taken - r.target) <= 180 and r.target <= 2 * r.size + 1e-6 for r in sums)
    odd = mix_sources(docs)
    assert odd.count() == len(ODD) and odd.where("taken > 2 * size OR taken IS NULL").count() == 0
    assert mix_sources(empty).count() == 0


def test_url_rules(spark):
    rules = [("net/", "allow"), ("a.net/x/", "block"), ("bad-*/", "block"), ("*ads*", "block")]
    cases = {
        "http://A.net/x/1": ("a.net", "/x/1", "a.net/x/", "block"), "http://b.a.net/X/": ("b.a.net", "/X/", "net/", "allow"),
        "http://ba.net/x/": ("ba.net", "/x/", "net/", "allow"), "http://a.net": ("a.net", "", None, "allow"),
        "x://bad-one.org/?q": ("bad-one.org", "/", "bad-*/", "block"), "http://o.org/myads2": ("o.org", "/myads2", "*ads*", "block"),
        "no url": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "a://b://c/d": ("b:", "//c/d", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate([*cases, *cases])], "page_id long, url string, host string, rule string")
    got = filter_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [*cases.values()] * 2
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_archives_keep_pages_with_records_inside(spark):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    data = [(i, f"http://a/{i}", "é" * i + fake * (i % 3)) for i in range(60)] + [(60, None, None), (61, "u", fake * 2), (62, "u\r\nv", fake * 2)]
    folder = f"{work_folder(spark, 'pages')}/warc"
    write_archives(spark.createDataFrame(data, "page_id long, url string, html string"), folder)
    got = {int(r.id): r for r in read_archives(spark, folder).withColumn("id", page_id(F.col("record_id"))).collect()}
    assert len(got) == len(data) and got[62].record_type == "revisit" and got[62].refers_to == "<urn:page:61>"
    assert all(got[i].payload == (h or "") for i, _, h in data if i != 62)


def test_leaks_with_replaced_words(spark, docs, empty):
    items = spark.createDataFrame([(1, prose(30)), (2, "only four words here"), (3, None), (4, "")], "item_id long, text string")
    first = items.first().text.split()
    changed = " ".join(w if k % 9 else "other" for k, w in enumerate(first))
    texts = [(1, f"{prose(20)} {changed.upper()}, {prose(5)}"), (2, "Only four, words here!"), (3, " ".join(first[:8])), (4, prose(500)), (5, None)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    assert rows(find_leaks(table, items), "doc_id", "item_id") == [(1, 1), (2, 2)]
    assert rows(drop_leaks(table, items), "doc_id") == [(3,), (4,), (5,)]
    assert find_leaks(docs, items).count() == 0 and drop_leaks(docs, items).count() == len(ODD)
    assert find_leaks(empty, items).count() == 0 and drop_leaks(docs, items.limit(0)).count() == len(ODD)


def test_leaks_wherever_words_are_replaced():
    for n in (*range(1, 13), 15, 16, 20):
        item = [f"w{k}" for k in range(n)]
        index = SeedIndex([np.frombuffer(" ".join(item).encode(), np.uint8)], 12, 0.8)
        for gone in combinations(range(n), n // 5):
            text = " ".join("other" if k in gone else w for k, w in enumerate(item))
            assert index.overlaps(np.frombuffer(f"so {text} on".encode(), np.uint8)), (n, gone)


def test_classifiers_on_held_out_texts(spark, docs):
    tongues = {"aa": WORDS[:300], "bb": [w.translate(str.maketrans("abcd", "wxyz")) for w in WORDS[300:600]]}
    data = []
    for i in range(600):
        text = R.choices(tongues["aa" if i % 2 else "bb"], k=R.randint(5, 80))
        toxic, good = i % 5 == 0, i % 3 != 0
        text += ["nastyword"] * toxic
        R.shuffle(text)
        data.append((i, " ".join(text) if good else " | ".join(text), "aa" if i % 2 else "bb", int(toxic), int(good)))
    table = spark.createDataFrame(data, "doc_id long, text string, lang string, toxic int, quality int").cache()
    known, rest = table.where("doc_id < 450"), table.where("doc_id >= 450")
    toxic, good = toxicity_scorer(known, known), quality_scorer(known, known)
    scored = rest.select("toxic", "quality", toxic("text").alias("t"), good("text").alias("q")).collect()
    assert sum((r.t >= 0.5) == r.toxic for r in scored) >= 0.97 * len(scored)
    assert sum((r.q >= 0.5) == r.quality for r in scored) >= 0.97 * len(scored)
    assert docs.select(toxic("text").alias("s")).where("s BETWEEN 0 AND 1").count() == len(ODD)
    assert docs.select(good("text").alias("s")).where("s BETWEEN 0 AND 1").count() == len(ODD)
    found = identify_languages(rest, known).join(rest, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * len(scored)
    odd = {r.doc_id: r.lang_pred for r in identify_languages(docs, known).collect()}
    assert odd[3] == odd[4] == odd[6] == "und" and odd[7] in tongues
    assert {r.lang_pred for r in identify_languages(docs, known.limit(0)).collect()} == {"und"}
    nothing = toxicity_scorer(known, known.limit(0))
    assert rest.select(nothing("text").alias("s")).where("s < 0.5").count() == len(scored)
