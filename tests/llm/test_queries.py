"""The corpus questions against plain versions of what they promise, over small tables."""

import hashlib
import re

from starloom.llm import queries as Q
from tests.conftest import DATA_DIR

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
ODD = f"{DATA_DIR}/odd"


def judged(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for rule in RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith(f".{name}")) and path.startswith(f"/{start}"):
            fits.append(rule)
    best = max(fits, key=len, default=None)
    return host, path, best, RULES.get(best, "allow")


def test_url_verdicts(spark):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{ODD}/pages.parquet").collect()}
    got = Q.url_verdicts(spark, ODD).collect()
    assert {r.page_id: tuple(r)[1:5] for r in got} == {i: judged(u) for i, u in urls.items()}
    assert {r.verdict for r in got} == {"allow", "block"}


def test_personal_data_digests(spark):
    rows = Q.personal_data(spark, ODD).collect()
    assert len(rows) == spark.read.parquet(f"{ODD}/documents.parquet").count()
    for r in rows:
        kinds = [s.split(":")[0] for s in r.spans.split(",") if s]
        assert len(kinds) == r.n_email + r.n_ip + r.n_card + r.n_phone + r.n_added
        if not r.n_added:
            assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()


def test_vector_codes_share_one_digest(spark):
    rows = Q.vector_codes(spark, ODD).collect()
    assert len({r.codebooks_sha256 for r in rows}) == 1 and all(re.fullmatch("(0[0-9a-f]){8}", r.code) for r in rows)


def test_archived_pages(spark, tmp_path):
    page = "<p>" + "x" * 120
    nested = f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n\r\n{page}WARC/1.1\r\n"
    htmls = [None, "", "short", "short", page, page, page, nested, nested, "é" * 60, "WARC/1.1\r\n"] + [f"{nested}{i}" for i in range(30)]
    rows = [(i, f"http://a.net/{i}", h, "clash", 1) for i, h in enumerate(htmls)]
    schema = "page_id long, url string, html string, file string, row int"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    expected = {}
    for i, html in enumerate(htmls):
        data = (html or "").encode()
        first = htmls.index(html) if len(data) >= 100 else i
        expected[i] = (len(data), hashlib.sha256(data).hexdigest(), "response" if first == i else "revisit", None if first == i else first)
    assert {r.page_id: tuple(r)[1:5] for r in Q.archived_pages(spark, str(tmp_path)).collect()} == expected

    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert Q.archived_pages(spark, f"{tmp_path}/none").count() == 0
