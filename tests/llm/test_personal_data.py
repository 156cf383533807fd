"""Personal data against plain regular expressions, and rewritten forms; all names and numbers are made up for the test."""

import random
import re

import pytest

from starloom.llm.personal_data import KINDS, clear_of, find_personal_data, fit_spans, learn_spans, passes_checksum, pattern_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORDS = "the quick onion runs over a lazy é door and then, slowly. Back".split()
SCHEMA = "doc_id long, text string, id string, spans int, kind int, start int"


def plain(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": all(int(n) <= 255 for n in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and passes_checksum(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((m.start(), m.end(), KINDS.index(kind)))
    return sorted(found, key=lambda s: (s[0], s[2]))


def card(draw):
    digits = "4" + "".join(draw.choices("0123456789", k=14))
    return next(digits + d for d in "0123456789" if passes_checksum(digits + d))


def letter(draw):
    """A text with one piece of each kind."""
    pieces = [
        f"{draw.choice(['ann', 'bo.li', 'cy'])}{draw.randint(1, 99)}@mail{draw.randint(1, 9)}.example.com",
        ".".join(str(draw.randint(0, 255)) for _ in range(4)),
        card(draw),
        f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}",
    ]
    draw.shuffle(pieces)
    return " ".join(w for p in pieces for w in [*draw.choices(WORDS, k=8), p, *draw.choices(WORDS, k=8)])


@pytest.fixture(scope="module")
def letters():
    draw = random.Random(3)
    return [letter(draw) for _ in range(60)]


def test_checksum():
    assert passes_checksum("4111111111111111") and not passes_checksum("4111111111111112")


def test_patterns_equal_plain_expressions(letters):
    draw = random.Random(8)
    noise = ["".join(draw.choices("ab1 2.9@+-(", k=draw.randint(0, 40))) for _ in range(20_000)]
    odd = ["a@b@c.de", "@x.y", "1.2.3.4.5.6.7.8", "001.002.003.004", "256.1.1.1", "+1 2", "1 - 2", "é" * 9 + "x@y.zé"]
    for text in [*letters, *noise, *odd]:
        assert pattern_spans(text) == plain(text), text


def test_very_long_texts_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "@" * 300_000, "+1" * 150_000, "a@b" * 100_000, "1.2." * 80_000 + "x"):
        assert len(pattern_spans(text)) <= len(text) // 6


def test_added_spans_keep_clear_of_known_ones():
    known = [(0, 50, 0), (10, 12, 1), (60, 70, 2)]
    assert clear_of(known, [(20, 30, 1), (50, 60, 1), (55, 61, 1), (69, 80, 1), (70, 80, 1)]) == [(50, 60, 1), (70, 80, 1)]


def test_rewritten_forms_are_found(spark, letters):
    cases = {
        "please write to bo.li [at] example [dot] com about it": "bo.li [at] example [dot] com",
        "ring the office (974) 555-3436 before noon": "(974) 555-3436",
        "the host 10[.]2[.]33[.]4 went away": "10[.]2[.]33[.]4",
        "paid with 4111.1111.1111.1111 yesterday": "4111.1111.1111.1111",
        "made on 2024-05-17 08:05:09 by hand": None,
        "order 4111.1111.1111.1112 went out": None,
        "version 10.2.3 and 1,234,567.89 in all": None,
        None: None,
        "": None,
    }
    odd = [(1000 + i, text) for i, text in enumerate(cases)] + [(None, "no id, bo@li.org"), (None, "no id, bo@li.org"), (7, "x " * 200_000)]
    table = spark.createDataFrame([(i, t, "x", 1, 2, 3) for i, t in [*enumerate(letters, 2000), *odd]], SCHEMA)
    rows = find_personal_data(table).collect()
    assert len(rows) == len(letters) + len(odd)
    found = {r.doc_id: r.spans for r in rows}
    for i, text in enumerate(cases):
        assert [text[s.start : s.end] for s in found[1000 + i]] == ([cases[text]] if cases[text] else []), text
        assert not any(s.usual for s in found[1000 + i])
    assert found[7] == [] and len(found[None]) == 1
    for i, text in enumerate(letters, 2000):
        assert [(s.start, s.end, KINDS.index(s.kind)) for s in found[i] if s.usual] == plain(text)


def test_no_examples_add_no_spans(spark):
    assert learn_spans([]).weights == {} and fit_spans([("12345678901", [])]).weights == {}
    table = spark.createDataFrame([(1, "only words", "x", 1, 2, 3), (2, "call 974-555-3436", "x", 1, 2, 3)], SCHEMA)
    assert [r.spans for r in find_personal_data(table).collect()] == [[], []]
    assert find_personal_data(table.limit(0)).count() == 0
