"""The filter audit against applying the filters one after the other; all texts are made up for the test."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import pytest

from starloom.llm.filter_audit import audit_filters, fair_shares, text_filters

WORDS = [f"w{i}" for i in range(80)]
TEXTS = [
    None, "", " \n", "short", "short", "SHORT", " ".join(WORDS), " ".join(WORDS), " ".join(WORDS) + " #", "a b " * 60, "A B " * 60,
    "x" * 50_000, "na " * 30_000, "É" * 60, "one word " + " ".join(WORDS), " ".join(WORDS[:49]), " ".join(WORDS[:50]), "50%",
]
SCHEMA = "doc_id long, text string, source string, id string, part int, failed int, n int"


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }


def applied_in_turn(docs, labels):
    first, parts = {}, defaultdict(list)
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source in docs:
        failed = {f for f, yes in fails(text or "").items() if yes} | ({"E"} if first[text or ""] < i else set())
        parts[source or ""].append((failed, *labels.get(i, (0, 0))))
    for part, found in parts.items():
        rows, share = [], Counter()
        for order in permutations("ABCDE"):
            left = found
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                share[f] += len(removed)
                redundant = sum(f in d[0] for d in found) - len(removed)
                only = sum(d[0] == {f} for d in found)
                good, toxic = sum(d[1] == 1 for d in removed), sum(d[2] == 1 for d in removed)
                rows.append((part, "".join(order), step, len(left), len(removed), redundant, only, good, toxic, f))
        yield from ((*row[:-1], share[row[-1]]) for row in rows)


def test_audit_equals_filters_applied_in_turn(spark):
    docs = [(i, TEXTS[i % len(TEXTS)], ["a", "b", None, ""][i % 4]) for i in range(70)]
    labels = {i: (i % 3, i % 2) for i in range(0, 70, 3)}
    table = spark.createDataFrame([(*d, "x", 1, 2, 3) for d in docs], SCHEMA)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] * 2 + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    got = audit_filters(table, marks, text_filters())
    assert sorted(tuple(r) for r in got.collect()) == sorted(applied_in_turn(docs, labels))
    assert audit_filters(table.limit(0), marks, text_filters()).count() == 0


def test_rows_without_ids_and_repeated_rows(spark):
    docs = [(None, "same"), (None, "same"), (5, "same"), (5, "same"), (6, None), (None, None)]
    table = spark.createDataFrame([(*d, "s", "x", 1, 2, 3) for d in docs], SCHEMA)
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = audit_filters(table, marks, {}).collect()
    assert [(r.filter_order, r.kept, r.removed, r.shapley) for r in got] == [("E", 2, 4, 4)]


@pytest.mark.parametrize("players", [1, 2, 3, 5])
def test_fair_shares_average_over_all_orders(players):
    value = [Fraction(7 * s * s % 31) if s else Fraction(0) for s in range(1 << players)]
    want = [0] * players
    for order in permutations(range(players)):
        seen = 0
        for p in order:
            want[p] += value[seen | 1 << p] - value[seen]
            seen |= 1 << p
    assert [sum(c * v for c, v in zip(row, value, strict=True)) for row in fair_shares(players)] == want
