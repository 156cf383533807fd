"""Finding personal data: exact patterns, and a semi-Markov conditional random field for other ways to write the same.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual forms.  People also write ``name [at] host [dot] org``, leave out the
plus of a phone number, or set dots between the digits of a card.

The random field scores whole spans: how a candidate span looks, how many digits
it has, whether they pass the card checksum, what stands before and after.  A
text is cut into spans of personal data and single tokens outside of them, and
dynamic programming finds the best cut, so boundaries and kinds are chosen
together.  A span has at most ``LONGEST`` tokens, which bounds the work per token.

The field learns from the corpus itself: from spans that the patterns find in a
sample, from the same spans written in other ways, and from numbers that only
look alike.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
LONGEST = 24  # tokens of a span
AROUND = 30  # characters read on both sides of a place that may hold a span

Span = tuple[int, int, int]  # start, end, kind

# Possessive repeats and the look-behind keep every search linear in the length of the text.
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?+[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A place that may hold a span: an at sign in any form, seven digits close together, or four numbers.
_PLACE = re.compile(r"@|[\[({]\s?at\s?[\])}]|[0-9](?:[^\w\n]{0,3}[0-9]){6,}+|[0-9]+(?:[^\w\n]{1,3}[0-9]+){3,}+", re.I)
_SIGN = re.compile(r"@|[\[({](?=\s?at\s?[\])}])", re.I)
_TOKEN = re.compile(r"[^\W_]+|.", re.S)
_AT = re.compile(r"\s?[\[({]\s?at\s?[\])}]\s?", re.I)
_DOT = re.compile(r"\s?[\[({]\s?(?:dot|\.)\s?[\])}]\s?", re.I)
_WORDS = re.compile(r"[A-Za-z0-9-]+(?:[._%+]+[A-Za-z0-9-]+)*")


def passes_checksum(digits: str) -> bool:
    """The Luhn checksum of payment cards."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _is_address(numbers: list[str]) -> bool:
    return len(numbers) == 4 and all(re.fullmatch("[0-9]+", n) and len(n.lstrip("0")) <= 3 and int(n[-3:]) <= 255 for n in numbers)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """Personal data in its usual forms, by start and then kind; spans of different kinds may overlap.

    Of each kind, matches are taken from the left without overlap.  Addresses
    have numbers up to 255, cards 12 to 19 digits that pass the checksum, and
    phone numbers 9 to 15 digits.
    """
    found: list[Span] = []
    free = 0
    at = text.find("@")
    while at >= 0:
        host = _HOST.match(text, at + 1)
        name = at - len(text[free:at]) + len(text[free:at].rstrip(_NAME))
        free = at + 1
        if host and name < at:
            found.append((name, host.end(), 0))
            free = host.end()
        at = text.find("@", free)
    found += [(*m.span(), 1) for m in _IP.finditer(text) if _is_address(m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and passes_checksum(digits):
            found.append((*m.span(), 2))
    found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda span: (span[0], span[2]))


def places(text: str) -> list[tuple[int, int]]:
    """The parts of a text that may hold a span, with what stands around them."""
    found: list[tuple[int, int]] = []
    for m in _PLACE.finditer(text):
        start, end = max(0, m.start() - AROUND), min(len(text), m.end() + AROUND)
        if found and start <= found[-1][1]:
            start, _ = found.pop()
        found.append((start, end))
    return found


def _look(char: str) -> str:
    return "digit" if char.isdigit() else "letter" if char.isalpha() else "blank" if char.isspace() else char or "end"


def features(span: str, before: str, after: str) -> list[str]:
    """What a whole candidate span looks like, and the characters next to it."""
    plain = _DOT.sub(".", _AT.sub("@", span))
    digits = _digits(plain)
    shape = _WORDS.sub(lambda m: "w" if re.search("[A-Za-z]", m[0]) else "n", plain)
    numbers = re.split(r"[^0-9]+", plain)
    marks = "".join(sorted(set(re.sub(r"\w", "", plain))))
    groups = "-".join(str(min(len(n), 9)) for n in numbers[:6])
    check = 12 <= len(digits) <= 19 and not re.search(r"[^\W\d]", plain) and passes_checksum(digits)
    dotted = "dots" if "." in plain[plain.find("@") + 1 :] and "@" in plain else "none"
    return [
        "any",
        f"shape {shape[:12]}", f"host {shape[:3] == 'w@w'} {dotted}",
        f"digits {min(len(digits), 20)}",
        f"checksum {check} {marks}",
        f"address {_is_address(plain.split('.'))}",
        f"groups {groups} {marks}",
        f"first {_look(span[0])} after {_look(before)}",
        f"last {_look(span[-1])} before {_look(after)}",
        f"{shape[:3]} after {_look(before)}",
        f"{shape[-3:]} before {_look(after)}",
        f"letters {bool(re.search('[^\\W\\d]', plain))} {marks[:4]}",
    ]


def candidates(text: str) -> tuple[int, list[tuple[int, int]], list[tuple[int, int]]]:
    """The number of tokens of a text, its candidate spans in tokens by end, and the same in characters.

    Spans stay in their line, start with a letter, digit, plus or bracket, end with a letter or digit, and hold
    an at sign in any form or four digits.
    """
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    signs = {m.start() for m in _SIGN.finditer(text)}
    telling = [4 * (a in signs) + (b - a) * text[a:b].isdigit() for a, b in tokens]
    spans = []
    for i, (a, _) in enumerate(tokens):
        if text[a].isalnum() or text[a] in "+(":
            seen = 0
            for j in range(i, min(i + LONGEST, len(tokens))):
                char = text[tokens[j][0]]
                if char == "\n":
                    break
                seen += telling[j]
                if seen >= 4 and char.isalnum():
                    spans.append((j + 1, i))
    spans.sort()
    return len(tokens), [(i, j) for j, i in spans], [(tokens[i][0], tokens[j - 1][1]) for j, i in spans]


class SpanModel(NamedTuple):
    """Weights by feature and kind, and the weight of two spans without a token between them."""

    weights: dict[str, np.ndarray]
    touching: float

    def cut(self, text: str) -> list[Span]:
        """The spans of the best cut of a text."""
        count, spans, at = candidates(text)
        # The best score up to each token, and up to a span that ends there; what led to either.
        free, closed = [0.0] + [-np.inf] * count, [-np.inf] * (count + 1)
        came: list[tuple[int, int, int] | None] = [None] * (count + 1)
        k = 0
        for t in range(1, count + 1):
            while k < len(spans) and spans[k][1] == t:
                start, (a, b) = spans[k][0], at[k]
                scores = sum(self.weights.get(f, 0.0) for f in features(text[a:b], text[a - 1 : a], text[b : b + 1]))
                kind = int(np.argmax(scores))
                score = np.max(scores) + max(free[start], closed[start] + self.touching)
                if score > closed[t]:
                    closed[t], came[t] = float(score), (k, start, kind)
                k += 1
            free[t] = max(free[t - 1], closed[t - 1])
        found, t, inside = [], count, closed[count] > free[count]
        while t > 0:
            if inside:
                k, start, kind = came[t]
                found.append((*at[k], kind))
                inside = closed[start] + self.touching > free[start]
                t = start
            else:
                t -= 1
                inside = closed[t] > free[t]
        return found[::-1]


def fit_spans(examples: list[tuple[str, list[Span]]], steps: int = 40, rate: float = 0.4, decay: float = 1e-3) -> SpanModel:
    """Fit the field to texts and their true spans, by the likelihood of their cuts.

    Examples whose spans overlap, or are not among the candidates, are left out.
    """
    names: dict[str, int] = {}
    owner, first, last, described, truth, lengths = [], [], [], [], [], []
    for text, spans in examples:
        count, tokens, at = candidates(text)
        where = {span: i for i, span in enumerate(at)}
        if any((a, b) not in where for a, b, _ in spans) or any(x[1] > y[0] for x, y in zip(spans, spans[1:])):
            continue
        kinds = {where[a, b]: kind for a, b, kind in spans}
        for i, ((s, e), (a, b)) in enumerate(zip(tokens, at, strict=True)):
            owner.append(len(lengths))
            first.append(s)
            last.append(e)
            described.append([names.setdefault(f, len(names)) for f in features(text[a:b], text[a - 1 : a], text[b : b + 1])])
            truth.append(kinds.get(i, -1))
        lengths.append(count)
    if not lengths or max(truth, default=-1) < 0:
        return SpanModel({}, 0.0)

    owner, first, last, described, truth = (np.array(x) for x in (owner, first, last, described, truth))
    lengths, kinds = np.array(lengths), len(KINDS)
    order = np.argsort(last, kind="stable")
    owner, first, last, described, truth = (x[order] for x in (owner, first, last, described, truth))
    ends = np.searchsorted(last, np.arange(lengths.max() + 2))
    by_start = np.argsort(first, kind="stable")
    starts = np.searchsorted(first[by_start], np.arange(lengths.max() + 2))
    real = np.zeros((len(owner), kinds))
    real[truth >= 0, truth[truth >= 0]] = 1

    weights, size = np.zeros((len(names), kinds)), np.zeros((len(names), kinds))
    touching, texts = -2.0, len(lengths)
    for _ in range(steps):
        scores = weights[described].sum(axis=1)
        both = np.logaddexp.reduce(scores, axis=1)
        # free: all cuts up to a token, whose last token is outside; closed: those that end with a span.
        free, closed = np.full((2, texts, lengths.max() + 1), -np.inf)
        free[:, 0] = 0
        for t in range(1, lengths.max() + 1):
            free[:, t] = np.logaddexp(free[:, t - 1], closed[:, t - 1])
            i = slice(ends[t], ends[t + 1])
            before = np.logaddexp(free[owner[i], first[i]], closed[owner[i], first[i]] + touching)
            np.logaddexp.at(closed[:, t], owner[i], before + both[i])
        rows = np.arange(texts)
        total = np.logaddexp(free[rows, lengths], closed[rows, lengths])
        # The same from the end: what follows a token outside, and what follows a span.
        after_free, after_closed = np.full((2, texts, lengths.max() + 1), -np.inf)
        for t in range(lengths.max(), -1, -1):
            spans = np.full(texts, -np.inf)
            i = by_start[starts[t] : starts[t + 1]]
            np.logaddexp.at(spans, owner[i], both[i] + after_closed[owner[i], last[i]])
            token = after_free[:, t + 1] if t < lengths.max() else np.full(texts, -np.inf)
            done = np.where(lengths == t, 0.0, -np.inf)
            after_free[:, t] = np.logaddexp(done, np.logaddexp(token, spans))
            after_closed[:, t] = np.logaddexp(done, np.logaddexp(token, spans + touching))
        before = np.logaddexp(free[owner, first], closed[owner, first] + touching)
        chance = np.exp(before[:, None] + scores + after_closed[owner, last][:, None] - total[owner][:, None])
        missing = (real - chance)[:, None].repeat(described.shape[1], axis=1).reshape(-1, kinds)
        slope = np.stack([np.bincount(described.ravel(), missing[:, k], len(names)) for k in range(kinds)], axis=1) / texts
        slope -= decay * weights
        size += slope * slope
        weights += rate * slope / np.sqrt(size + 1e-12)
    return SpanModel({name: weights[i] for name, i in names.items()}, touching)


def _rewritten(kind: int, span: str, draw: random.Random) -> tuple[str, bool]:
    """Another way to write a span, and whether that is still personal data."""
    digits = _digits(span)
    if kind == 0:
        left, right = draw.choice(["[]", "()", "{}"])
        name, host = span.split("@")
        dot = draw.choice([".", f" {left}dot{right} ", f"{left}dot{right}"])
        return f"{name} {left}at{right} {host.replace('.', dot)}", True
    if kind == 1:
        return (span.replace(".", "[.]"), True) if draw.random() < 0.6 else (".".join(str(int(n) + 300) for n in span.split(".")), False)
    if kind == 2:
        if draw.random() < 0.5:
            digits = digits[:-1] + str((int(digits[-1]) + draw.randint(1, 9)) % 10)
        mark = draw.choice(["", ".", "/", "_"])
        return mark.join(digits[i : i + 4] for i in range(0, len(digits), 4)), passes_checksum(digits)
    area, local, rest = digits[-10:-7], digits[-7:-4], digits[-4:]
    return draw.choice([(f"({area}) {local}-{rest}", True), (f"{area}-{local}-{rest}", True), (f"{area}.{local}.{rest}", True), (f"{local}{rest}", False)])


def _lookalike(draw: random.Random) -> str:
    """A number that is no personal data: a date, a time, an amount, a version or an order number."""
    n = [draw.randint(10, 59) for _ in range(9)]
    return draw.choice([
        f"20{n[0]}-0{n[1] % 9 + 1}-{n[2] % 20 + 10} {n[3] % 14 + 10}:{n[4]}:{n[5]}", f"{n[0]},{n[1]}0,{n[2]}5.{n[3]}", f"{n[0]}/{n[1]}/20{n[2]}",
        f"v{n[0]}.{n[1]}.{n[2]}", f"#{n[0]}{n[1]}{n[2]}{n[3]}", f"{n[0]} {n[1]} {n[2]} {n[3]} {n[4]}", f"{n[0]}{n[1]}-{n[2]}{n[3]}-{n[4]}{n[5]}{n[6]}{n[7]}",
    ])


def learn_spans(texts: list[str], seed: int = 7) -> SpanModel:
    """Fit the field to the places of texts that may hold personal data, as they are and rewritten."""
    draw, examples = random.Random(seed), []
    for text in texts:
        known = pattern_spans(text)
        for start, end in places(text):
            if end - start > 10 * AROUND:
                continue
            inside = [(a - start, b - start, k) for a, b, k in known if start <= a and b <= end]
            examples.append((text[start:end], inside))
            if len(inside) == 1:
                (a, b, kind), place = inside[0], text[start:end]
                for _ in range(2):
                    other, still = _rewritten(kind, place[a:b], draw)
                    examples.append((place[:a] + other + place[b:], [(a, a + len(other), kind)] if still else []))
                examples.append((place[:a] + _lookalike(draw) + place[b:], []))
    return fit_spans(examples)


def clear_of(known: list[Span], more: list[Span]) -> list[Span]:
    """The spans of ``more`` that overlap none of the ``known`` ones, which are sorted by start."""
    starts, reach = [a for a, _, _ in known], list(accumulate((b for _, b, _ in known), max, initial=0))
    return [(a, b, k) for a, b, k in more if reach[bisect_left(starts, b)] <= a]


def _found(model: SpanModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = []
            for text in batch["text"]:
                text = text.as_py() or ""
                known = pattern_spans(text)
                more = []
                if model.weights:
                    for start, end in places(text):
                        more += [(a + start, b + start, k) for a, b, k in model.cut(text[start:end])]
                spans = [(*s, True) for s in known] + [(*s, False) for s in clear_of(known, more)]
                spans.sort(key=lambda s: (s[0], s[2], not s[3]))
                every.append([{"kind": KINDS[k], "start": a, "end": b, "usual": usual} for a, b, k, usual in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("usual", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(every, kind)], ["id", "spans"])

    return run


def find_personal_data(docs: DataFrame, sample: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The spans of personal data in every text: ``id_col, spans`` with a row per input row.

    A span has its ``kind``, its ``start`` and ``end`` in code points, the end
    exclusive, and ``usual``, true if a pattern found it.  Spans are ordered by
    start, then kind.  The others come from the random field and overlap none of
    the usual ones.  It learns from at most ``sample`` of the texts that hold an at
    sign, a plus before a digit, a dotted number or nine digits in a row; without
    any, only the patterns count.  Null counts as empty, and empty texts have no spans.
    Repeated rows get equal results.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    likely = rows.where(F.col("text").rlike(r"[0-9a-z]@[a-z]|\+[0-9]|[0-9]\.[0-9]|[0-9]{9}")).withColumn("rank", F.xxhash64("text"))
    # One text for each remainder of the rank, so tasks pass on few texts and the driver gets ``sample`` at most.
    picked = likely.groupBy(F.pmod("rank", F.lit(sample))).agg(F.min(F.struct("rank", "text")).alias("first")).select("first.*").collect()
    model = learn_spans([r.text for r in sorted(picked)])
    kind = docs.schema[id_col].dataType.simpleString()
    found = rows.mapInArrow(_found(model), f"id {kind}, spans array<struct<kind: string, start: bigint, end: bigint, usual: boolean>>")
    return found.withColumnRenamed("id", id_col)
