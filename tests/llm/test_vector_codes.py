"""Vector codes against plain Lloyd rounds that compare every part with every entry."""

import hashlib

import numpy as np
import pytest

from starloom.llm.vector_codes import BLOCK, assign, codebook_digest, compress_vectors, grow, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, code int, error int, same int"


def plain(rows, parts, entries, rounds):
    """Codes and errors by id, and the final codebooks, of vectors with equal lengths and distinct ids."""
    rows = sorted((i, v) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    ids = [i for i, _ in rows]
    cut = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 4096).astype(np.int64).reshape(len(rows), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()

    def nearest():
        squared = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        return squared.argmin(axis=2), squared.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                won = cut[codes[:, p] == e, p]
                if len(won):
                    books[p, e] = won.sum(axis=0) // len(won)
    codes, error = nearest()
    return {i: ("".join(f"{c:02x}" for c in k), int(x)) for i, k, x in zip(ids, codes, error, strict=True)}, books


def clustered(count, length, seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 0.3, (12, length))
    return (centres[draw.integers(0, 12, count)] + draw.normal(0, 0.02, (count, length))).astype(np.float32)


@pytest.mark.parametrize("seed, spread", [(1, 50), (2, 3), (3, 4000)])
def test_trees_find_the_nearest_entry(seed, spread):
    draw = np.random.default_rng(seed)
    for count in (1, 15, 16, 33, 1000):
        parts = draw.integers(-spread, spread, (2, count, 4))
        parts[:, count // 2 :] = parts[:, :1]  # many equal parts
        book = np.concatenate([draw.integers(-spread, spread, (9, 4)), parts[0, :1], parts[0, :1]])  # and equal entries
        forest = grow(parts)
        for p in range(2):
            nearest, added = assign(forest, p, book)
            want = ((parts[p][forest.places[p]][:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            assert (nearest == want).all()
            sums, counts = np.zeros_like(book), np.zeros(len(book), np.int64)
            for won, values, number in added:
                np.add.at(sums, won, values)
                np.add.at(counts, won, number)
            assert counts.sum() == count and (counts == np.bincount(want, minlength=len(book))).all()
            assert (sums == np.array([parts[p][forest.places[p]][want == e].sum(axis=0) for e in range(len(book))])).all()


def test_codes_match_plain_rounds(spark):
    vectors = clustered(BLOCK + 900, 16, 5)
    data = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    data += [(9001, None), (9002, [None] * 16), (9003, [float("nan")] * 16), (9004, [float("inf")] + [0.0] * 15), (-3, [0.5] * 16)]
    table = spark.createDataFrame([(i, v, i % 3 or None, "x", 1, 2, 3) for i, v in data], SCHEMA)
    coded, books = compress_vectors(table.repartition(5), parts=4, entries=16, rounds=6)
    want, want_books = plain(data, 4, 16, 6)
    rows = with_label_errors(coded).collect()
    assert {r.vec_id: (r.code, r.error) for r in rows} == want and len(rows) == len(want)
    assert (np.array(books) == want_books).all()
    for label in (None, 1, 2):
        assert {r.label_error for r in rows if r.label == label} == {sum(r.error for r in rows if r.label == label)}
    assert codebook_digest([[[1, -2], [3, 4]]]) == hashlib.sha256(b"1,-2,3,4").hexdigest()


def test_odd_vectors(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0
    data = [(None, [1.0, 2.0, 3.0], None), (4, [1.0], 1), (4, [1.0], 1), (5, [], 2), (6, [3e38, -3e38, 1.0], 2)]
    coded, books = compress_vectors(spark.createDataFrame([(*d, "x", 1, 2, 3) for d in data], SCHEMA), parts=2, rounds=2)
    assert len(books) == 2 and len(books[0]) == 5 and len(books[0][0]) == 2
    rows = with_label_errors(coded).collect()
    assert len(rows) == 5 and all(r.error == 0 and r.label_error == 0 for r in rows)
    assert sorted(r.code for r in rows)[:2] == ["0000", "0000"]  # ties go to the lower entry
