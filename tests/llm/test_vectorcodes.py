"""Vector codes against plain k-means over all points."""

import hashlib

import numpy as np

from emberpanel.llm import vectorcodes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors, parts=16, entries=64, rounds=2):
    points = np.floor(256 * np.array(vectors, float)).astype(np.int64)
    codes, error, books = [], 0, []
    for part in np.split(points, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            nearest = ((part[:, None] - book[None]) ** 2).sum(axis=2).argmin(axis=1)
            for e in np.unique(nearest) if turn < rounds else []:
                book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest)
        error = error + ((part - book[nearest]) ** 2).sum(axis=1)
        books.append(book)
    return np.array(codes).T.astype(np.uint8), error, np.array(books)


def test_codes_equal_plain_k_means(spark, monkeypatch):
    monkeypatch.setattr(vectorcodes, "SALTS", 3)
    draw = np.random.default_rng(4)
    middle = draw.normal(size=(9, 32))
    vectors = [(middle[i % 9] + draw.normal(size=32) * 0.2).astype(np.float32).tolist() for i in range(700)]
    vectors += [vectors[3]] * 60 + [[0.0] * 32] * 40  # repeated vectors and ties
    rows = [(i, v, None if i % 5 == 0 else i % 3, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x"), (901, [float("nan")] + [0.0] * 31, 1, "x"), (902, [float("inf")] + [0.0] * 31, 1, "x"),
           (903, [None] + [0.0] * 31, 1, "x"), (904, [1.0], 1, "x"), (905, [], 1, "x")]
    codes, books = vectorcodes.compress_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5))
    got = {r.vec_id: r for r in vectorcodes.with_label_error(codes).collect()}
    expected, error, expected_books = plain_codes(vectors)
    assert set(got) == set(range(len(vectors))) and (books == expected_books).all()
    assert [got[i].code for i in range(len(vectors))] == [row.tobytes().hex() for row in expected]
    assert [got[i].error for i in range(len(vectors))] == error.tolist()
    for label in (None, 0, 1, 2):
        same = [i for i, _, own, _ in rows if own == label]
        assert {got[i].label_error for i in same} == {int(error[same].sum())}


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(5, [1.0] * 16, 1, "x"), (2, [2.0] * 16, 1, "x"), (2, [2.0] * 16, None, "x")], SCHEMA)
    codes, books = vectorcodes.compress_vectors(few)
    assert books.shape == (16, 3, 1) and {r.error for r in codes.collect()} == {0}
    codes, books = vectorcodes.compress_vectors(few.limit(0))
    assert books is None and vectorcodes.with_label_error(codes).count() == 0
    assert vectorcodes.codebooks_digest(None) == hashlib.sha256(b"").hexdigest()
