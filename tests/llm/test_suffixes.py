"""Removal of repeated byte strings against a search with all strings in memory."""

import random

import numpy as np

from emberpanel.llm import suffixes


def brute_removal(rows, length=50):
    """doc_id -> bytes left, bytes removed, removed runs."""
    first, found = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first.setdefault(data[i : i + length], doc_id) < doc_id:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        found[doc_id] = bytes(b for b, x in zip(data, gone) if not x), sum(gone), runs
    return found


def test_removal_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "BLOCK", 500)
    draw = random.Random(1)
    passages = ["".join(draw.choice("ab cé\0") for _ in range(200)) for _ in range(6)]
    rows = [(i, "".join(draw.choice(passages)[draw.randrange(90) :][: draw.randrange(140)] for _ in range(draw.randrange(8))))
            for i in range(200)]
    rows += [(400, "a" * 3000), (401, "b" + "a" * 700), (402, None), (403, ""), (404, "xy" * 500), (405, "yx" * 300), (406, "é" * 25)]
    rows += [(500 + i, text) for i, text in rows[:40] + rows[-7:]]  # exact copies
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, keys string").repartition(7)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in suffixes.remove_repeated_bytes(docs).collect()}
    assert got == brute_removal(rows)


def test_repeated_and_missing_ids(spark):
    a, b = "first text " * 9, "".join(chr(97 + i * i % 26) for i in range(90))
    rows = [(1, a), (1, b), (1, a), (2, a), (None, b), (3, b + "!")]
    got = sorted((str(r.doc_id), r.n_bytes, r.n_removed)
                 for r in suffixes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [("1", 90, 0), ("1", 99, 0), ("1", 99, 0), ("2", 99, 99), ("3", 91, 90), ("None", 90, 0)]
    assert suffixes.remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_longest_previous_factors():
    texts = [b"abracadabra", b"cadabrac", b"abra", b"zabracad"]
    data, at = b"".join(texts), np.cumsum([0, *map(len, texts)])
    text = np.repeat(np.arange(4), np.diff(at))
    starts = np.array([i for i in range(len(data)) if i + 4 <= at[text[i] + 1]])
    factor, again = suffixes.longest_previous_factors(np.frombuffer(data, np.uint8), starts, text[starts], text[starts], 4)
    earlier = [any(data[i : i + 4] in t for t in texts[: text[i]]) for i in starts]
    assert (factor == np.where(earlier, 4, 0)).all()
    assert starts[again].tolist() == [7]  # the second "abra" of the first text
