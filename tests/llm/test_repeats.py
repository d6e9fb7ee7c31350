"""Repeated-passage removal against a brute-force version on small made-up texts."""

import random

from emberpanel.llm.repeats import remove_repeated_passages

SCHEMA = "doc_id long, text string, places string"


def brute_force(rows, window):
    """Kept text and removed count per document, by comparing every window with every earlier document."""
    words = {i: (t or "").encode().split() for i, t, _ in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone))
    return out


def check(spark, rows, window=50):
    got = {r.doc_id: (r.text, r.n_words, r.n_removed)
           for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window).collect()}
    assert got == brute_force(rows, window)
    return got


def test_shared_passages_at_any_offset(spark):
    rnd = random.Random(5)
    word = lambda: rnd.choice("abcdefghijklmnopqrstuvwxyzéß") + str(rnd.randrange(400))
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 64, 90, 200)]
    rows = []
    for i in range(120):
        text = [word() for _ in range(rnd.randrange(0, 120))]
        for _ in range(rnd.randrange(0, 3)):
            at = rnd.randrange(0, len(text) + 1)
            text[at:at] = rnd.choice(passages)
        rows.append((i * 7 % 131, rnd.choice([" ", "\n", "  \t"]).join(text), "x"))
    got = check(spark, rows)
    assert any(gone for _, _, gone in got.values())


def test_copies_repeats_and_blank_texts(spark):
    long = " ".join(f"w{k}" for k in range(130))
    rows = [(9, long, None), (3, long, None), (4, "again " * 80, None), (5, "again " * 60, None),
            (6, None, None), (7, "", None), (8, " \n ", None), (10, " ".join(["nbsp"] * 70), None),
            (11, long.upper(), None)]
    got = check(spark, rows)
    assert got[3][2] == 0 and got[9] == ("", 130, 130)
    assert got[5][0] == "" and got[6] == ("", 0, 0)


def test_empty_table_and_missing_id(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"v{k}" for k in range(70))
    rows = [(None, text, None), (2, text, None)]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.n_removed for r in got) == [0, 0]
