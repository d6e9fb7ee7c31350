"""Spelling variants against a search over all pairs of words."""

import random
from collections import Counter

from emberpanel.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_variants(counts, least_letters=6, least_count=5, factor=5):
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = {w: sorted((-m, o) for o, m in words.items() if one_edit(w, o)) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= factor * n else None for w, n in words.items()}
    rows = {}
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (form[word], root, n, len(near[word]), words.get(form[word]))
    return rows


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TILE", 64)
    draw = random.Random(8)
    counts = Counter({"banana" * 400: 6, "banana" * 399 + "banan": 40, "short": 90, "aaaaaa": 7, "aaaaaaa": 35, "aaaaaaaa": 180})
    for _ in range(60):
        word = "".join(draw.choice("abcéÿno") for _ in range(draw.randrange(5, 10)))
        counts[word] += draw.choice((4, 30, 200))
        for _ in range(6):
            i = draw.randrange(len(word))
            counts[word[:i] + draw.choice(["", "x", "é", word[i] * 2]) + word[i + 1 :]] += draw.choice((4, 5, 6, 31))
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x")] * 9
    draw.shuffle(rows)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n)
           for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, near string")).collect()}
    expected = brute_variants(counts)
    assert got == expected
    assert got["aaaaaa"][1] == "aaaaaaaa" and sum(form is not None for form, *_ in got.values()) > 20


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Über-GROSS naïve×2, a_b"), (2, None), (3, ""), (4, "日本 x")], "doc_id long, text string")
    got = [(r.doc_id, r.word) for r in spelling.document_words(docs).collect()]
    assert sorted(got) == sorted([(1, "Über"), (1, "gross"), (1, "naïve×"), (1, "a"), (1, "b"), (4, "x")])
    assert spelling.spelling_variants(spelling.document_words(docs)).count() == 0
