"""Packing: an exact round trip of token ids, and cuts no dearer than those of an exhaustive search."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from emberpanel.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def price(cuts, prices, size):
    total, start = 0.0, 0
    for cut in cuts:
        length = cut - start
        assert 0 < length <= size
        total += (0 if length in (size, size // 2) else size - length) + prices.get(cut, packing.WORD_CUT)
        start = cut
    return total


def cheapest(places, prices, size):
    """Price of the best cuts: preferred places, and ends of full sequences that begin at one."""
    best = {0: 0.0}
    marks = set(places)
    hard = {0 + size} | {p + size for p in places}
    for at in range(1, places[-1] + 1):
        if at not in marks and at not in hard:
            continue
        ways = [v + (0 if at - i in (size, size // 2) else size - at + i) + prices[at] for i, v in best.items()
                if at - i <= size] if at in marks else [best[i] + packing.WORD_CUT for i in (at - size,) if i in best and (i in marks or i == 0)]
        if ways:
            best[at] = min(ways)
    return best.get(places[-1])


def test_cuts_are_the_cheapest():
    rnd = random.Random(4)
    for _ in range(400):
        size = 16
        places = sorted(rnd.sample(range(1, 200), rnd.randrange(20, 60)))
        if max(b - a for a, b in zip([0, *places], places)) > size:
            continue
        prices = {p: rnd.choice([0.0, packing.SENTENCE_CUT]) for p in places}
        cuts = packing.choose_cuts(places, [prices[p] for p in places], size)
        assert cuts[-1] == places[-1]
        assert price(cuts, prices, size) == cheapest(places, prices, size)


def test_long_stretches_without_preferred_cuts():
    for places in ([5000], [3, 5000, 5001], [1024], [1025], [1, 2049]):
        cuts = packing.choose_cuts(places, [0.0] * len(places))
        assert cuts[-1] == places[-1] and max(b - a for a, b in zip([0, *cuts], cuts)) <= packing.SEQUENCE


def test_ids_equal_the_tokenizer():
    import pyarrow as pa

    tokenizer, encoder, rnd = Tokenizer.from_file(PATH), packing.TextEncoder(PATH), random.Random(2)
    parts = [" ", " ", "a", "bc", "\n", " ", "é", "'s", "1", "!", " ", "\t", "😀", "<|endoftext|>"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(14))) for _ in range(3000)]
    ids, at = encoder.ids(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_round_trip(spark):
    rnd = random.Random(7)
    words = ["alpha", "beta.", "gamma", "delta!", "x1", "é"]
    rows = [(i, " ".join(rnd.choice(words) for _ in range(rnd.choice([0, 3, 50, 900]))), "x") for i in range(90)]
    rows += [(200, None, None), (201, "long " * 9000, None), (200, "twice", None), (None, "no id", None)]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)).collect()
    tokenizer = Tokenizer.from_file(PATH)
    whole = sorted((repr(i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END]) for i, t, _ in rows)
    pieces, sequences = {}, {}
    for r in got:
        assert r.length * 4 == len(r.ids)
        pieces.setdefault((repr(r.doc_id), r.doc_tokens), []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted((k[0], [x for _, ids in sorted(v) for x in ids]) for k, v in pieces.items()) == whole
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= packing.SEQUENCE
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
