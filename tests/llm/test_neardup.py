"""Near-duplicate groups against brute-force set similarity on small made-up texts."""

import random

import numpy as np
import pyarrow as pa

from emberpanel.llm import neardup

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def brute_force(rows, percent=85):
    sets = {i: shingles(t) for i, t, _ in rows}
    label = {i: i for i in sets}
    ids = sorted(sets)
    pairs = [(a, b) for n, a in enumerate(ids) for b in ids[n + 1 :]
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i], label[i] == i) for i in ids}


def run(spark, rows, percent=85):
    got = neardup.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), percent).collect()
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got}


def edited(rnd, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rnd.randrange(len(words))] = f"n{rnd.randrange(10**6)}"
    return words


def made_up_rows(seed=3):
    rnd = random.Random(seed)
    rows, i = [], 0
    for _ in range(25):
        base = [f"v{rnd.randrange(3000)}" for _ in range(rnd.choice([4, 12, 60, 150, 400]))]
        for _ in range(rnd.choice([1, 2, 5, 14])):
            words = edited(rnd, base, rnd.randrange(0, 4))
            rows.append((i * 37 % 1009, " ".join(words).upper() if rnd.random() < 0.2 else " ".join(words), "x"))
            i += 1
    return rows + [(2000, None, None), (2001, "", None), (2002, " \n", None), (2003, "one", None), (2004, "One", None)]


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    assert run(spark, rows) == brute_force(rows)


def test_pairs_just_similar_enough_are_found_at_any_threshold(spark):
    for percent in (50, 70, 80, 85, 90, 100):
        bands, rows = neardup.band_layout(percent)
        assert (1 - (percent / 100) ** rows) ** bands < 1e-4 and bands * rows % 32 == 0
    assert neardup.band_layout(85) == (32, 8)
    # 900 pairs that share 80 to 81 % of their shingles: the last words differ.
    words = lambda name, n: [f"{name}{k}" for k in range(n)]
    rows = [(2 * i + end, " ".join(words(f"p{i}w", 84) + words(f"p{i}e{end}w", 10)), "x") for i in range(900) for end in (0, 1)]
    got = run(spark, rows, percent=80)
    assert all(got[2 * i + 1] == (90, 2 * i, False) for i in range(900))


def test_large_clusters_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_ROWS", 5)
    rows = made_up_rows(4)
    assert run(spark, rows) == brute_force(rows)


def test_empty_table_and_missing_id(spark):
    assert neardup.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"w{k}" for k in range(20))
    got = neardup.near_duplicate_groups(spark.createDataFrame([(None, text, None), (5, text, None)], SCHEMA)).collect()
    assert sorted((r.doc_id is None, r.component_id, r.kept) for r in got)[0] == (False, 5, True)
    assert all(r.kept for r in got)


def test_estimate_is_close_to_true_similarity():
    rnd = random.Random(1)
    base = [f"v{rnd.randrange(9000)}" for _ in range(600)]
    texts = [" ".join(edited(rnd, base, e)) for e in (0, 5, 15, 40)] + [" ".join(f"z{k}" for k in range(600))]
    batch = pa.record_batch([pa.array(range(5), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    out = next(iter(neardup._sketch_rows(5)([batch])))
    packed = np.frombuffer(b"".join(out.column("signature").to_pylist()), np.uint64).reshape(5, -1)
    estimate = neardup.estimated_similarity(packed, packed)
    sets = [shingles(t) for t in texts]
    true = np.array([[len(a & b) / len(a | b) for b in sets] for a in sets])
    assert np.abs(estimate - true).max() < neardup.MARGIN
