"""Spelling variants: frequent words one edit apart, each led back to its most common form.

1. Words are counted; those that are long and frequent enough go on.
2. An edit changes the counts of at most two letters, so letters are dealt into ``CLASSES`` classes, and two words
   one edit apart agree in the counts of all but two classes. Each choice of the other classes is a block key.
3. Within a block, words are sorted by length. Products of letter-count matrices (Gram matrices) give the squared
   distances between whole runs of words at once. One edit makes it two at most, in equal or adjacent lengths.
4. The pairs left are compared letter by letter.

A block key holds only words that are alike in most of their letters, so blocks stay a small part of the
vocabulary, and a word travels once per key, however common it is.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberpanel.llm.wordhash import mix
from emberpanel.sources.stages import WorkTables

# Words are runs of these letters, A to Z and the Latin-1 block from U+00C0 to U+00FF.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Letters fall into columns by code point. Two letters in one column can only bring words closer.
COLUMNS, CLASSES = 64, 5
KEYS = np.array([[c in kept for c in range(CLASSES)] for kept in combinations(range(CLASSES), CLASSES - 2)])
# Rows and columns of one Gram matrix; rows that one task compares.
TILE, GROUP_ROWS = 1_024, 150_000


def document_words(docs: DataFrame) -> DataFrame:
    """doc_id, word: every run of letters in every text, A to Z in lower case. Null texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", UPPER, LOWER))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word starts in them."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)])


def _letter_counts(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    place = np.repeat(np.arange(len(at) - 1), np.diff(at)) * COLUMNS + codes % COLUMNS
    return np.bincount(place, minlength=(len(at) - 1) * COLUMNS).reshape(-1, COLUMNS)


def _class_marks(counts: np.ndarray) -> np.ndarray:
    """One number per word and letter class that stands for the counts of its letters."""
    weights = mix(np.arange(1, COLUMNS + 1, dtype=np.uint64))
    return np.stack([(counts[:, c::CLASSES].astype(np.uint64) * weights[c::CLASSES]).sum(axis=1) for c in range(CLASSES)], axis=1)


def _key_rows(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, GROUP_ROWS):
            part = batch.slice(start, GROUP_ROWS)
            marks = _class_marks(_letter_counts(*_letters(part.column("word"))))
            for number, kept in enumerate(KEYS):
                key = np.full(part.num_rows, number, np.uint64)
                for c in np.flatnonzero(kept):
                    key = mix(key ^ marks[:, c]) + np.uint64(c)
                yield pa.record_batch(
                    [pa.array(key.view(np.int64)), pa.array(np.full(part.num_rows, number), pa.int32()), part.column("word"), part.column("n")],
                    ["key", "number", "word", "n"])


def _agreement(codes: np.ndarray, a: np.ndarray, b: np.ndarray, shortest: np.ndarray, step: int) -> np.ndarray:
    """How many letters in a row are equal from positions ``a`` and ``b`` on, forwards (1) or backwards (-1)."""
    same, left, k = np.zeros(len(a), np.int64), np.arange(len(a)), 0
    while len(left):
        left = left[shortest[left] > k]
        left = left[codes[a[left] + step * k] == codes[b[left] + step * k]]
        same[left] += 1
        k += 1
    return same


def one_edit_pairs(words: pa.Array, keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of distinct words with one key that differ by one inserted, deleted or replaced letter.

    A pair that shares several keys is found under the first of them only.
    """
    codes, at = _letters(words)
    length = np.diff(at)
    order = np.lexsort((length, keys))
    keys, length, start = keys[order], length[order], at[:-1][order]
    counts = _letter_counts(codes, at)[order]
    marks, numbers = _class_marks(counts), numbers[order]
    counts = counts.astype(np.float32)
    norms = (counts**2).sum(axis=1)
    block_end = np.searchsorted(keys, keys, "right")
    left, right = [], []
    for i in range(0, len(keys), TILE):
        rows = slice(i, min(i + TILE, len(keys)))
        for j in range(i, int(block_end[rows.stop - 1]), TILE):
            columns = slice(j, min(j + TILE, len(keys)))
            distance = norms[rows, None] + norms[None, columns] - 2 * (counts[rows] @ counts[columns].T)
            a, b = np.nonzero(distance <= 2)
            a, b = a + i, b + j
            near = (a < b) & (keys[a] == keys[b]) & (length[b] - length[a] <= 1)
            a, b = a[near], b[near]
            first = ((marks[a] == marks[b]).astype(np.int8) @ KEYS.T.astype(np.int8) == CLASSES - 2).argmax(axis=1)
            own = first == numbers[a]
            left.append(a[own])
            right.append(b[own])
    a, b = (np.concatenate(side) if side else np.zeros(0, np.int64) for side in (left, right))
    same = _agreement(codes, start[a], start[b], length[a], 1)
    same += _agreement(codes, start[a] + length[a] - 1, start[b] + length[b] - 1, length[a], -1)
    close = same >= length[a] - (length[a] == length[b])
    return order[a[close]], order[b[close]]


def _near_words(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    word, n = (pa.concat_arrays(table.column(c).chunks) for c in ("word", "n"))
    a, b = one_edit_pairs(word, table.column("key").to_numpy(), table.column("number").to_numpy())
    one, other = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
    return pa.table({"word": word.take(one), "near": word.take(other), "near_n": n.take(other)})


def _roots(forms: DataFrame, work: WorkTables) -> DataFrame:
    """word, root: the last form reached from each word. Every round doubles how far the forms are followed."""
    up, turn = work.save(forms.select("word", F.col("form").alias("root")), "forms-0"), 0
    while True:
        turn += 1
        next_up = up.select(F.col("word").alias("root"), F.col("root").alias("further"))
        farther = work.save(up.join(next_up, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"forms-{turn}")
        moved = not farther.where("moved").isEmpty()
        up = farther.select("word", "root")
        if not moved:
            return up


def spelling_variants(words: DataFrame, least_letters: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """word, form, root, n, n_near, form_n for every word with enough letters that occurs often enough.

    ``words`` has one row per occurrence in column ``word``; null words are left out, other columns are ignored. Words are compared as
    they are. Two words are near when one letter is inserted, deleted or replaced. ``form`` is the near word
    with the most occurrences (ties: the first in code-point order), if it has at least ``factor`` times as many as
    the word, else null; ``form_n`` is how many it has. ``root`` is the last word that the forms lead to, the word
    itself without a form. ``factor`` must be above 1, so that forms never lead in a circle.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1")
    work = WorkTables(words.sparkSession, "spelling-variants")
    counted = work.save(
        words.where(F.col("word").isNotNull()).groupBy("word").agg(F.count("*").alias("n"))
        .where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    groups = 1 + counted.count() * len(KEYS) // GROUP_ROWS
    near = (
        counted.mapInArrow(_key_rows, "key long, number int, word string, n long")
        .groupBy(F.pmod("key", F.lit(groups))).applyInArrow(_near_words, "word string, near string, near_n long")
        .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("top"))
    )
    common = -F.col("top.order") >= factor * F.col("n")
    found = work.save(counted.join(near, "word", "left").select(
        "word", F.when(common, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("top.order")).alias("form_n")), "found")
    roots = _roots(found.where("form is not null"), work)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
