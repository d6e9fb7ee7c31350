"""Passages that repeat across documents, removed from all but the first document.

A window is ``window`` consecutive words. A word goes when some window over it also starts in a
document with a smaller id. Hashing every window of a corpus would shuffle far more than the
corpus, so the search runs in two steps:

* Difference-cover anchors. Only windows of ``window - period + 1`` words that start at a cover
  position (modulo ``period``, counted from the start of their document) are hashed. For any two
  offsets there is a shift below ``period`` that takes both to cover positions, so two documents
  that share a whole window share an aligned anchor inside it.
* Extension. Only around shared anchors are all whole windows hashed (128 bits) and given to the
  smallest document that holds them.

Each task settles what it can by itself. Of several documents with one key it sends on the smallest
only; the others' rows are settled and travel under a key of their own. Of several places with one key
in one document it sends on the first, and finds the others again when it has the text before it. So
neither a passage in a third of all documents nor a text of one repeated word puts more rows on a key
than there are slices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberpanel.llm import wordhash as wh

# A perfect difference set: every residue modulo 31 is a difference of two of these.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
# Text bytes among which a task looks for common keys before it sends rows on.
COMBINE_BYTES = 1 << 23


def _starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every word at which a window of ``length`` fits into its text, and that text's index."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    skipped = np.cumsum(counts) - counts
    return np.arange(len(text)) - skipped[text] + bounds[:-1][text], text


def _settle(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows to send on (the first for each key and id), whether another id shares their key, and whether a smaller one does."""
    order = np.lexsort((ids, keys))  # stable: places stay in order
    k, d = keys[order], ids[order]
    new_key = np.concatenate([[True], k[1:] != k[:-1]])[: len(k)]
    new_row = new_key | np.concatenate([[True], d[1:] != d[:-1]])[: len(k)]
    first = np.flatnonzero(new_key)
    last = np.append(first[1:], len(k))[: len(first)] - 1
    group = (np.cumsum(new_key) - 1)[new_row]
    return order[new_row], (d[first] != d[last])[group], d[new_row] != d[first][group]


def _own_keys(keys: np.ndarray, ids: np.ndarray, places: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Keys with the rows marked ``own`` moved to a key that no other row has."""
    alone = wh.mix(wh.mix(ids.astype(np.uint64)) + places.astype(np.uint64))
    return np.where(own, alone, keys)


def _anchors(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text and key of the windows at cover positions of every text that has room for a whole window."""
    on_cover = np.zeros(PERIOD, bool)
    on_cover[list(COVER)] = True
    length = window - PERIOD + 1
    starts, text = _starts(bounds, length)
    take = on_cover[(starts - bounds[:-1][text]) % PERIOD] & (np.diff(bounds)[text] >= window)
    starts, text = starts[take], text[take]
    return starts, text, wh.window_hashes(words, starts, length)


def _equal_places(part: pa.RecordBatch, bounds: np.ndarray, starts: np.ndarray, text: np.ndarray,
                  keys: np.ndarray) -> np.ndarray:
    """Which starts have the key of one of their own text's ``places``."""
    places = part.column("places")
    owner = np.repeat(np.arange(part.num_rows), places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    named = np.searchsorted(starts, places.flatten().to_numpy(zero_copy_only=False) + bounds[:-1][owner])
    marked = wh.mix(keys + text.astype(np.uint64))
    return np.isin(marked, marked[named])


def _anchor_rows(window: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in wh.slices(batches, max_bytes=COMBINE_BYTES):
            words, bounds = wh.words_of(part.column("text"))
            starts, text, keys = _anchors(words, bounds, window)
            ids, place = part.column("doc_id").to_numpy(zero_copy_only=False)[text], starts - bounds[:-1][text]
            sent, shared, later = _settle(keys, ids)
            keys, ids, place = keys[sent], ids[sent], place[sent]
            yield pa.record_batch(
                [pa.array(_own_keys(keys, ids, place, later).view(np.int64)), pa.array(ids, pa.int64()),
                 pa.array(place, pa.int32()), pa.array(shared)], ["key", "doc_id", "place", "settled"])

    return rows


def _window_rows(window: int):
    reach = PERIOD - 1  # how far before an anchor a whole window over it can start

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in wh.slices(batches, max_bytes=COMBINE_BYTES):
            part = part.filter(part.column("places").is_valid())
            if not part.num_rows:
                continue
            words, bounds = wh.words_of(part.column("text"))
            starts, text, keys = _anchors(words, bounds, window)
            anchors = _equal_places(part, bounds, starts, text, keys)
            anchors, text = starts[anchors], text[anchors]
            edge = np.zeros(len(words) + 1, np.int32)  # +1 where a stretch of starts begins, -1 after it
            np.add.at(edge, np.maximum(anchors - reach, bounds[:-1][text]), 1)
            np.add.at(edge, anchors + 1, -1)
            starts, text = _starts(bounds, window)
            take = np.cumsum(edge)[starts] > 0
            starts, text = starts[take], text[take]
            low, high = wh.window_hashes(words, starts, window, 1), wh.window_hashes(words, starts, window, 2)
            ids, place = part.column("doc_id").to_numpy(zero_copy_only=False)[text], starts - bounds[:-1][text]
            sent, _, later = _settle(low ^ wh.mix(high), ids)
            low, high, ids, place = low[sent], high[sent], ids[sent], place[sent]
            yield pa.record_batch(
                [pa.array(_own_keys(low, ids, place, later).view(np.int64)), pa.array(high.view(np.int64)),
                 pa.array(ids, pa.int64()), pa.array(place, pa.int32()), pa.array(later)],
                ["low", "high", "doc_id", "place", "settled"])

    return rows


def _cleaned_rows(window: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in wh.slices(batches):
            words, bounds = wh.words_of(part.column("text"))
            starts, text = _starts(bounds, window)
            gone = starts[_equal_places(part, bounds, starts, text, wh.window_hashes(words, starts, window))]
            edge = np.zeros(len(words) + 1, np.int32)
            np.add.at(edge, gone, 1)
            np.add.at(edge, gone + window, -1)
            keep = np.cumsum(edge[:-1]) == 0
            texts = [
                b" ".join(compress((t.as_py() or "").encode().split(), keep[a:b].tolist())).decode()  # ASCII white space only
                for t, a, b in zip(part.column("text"), bounds[:-1].tolist(), bounds[1:].tolist())]
            kept = np.concatenate([[0], np.cumsum(keep)])
            n_words = np.diff(bounds)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()),
                 pa.array(n_words - np.diff(kept[bounds]), pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return rows


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, text (kept words joined by one space), n_words, n_removed; one row per input row.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A null or blank text
    has no words. Of rows that repeat one ``doc_id`` none counts as earlier than the other. Rows
    without an id keep their text and take nothing from others.
    """
    if window < PERIOD + 5:
        raise ValueError(f"window must be at least {PERIOD + 5} words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where(F.col("doc_id").isNotNull())

    anchors = known.mapInArrow(_anchor_rows(window), "key long, doc_id long, place int, settled boolean")
    same_key = Window.partitionBy("key")
    shared = (
        anchors.withColumns({"first": F.min("doc_id").over(same_key), "last": F.max("doc_id").over(same_key)})
        .where(F.col("settled") | (F.col("first") != F.col("last")))
        .groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    )
    # Both joins below read the documents through one and the same exchange on doc_id.
    windows = (
        docs.join(shared, "doc_id", "left")
        .mapInArrow(_window_rows(window), "low long, high long, doc_id long, place int, settled boolean")
    )
    repeated = (
        windows.withColumn("first", F.min("doc_id").over(Window.partitionBy("low", "high")))
        .where(F.col("settled") | (F.col("doc_id") > F.col("first")))
        .groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    )
    return docs.join(repeated, "doc_id", "left").mapInArrow(
        _cleaned_rows(window), "doc_id long, text string, n_words long, n_removed long")


def repeated_passages_report(spark, data_dir: str) -> DataFrame:
    """The documents table with its repeated passages removed: word counts and a digest of what is left."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
