"""Byte strings that repeat across documents, removed from all but the first document, by longest-previous-factor arrays.

In the sorted order of all suffixes, the longest match of a suffix with any earlier document lies at the nearest
suffix of a smaller document before it or after it. These previous and next smaller positions, with the least common
prefix on the way, give each position's longest previous factor. A byte goes when such a factor of ``length`` bytes or
more covers it.

A corpus is too large for one suffix array, so only strings that can match are sorted together:

1. Every window of ``length`` bytes names one anchor, the ``GRAM`` bytes in it with the smallest hash. Equal windows
   name equal anchors. Anchors that only one document has are dropped.
2. A run of windows with one shared anchor is cut out as a stretch. Each task builds the suffix array of its own
   stretches first and sends on only what no smaller document of the task holds, and that once per document. The
   anchor's own bytes stay behind, as its hash stands for them.
3. Stretches meet by anchor, and suffix arrays over them settle the rest.

Documents whose whole text a smaller document has are settled before all that: they lose every byte, and what they
could settle in others, the smaller document settles too.

So a passage in a third of all documents puts a few rows per task on one anchor, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberpanel.llm import wordhash as wh

GRAM = 20
BLOCK = 1 << 16
# Text bytes among which a task looks for matches before it sends anything on.
OWN_BYTES = 6_000_000
# 48 bits of a hash tell anchors apart; half a word finds a document's own ones again.
KEY_BITS, HALF = np.uint64(0xFFFFFFFFFFFF), np.uint64(0xFFFFFFFF)
_MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def window_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``length`` bytes, where its anchor starts and the anchor's hash."""
    total = max(0, len(data) - length + 1)
    place, key = np.empty(total, np.int64), np.empty(total, np.uint64)
    span = length - GRAM + 1
    for low in range(0, total, BLOCK):
        n = min(BLOCK, total - low)
        piece = data[low : low + n + length - 1].tobytes()
        eight = np.ndarray((len(piece) - 7,), "<u8", piece, strides=(1,)).copy()
        grams = n + span - 1
        hashes = eight[:grams] * _MIXERS[0] + eight[8 : 8 + grams] * _MIXERS[1] + eight[12 : 12 + grams] * _MIXERS[2]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MIXERS[0]
        # The lowest hash wins, ties by the first place, which is written into the lower bits.
        least, width = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(grams, dtype=np.uint64), 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:n], least[span - width : span - width + n])
        at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        place[low : low + n], key[low : low + n] = at + low, hashes[at] & KEY_BITS
    return place, key


def _nearest_smaller(owner: np.ndarray, common: np.ndarray, length: int) -> np.ndarray:
    """Common prefix with the nearest earlier entry of a smaller owner; 0 where it is below ``length``.

    ``common`` is the common prefix of each entry with the one before it. Entries that are not smaller are
    passed by following their own pointers, so each round doubles the distance.
    """
    at, common = np.arange(-1, len(owner) - 1), common.copy()
    left = np.flatnonzero(common >= length)
    while len(left):
        left = left[owner[at[left]] >= owner[left]]
        step = at[left]
        further, prefix = at[step], np.minimum(common[left], common[step])
        at[left], common[left] = further, prefix
        left = left[prefix >= length]
    return np.where(common >= length, common, 0)


def longest_previous_factors(data: np.ndarray, starts: np.ndarray, owner: np.ndarray, text: np.ndarray,
                             length: int) -> tuple[np.ndarray, np.ndarray]:
    """Longest match of each start with one of a smaller ``owner``, and whether its own ``text`` has an equal start before it.

    Matches are measured up to ``length`` bytes, shorter ones count as 0. ``starts`` ascend and leave room for ``length`` bytes.
    """
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    suffixes = np.ndarray((len(data) - length + 1,), f"S{length}", data.tobytes(), strides=(1,))[starts]
    order = np.argsort(suffixes, kind="stable")
    common = np.zeros(len(order), np.int64)
    for low in range(1, len(order), BLOCK):
        letters = suffixes[order[low - 1 : low + BLOCK]].view(np.uint8).reshape(-1, length)
        differ = letters[1:] != letters[:-1]
        common[low : low + BLOCK] = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    owner, text = owner[order], text[order]
    following = np.concatenate([[0], common[:0:-1]])
    factor, again = np.empty(len(order), np.int64), np.zeros(len(order), bool)
    factor[order] = np.maximum(_nearest_smaller(owner, common, length), _nearest_smaller(owner[::-1], following, length)[::-1])
    again[order[1:]] = (common[1:] == length) & (text[1:] == text[:-1])
    return factor, again


def _windows(at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window that lies within one text, and that text's number."""
    counts = np.maximum(np.diff(at) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(text)) - (np.cumsum(counts) - counts)[text] + at[:-1][text], text


def _runs(starts: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and size of each run of successive starts that agree in all arrays of ``same``."""
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] != starts[:-1] + 1
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(starts)))


def _own_keys(ids: np.ndarray) -> np.ndarray:
    """One key per document, for rows that need no partner."""
    return wh.mix(wh.mix(ids.astype(np.uint64)))


def _anchor_rows(length: int):
    """Each document's anchors. ``known`` is the anchor where another document of the slice is seen to have it."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in wh.slices(batches, max_bytes=OWN_BYTES):
            part = part.filter(part.column("first").is_valid())
            data, at = wh.text_buffer(part.column("text"))
            starts, text = _windows(at, length)
            place, key = window_anchors(data, length)
            place, key = place[starts], key[starts]
            first, _ = _runs(starts, place, text)
            key, text = key[first], text[first]
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            order = np.lexsort((text, ids[text], key))
            key, text = key[order], text[order]
            new_key = np.ones(len(key), bool)
            new_key[1:] = key[1:] != key[:-1]
            new_row = new_key.copy()
            new_row[1:] |= text[1:] != text[:-1]
            group = np.cumsum(new_key) - 1
            low = ids[text[np.flatnonzero(new_key)]]
            high = ids[text[np.append(np.flatnonzero(new_key)[1:], len(key)) - 1]] if len(key) else low
            key, text, group = key[new_row], text[new_row], group[new_row]
            shared, later = (low != high)[group], ids[text] != low[group]
            sent = np.where(later, _own_keys(ids[text]), key)
            order = np.argsort(text, kind="stable")  # rows of one document lie together and compress well
            yield pa.record_batch(
                [pa.array(sent[order].view(np.int64)), pa.array(key[order].view(np.int64), mask=~shared[order]), pa.array(ids[text[order]])],
                ["key", "known", "doc_id"])

    return rows


def _stretch_rows(length: int):
    """Stretches of windows around shared anchors, and runs of windows already settled (without ``bytes``)."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in wh.slices(batches, max_bytes=OWN_BYTES):
            part = part.filter(part.column("keys").is_valid())
            if not part.num_rows:
                continue
            data, at = wh.text_buffer(part.column("text"))
            ids, mark = (part.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "mark"))
            starts, text = _windows(at, length)
            place, key = window_anchors(data, length)
            place, key = place[starts], key[starts]
            shared = part.column("keys")
            holder = np.repeat(np.arange(part.num_rows), shared.value_lengths().to_numpy(zero_copy_only=False))
            shared = shared.flatten().to_numpy(zero_copy_only=False).astype(np.uint64) & HALF
            first, size = _runs(starts, place, text)
            own = (key[first] & HALF) | (text[first].astype(np.uint64) << np.uint64(32))
            take = np.isin(own, shared | (holder.astype(np.uint64) << np.uint64(32)))
            take = np.repeat(take, size)
            starts, text, place, key = starts[take], text[take], place[take], key[take]
            factor, again = longest_previous_factors(data, starts, ids[text], text, length)

            done = factor > 0
            first, size = _runs(starts[done], text[done])
            owner, begin = text[done][first], starts[done][first]
            yield _spans(_own_keys(ids[owner]), ids[owner], mark[owner], begin - at[owner], size)
            go = ~done & ~again
            first, size = _runs(starts[go], text[go], place[go])
            owner, begin = text[go][first], starts[go][first]
            raw, anchor = data.tobytes(), place[go][first]
            strings = [raw[a:p] + raw[p + GRAM : b] for a, p, b in
                       zip(begin.tolist(), anchor.tolist(), (begin + size + length - 1).tolist())]
            yield _spans(key[go][first], ids[owner], mark[owner], begin - at[owner], size, anchor - begin, strings)

    return rows


def _spans(key, ids, mark, place, size, before=None, strings=None) -> pa.RecordBatch:
    before = pa.nulls(len(key), pa.int32()) if before is None else pa.array(before, pa.int32())
    strings = pa.nulls(len(key), pa.binary()) if strings is None else pa.array(strings, pa.binary())
    return pa.record_batch(
        [pa.array(key.view(np.int64)), pa.array(ids, pa.int64()), pa.array(mark, pa.int32()), pa.array(place, pa.int32()),
         pa.array(size, pa.int32()), before, strings], ["key", "doc_id", "mark", "place", "size", "before", "bytes"])


def _whole_keys(batches: Iterable[pa.RecordBatch], most: int = wh.SLICE_BYTES) -> Iterator[pa.Table]:
    """Tables of about ``most`` bytes of sorted batches that never part the rows of one key."""
    held, size = [], 0
    for batch in batches:
        step = max(1, batch.num_rows * most // max(1, batch.nbytes))
        for k in range(0, batch.num_rows, step):
            piece = batch.slice(k, step)
            held.append(piece)
            size += piece.nbytes
            if size < most:
                continue
            table = pa.Table.from_batches(held)
            keys = table.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).combine_chunks().to_batches()
                size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def _settled_rows(length: int):
    """Runs of windows that start in a smaller document too, from stretches sorted by anchor."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["doc_id", "mark", "place", "size"]
        for table in _whole_keys(batches):
            known = table.column("bytes").is_null()
            yield from table.filter(known).select(columns).to_batches()
            table = table.filter(table.column("bytes").is_valid())
            if not table.num_rows:
                continue
            ids, mark, place = (table.column(c).to_numpy() for c in columns[:3])
            stand_in = [(key.to_bytes(8, "little", signed=True) * 3)[:GRAM] for key in table.column("key").to_pylist()]
            strings = [s[:n] + gram + s[n:] for s, n, gram in
                       zip(table.column("bytes").to_pylist(), table.column("before").to_pylist(), stand_in)]
            data = np.frombuffer(b"".join(strings), np.uint8)
            at = np.concatenate([[0], np.cumsum([len(s) for s in strings])])
            starts, text = _windows(at, length)
            factor, _ = longest_previous_factors(data, starts, ids[text], text, length)
            starts, text = starts[factor > 0], text[factor > 0]
            first, size = _runs(starts, text)
            owner = text[first]
            yield pa.record_batch(
                [pa.array(ids[owner]), pa.array(mark[owner]), pa.array((place[owner] + starts[first] - at[owner]).astype(np.int32)),
                 pa.array(size.astype(np.int32))], columns)

    return rows


def _kept_rows(length: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in wh.slices(batches):
            data, at = wh.text_buffer(part.column("text"))
            runs = part.column("runs")
            text = np.repeat(np.arange(part.num_rows), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            runs = runs.flatten()
            place, size, mark = (runs.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in range(3))
            own = mark == part.column("mark").to_numpy(zero_copy_only=False)[text]
            text, place, size = text[own], place[own], size[own]
            edge = np.zeros(len(data) + 1, np.int64)  # +1 where a run of windows begins, -1 after it
            np.add.at(edge, at[text] + place, 1)
            np.add.at(edge, at[text] + place + size, -1)
            named = np.cumsum(edge) > 0
            touched = np.flatnonzero(np.bincount(text, minlength=part.num_rows))
            # Equal windows of one document were looked up once; here all of them are found again.
            for t in touched.tolist():
                low, high = at[t], at[t + 1]
                starts = np.arange(high - low - length + 1)
                hashes = wh.window_hashes(wh.mix(data[low:high].astype(np.uint64) + np.uint64(1)), starts, length)
                named[low : low + len(starts)] = np.isin(hashes, hashes[named[low : low + len(starts)]])
            gone = np.flatnonzero(named)
            edge[:] = 0
            np.add.at(edge, gone, 1)
            np.add.at(edge, gone + length, -1)
            keep = np.cumsum(edge[:-1]) == 0
            copy = part.column("doc_id").is_valid().to_numpy(zero_copy_only=False) & part.column("first").is_null().to_numpy(zero_copy_only=False)
            keep &= ~np.repeat(copy & (np.diff(at) >= length), np.diff(at))
            begins = ~keep
            begins[1:] &= keep[:-1] | np.isin(np.arange(1, len(keep)), at)
            kept, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (keep, begins))
            left = data[keep].tobytes()
            strings = [left[a:b] for a, b in zip(kept[at[:-1]].tolist(), kept[at[1:]].tolist())]
            n_bytes = np.diff(at)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(strings, pa.binary()), pa.array(n_bytes), pa.array(n_bytes - np.diff(kept[at])),
                 pa.array(np.diff(spans[at]))], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return rows


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """doc_id, kept (the bytes left), n_bytes, n_removed, n_spans (maximal removed runs); one row per input row.

    Texts are compared as UTF-8 bytes, so a cut can split a character. Every byte covered by a string of ``length``
    bytes that also starts in a document with a smaller id goes. ``docs`` needs ``doc_id`` (long) and ``text``; other
    columns are ignored. Null texts are empty. Rows that repeat an id are not earlier than each other. Rows
    without an id keep their text and take nothing from others.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM} bytes")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("mark", F.hash("text"))  # tells rows that repeat an id apart

    # The smallest document of each text. All joins below read the documents through one and the same exchange.
    firsts = (
        docs.where(F.col("doc_id").isNotNull()).groupBy(F.sha2("text", 256)).agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", F.lit(True).alias("first")).distinct()
    )
    anchors = docs.join(firsts, "doc_id", "left").mapInArrow(_anchor_rows(length), "key long, known long, doc_id long")
    same = Window.partitionBy("key")
    shared = (
        anchors.withColumns({"first": F.min("doc_id").over(same), "last": F.max("doc_id").over(same)})
        .where(F.col("known").isNotNull() | (F.col("first") != F.col("last")))
        # Half of each hash is enough to find a document's own anchors again.
        .groupBy("doc_id").agg(F.collect_set(F.shiftright(F.shiftleft(F.coalesce("known", "key"), 32), 32).cast("int")).alias("keys"))
    )
    runs = (
        docs.join(shared, "doc_id", "left")
        .mapInArrow(_stretch_rows(length), "key long, doc_id long, mark int, place int, size int, before int, bytes binary")
        .repartition("key").sortWithinPartitions("key")
        .mapInArrow(_settled_rows(length), "doc_id long, mark int, place int, size int")
        .groupBy("doc_id").agg(F.collect_list(F.struct("place", "size", "mark")).alias("runs"))
    )
    return docs.join(firsts, "doc_id", "left").join(runs, "doc_id", "left").mapInArrow(
        _kept_rows(length), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_bytes_report(spark, data_dir: str) -> DataFrame:
    """The documents table without its repeated byte strings: sizes and a digest of what is left."""
    cleaned = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
