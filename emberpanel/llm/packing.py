"""Documents packed into token sequences of one length, in their order, with little padding.

Within each task the documents form one stream of token ids. Dynamic programming chooses where the
stream is cut: at the end of a document (free), at the end of a sentence, or inside a sentence after a
full sequence (each at a price in padding tokens). The cheapest predecessor of a cut is the smallest
``cost + position`` among the cuts at most one sequence back, which a monotone queue holds at its head,
so a stream costs time in proportion to its sentences. No rows are shuffled.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberpanel.llm import wordhash as wh

SEQUENCE = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
# Price of a cut, in padding tokens.
SENTENCE_CUT, WORD_CUT = 1.0, 6.0
# Tokens that are cut together; the last sequence moves on into the next stretch.
STRETCH = 500_000
END = 0
# Last UTF-8 bytes of white space beyond ASCII (U+0085, U+00A0, U+1680, U+2000 to U+3000).
WIDE_SPACE_ENDS = (*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF)
# Text bytes whose distinct words are encoded together.
BATCH_BYTES = 1 << 21
# How byte-level BPE cuts a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_char() -> dict[str, int]:
    """Bytes as byte-level vocabularies write them: printable ones as themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Token ids of whole texts under a byte-level BPE, plus which ids end a sentence.

    ``path`` is a tokenizer's JSON file whose ids follow the order of its merges. The tokenizer never joins
    a character to white space after it, so texts are cut there, every distinct word of a batch is encoded
    once, and the ids are put together again.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        byte = _byte_of_char()
        ranks = {bytes(byte[c] for c in name): i for name, i in content["model"]["vocab"].items() if name not in special}
        self.coder = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        size = max([*ranks.values(), *special.values()]) + 1
        self.starts_word, self.ends_sentence = np.zeros(size, bool), np.zeros(size, bool)
        for name, i in ranks.items():
            self.starts_word[i] = name.startswith((b" ", b"\n"))
            self.ends_sentence[i] = name.endswith((b".", b"!", b"?")) or b"\n" in name

    def _encode(self, text: bytes) -> np.ndarray:
        return self.coder.encode_to_numpy(text.decode(), allowed_special="all")

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start."""
        data, at = wh.text_buffer(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        space = wh.SPACE[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = space[1:] & ~space[:-1]
        # Not after white space beyond ASCII: its last bytes, after the bytes that lead to them.
        far = np.flatnonzero(cut & np.isin(np.roll(data, 1), WIDE_SPACE_ENDS))
        two, three = data[far - 2], data[far - 3]
        cut[far] = (two != 0xC2) & ~(np.isin(two, (0x80, 0x81, 0x9A)) & (three >= 0xE1) & (three <= 0xE3))
        cut[at[:-1][at[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        _, pick, which = np.unique(wh.span_hashes(data, starts, ends), return_index=True, return_inverse=True)

        order = np.argsort(pick)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        pick, which = pick[order], rank[which]
        first, last = starts[pick], ends[pick]
        # Words with one space or line feed before them are encoded in one go and told apart by it.
        spaces = np.concatenate([[0], np.cumsum(space)])
        plain = ((data[first] == 32) | (data[first] == 10)) & (spaces[last] - spaces[first] == 1)
        edge = np.zeros(len(data) + 1, np.int8)
        edge[first[plain]] += 1
        edge[last[plain]] -= 1
        together = self._encode(data[np.cumsum(edge[:-1], dtype=np.int8) > 0].tobytes())
        alone = [self._encode(data[a:b].tobytes()) for a, b in zip(first[~plain].tolist(), last[~plain].tolist())]
        begin, count = np.empty(len(pick), np.int64), np.empty(len(pick), np.int64)
        begin[plain] = np.flatnonzero(self.starts_word[together])
        count[plain] = np.diff(np.append(begin[plain], len(together)))
        count[~plain] = [len(x) for x in alone]
        begin[~plain] = len(together) + np.cumsum(count[~plain]) - count[~plain]
        known = np.concatenate([together, *alone])

        lengths = count[which]
        done = np.concatenate([[0], np.cumsum(lengths)])
        ids = known[np.repeat(begin[which] - done[:-1], lengths) + np.arange(done[-1])]
        return ids, done[np.searchsorted(starts, at)]


def choose_cuts(places: list[int], prices: list[float], size: int = SEQUENCE) -> list[int]:
    """Ends of the sequences that cover positions 0 to ``places[-1]`` at the lowest price.

    ``places`` are the preferred cuts in rising order with their prices; the last one always is a cut.
    A sequence shorter than ``size`` costs its padding, but one of half the size costs none.
    """
    at, cost, back, preferred = [0], [0.0], [-1], [True]
    queue = deque([0])  # indexes with rising cost + position
    full = half = 0
    last = 0
    for place, price in zip(places, prices):
        while at[full] + size < place:
            # A full sequence from here ends inside a sentence. After such an end the next cut is a
            # preferred one, unless none is in reach.
            end = at[full] + size
            if end > at[-1] and (preferred[full] or last <= at[full]):
                at.append(end)
                cost.append(cost[full] + WORD_CUT)
                back.append(full)
                preferred.append(False)
                while queue and cost[queue[-1]] + at[queue[-1]] >= cost[-1] + end:
                    queue.pop()
                queue.append(len(at) - 1)
            full += 1
        while at[queue[0]] < place - size:
            queue.popleft()
        best = queue[0]
        spent = cost[best] + at[best] + size - place
        while half < len(at) - 1 and at[half] < place - size // 2:
            half += 1
        if at[half] == place - size // 2 and cost[half] < spent:
            best, spent = half, cost[half]
        at.append(place)
        cost.append(spent + price)
        back.append(best)
        preferred.append(True)
        last = place
        while queue and cost[queue[-1]] + at[queue[-1]] >= cost[-1] + place:
            queue.pop()
        queue.append(len(at) - 1)
    cuts, i = [], len(at) - 1
    while i > 0:
        cuts.append(at[i])
        i = back[i]
    return cuts[::-1]


def _preferred_cuts(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[list[int], list[float]]:
    """Document ends (free) and sentence ends, in order, with their prices."""
    sentences = np.flatnonzero(ends_sentence[ids]) + 1
    places = np.union1d(sentences, ends)
    prices = np.full(len(places), SENTENCE_CUT)
    prices[np.searchsorted(places, ends)] = 0.0
    return places.tolist(), prices.tolist()


def _pieces(batches, tokenizer_path: str, size: int) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(tokenizer_path)
    sequence = TaskContext.get().partitionId() << 32
    # Documents, or rests of documents, that wait for their sequence: id, ids left, ids before them, ids in all.
    waiting: list[tuple[int | None, np.ndarray, int, int]] = []
    tokens = 0

    def packed(final: bool) -> pa.RecordBatch:
        nonlocal waiting, tokens, sequence
        ids = np.concatenate([w[1] for w in waiting]).astype("<u4")
        ends = np.cumsum([len(w[1]) for w in waiting])
        cuts = np.array(choose_cuts(*_preferred_cuts(ids, ends, encoder.ends_sentence), size))
        if not final and len(cuts) > 1:
            cuts = cuts[:-1]
        stop = int(cuts[-1])
        edges = np.unique(np.concatenate([[0], cuts, ends[ends < stop]]))
        starts, stops = edges[:-1], edges[1:]
        doc = np.searchsorted(ends, starts, "right")
        own = np.searchsorted(cuts, starts, "right")
        first = np.concatenate([[0], ends[:-1]])
        data = ids.tobytes()
        out = pa.record_batch(
            [pa.array([waiting[d][0] for d in doc.tolist()], pa.int64()),
             pa.array(np.array([w[2] for w in waiting])[doc] + starts - first[doc], pa.int64()),
             pa.array(stops - starts, pa.int64()),
             pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()),
             pa.array(np.array([w[3] for w in waiting])[doc], pa.int64()), pa.array(own + sequence, pa.int64()),
             pa.array(starts - np.concatenate([[0], cuts])[own], pa.int64())],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        sequence += len(cuts)
        rest = int(np.searchsorted(ends, stop, "right"))
        left = waiting[rest:]
        if left and first[rest] < stop:
            doc_id, own_ids, earlier, total = left[0]
            gone = stop - int(first[rest])
            left[0] = (doc_id, own_ids[gone:], earlier + gone, total)
        waiting, tokens = left, len(ids) - stop
        return out

    for part in wh.slices(batches, max_bytes=BATCH_BYTES):
        ids, at = encoder.ids(part.column("text"))
        for doc_id, a, b in zip(part.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist()):
            waiting.append((doc_id, np.append(ids[a:b], np.uint32(END)), 0, b - a + 1))
            tokens += b - a + 1
            if tokens >= STRETCH:
                yield packed(final=False)
    if waiting:
        yield packed(final=True)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` are the piece's token ids, little-endian 32-bit; each document ends with id 0, which counts in
    ``doc_tokens``. ``start`` counts the document's ids before the piece, ``offset`` the sequence's. A null
    text is an empty one: a document of one id. Every row is packed, also one without an id or with one
    seen before. ``tokenizer_path`` defaults to the byte-level BPE in the folder ``TOKENIZER_DIR`` names,
    which every executor must see.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _pieces(batches, path, size),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packing_report(spark, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
