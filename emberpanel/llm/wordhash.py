"""Hashes of words and of word windows, computed for whole Arrow batches at once.

A text column is one run of bytes with offsets, so numpy can hash every word of a batch without
a Python loop: a polynomial over the bytes is summed up once, and each word's hash is the
difference of two sums, shifted to the word's own start. Windows of words are hashed the same way
over the word hashes. Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Text bytes handled at once; a longer text is one slice of its own, hashed piece by piece.
SLICE_BYTES = 1 << 21
PIECE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit values)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASES[0]))


def _power_table(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, at least ``size`` of each."""
    have = _powers.get(base)
    if have is None or len(have[0]) < size:
        size = max(size, PIECE_BYTES + 1)
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        have = _powers[base] = (tables[0], tables[1])
    return have


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and where each text starts in them (one more offset than texts)."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           max_bytes: int = SLICE_BYTES, max_rows: int = 60_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds few bytes of text (or one long text)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_buffer(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(at, at[row] + max_bytes, "right")) - 1
            end = min(max(end, row + 1), row + max_rows, batch.num_rows)
            yield batch.slice(row, end - row)
            row = end
    # Python workers outlive their tasks; what this one no longer needs goes back to the machine.
    pa.default_memory_pool().release_unused()


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it; a word never crosses into the next text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = SPACE[data]
    first = np.concatenate([[True], space[:-1]])
    last = np.concatenate([space[1:], [True]])
    cuts = at[(at > 0) & (at < len(data))]
    first[cuts] = True
    last[cuts - 1] = True
    return np.flatnonzero(first & ~space), np.flatnonzero(last & ~space) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = SAME) -> np.ndarray:
    """64-bit hash of each byte span; ``fold`` maps bytes first (``LOWER`` ignores ASCII case)."""
    out = np.empty(len(starts), np.uint64)
    values = _BYTE_VALUES[fold]
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + PIECE_BYTES, "right")))
        high = ends[j - 1]
        powers, inverse = _power_table(_BASES[0], high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * powers[: high - low], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mix((sums[b] - sums[a]) * inverse[a])
        i = j
    return out


def words_of(column: pa.Array, fold: np.ndarray = SAME) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a string column, and where each text's words start among them."""
    data, at = text_buffer(column)
    starts, ends = word_spans(data, at)
    return span_hashes(data, starts, ends, fold), np.searchsorted(starts, at)


def window_hashes(words: np.ndarray, starts: np.ndarray, length: int, which: int = 1) -> np.ndarray:
    """Hash of the ``length`` words from each start on; ``which`` (1 or 2) picks an independent hash."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _power_table(_BASES[which], len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[: len(words)], out=sums[1:])
    return mix((sums[starts + length] - sums[starts]) * inverse[starts])
