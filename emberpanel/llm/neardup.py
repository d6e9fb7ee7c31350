"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each text becomes a set of word shingles. From it come a digest of the whole set, band keys (hashes
   of a few minima each) and a signature of the low ``BITS`` bits of every minimum. How many bands there
   are, and of how many minima, follows from the similarity asked for.
2. Documents with equal sets are one class; only its smallest id goes on.
3. Classes that share a band key are candidates. They are gathered into clusters by linking every
   class with the smallest one under the same key, so a key held by many classes costs one row each.
4. Within a cluster, bit counts over the packed signatures estimate every similarity, corrected for
   low bits that agree by chance. Classes with a promising partner are compared on their full sets.
   Only a spanning forest of the confirmed links is returned, never all pairs.
5. The links' connected components are the groups.

A cluster too large for one task is cut into blocks, and each pair of blocks is a task of its own,
so memory stays bounded and no comparison is left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberpanel.llm import wordhash as wh
from emberpanel.operators.graph import connected_components
from emberpanel.sources.stages import WorkTables

BITS = 2
# Highest chance that two sets just similar enough share no band key.
MISSED = 4e-5
MIN_HASHES, MAX_HASHES = 256, 288
# Estimates this far below the threshold, and at least 4.5 standard errors, are ruled out without a full check.
MARGIN, ERRORS = 0.12, 4.5
BLOCK_ROWS, BLOCK_CHARS = 1_000, 16_000_000
_CHANCE = 1 / (1 << BITS)


def band_layout(percent: int) -> tuple[int, int]:
    """Number of bands and of minima in each, so that sets of this similarity hardly ever share no band key.

    Among the layouts that do, the one with most minima a band gives the fewest false candidates.
    """
    for rows in range(8, 0, -1):
        step = 32 // math.gcd(32, rows)  # signatures fill whole 64-bit words
        bands = math.ceil(MIN_HASHES / rows / step) * step
        while bands * rows <= MAX_HASHES:
            if (1 - (percent / 100) ** rows) ** bands <= MISSED:
                return bands, rows
            bands += step
    raise ValueError(f"a similarity of {percent} % is too low to find by band keys")


def estimate_margin(percent: int) -> float:
    """How far below the threshold an estimate may lie for a pair that reaches it."""
    bands, rows = band_layout(percent)
    same = _CHANCE + (1 - _CHANCE) * percent / 100
    return max(MARGIN, ERRORS * math.sqrt(same * (1 - same) / (bands * rows)) / (1 - _CHANCE))


def shingle_sets(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (48-bit hashes, sorted) of every text, and where each text's set starts.

    ASCII letters lose their case. A text of fewer words than a shingle is one shingle itself.
    At most 65,536 texts at once.
    """
    words, bounds = wh.words_of(column, wh.LOWER)
    n = np.diff(bounds)
    texts, full = [], []
    for length in range(1, shingle + 1):
        own = n >= shingle if length == shingle else n == length
        if own.any():
            counts = np.where(own, n - length + 1, 0)
            text = np.repeat(np.arange(len(n)), counts)
            starts = np.arange(len(text)) - (np.cumsum(counts) - counts)[text] + bounds[:-1][text]
            texts.append(text)
            full.append(wh.window_hashes(words, starts, length) ^ np.uint64(length))
    if not texts:
        return np.zeros(0, np.uint64), np.zeros(len(n) + 1, np.int64)
    keys = (np.concatenate(texts).astype(np.uint64) << np.uint64(48)) | (np.concatenate(full) >> np.uint64(16))
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    at = np.searchsorted(keys, np.arange(len(n), dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), np.append(at, len(keys))


def _sketch_rows(shingle: int, percent: int = 85):
    n_bands, n_rows = band_layout(percent)
    hashes = n_bands * n_rows
    seeds = (wh.mix(np.arange(1, 2 * hashes + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
    flip, step = seeds[:hashes], seeds[hashes:] | np.uint32(1)

    def rows(batches):
        for part in wh.slices(batches):
            sets, at = shingle_sets(part.column("text"), shingle)
            sizes = np.diff(at)
            held = np.flatnonzero(sizes)
            digest = np.zeros((2, len(sizes)), np.uint64)
            minima = np.zeros((len(held), hashes), np.uint32)
            if len(held):
                spread = wh.mix(sets + np.uint64(1))
                digest[0, held] = np.add.reduceat(spread, at[held])
                digest[1, held] = np.add.reduceat(wh.mix(spread), at[held])
                low = (spread >> np.uint64(32)).astype(np.uint32)
                for k in range(hashes):
                    minima[:, k] = np.minimum.reduceat((low ^ flip[k]) * step[k], at[held])
            keys = np.zeros((len(held), n_bands), np.uint64)
            for k in range(n_rows):
                keys = wh.mix(keys ^ minima[:, k::n_rows].astype(np.uint64)) + np.uint64(k + 1)
            keys = wh.mix(keys + np.arange(n_bands, dtype=np.uint64))
            codes = (minima & np.uint32((1 << BITS) - 1)).astype(np.uint8).reshape(len(held), -1, 8 // BITS)
            packed = (codes << (np.arange(8 // BITS, dtype=np.uint8) * BITS)).sum(axis=2, dtype=np.uint8)
            signature, bands = [b""] * len(sizes), np.zeros(len(sizes) + 1, np.int32)
            for i, row in zip(held.tolist(), packed):
                signature[i] = row.tobytes()
            bands[held + 1] = n_bands
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digest[0].view(np.int64)),
                 pa.array(digest[1].view(np.int64)), pa.array(signature, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(bands, dtype=np.int32)),
                                          pa.array(keys.reshape(-1).view(np.int64)))],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"])

    return rows


def estimated_similarity(signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of every row with every other row from packed low bits, corrected for chance agreement."""
    differ = signatures[:, None, :] ^ others[None, :, :]
    differ = (differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555)
    same = 1 - np.bitwise_count(differ).sum(axis=2, dtype=np.int64) / (signatures.shape[1] * 64 // BITS)
    return (same - _CHANCE) / (1 - _CHANCE)


def _common_sizes(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Size of the intersection of every two sets.

    Shingles held by the same sets are counted together, so near copies need few columns.
    """
    n = len(at) - 1
    owner = np.repeat(np.arange(n), np.diff(at))
    order = np.argsort(sets, kind="stable")
    value, owner = sets[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
    holders = np.diff(np.append(first, len(value)))
    marks = np.add.reduceat(wh.mix(owner.astype(np.uint64) + np.uint64(7)), first)
    marks, first, holders = marks[holders > 1], first[holders > 1], holders[holders > 1]
    _, pick, weight = np.unique(marks, return_index=True, return_counts=True)
    common = np.zeros((n, n), np.float64)
    for k in range(0, len(pick), 2048):
        chosen, times = pick[k : k + 2048], weight[k : k + 2048]
        column = np.repeat(np.arange(len(chosen)), holders[chosen])
        inside = np.arange(len(column)) - (np.cumsum(holders[chosen]) - holders[chosen])[column]
        table = np.zeros((n, len(chosen)), np.float32)
        table[owner[first[chosen][column] + inside], column] = 1
        common += (table * times.astype(np.float32)) @ table.T
    return common


def linked_classes(ids: np.ndarray, signatures: np.ndarray, texts: pa.Array, shingle: int,
                   percent: int) -> list[tuple[int, int]]:
    """Links that join all ids connected by full-set similarity of ``percent`` or more (a forest)."""
    promising = np.zeros(len(ids), bool)
    least = percent / 100 - estimate_margin(percent)
    for k in range(0, len(ids), 64):
        rows = np.arange(k, min(k + 64, len(ids)))
        near = estimated_similarity(signatures[rows], signatures) >= least
        near[np.arange(len(rows)), rows] = False
        promising[rows] |= near.any(axis=1)
    keep = np.flatnonzero(promising)
    if len(keep) < 2:
        return []
    ids = ids[keep]
    sets, at = shingle_sets(texts.take(pa.array(keep)), shingle)
    sizes = np.diff(at)
    common = _common_sizes(sets, at)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    rank = np.argsort(np.argsort(ids))
    label = rank.copy()
    while True:
        nearest = np.array([label[row].min() for row in linked])
        if (nearest == label).all():
            break
        label = nearest
    by_rank = np.sort(ids)
    return [(int(by_rank[low]), int(i)) for i, r, low in zip(ids, rank, label) if r != low]


def _link_group(shingle: int, percent: int):
    def links(table: pa.Table) -> pa.Table:
        cluster = table.column("cluster").to_numpy()
        order = np.argsort(cluster, kind="stable")
        table, cluster = table.take(pa.array(order)), cluster[order]
        cuts = np.flatnonzero(np.concatenate([[True], cluster[1:] != cluster[:-1], [True]]))
        found = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            part = table.slice(a, b - a).combine_chunks()
            packed = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint64)
            texts = part.column("text")
            texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
            found += linked_classes(part.column("doc_id").to_numpy(), packed.reshape(b - a, -1), texts, shingle, percent)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return links


def near_duplicate_groups(docs: DataFrame, percent: int = 85, shingle: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest id in reach over links), kept; one row per input row.

    Two documents are linked when 100 * common >= ``percent`` * union over their distinct shingles.
    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Texts without words have
    no shingles and no links. Rows that repeat an id share its group. Rows without an id have no group
    and are kept.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = work.save(
        docs.mapInArrow(_sketch_rows(shingle, percent), "doc_id long, n_shingles long, set_a long, set_b long, "
                                               "signature binary, bands array<long>"), "sketches")
    filled = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = work.save(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id")), "classes")

    keys = (
        filled.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", F.explode("bands").alias("band"))
    )
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a != z")
    candidates = work.save(
        keys.join(shared, "band").where(F.col("doc_id") != F.col("a"))
        .select("a", F.col("doc_id").alias("b")).distinct(), "candidates")
    nodes = candidates.select(F.explode(F.array("a", "b")).alias("node"))
    clusters = connected_components(nodes, candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))

    members = work.save(
        docs.join(clusters, "doc_id").join(sketches.select("doc_id", "signature"), "doc_id")
        .dropDuplicates(["doc_id"]), "members")
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum(F.length("text")) / BLOCK_CHARS)).cast("int").alias("blocks"))
    groups = max(1, int(members.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) * 8
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (
        members.join(sizes, "cluster").withColumn("block", block).withColumn("other", other)
        # Small clusters travel in common groups; each pair of blocks of a large one has its own.
        .withColumn("part", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(groups))).otherwise(
            F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))))
        .select("part", "cluster", "doc_id", "signature", "text")
    )
    links = work.save(placed.groupBy("part").applyInArrow(_link_group(shingle, percent), "a long, b long"), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node"))
    components = connected_components(nodes, links).withColumnRenamed("node", "class_id")

    named = classes.join(components, "class_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "class_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (
        sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(component, "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicates_report(spark, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document in the documents table."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
