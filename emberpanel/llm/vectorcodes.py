"""Vectors as short codes: each of several equal parts is replaced by the number of its nearest codebook entry.

Codebooks are learned with exact whole-number k-means. Vectors are scaled to integers and dealt into chunks.
For every part of a chunk an anchors hierarchy is built once: anchors are chosen far from each other and take
the points nearest to them, their balls are merged upwards and split downwards ("middle-out"), and every ball
keeps the sum and count of its points.

To assign points, a ball starts with the entries its parent could not rule out and drops those that are too
far for any of its points. Once one entry is left it owns the ball, whose cached sum and count are all that a
round needs. Only in balls that stay contested to the end are single points compared, exactly.

The trees are written once and read in every round. What comes to the driver is the codebooks, whose size
does not depend on the number of vectors.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberpanel.sources.stages import WorkTables

# Scaled components are held within this bound, so that squared distances are exact 64-bit integers.
LIMIT = 1 << 28
CHUNK_ROWS, CHUNK_VALUES = 8_192, 1 << 21
LEAF_POINTS = 24
# Rows of one label meet in this many groups, not in one.
SALTS = 32


class _Hierarchy:
    """Balls over one part's points, grown middle-out; ``order`` lists the points ball by ball."""

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.float64)
        self.centre, self.radius, self.count, self.children, self.own = [], [], [], [], []
        root = self._grow(np.arange(len(points)))
        low, high, order = np.zeros(len(self.own), np.int64), np.zeros(len(self.own), np.int64), []
        walk, at = [(root, False)], 0
        while walk:
            ball, done = walk.pop()
            if done:
                high[ball] = at
                continue
            low[ball] = at
            walk.append((ball, True))
            if self.own[ball] is not None:
                order.append(self.own[ball])
                at += len(self.own[ball])
            else:
                walk += [(child, False) for child in self.children[ball]]
        order = np.concatenate(order)
        sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], axis=0, dtype=np.int64)])
        self.arrays = {
            "order": order.astype(np.int32), "low": low, "high": high, "sum": sums[high] - sums[low],
            "centre": np.array(self.centre), "radius": np.array(self.radius),
            "children": np.array(self.children, np.int32), "root": np.array([root])}

    def _ball(self, centre: np.ndarray, radius: float, count: int, children=(-1, -1), own=None) -> int:
        self.centre.append(centre)
        self.radius.append(radius)
        self.count.append(count)
        self.children.append(children)
        self.own.append(own)
        return len(self.own) - 1

    def _grow(self, rows: np.ndarray) -> int:
        points = self.points[rows]
        anchor = np.zeros(len(rows), np.int64)
        if len(rows) > LEAF_POINTS:
            away = np.linalg.norm(points - points[0], axis=1)
            for k in range(1, int(np.sqrt(len(rows))) + 1):
                far = int(away.argmax())
                if away[far] == 0:
                    break
                distance = np.linalg.norm(points - points[far], axis=1)
                nearer = distance < away
                anchor[nearer], away[nearer] = k, distance[nearer]
        kinds = np.unique(anchor)
        if len(kinds) == 1:
            centre = points.mean(axis=0)
            return self._ball(centre, float(np.linalg.norm(points - centre, axis=1).max()), len(rows), own=rows)
        return self._merge([self._grow(rows[anchor == k]) for k in kinds])

    def _merge(self, balls: list[int]) -> int:
        """One ball over all ``balls``: the two with the smallest common ball are merged until one is left."""
        balls = np.array(balls)
        centre, radius = np.array([self.centre[b] for b in balls]), np.array([self.radius[b] for b in balls])
        width = np.linalg.norm(centre[:, None] - centre[None], axis=2) + radius[:, None] + radius[None]
        np.fill_diagonal(width, np.inf)
        for _ in range(len(balls) - 1):
            i, j = divmod(int(width.argmin()), len(balls))
            a, b = int(balls[i]), int(balls[j])
            count = self.count[a] + self.count[b]
            middle = (centre[i] * self.count[a] + centre[j] * self.count[b]) / count
            reach = max(np.linalg.norm(middle - centre[i]) + radius[i], np.linalg.norm(middle - centre[j]) + radius[j])
            balls[i] = self._ball(middle, float(reach), count, (a, b))
            centre[i], radius[i] = middle, reach
            gone = np.isinf(width[i])
            gone[j] = True
            width[i] = np.where(gone, np.inf, np.linalg.norm(centre - middle, axis=1) + radius + reach)
            width[:, i] = width[i]
            width[j] = width[:, j] = np.inf
        return int(balls[i])


def nearest_entries(tree: dict[str, np.ndarray], points: np.ndarray, entries: np.ndarray):
    """Balls owned by one entry with that entry, and the remaining points with theirs (ties: the lower number)."""
    ball, candidates = tree["root"], np.ones((1, len(entries)), bool)
    owned, owners, loose, loose_candidates = [], [], [], []
    while len(ball):
        distance = np.linalg.norm(tree["centre"][ball][:, None] - entries[None], axis=2)
        distance[~candidates] = np.inf
        reach = distance.min(axis=1) + 2 * tree["radius"][ball]
        candidates = distance <= (reach + 1e-9 * (reach + 1))[:, None]
        one = candidates.sum(axis=1) == 1
        leaf = ~one & (tree["children"][ball, 0] < 0)
        owned.append(ball[one])
        owners.append(candidates[one].argmax(axis=1))
        for b, left in zip(ball[leaf], candidates[leaf]):
            rows = tree["order"][tree["low"][b] : tree["high"][b]]
            loose.append(rows)
            loose_candidates.append(np.broadcast_to(left, (len(rows), len(left))))
        inner = ~one & ~leaf
        ball, candidates = tree["children"][ball[inner]].reshape(-1), np.repeat(candidates[inner], 2, axis=0)
    rows = np.concatenate(loose) if loose else np.zeros(0, np.int64)
    nearest = np.zeros(len(rows), np.int64)
    if len(rows):
        squares = ((points[rows][:, None].astype(np.int64) - entries[None]) ** 2).sum(axis=2)
        squares[~np.concatenate(loose_candidates)] = np.iinfo(np.int64).max
        nearest = squares.argmin(axis=1)
    return np.concatenate(owned), np.concatenate(owners), rows, nearest


def _chunk_rows(parts: int):
    """One row per chunk of vectors: ids, labels, scaled points and the hierarchies of all parts."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            points = np.clip(np.floor(flat * 256), -LIMIT, LIMIT).astype(np.int32).reshape(batch.num_rows, -1)
            step = max(1, min(CHUNK_ROWS, CHUNK_VALUES // points.shape[1]))
            for k in range(0, len(points), step):
                chunk, trees = points[k : k + step], io.BytesIO()
                np.savez(trees, **{f"{p}-{name}": array for p, part in enumerate(np.split(chunk, parts, axis=1))
                                   for name, array in _Hierarchy(part).arrays.items()})
                end = pa.array([0, len(chunk)], pa.int32())
                yield pa.record_batch(
                    [pa.ListArray.from_arrays(end, batch.column(c).slice(k, len(chunk))) for c in ("vec_id", "label")]
                    + [pa.array([chunk.tobytes()], pa.binary()), pa.array([trees.getvalue()], pa.binary())],
                    ["vec_id", "label", "points", "trees"])

    return rows


def _read_chunk(points: bytes, trees: bytes, parts: int):
    """Points and hierarchy of each part."""
    arrays = np.load(io.BytesIO(trees))
    found = [{} for _ in range(parts)]
    for key in arrays.files:
        part, name = key.split("-")
        found[int(part)][name] = arrays[key]
    table = np.frombuffer(points, np.int32).reshape(len(found[0]["order"]), -1)
    return list(zip(np.split(table, parts, axis=1), found))


def _entry_sums(codebooks: np.ndarray):
    """Per part, entry and component: how many points the entry owns in a chunk, and their sum."""
    def rows(batches):
        for batch in batches:
            for points, trees in zip(batch.column("points"), batch.column("trees")):
                counts = np.zeros(codebooks.shape[:2], np.int64)
                sums = np.zeros(codebooks.shape, np.int64)
                for p, (part, tree) in enumerate(_read_chunk(points.as_py(), trees.as_py(), len(codebooks))):
                    balls, owners, loose, nearest = nearest_entries(tree, part, codebooks[p])
                    np.add.at(counts[p], owners, tree["high"][balls] - tree["low"][balls])
                    np.add.at(sums[p], owners, tree["sum"][balls])
                    np.add.at(counts[p], nearest, 1)
                    np.add.at(sums[p], nearest, part[loose])
                p, e, c = (x.reshape(-1) for x in np.indices(codebooks.shape))
                yield pa.record_batch([pa.array(p, pa.int32()), pa.array(e, pa.int32()), pa.array(c, pa.int32()),
                                       pa.array(counts[p, e]), pa.array(sums[p, e, c])], ["part", "entry", "component", "n", "total"])

    return rows


def _code_rows(codebooks: np.ndarray):
    def rows(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch.column("vec_id").slice(i, 1).flatten()
                codes, error = np.zeros((len(ids), len(codebooks)), np.uint8), np.zeros(len(ids), np.int64)
                chunk = _read_chunk(batch.column("points")[i].as_py(), batch.column("trees")[i].as_py(), len(codebooks))
                for p, (part, tree) in enumerate(chunk):
                    balls, owners, loose, nearest = nearest_entries(tree, part, codebooks[p])
                    for ball, owner in zip(balls, owners):
                        codes[tree["order"][tree["low"][ball] : tree["high"][ball]], p] = owner
                    codes[loose, p] = nearest
                    error += ((part - codebooks[p][codes[:, p]]) ** 2).sum(axis=1)
                yield pa.record_batch(
                    [ids, batch.column("label").slice(i, 1).flatten(), pa.array([row.tobytes().hex() for row in codes], pa.string()),
                     pa.array(error)], ["vec_id", "label", "code", "error"])

    return rows


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray | None]:
    """vec_id, label, code (two hex digits a part), error; and the codebooks (part, entry, component).

    ``vectors`` needs ``vec_id``, ``embedding`` (array of numbers) and ``label``; other columns are ignored.
    A component x counts as the whole number floor(256 * x), held within ``LIMIT``. Codebooks start from the vectors
    with the smallest ids; an entry that owns nothing keeps its value. ``error`` is the sum of squared distances.

    Left out are null vectors, those with null or non-finite components, and those of another length than the
    vector with the smallest id. Without any vector there are no rows and no codebooks (None). Rows that repeat
    an id are vectors of their own.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code holds 1 to 256 entries a part")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                             F.col("embedding").cast("array<double>").alias("embedding"))
    vectors = vectors.where(finite & (F.size("embedding") > 0))
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    label = vectors.schema["label"].dataType.simpleString()
    if not first:
        return vectors.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), None
    length = len(first[0].embedding)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    start = np.array([row.embedding for row in first if len(row.embedding) == length])
    start = np.clip(np.floor(start * 256), -LIMIT, LIMIT).astype(np.int64)
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()

    chunks = WorkTables(vectors.sparkSession, "vector-codes").save(
        vectors.where(F.size("embedding") == length)
        .mapInArrow(_chunk_rows(parts), f"vec_id array<long>, label array<{label}>, points binary, trees binary"), "chunks")
    for _ in range(rounds):
        sums = (
            chunks.select("points", "trees")
            .mapInArrow(_entry_sums(codebooks), "part int, entry int, component int, n long, total long")
            .groupBy("part", "entry", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0")
        )
        for row in sums.collect():  # one row per codebook value
            codebooks[row.part, row.entry, row.component] = row.total // row.n
    return chunks.mapInArrow(_code_rows(codebooks), f"vec_id long, label {label}, code string, error long"), codebooks


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``: the error summed over all rows of the same label, nulls together."""
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    totals = totals.select(F.col("label").alias("same"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("turn"))
    rows = codes.withColumn("salt", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS)).cast("int"))
    return rows.join(totals, F.col("label").eqNullSafe(F.col("same")) & (F.col("salt") == F.col("turn"))).select(
        *codes.columns, "label_error")


def codebooks_digest(codebooks: np.ndarray | None) -> str:
    """SHA-256 of all entries' components as decimal numbers, joined by commas."""
    values = [] if codebooks is None else codebooks.reshape(-1).tolist()
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


def vector_codes_report(spark, data_dir: str) -> DataFrame:
    """Code and error of every vector in the embeddings table."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    codes = WorkTables(spark, "vector-codes").save(codes, "codes")
    return with_label_error(codes).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
