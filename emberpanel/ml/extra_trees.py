"""Extremely randomised trees, which Spark ML has no learner for.

Every tree sees all training rows. A node draws a few random features among those that vary in it and
one random cut for each, and takes the cut that lowers the weighted Gini impurity most.

Large nodes are split level by level: tasks summarise their rows per node, and only the summaries are
put together. A node of at most ``node_rows`` rows goes to one task, which grows all that lies below it.
Where whole trees are that small, a task gets the rows once for several trees.
Draws depend on seed, tree, node and feature alone, and rows are counted in whole numbers, so neither
that bound nor the cluster's size changes the model.
"""

from __future__ import annotations

import math
import pickle
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberpanel.sources.stages import WorkTables

# Rows of a node that one task takes over.
NODE_ROWS = 300_000
# Rows times trees under way to such tasks at once; further trees wait for the next turn.
ROWS_UNDER_WAY = 20_000_000
# Trees that a task grows from one copy of the rows.
TREES_PER_TASK = 6
# Nodes that a task decides about at once.
NODES_TOGETHER = 1024
# Nodes of a block of trees that scores a block of rows.
BLOCK_NODES = 200_000

NODES = "tree int, node long, feature int, cut double, gain double, value double"


def uniform(seed: int, tree: np.ndarray, node: np.ndarray, count: int) -> np.ndarray:
    """``count`` numbers in [0, 1) for each node, always the same ones."""
    place = (tree.astype(np.uint64) << np.uint64(32)) + node.astype(np.uint64)
    x = place[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 8)
    for _ in range(2):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(32))) >> np.uint64(11)) / float(1 << 53)


def _impurity(classes: np.ndarray, weights: tuple[float, float]) -> np.ndarray:
    """Weighted Gini impurity times weight for counts of both classes in the last axis."""
    zero, one = classes[..., 0] * weights[0], classes[..., 1] * weights[1]
    return 2 * zero * one / np.maximum(zero + one, 1e-300)


@dataclass(frozen=True)
class Growth:
    """How trees grow; ``weights`` are those of class 0 and 1."""

    weights: tuple[float, float]
    picks: int
    max_depth: int = 25
    min_leaf: int = 3
    seed: int = 42
    # Type that holds every value of a feature.
    kind: ClassVar[type] = np.float64

    def cuts(self, low: np.ndarray, high: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """The cuts to try for each picked feature (nodes, picks, cuts)."""
        return (low + chance * (high - low))[:, :, None]

    def left_counts(self, x: np.ndarray, y: np.ndarray, group: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """Rows of both classes that each of a group's cuts sends left; ``x`` has a row per feature."""
        counts = np.zeros((*cut.shape, 2), np.int64)
        place = group * 2 + y
        for k in range(feature.shape[1]):
            left = picked(x, feature[:, k], group) <= np.where(feature[:, k] >= 0, cut[:, k, 0], -np.inf)[group]
            counts[:, k, 0] = np.bincount(place[left], minlength=2 * len(feature)).reshape(-1, 2)
        return counts

    def times(self, tree: np.ndarray, row_id: np.ndarray) -> np.ndarray | None:
        """How often each tree sees each row; None: once."""
        return None

    def split(self, tree: np.ndarray, node: np.ndarray, classes: np.ndarray, low: np.ndarray, high: np.ndarray,
              count_left: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[pd.DataFrame, np.ndarray]:
        """Decide about nodes from their class counts and feature ranges: rows of ``NODES`` and the left sides' counts.

        ``count_left`` gives both classes' rows left of each tried cut (nodes, picks, cuts, 2). A leaf has no feature.
        """
        n_features = low.shape[1]
        chance = uniform(self.seed, tree, node, 2 * n_features)
        order = np.where(high > low, chance[:, :n_features], 2.0)
        feature = np.argsort(order, axis=1, kind="stable")[:, : self.picks]
        take = lambda values: np.take_along_axis(values, feature, axis=1)
        cut = self.cuts(take(low), take(high), take(chance[:, n_features:]))
        divisible = (
            (node < 1 << self.max_depth) & (classes.sum(axis=1) >= 2 * self.min_leaf) & (classes > 0).all(axis=1))
        feature = np.where(divisible[:, None] & (take(order) < 2.0), feature, -1)

        left = count_left(feature, cut).reshape(len(node), -1, 2)
        feature, cut = np.repeat(feature, cut.shape[2], axis=1), cut.reshape(len(node), -1)
        right = classes[:, None] - left
        whole = _impurity(classes, self.weights)[:, None]
        gain = whole - _impurity(left, self.weights) - _impurity(right, self.weights)
        allowed = (feature >= 0) & (left.sum(axis=2) >= self.min_leaf) & (right.sum(axis=2) >= self.min_leaf)
        gain = np.where(allowed, gain, -np.inf)
        every, best = np.arange(len(node)), gain.argmax(axis=1)
        found = allowed[every, best]
        weight = classes * np.array(self.weights)
        return pd.DataFrame({
            "tree": tree.astype(np.int32), "node": node, "feature": np.where(found, feature[every, best], -1).astype(np.int32),
            "cut": np.where(found, cut[every, best], 0.0), "gain": np.where(found, gain[every, best], 0.0),
            "value": weight[:, 1] / np.maximum(weight.sum(axis=1), 1e-300)}), left[every, best]


def picked(x: np.ndarray, feature: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Every row's value of its group's feature; ``x`` has a row per feature."""
    return x.ravel().take((feature % len(x) * x.shape[1])[group] + np.arange(x.shape[1]))


def summary(x: np.ndarray, y: np.ndarray, group: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of both classes, smallest and largest value of every feature, for groups 0 to ``groups`` - 1, none empty."""
    order = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[order], np.arange(groups))
    ordered = x[order]
    classes = np.bincount(group * 2 + y, minlength=2 * groups).reshape(-1, 2)
    return classes, np.minimum.reduceat(ordered, starts, axis=0), np.maximum.reduceat(ordered, starts, axis=0)


def grow_below(x: np.ndarray, y: np.ndarray, tree: int, node: int, growth: Growth) -> pd.DataFrame:
    """The node and all nodes below it, from the rows it holds.

    Rows are kept in order of their nodes, and a feature's values side by side, so that a level needs no sorting by value.
    """
    parts, found = [(x.T.astype(growth.kind, order="C"), y, np.array([node]), np.array([len(y)]))], []
    while parts:
        x, y, ids, sizes = parts.pop()
        if len(ids) > NODES_TOGETHER:
            half = len(ids) // 2
            first = sizes[:half].sum()
            parts += [(np.ascontiguousarray(x[:, :first]), y[:first], ids[:half], sizes[:half]),
                      (np.ascontiguousarray(x[:, first:]), y[first:], ids[half:], sizes[half:])]
            continue
        group, starts = np.repeat(np.arange(len(ids)), sizes), sizes.cumsum() - sizes
        ones = np.add.reduceat(y, starts)
        table, _ = growth.split(np.full(len(ids), tree), ids, np.stack([sizes - ones, ones], axis=1),
                                np.minimum.reduceat(x, starts, axis=1).T, np.maximum.reduceat(x, starts, axis=1).T,
                                lambda feature, cut: growth.left_counts(x, y, group, feature, cut))
        found.append(table)
        feature = table["feature"].to_numpy()
        inner = feature >= 0
        if inner.any():
            side = 2 * group + (picked(x, feature, group) > table["cut"].to_numpy()[group])
            rows = np.flatnonzero(inner[group])
            # Numbers this small are put in order without comparing them.
            rows = rows[np.argsort(side[rows].astype(np.uint16), kind="stable")]
            below = np.bincount(side[rows], minlength=2 * len(ids)).reshape(-1, 2)[inner].ravel()
            parts.append((x.take(rows, axis=1), y[rows], (2 * ids[inner, None] + np.arange(2)).ravel(), below))
    return pd.concat(found)


class Forest:
    """A table of nodes, in order of tree and node, that rows can be sent down."""

    def __init__(self, nodes: pd.DataFrame):
        tree, node = nodes["tree"].to_numpy(np.int64) << 32, nodes["node"].to_numpy(np.int64)
        self.feature, self.cut, self.value = (nodes[c].to_numpy() for c in ("feature", "cut", "value"))
        self.left, self.right = (np.searchsorted(tree + node, tree + 2 * node + side) for side in (0, 1))
        self.roots = np.flatnonzero(node == 1)

    def ends(self, x: np.ndarray) -> np.ndarray:
        """Place in the table of the node where each row ends, per tree (trees, rows)."""
        at = np.repeat(self.roots, len(x))
        row = np.tile(np.arange(len(x)), len(self.roots))
        moving = np.flatnonzero(self.feature[at] >= 0)
        while len(moving):
            node = at[moving]
            above = x[row[moving], self.feature[node]] > self.cut[node]
            at[moving] = np.where(above, self.right[node], self.left[node])
            moving = moving[self.feature[at[moving]] >= 0]
        return at.reshape(len(self.roots), len(x))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("id").to_numpy(zero_copy_only=False)


def _in_nodes(batch: pa.RecordBatch, growth: Growth, forest: Forest, trees: np.ndarray, wanted: np.ndarray):
    """x, y and place of every pair of row and tree that ends in a wanted node, and these places."""
    x, y = matrix(batch.column("x")), batch.column("y").to_numpy(zero_copy_only=False).astype(np.int64)
    at = forest.ends(x).ravel()
    row, at = np.tile(np.arange(len(y)), len(forest.roots))[wanted[at]], at[wanted[at]]
    times = growth.times(trees[at], _ids(batch)[row])
    if times is not None:
        row, at = np.repeat(row, times), np.repeat(at, times)
    places, group = np.unique(at, return_inverse=True)
    return x[row], y[row], places, group


def _split_large(rows: DataFrame, nodes: pd.DataFrame, large: np.ndarray, growth: Growth) -> tuple[pd.DataFrame, np.ndarray]:
    """Decide about the ``large`` nodes of a growing forest, with their rows where they lie."""
    context = rows.sparkSession.sparkContext
    forest = context.broadcast((Forest(nodes), nodes["tree"].to_numpy(), large))
    n_features = len(rows.first()["x"])

    def ranges(batches):
        for batch in batches:
            x, y, places, group = _in_nodes(batch, growth, *forest.value)
            if len(places):
                classes, low, high = summary(x, y, group, len(places))
                yield pa.record_batch([pa.array(places), pa.array(classes[:, 0]), pa.array(classes[:, 1]),
                                       pa.array(list(low)), pa.array(list(high))], ["place", "zero", "one", "low", "high"])

    every = range(n_features)
    found = (
        rows.mapInArrow(ranges, "place long, zero long, one long, low array<double>, high array<double>")
        .groupBy("place").agg(F.sum("zero").alias("zero"), F.sum("one").alias("one"),
                              F.array(*[F.min(F.col("low")[i]) for i in every]).alias("low"),
                              F.array(*[F.max(F.col("high")[i]) for i in every]).alias("high"))
        .toPandas().sort_values("place")
    )

    def count_left(feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        tried = context.broadcast((found["place"].to_numpy(), feature, cut))

        def counts(batches):
            own, feature, cut = tried.value
            for batch in batches:
                x, y, places, group = _in_nodes(batch, growth, *forest.value)
                if len(places):
                    asked = np.searchsorted(own, places)
                    left = growth.left_counts(np.ascontiguousarray(x.T), y, group, feature[asked], cut[asked])
                    left = left.reshape(len(places), -1, 2)
                    pick = np.tile(np.arange(left.shape[1]), len(places))
                    yield pa.record_batch(
                        [pa.array(np.repeat(asked, left.shape[1])), pa.array(pick), pa.array(left[:, :, 0].ravel()),
                         pa.array(left[:, :, 1].ravel())], ["asked", "pick", "zero", "one"])

        sums = (rows.mapInArrow(counts, "asked long, pick long, zero long, one long")
                .groupBy("asked", "pick").agg(F.sum("zero").alias("zero"), F.sum("one").alias("one")).toPandas())
        left = np.zeros((len(cut), cut[0].size, 2), np.int64)
        left[sums["asked"], sums["pick"]] = sums[["zero", "one"]]
        return left

    held = nodes.iloc[found["place"]]
    return growth.split(held["tree"].to_numpy(), held["node"].to_numpy(), found[["zero", "one"]].to_numpy(),
                        np.stack(found["low"]), np.stack(found["high"]), count_left)


def _grow_small_trees(rows: DataFrame, trees: int, growth: Growth) -> DataFrame:
    """All nodes of trees 0 to ``trees`` - 1, of which a task can hold all rows."""
    parts = -(-trees // TREES_PER_TASK)

    def packed(batches):
        for batch in batches:
            x, y = matrix(batch.column("x")), batch.column("y").to_numpy(zero_copy_only=False).astype(np.int8)
            yield pa.record_batch([pa.array([part.tobytes()], pa.binary()) for part in (_ids(batch), x, y)], ["id", "x", "y"])

    def grown(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, x, y = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind)
                     for c, kind in (("id", np.int64), ("x", np.float64), ("y", np.int8)))
        x, y, found = x.reshape(len(y), -1), y.astype(np.int64), []
        for tree in range(key[0].as_py(), trees, parts):
            times = growth.times(np.full(len(y), tree), ids)
            own = slice(None) if times is None else np.repeat(np.arange(len(y)), times)
            found.append(grow_below(x[own], y[own], tree, 1, growth))
        return pa.Table.from_pandas(pd.concat(found), preserve_index=False)

    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    # More partitions than parts, as several parts may fall into one.
    return (rows.mapInArrow(packed, "id binary, x binary, y binary").select(every, "id", "x", "y").repartition(4 * parts, "part")
            .groupBy("part").applyInArrow(grown, NODES))


def _grow_trees(rows: DataFrame, size: int, trees: range, growth: Growth, node_rows: int) -> DataFrame:
    """All nodes of ``trees``, grown on ``size`` rows."""
    # Nodes without a value are still to be decided.
    nodes = pd.DataFrame({"tree": np.array(trees, np.int32), "node": np.int64(1), "feature": np.int32(-1), "cut": 0.0,
                          "gain": 0.0, "value": np.nan, "size": size})
    while (large := (nodes["value"].isna() & (nodes["size"] > node_rows)).to_numpy()).any():
        decided, left = _split_large(rows, nodes, large, growth)
        own = decided.assign(size=nodes.loc[large, "size"].to_numpy())
        parents = own[own["feature"] >= 0]
        first = left.sum(axis=1)[own["feature"] >= 0]
        below = [pd.DataFrame({"tree": parents["tree"], "node": 2 * parents["node"] + side, "feature": np.int32(-1),
                               "cut": 0.0, "gain": 0.0, "value": np.nan, "size": count})
                 for side, count in ((0, first), (1, parents["size"] - first))]
        nodes = pd.concat([nodes[~large], own, *below]).sort_values(["tree", "node"], ignore_index=True)

    open_nodes = nodes["value"].isna().to_numpy()
    names = nodes[["tree", "node"]].to_numpy()
    forest = rows.sparkSession.sparkContext.broadcast((Forest(nodes), open_nodes, names))

    def sent(batches):
        known, wanted, names = forest.value
        for batch in batches:
            x, y = matrix(batch.column("x")), batch.column("y").to_numpy(zero_copy_only=False).astype(np.int8)
            for ends in known.ends(x):
                for place in np.unique(ends[wanted[ends]]).tolist():
                    own = np.flatnonzero(ends == place)
                    times = growth.times(np.full(len(own), names[place, 0]), _ids(batch)[own])
                    own = own if times is None else np.repeat(own, times)
                    yield pa.record_batch(
                        [pa.array([names[place, 0]], pa.int32()), pa.array([names[place, 1]], pa.int64()),
                         pa.array([x[own].tobytes()], pa.binary()), pa.array([y[own].tobytes()], pa.binary())],
                        ["tree", "node", "x", "y"])

    def grown(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        x, y = (b"".join(table.column(c).to_pylist()) for c in ("x", "y"))
        y = np.frombuffer(y, np.int8).astype(np.int64)
        found = grow_below(np.frombuffer(x, np.float64).reshape(len(y), -1), y, key[0].as_py(), key[1].as_py(), growth)
        return pa.Table.from_pandas(found, preserve_index=False)

    below = rows.mapInArrow(sent, "tree int, node long, x binary, y binary").groupBy("tree", "node").applyInArrow(grown, NODES)
    upper = nodes[~open_nodes].drop(columns="size")
    return below.unionByName(rows.sparkSession.createDataFrame(upper, NODES)) if len(upper) else below


def grow_forest(rows: DataFrame, work: WorkTables, weights: tuple[float, float], trees: int = 300, max_depth: int = 25,
                min_leaf: int = 3, seed: int = 42, node_rows: int = NODE_ROWS) -> DataFrame:
    """Node table (tree, node, feature, cut, gain, value) of a forest fitted on ``rows`` (x ARRAY<DOUBLE>, y 0 or 1).

    Node n has children 2n (up to the cut) and 2n + 1; a leaf has feature -1. ``value`` is the weighted share
    of class 1. Parts of the table are kept in ``work``, which the caller closes once the result is written.
    """
    first = rows.first()
    if first is None:
        raise ValueError("no rows to grow trees on")
    growth = Growth(weights, max(1, math.isqrt(len(first["x"]))), max_depth, min_leaf, seed)
    return grow(rows.withColumn("id", F.lit(0).cast("long")), work, growth, trees, node_rows)


def grow(rows: DataFrame, work: WorkTables, growth: Growth, trees: int, node_rows: int) -> DataFrame:
    """Node table of a forest grown on ``rows`` (id, x, y) in the way of ``growth``."""
    size = rows.count()
    if size <= node_rows:
        return _grow_small_trees(rows, trees, growth)
    at_once = max(1, ROWS_UNDER_WAY // size)
    parts = [work.save(_grow_trees(rows, size, range(k, min(k + at_once, trees)), growth, node_rows), f"trees-{k}")
             for k in range(0, trees, at_once)]
    nodes = parts[0]
    for part in parts[1:]:
        nodes = nodes.unionByName(part)
    return nodes


def forest_scores(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``rows`` (with ``x``) with ``score``, their leaves' mean value over all trees, in place of ``x``.

    Every block of rows meets every block of trees in some task, and the sums of these meetings are put together.
    """
    work = WorkTables(rows.sparkSession, "forest-scores")
    trees, count = nodes.agg(F.count_distinct("tree"), F.count(F.lit(1))).first()
    blocks = min(trees, -(-count // BLOCK_NODES))
    kept = rows.drop("x")

    def as_forest(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        forest = Forest(table.to_pandas().sort_values(["tree", "node"]))
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "forest": [pickle.dumps(forest)]})

    def packed(batches):
        for batch in batches:
            if batch.num_rows:
                sink = pa.BufferOutputStream()
                own = batch.drop_columns("x")
                with pa.ipc.new_stream(sink, own.schema) as stream:
                    stream.write_batch(own)
                yield pa.record_batch([pa.array([uuid.uuid4().hex]), pa.array([matrix(batch.column("x")).tobytes()], pa.binary()),
                                       pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([batch.num_rows])],
                                      ["pack", "x", "kept", "size"])

    def summed(batches):
        for batch in batches:
            for pack, x, size, block, forest in zip(*(batch.column(c) for c in ("pack", "x", "size", "block", "forest"))):
                x, forest = np.frombuffer(x.as_buffer(), np.float64).reshape(size.as_py(), -1), pickle.loads(forest.as_buffer())
                sums = np.concatenate([forest.value[forest.ends(x[k:k + 2048])].sum(axis=0) for k in range(0, len(x), 2048)])
                yield pa.record_batch([pa.array([pack.as_py()]), pa.array([block.as_py()], pa.int32()),
                                       pa.array([sums.tobytes()], pa.binary())], ["pack", "block", "sums"])

    def unpacked(batches):
        for batch in batches:
            for own, sums in zip(batch.column("kept"), batch.column("sums")):
                total = sum(np.frombuffer(part["sums"], np.float64) for part in sums.as_py())
                for part in pa.ipc.open_stream(own.as_buffer()):
                    yield part.append_column("score", pa.array(total / trees))

    forests = work.save(nodes.select((F.col("tree") % blocks).alias("block"), "tree", "node", "feature", "cut", "value")
                        .groupBy("block").applyInArrow(as_forest, "block int, forest binary"), "forests")
    packs = work.save(rows.mapInArrow(packed, "pack string, x binary, kept binary, size long"), "rows")
    sums = (packs.select("pack", "x", "size").crossJoin(forests).mapInArrow(summed, "pack string, block int, sums binary")
            .groupBy("pack").agg(F.array_sort(F.collect_list(F.struct("block", "sums"))).alias("sums")))
    return packs.join(sums, "pack").select("kept", "sums").mapInArrow(
        unpacked, StructType(kept.schema.fields).add("score", "double"))


def importances(nodes: DataFrame, n_features: int) -> list[float]:
    """Impurity-decrease importance per feature: per-tree shares of the Gini decrease, averaged.

    The per-tree table has at most trees x features rows, so it is brought back whole.
    """
    per_tree = nodes.where("feature >= 0").groupBy("tree", "feature").agg(F.sum("gain").alias("g"))
    share = per_tree.withColumn("share", F.col("g") / F.sum("g").over(Window.partitionBy("tree")))
    totals = {r["feature"]: r["s"] for r in share.groupBy("feature").agg(F.sum("share").alias("s")).collect()}
    whole = sum(totals.values())
    return [totals.get(i, 0.0) / whole if whole else 0.0 for i in range(n_features)]
