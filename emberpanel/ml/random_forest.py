"""Random forest grown on the executors and kept as a table of nodes, so that no process holds the whole model.

It grows as extra trees do (see :mod:`emberpanel.ml.extra_trees`), with two differences: every tree sees its own
bootstrap sample, and a node tries all cuts between the value bins of a few random features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberpanel.ml.extra_trees import NODE_ROWS, NODES, Growth, grow, matrix, picked, uniform
from emberpanel.sources.stages import WorkTables

BINS = 64
# Chance of being drawn at most 0, 1, 2, ... times into a sample as large as the table.
DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


@dataclass(frozen=True)
class BinnedGrowth(Growth):
    """Growth on bin numbers instead of values."""

    kind: ClassVar[type] = np.uint8

    def cuts(self, low: np.ndarray, high: np.ndarray, chance: np.ndarray) -> np.ndarray:
        return np.broadcast_to(np.arange(BINS - 1.0), (*low.shape, BINS - 1))

    def left_counts(self, x: np.ndarray, y: np.ndarray, group: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        counts = np.zeros((*cut.shape, 2), np.int64)
        class_of_group = group * BINS * 2 + y
        for k in range(feature.shape[1]):
            place = class_of_group + 2 * picked(x, feature[:, k], group).astype(np.int64)
            of_bins = np.bincount(place, minlength=len(feature) * BINS * 2).reshape(-1, BINS, 2)
            counts[:, k] = of_bins.cumsum(axis=1)[:, :-1]
        return counts

    def times(self, tree: np.ndarray, row_id: np.ndarray) -> np.ndarray:
        return np.searchsorted(DRAWN, uniform(self.seed + 1, tree, row_id, 1)[:, 0])


def bin_edges(rows: DataFrame) -> list[np.ndarray]:
    """Upper ends of each feature's value bins but the last, from approximate quantiles."""
    shares = [k / BINS for k in range(1, BINS)]
    # A row per feature: one expression for all of them keeps the plan small, however many there are.
    found = rows.select(F.posexplode("x").alias("feature", "value")).groupBy("feature").agg(
        F.percentile_approx("value", shares, 10_000).alias("edges")).collect()
    return [np.unique(row["edges"]) for row in sorted(found)]


def grow_random_forest(rows: DataFrame, work: WorkTables, weights: tuple[float, float], trees: int = 300, max_depth: int = 15,
                       min_leaf: int = 6, seed: int = 42, node_rows: int = NODE_ROWS) -> DataFrame:
    """Node table, as that of extra trees, of a forest fitted on ``rows`` (id LONG, x ARRAY<DOUBLE>, y 0 or 1).

    A row's ``id`` decides how often each tree draws it.
    """
    first = rows.first()
    if first is None:
        raise ValueError("no rows to grow trees on")
    edges = bin_edges(rows)

    def binned(batches):
        for batch in batches:
            x = matrix(batch.column("x"))
            bins = np.stack([np.searchsorted(own, x[:, i]) for i, own in enumerate(edges)], axis=1).astype(np.float64)
            yield pa.record_batch([batch.column("id"), pa.array(list(bins), pa.list_(pa.float64())), batch.column("y")], ["id", "x", "y"])

    def with_values(batches):
        for batch in batches:
            feature, cut = (batch.column(c).to_numpy() for c in ("feature", "cut"))
            values = [edges[f][min(int(c), len(edges[f]) - 1)] if f >= 0 else 0.0 for f, c in zip(feature.tolist(), cut.tolist())]
            yield batch.set_column(batch.schema.get_field_index("cut"), "cut", pa.array(values, pa.float64()))

    in_bins = work.save(rows.select("id", "x", "y").mapInArrow(binned, "id long, x array<double>, y int"), "bins")
    growth = BinnedGrowth(weights, math.ceil(math.sqrt(len(first["x"]))), max_depth, min_leaf, seed)
    return grow(in_bins, work, growth, trees, node_rows).mapInArrow(with_values, NODES)
