"""Exact path-dependent tree Shapley values of a boosted model's raw margin.

For one tree, the expected output given the features in S is a sum over leaves of
``value * prod(g_f(S))`` over the distinct features f on the leaf's path, where
g_f(S) is 1/0 (does x satisfy the path's conditions on f) when f is in S and the
product of the path's cover ratios on f otherwise. Each leaf is therefore a product
game over at most depth features, whose Shapley values have a closed form: for
feature i, (a_i - b_i) times the weighted sum, over subsets of the other path
features, of products of their a's and b's, with weights |S|!(m-1-|S|)!/m!. The
polynomial prod(b_f + a_f z) gives all subset sizes at once.

The leaf-path table depends only on the model (trees x leaves, at most 2^depth per
tree) and is shipped to the tasks; the rows are scored batch by batch with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tree_nodes(boosted: DataFrame) -> list[dict]:
    """Nodes of every tree from a boosted model's node table (model-sized)."""
    inner = F.col("feature") >= 0
    df = boosted.select(
        F.col("tree").alias("treeID"), F.col("node").alias("id"), "value", "cover",
        F.when(inner, 2 * F.col("node")).otherwise(-1).alias("left"), F.when(inner, 2 * F.col("node") + 1).otherwise(-1).alias("right"),
        "feature", F.col("cut").alias("threshold"))
    return [r.asDict() for r in df.collect()]


def leaf_paths(nodes: list[dict]) -> tuple[list[tuple[int, float, dict]], dict[int, float]]:
    """Per leaf: (tree, value, {feature: (conditions [(threshold, goes_left)], cover ratio)}),
    and per tree the expected value under the cover distribution."""
    by_tree: dict[int, dict[int, dict]] = {}
    for n in nodes:
        by_tree.setdefault(n["treeID"], {})[n["id"]] = n
    leaves = []
    expected = {}
    for tree, table in by_tree.items():
        root_id = min(table)
        root_cover = table[root_id]["cover"]
        total = 0.0
        stack = [(root_id, {})]
        while stack:
            nid, path = stack.pop()
            node = table[nid]
            if node["left"] < 0:
                leaves.append((tree, node["value"], path))
                weight = np.prod([ratio for _, ratio in path.values()]) if path else 1.0
                total += node["value"] * weight
                continue
            f, t = node["feature"], node["threshold"]
            for child, goes_left in ((node["left"], True), (node["right"], False)):
                ratio = table[child]["cover"] / node["cover"] if node["cover"] else 0.0
                conds, r = path.get(f, ([], 1.0))
                new = dict(path)
                new[f] = (conds + [(t, goes_left)], r * ratio)
                stack.append((child, new))
        expected[tree] = total if root_cover else 0.0
    return leaves, expected


def shapley_batch(x: np.ndarray, leaves, n_features: int) -> np.ndarray:
    """phi (rows x features) for a batch of feature rows."""
    n = x.shape[0]
    phi = np.zeros((n, n_features))
    for _, value, path in leaves:
        if not path:
            continue
        feats = list(path)
        m = len(feats)
        a = {}
        b = {}
        for f in feats:
            conds, ratio = path[f]
            ok = np.ones(n, dtype=bool)
            for threshold, goes_left in conds:
                ok &= (x[:, f] <= threshold) if goes_left else (x[:, f] > threshold)
            a[f] = ok.astype(float)
            b[f] = ratio
        weights = [factorial(k) * factorial(m - 1 - k) / factorial(m) for k in range(m)]
        for i in feats:
            coeffs = [np.ones(n)]
            for f in feats:
                if f == i:
                    continue
                nxt = [c * b[f] for c in coeffs] + [np.zeros(n)]
                for k, c in enumerate(coeffs):
                    nxt[k + 1] = nxt[k + 1] + c * a[f]
                coeffs = nxt
            s = sum(w * c for w, c in zip(weights, coeffs))
            phi[:, i] += value * (a[i] - b[i]) * s
    return phi


def attribution(rows: DataFrame, features: Sequence[str], leaves, expected: dict[int, float],
                keys: Sequence[str] = ("unit_id", "data")) -> DataFrame:
    """keys, feature, phi, base per row and feature (long form), computed in Arrow batches."""
    base = float(sum(expected.values()))
    names = list(features)
    key_fields = [rows.schema[k] for k in keys]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields)
    schema += ", feature string, phi double, base double"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[names].to_numpy(dtype=float)
            phi = shapley_batch(x, leaves, len(names))
            out = pd.DataFrame({k: np.repeat(pdf[k].to_numpy(), len(names)) for k in keys})
            out["feature"] = np.tile(np.array(names, dtype=object), len(pdf))
            out["phi"] = phi.reshape(-1)
            out["base"] = base
            yield out

    return rows.select(*keys, *names).mapInPandas(run, schema)
