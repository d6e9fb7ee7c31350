"""Boosted trees on the feature panel, with validation-based early stopping."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from emberpanel.config import FEATURES
from emberpanel.ml.boosting import BOOSTED_NODES, Boosting, grow_boosted
from emberpanel.ml.extra_trees import Forest, matrix
from emberpanel.ml.features import positive_weight
from emberpanel.operators import metrics
from emberpanel.sources.stages import WorkTables

SEED = 42
# Rows sent down the trees at once.
ROWS_TOGETHER = 2048


def _fit(train: DataFrame, **how) -> DataFrame:
    rows = train.select(F.xxhash64("unit_id", "data").alias("id"), F.array(*FEATURES).alias("x"), "y")
    return grow_boosted(rows, Boosting(positive_weight=positive_weight(train), **how))


def fit_rounds(train: DataFrame, rounds: int = 40, depth: int = 5, step: float = 0.05, subsample: float = 0.8,
               features: float = 0.8, seed: int = SEED) -> DataFrame:
    """Boosted trees with positives weighted by neg/pos, grown for all ``rounds``: their node table."""
    return _fit(train, rounds=rounds, depth=depth, step=step, row_share=subsample, feature_share=features, seed=seed)


def fit_boosted_plain(train: DataFrame, rounds: int = 300, depth: int = 5, seed: int = SEED) -> DataFrame:
    """Boosted trees with positives weighted by neg/pos and no early stopping (fold models)."""
    return _fit(train, rounds=rounds, depth=depth, seed=seed)


def _with_column(rows: DataFrame, name: str, kind: DataType, values: Callable[[np.ndarray], pa.Array]) -> DataFrame:
    """``rows`` with a column computed from their features."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.drop_columns("x").append_column(name, values(matrix(batch.column("x"))))

    return rows.withColumn("x", F.array(*FEATURES)).mapInArrow(run, StructType([*rows.schema.fields, StructField(name, kind)]))


def _margins(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Margin of each row after each round (rounds, rows)."""
    return np.concatenate([forest.value[forest.ends(x[k:k + ROWS_TOGETHER])].cumsum(axis=0)
                           for k in range(0, len(x), ROWS_TOGETHER)], axis=1)


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def _read(boosted: DataFrame) -> tuple[Forest, pd.DataFrame]:
    """The trees and the points of the calibration map, if any; their number depends on the model alone."""
    nodes = boosted.toPandas().sort_values(["tree", "node"], ignore_index=True)
    return Forest(nodes[nodes["tree"] >= 0]), nodes[nodes["tree"] < 0]


def scores_by_round(boosted: DataFrame, rows: DataFrame, *keep: str) -> DataFrame:
    """round, score after that round, and the columns ``keep`` of each row."""
    forest, _ = _read(boosted)

    def scores(x: np.ndarray) -> pa.Array:
        return pa.array(list(_probability(_margins(forest, x)).T), pa.list_(pa.float64()))

    return _with_column(rows.select(*keep, *FEATURES), "scores", ArrayType(DoubleType()), scores).select(
        *keep, F.posexplode("scores").alias("place", "score")).select((F.col("place") + 1).alias("round"), "score", *keep)


def boosting_history(boosted: DataFrame, train: DataFrame, validation: DataFrame, work: WorkTables, patience: int = 30) -> DataFrame:
    """round, train_ap, validation_ap, gain, kept: how boosting went, up to ``patience`` rounds in a row without gain.

    A round gains when its validation area is above that of every earlier one; the first always does. Rounds up to the last gain are kept.
    """
    parts = [scores_by_round(boosted, rows.select("y", F.lit(name).alias("part"), *FEATURES), "y", "part")
             for name, rows in (("train", train), ("validation", validation))]
    # A row for each distinct score after a round, saved as the ranking reads them several times.
    counts = work.save(parts[0].unionByName(parts[1]).groupBy("part", "round", "score", "y").count(), "scores")
    area = metrics.average_precision(counts, by=["part", "round"], weight="count")
    areas = area.groupBy("round").agg(*[F.max(F.when(F.col("part") == name, F.col("ap"))).alias(f"{name}_ap") for name in ("train", "validation")])
    in_order = Window.orderBy("round")  # a row per round
    best = F.max("validation_ap").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gained = areas.withColumn("gain", (F.col("round") == 1) | F.coalesce(F.col("validation_ap") > best, F.lit(False)))
    idle = F.col("round") - F.max(F.when(F.col("gain"), F.col("round"))).over(in_order)
    ended = F.max(F.col("idle") >= patience).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    grown = gained.withColumn("idle", idle).withColumn("ended", F.coalesce(ended, F.lit(False))).where(~F.col("ended"))
    last = F.max(F.when(F.col("gain"), F.col("round"))).over(Window.partitionBy())
    return grown.select("round", "train_ap", "validation_ap", "gain", (F.col("round") <= last).alias("kept"))


def first_rounds(boosted: DataFrame, rounds: int) -> DataFrame:
    """The same model without the trees after the first ``rounds``; nothing is fitted again."""
    return boosted.where(F.col("tree") < rounds)


def calibrate(boosted: DataFrame, validation: DataFrame) -> DataFrame:
    """The model together with an isotonic map fitted on its validation scores.

    The map's points are rows of tree -1, with the score as ``cut`` and the calibrated score as ``value``.
    """
    fitted = metrics.isotonic_fit(score(boosted, validation))
    points = [(-1, k, -1, float(at), 0.0, float(value), 0.0) for k, (at, value) in enumerate(zip(fitted.boundaries, fitted.predictions))]
    return boosted.unionByName(boosted.sparkSession.createDataFrame(points, BOOSTED_NODES))


def margin(boosted: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows with ``margin``, the sum of their leaves' values."""
    forest, _ = _read(boosted)
    return _with_column(rows, "margin", DoubleType(), lambda x: pa.array(_margins(forest, x)[-1]))


def score(boosted: DataFrame, rows: DataFrame, calibrated: bool = False) -> DataFrame:
    """Rows with ``score``: probability of class 1 (the calibrated value for a calibrated model)."""
    forest, points = _read(boosted)
    at, value = points["cut"].to_numpy(), points["value"].to_numpy()

    def scores(x: np.ndarray) -> pa.Array:
        raw = _probability(_margins(forest, x)[-1])
        return pa.array(np.interp(raw, at, value) if calibrated else raw)

    return _with_column(rows, "score", DoubleType(), scores)
