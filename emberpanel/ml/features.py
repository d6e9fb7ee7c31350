"""Model inputs: the 19-feature vector, splits and class weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberpanel.config import FEATURES, TEST_START, TRAIN_END
from emberpanel.operators.splits import split_label


def labelled(panel: DataFrame) -> DataFrame:
    """Panel rows with ``label`` (double target), ``y`` (int target) and ``split``."""
    return panel.select(
        "unit_id", "data", *FEATURES, F.col("target").cast("double").alias("label"),
        F.col("target").cast("int").alias("y"), split_label().alias("split"))


def in_split(name: str) -> Column:
    d = F.col("data")
    return {
        "train": d < F.lit(TRAIN_END).cast("date"),
        "validation": (d >= F.lit(TRAIN_END).cast("date")) & (d < F.lit(TEST_START).cast("date")),
        "test": d >= F.lit(TEST_START).cast("date"),
    }[name]


def class_weights(train: DataFrame) -> tuple[float, float]:
    """n / (2 n_class) for class 0 and 1, from one aggregate over the training rows; 0 for a class without rows."""
    row = train.agg(F.count_if(F.col("y") == 0).alias("neg"), F.count_if(F.col("y") == 1).alias("pos")).first()
    n = row["neg"] + row["pos"]
    return tuple(n / (2.0 * count) if count else 0.0 for count in row)


def positive_weight(train: DataFrame) -> float:
    """Negatives / positives on the training rows; 1 without positives."""
    row = train.agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")).first()
    return row["neg"] / row["pos"] if row["pos"] else 1.0
