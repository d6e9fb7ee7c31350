"""Chronological splits, month folds and the guards that keep them honest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberpanel.config import TEST_START, TRAIN_END

SPLITS = ("train", "validation", "test")


class LeakageError(RuntimeError):
    """A training month does not precede every validation month."""


class SingleClassError(ValueError):
    """A split holds only one target class."""


def split_label(date: Column | str = "data", train_end: str = TRAIN_END, test_start: str = TEST_START) -> Column:
    """train before ``train_end``, validation before ``test_start``, test after (dates compare as dates)."""
    d = F.col(date) if isinstance(date, str) else date
    return (
        F.when(d < F.lit(train_end).cast("date"), F.lit("train"))
        .when(d < F.lit(test_start).cast("date"), F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def with_split(panel: DataFrame) -> DataFrame:
    return panel.withColumn("split", split_label())


def split_profile(panel: DataFrame) -> DataFrame:
    """Per split with rows: rows, units, first/last month, total detections, positive targets."""
    return (
        with_split(panel).groupBy("split")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("unit_id").alias("units"),
             F.min("data").alias("first_month"), F.max("data").alias("last_month"),
             F.sum("focos").cast("long").alias("focos_total"), F.sum("target").cast("long").alias("positives"))
    )


def target_distribution(spark: SparkSession, panel: DataFrame) -> DataFrame:
    """Rows and share per (split, target) for train/validation/test/all, empty classes as 0."""
    counted = (
        with_split(panel)
        .select(F.explode(F.array(F.col("split"), F.lit("all"))).alias("split"), "target")
        .groupBy("split", "target").agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = spark.createDataFrame([(s, t) for s in (*SPLITS, "all") for t in (0, 1)], "split string, target int")
    full = grid.join(counted, ["split", "target"], "left").withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long"))
    total = F.sum("rows").over(Window.partitionBy("split"))
    return full.select("split", "target", "rows",
                       F.when(total > 0, F.col("rows") / total).alias("share"))


def class_weights(panel: DataFrame, train_end: str = TRAIN_END) -> DataFrame:
    """Balanced weights n / (2 n_class) and the negative-to-positive ratio on training rows."""
    train = panel.where(F.col("data") < F.lit(train_end).cast("date"))
    agg = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("target") == 1).alias("n_pos"),
        F.count_if(F.col("target") == 0).alias("n_neg"),
    )
    return agg.select(
        "n", "n_pos", "n_neg",
        F.try_divide(F.col("n"), F.col("n_pos") * 2).cast("double").alias("w_pos"),
        F.try_divide(F.col("n"), F.col("n_neg") * 2).cast("double").alias("w_neg"),
        F.try_divide(F.col("n_neg"), F.col("n_pos")).cast("double").alias("pos_ratio"),
    )


def class_presence(spark: SparkSession, panel: DataFrame, splits=("train", "validation")) -> DataFrame:
    """classes = distinct targets per split (0 when empty), ok = both classes present."""
    present = with_split(panel).groupBy("split").agg(F.countDistinct("target").alias("classes"))
    grid = spark.createDataFrame([(s,) for s in splits], "split string")
    return grid.join(present, "split", "left").select(
        "split", F.coalesce(F.col("classes"), F.lit(0)).cast("int").alias("classes"),
        (F.coalesce(F.col("classes"), F.lit(0)) == 2).alias("ok"))


def require_both_classes(result: DataFrame) -> DataFrame:
    """Raise naming the first split whose ``ok`` is false; else return ``result``."""
    bad = [r["split"] for r in result.where(~F.col("ok")).select("split").collect()]
    if bad:
        raise SingleClassError(f"split {bad[0]} holds fewer than two target classes")
    return result


def month_folds(panel: DataFrame, k: int = 3) -> DataFrame:
    """fold, data, role: expanding-window folds over the panel's distinct months.

    With n months and block b = n // (k + 1), fold f validates months with index in
    [n - (k - f + 1) b, n - (k - f) b) and trains on every earlier month. The month list
    is tiny (one row per calendar month), so its global ordering is cheap.
    """
    months = panel.select("data").distinct()
    everything = Window.partitionBy()
    indexed = months.select(
        "data",
        (F.row_number().over(Window.orderBy("data")) - 1).alias("i"),
        F.count(F.lit(1)).over(everything).alias("n"),
    ).withColumn("b", F.floor(F.col("n") / F.lit(k + 1)))
    f = F.col("fold")
    start = F.col("n") - (F.lit(k) - f + 1) * F.col("b")
    end = F.col("n") - (F.lit(k) - f) * F.col("b")
    role = F.when((F.col("i") >= start) & (F.col("i") < end), F.lit("validation")).when(
        F.col("i") < start, F.lit("train"))
    return (
        indexed.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
        .withColumn("role", role)
        .where(F.col("role").isNotNull() & (F.col("b") > 0))
        .select(F.col("fold").cast("int").alias("fold"), "data", "role")
    )


def fold_bounds(folds: DataFrame) -> DataFrame:
    """Per fold: last training month, first validation month, ok = last_train < first_validation."""
    return folds.groupBy("fold").agg(
        F.max(F.when(F.col("role") == "train", F.col("data"))).alias("last_train"),
        F.min(F.when(F.col("role") == "validation", F.col("data"))).alias("first_validation"),
    ).withColumn("ok", F.coalesce(F.col("last_train") < F.col("first_validation"), F.lit(True)))


def require_no_leak(bounds: DataFrame) -> DataFrame:
    bad = [r["fold"] for r in bounds.where(~F.col("ok")).select("fold").collect()]
    if bad:
        raise LeakageError(f"fold {bad[0]}: a training month does not precede validation")
    return bounds
