"""Shift of feature distributions between a base set of rows and later ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64
DIGITS = 6


def feature_drift(rows: DataFrame, features: Sequence[str], base: str = "train",
                  others: Sequence[str] = ("validation", "test")) -> DataFrame:
    """split, feature, train_mean, split_mean, ks for each of ``others`` against ``base`` (values of column ``split``).

    ``ks`` is the largest distance between the two sides' shares of rows up to a value, over all values
    rounded to ``DIGITS`` decimals. Shares add up within ranges of values and then over the ranges, so no task
    sorts all values of a feature. Means and ``ks`` are NULL for a side without rows.
    """
    sides = (base, *others)
    values = rows.select("split", F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in features])).alias("v")
    ).select("split", "v.feature", "v.value")
    of_side = {side: F.col("split") == side for side in sides}
    means = values.groupBy("feature").agg(
        *[F.avg(F.when(own, F.col("value"))).alias(f"mean_{side}") for side, own in of_side.items()],
        *[F.count_if(own).alias(f"all_{side}") for side, own in of_side.items()])

    counts = values.groupBy("feature", F.round("value", DIGITS).alias("value")).agg(
        *[F.count_if(own).alias(side) for side, own in of_side.items()])
    edges = counts.groupBy("feature").agg(F.percentile_approx("value", [i / BUCKETS for i in range(1, BUCKETS)]).alias("edges"))
    placed = counts.join(F.broadcast(edges), "feature").withColumn(
        "bucket", F.size(F.filter("edges", lambda edge: edge < F.col("value")))).drop("edges")
    earlier = Window.partitionBy("feature").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("feature", "bucket").agg(*[F.sum(side).alias(side) for side in sides]).select(
        "feature", "bucket", *[F.coalesce(F.sum(side).over(earlier), F.lit(0)).alias(f"before_{side}") for side in sides])
    within = Window.partitionBy("feature", "bucket").orderBy("value")
    reached = placed.select("feature", "bucket", *[F.sum(side).over(within).alias(side) for side in sides])

    def share(side: str):
        return F.try_divide(F.col(side) + F.col(f"before_{side}"), F.col(f"all_{side}"))

    gaps = (
        reached.join(F.broadcast(before), ["feature", "bucket"]).join(F.broadcast(means), "feature").groupBy("feature")
        .agg(*[F.max(F.abs(share(side) - share(base))).alias(f"ks_{side}") for side in others])
    )
    per_split = F.explode(F.array(*[
        F.struct(F.lit(side).alias("split"), F.col(f"mean_{side}").alias("split_mean"), F.col(f"ks_{side}").alias("ks"))
        for side in others])).alias("s")
    return means.join(gaps, "feature").select("feature", F.col(f"mean_{base}").alias("train_mean"), per_split).select(
        "s.split", "feature", "train_mean", "s.split_mean", "s.ks")
