"""Boosted trees: the same model however the rows are dealt out, and one pass over the rows for all rounds."""

import pytest
from pyspark.sql import functions as F
from emberpanel.operators import metrics


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: class 1 where the first value is high and the second low, with a few exceptions.
    x = F.array(*[(F.xxhash64("id", F.lit(k)) % 1000).cast("double") for k in range(4)])
    return spark.range(3000).select("id", x.alias("x")).select(
        "id", "x", (((F.col("x")[0] > 200) & (F.col("x")[1] < 300)) | (F.col("id") % 50 == 0)).cast("int").alias("y")).cache()


def _nodes(table):
    return sorted(tuple(r) for r in table.collect())


def test_metrics_of_groups_are_those_of_each_alone(spark):
    # Made-up scores with many ties; group 2 has no score of at least 0.5, group 3 no positives.
    scored = spark.range(900).select(
        (F.col("id") % 4).cast("int").alias("model"), (F.abs(F.xxhash64("id")) % 40 / 40).alias("s"), F.abs(F.xxhash64("id", F.lit(1)) % 3).alias("c"))
    scored = scored.select("model", F.when(F.col("model") == 2, F.col("s") / 4).otherwise(F.col("s")).alias("score"),
                           ((F.col("c") == 0) & (F.col("model") != 3)).cast("int").alias("y")).cache()
    for metric in (metrics.roc_auc, metrics.pr_at, metrics.break_even, metrics.average_precision):
        together = {r["model"]: tuple(r)[1:] for r in metric(scored, by=["model"]).collect()}
        for model in range(4):
            alone = tuple(metric(scored.where(F.col("model") == model)).first())
            assert together[model] == pytest.approx(alone)
