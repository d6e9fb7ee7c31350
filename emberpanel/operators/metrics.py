"""Ranking and threshold metrics of binary scores as DataFrame jobs.

Everything starts from one row per distinct score with its positive and negative
counts (a map-side combined aggregate). Cumulative counts in descending score order
are computed per score bucket: bucket edges are approximate quantiles of the distinct
scores, each bucket sums its own rows in a window, and earlier buckets' totals come
from a small aggregate. No step puts all scores in one task.

With ``by``, a metric is that of each group: several models or rounds are then measured in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.feature import Bucketizer

DEFAULT_BUCKETS = 64


def score_counts(scored: DataFrame, score: str = "score", label: str = "y") -> DataFrame:
    """score, pos, neg: rows per distinct score by class."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def _bucketed(per_score: DataFrame, buckets: int) -> DataFrame:
    """Add ``bucket`` so that higher buckets hold higher scores (edges from approximate quantiles)."""
    probs = [i / buckets for i in range(1, buckets)]
    row = per_score.agg(F.percentile_approx("score", probs, 10_000).alias("q")).first()
    edges = sorted(set(row["q"] or []))
    if not edges:
        return per_score.withColumn("bucket", F.lit(0.0))
    splits = [float("-inf"), *edges, float("inf")]
    return Bucketizer(splits=splits, inputCol="score", outputCol="bucket").transform(per_score)


def descending_totals(per_score: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add tp, fp: positives and negatives with score >= this score, and P, N totals."""
    b = _bucketed(per_score, buckets)
    sums = b.groupBy("bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    # Offsets: totals of all buckets above (a handful of rows).
    above = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = sums.select(
        "bucket",
        F.coalesce(F.sum("bpos").over(above), F.lit(0)).alias("opos"),
        F.coalesce(F.sum("bneg").over(above), F.lit(0)).alias("oneg"),
        F.sum("bpos").over(everything).alias("P"),
        F.sum("bneg").over(everything).alias("N"),
    )
    within = Window.partitionBy("bucket").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = b.select("score", "pos", "neg", "bucket",
                     F.sum("pos").over(within).alias("lpos"), F.sum("neg").over(within).alias("lneg"))
    return local.join(F.broadcast(offsets), "bucket").select(
        "score", "pos", "neg",
        (F.col("lpos") + F.col("opos")).cast("long").alias("tp"),
        (F.col("lneg") + F.col("oneg")).cast("long").alias("fp"),
        F.col("P").cast("long").alias("P"), F.col("N").cast("long").alias("N"),
    )


def _ranked_in_groups(scored: DataFrame, score: str, label: str, buckets: int, by: Sequence[str], weight: str | None) -> DataFrame:
    """Columns ``by`` and the totals of :func:`descending_totals` within each group; groups are few."""
    rows = F.col(weight) if weight else F.lit(1)
    counts = scored.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, rows).otherwise(0)).alias("pos"), F.sum(F.when(F.col(label) == 0, rows).otherwise(0)).alias("neg"))
    edges = counts.groupBy(*by).agg(F.percentile_approx("score", [i / buckets for i in range(1, buckets)], 1_000).alias("edges"))
    counts = counts.join(F.broadcast(edges), list(by)).select(
        *by, "score", "pos", "neg", F.size(F.filter("edges", lambda e: e < F.col("score"))).alias("bucket"))
    group = Window.partitionBy(*by)
    above = group.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy(*by, "bucket").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).select(
        *by, "bucket", F.coalesce(F.sum("p").over(above), F.lit(0)).alias("opos"), F.coalesce(F.sum("n").over(above), F.lit(0)).alias("oneg"),
        F.sum("p").over(group).alias("P"), F.sum("n").over(group).alias("N"))
    down = Window.partitionBy(*by, "bucket").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = counts.select("*", F.sum("pos").over(down).alias("lpos"), F.sum("neg").over(down).alias("lneg"))
    return local.join(F.broadcast(totals), [*by, "bucket"]).select(
        *by, "score", "pos", "neg", (F.col("lpos") + F.col("opos")).alias("tp"), (F.col("lneg") + F.col("oneg")).alias("fp"), "P", "N")


def ranked_scores(scored: DataFrame, score: str = "score", label: str = "y", buckets: int = DEFAULT_BUCKETS,
                  by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """The totals at every distinct score (see :func:`descending_totals`), which every metric here starts from.

    Metrics take this table in place of the scored rows, so that several of them can share it.
    With ``by``, ``weight`` may name a column that tells how many rows a row stands for.
    """
    if {"tp", "fp", "P", "N"} <= set(scored.columns):
        return scored
    if by:
        return _ranked_in_groups(scored, score, label, buckets, by, weight)
    return descending_totals(score_counts(scored, score, label), buckets)


def roc_auc(scored: DataFrame, score: str = "score", label: str = "y", buckets: int = DEFAULT_BUCKETS,
            by: Sequence[str] = ()) -> DataFrame:
    """positives, negatives, auc (ties count one half; NULL when a class is absent)."""
    t = ranked_scores(scored, score, label, buckets, by)
    # Negatives strictly below a score = N - fp(>= score); ties contribute half.
    wins = F.col("pos") * (F.col("N") - F.col("fp") + F.col("neg") * F.lit(0.5))
    agg = t.groupBy(*by).agg(F.sum(wins).alias("w"),
                             F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
                             F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"))
    return agg.select(
        *by, "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("w") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"),
    )


def _precision() -> Column:
    return F.col("tp") / (F.col("tp") + F.col("fp"))


def _recall() -> Column:
    return F.when(F.col("P") > 0, F.col("tp") / F.col("P"))


def pr_points(scored: DataFrame, score: str = "score", label: str = "y", buckets: int = DEFAULT_BUCKETS,
              by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """threshold, tp, fp, precision, recall, pos: one row per distinct score."""
    t = ranked_scores(scored, score, label, buckets, by, weight)
    return t.select(*by, F.col("score").alias("threshold"), "tp", "fp", _precision().alias("precision"),
                    _recall().alias("recall"), "pos", "P")


def with_final_point(points: DataFrame) -> DataFrame:
    """Append the (threshold NULL, precision 1, recall 0) end point."""
    spark = points.sparkSession
    final = spark.createDataFrame([(None, None, None, 1.0, 0.0)],
                                  "threshold double, tp long, fp long, precision double, recall double")
    return points.select("threshold", "tp", "fp", "precision", "recall").unionByName(final)


def pr_curve(scored: DataFrame, **kw) -> DataFrame:
    return with_final_point(pr_points(scored, **kw))


def pr_at(scored: DataFrame, at: float = 0.5, by: Sequence[str] = (), **kw) -> DataFrame:
    """Precision and recall at the smallest distinct score >= ``at``; (NULL, 1, 0) if none.

    Recall stays NULL where there are no positives.
    """
    reached = F.when(F.col("threshold") >= F.lit(at), F.col("threshold"))
    best = pr_points(scored, by=by, **kw).groupBy(*by).agg(
        F.min_by(F.struct("threshold", "precision", "recall"), reached).alias("b"))
    return best.select(
        *by,
        F.col("b.threshold").alias("threshold"),
        F.when(F.col("b.threshold").isNull(), F.lit(1.0)).otherwise(F.col("b.precision")).alias("precision"),
        F.when(F.col("b.threshold").isNull(), F.lit(0.0)).otherwise(F.col("b.recall")).alias("recall"),
    )


def break_even(scored: DataFrame, by: Sequence[str] = (), **kw) -> DataFrame:
    """The curve point (final point excluded) minimising |precision - recall|, lowest threshold on ties."""
    pts = pr_points(scored, by=by, **kw)
    gap = F.abs(F.col("precision") - F.col("recall"))
    best = pts.groupBy(*by).agg(F.min_by(F.struct("threshold", "precision", "recall"),
                                         F.struct(gap, F.col("threshold"))).alias("b"))
    return best.select(*by, "b.threshold", "b.precision", "b.recall")


def fbeta_points(scored: DataFrame, beta: float = 2.0, **kw) -> DataFrame:
    """threshold, fbeta, precision, recall at every distinct score (0 when undefined)."""
    b2 = beta * beta
    pts = pr_points(scored, **kw)
    p, r = F.col("precision"), F.col("recall")
    f = F.try_divide((1 + b2) * p * r, b2 * p + r)
    return pts.select("threshold", F.coalesce(f, F.lit(0.0)).alias("fbeta"), "precision", "recall")


def best_fbeta(scored: DataFrame, beta: float = 2.0, **kw) -> DataFrame:
    """The threshold of highest F-beta (lowest threshold on ties), with its F-beta, precision, recall."""
    pts = fbeta_points(scored, beta, **kw)
    best = pts.agg(F.min_by(F.struct("threshold", "fbeta", "precision", "recall"),
                            F.struct(-F.col("fbeta"), F.col("threshold"))).alias("b"))
    return best.select("b.threshold", "b.fbeta", "b.precision", "b.recall")


def average_precision(scored: DataFrame, by: Sequence[str] = (), **kw) -> DataFrame:
    """Step-sum average precision: sum over distinct scores of (recall gain) x precision."""
    pts = pr_points(scored, by=by, **kw)
    return pts.groupBy(*by).agg(
        F.when(F.first("P") > 0, F.sum(F.try_divide("pos", "P") * F.col("precision"))).alias("ap"))


def classification_report(scored: DataFrame, threshold: Column, score: str = "score", label: str = "y") -> DataFrame:
    """Per-class precision, recall, F1 and support at ``score >= threshold``, plus accuracy and means.

    Any 0/0 is 0. One aggregate, then a fixed set of rows built from it.
    """
    pred = (F.col(score) >= threshold).cast("int")
    y = F.col(label)
    c = scored.agg(
        F.count_if((y == 1) & (pred == 1)).alias("tp"), F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"), F.count_if((y == 0) & (pred == 0)).alias("tn"),
    )

    def div(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(p: Column, r: Column) -> Column:
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    tp, fp, fn, tn = (F.col(n) for n in ("tp", "fp", "fn", "tn"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = tp + fp + fn + tn
    acc = div(tp + tn, n)
    f0, f1v = f1(p0, r0), f1(p1, r1)
    def row(label: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), support.alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1v, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1v) / 2, n),
        row("weighted avg", div(p0 * s0 + p1 * s1, n), div(r0 * s0 + r1 * s1, n),
            div(f0 * s0 + f1v * s1, n), n),
    )
    return c.select(F.inline(rows)).select("label", "precision", "recall", "f1", F.col("support").cast("long"))


def isotonic_fit(scored: DataFrame, score: str = "score", label: str = "y"):
    """Fit Spark ML's isotonic regression (non-decreasing) of the label on the score."""
    from pyspark.ml.regression import IsotonicRegression
    from pyspark.ml.feature import VectorAssembler

    data = VectorAssembler(inputCols=[score], outputCol="features").transform(
        scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias("label")))
    return IsotonicRegression(isotonic=True, featuresCol="features", labelCol="label").fit(data)


def isotonic_table(scored: DataFrame, score: str = "score", label: str = "y"):
    """score, weight, fitted: the calibration map at every distinct score, and the model."""
    model = isotonic_fit(scored, score, label)
    per_score = scored.groupBy(F.col(score).cast("double").alias("score")).agg(F.count(F.lit(1)).alias("weight"))
    from pyspark.ml.feature import VectorAssembler
    fitted = model.setFeaturesCol("features").setPredictionCol("fitted").transform(
        VectorAssembler(inputCols=["score"], outputCol="features").transform(per_score))
    return fitted.select("score", F.col("weight").cast("long"), "fitted"), model
