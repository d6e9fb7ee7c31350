"""ELECTRE Tri-B sorting of units into ordered risk classes by their mean probability.

Profiles b1 < b2 < b3 split the probability range; q, p, v are indifference,
preference and veto thresholds. A unit outranks profile b when the credibility of
"a is at least as risky as b" reaches the cut; the pessimistic rule gives the unit
the highest class whose lower profile it outranks. All of it is column arithmetic
against a one-row profile table, joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberpanel.config import (CREDIBILITY_CUT, FIXED_PROFILES, PROFILE_FRACTIONS, RISK_CLASSES, RISK_COLOURS,
                               THRESHOLD_FRACTIONS)


def unit_probabilities(scored: DataFrame, score: str = "score") -> DataFrame:
    """unit_id, prob (mean score over the unit's rows), months (rows)."""
    return scored.groupBy("unit_id").agg(F.avg(score).alias("prob"), F.count(F.lit(1)).alias("months"))


def probability_quantiles(probs: DataFrame) -> DataFrame:
    """pmin, p25, p50, p75, pmax of unit probabilities (linear interpolation)."""
    q = F.percentile("prob", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return probs.agg(F.min("prob").alias("pmin"), q.alias("q"), F.max("prob").alias("pmax")).select(
        "pmin", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "pmax")


def profiles(probs: DataFrame, calibrated: bool = True, fractions=PROFILE_FRACTIONS,
             fixed=FIXED_PROFILES, thresholds=THRESHOLD_FRACTIONS, cut: float = CREDIBILITY_CUT) -> DataFrame:
    """One row: pmin, pmax, b1..b3, q, p, v, lambda, degenerate (zero probability range)."""
    ext = probs.agg(F.min("prob").alias("pmin"), F.max("prob").alias("pmax"))
    r = F.col("pmax") - F.col("pmin")
    if calibrated:
        bs = [(F.col("pmin") + r * F.lit(f)).alias(f"b{i}") for i, f in enumerate(fractions, 1)]
    else:
        bs = [F.lit(float(b)).alias(f"b{i}") for i, b in enumerate(fixed, 1)]
    qpv = [(r * F.lit(f)).alias(n) for n, f in zip(("q", "p", "v"), thresholds)]
    return ext.select("pmin", "pmax", *bs, *qpv, F.lit(cut).alias("lambda"), (r == 0).alias("degenerate"))


def credibility(a: Column, b: Column, q: Column, p: Column, v: Column) -> Column:
    """Credibility that ``a`` outranks profile ``b``: concordance weakened by discordance."""
    diff = b - a
    c = F.when(diff <= q, F.lit(1.0)).when(diff >= p, F.lit(0.0)).otherwise(F.try_divide(p - diff, p - q))
    d = F.when(diff <= p, F.lit(0.0)).when(diff >= v, F.lit(1.0)).otherwise(F.try_divide(diff - p, v - p))
    weakened = F.when(c < 1, c * (1 - d) / (1 - c)).otherwise(F.lit(0.0))
    return F.when(d > c, weakened).otherwise(c)


def classify(probs: DataFrame, prof: DataFrame) -> DataFrame:
    """unit_id, prob, class, class_rank by the pessimistic rule (highest profile outranked)."""
    one = F.broadcast(prof.withColumn("_k", F.lit(1)))
    joined = probs.withColumn("_k", F.lit(1)).join(one, "_k")
    a, q, p, v, lam = (F.col(n) for n in ("prob", "q", "p", "v", "lambda"))
    rank = F.lit(0)
    for k in (1, 2, 3):
        rank = F.when(credibility(a, F.col(f"b{k}"), q, p, v) >= lam, F.lit(k)).otherwise(rank)
    labels = F.array(*[F.lit(c) for c in RISK_CLASSES])
    return joined.select("unit_id", "prob", F.element_at(labels, rank + 1).alias("class"),
                         rank.cast("int").alias("class_rank"))


def class_distribution(classes: DataFrame) -> DataFrame:
    """All four classes with unit counts and shares (0 when there are no units)."""
    spark = classes.sparkSession
    grid = spark.createDataFrame(list(zip(RISK_CLASSES, range(4))), "class string, class_rank int")
    counted = classes.groupBy("class").agg(F.count(F.lit(1)).alias("units"))
    full = grid.join(counted, "class", "left").withColumn("units", F.coalesce(F.col("units"), F.lit(0)).cast("long"))
    total = F.sum("units").over(Window.partitionBy())  # four rows
    return full.select("class", "class_rank", "units",
                       F.coalesce(F.try_divide(F.col("units").cast("double"), total), F.lit(0.0)).alias("share"))


def colour(cls: Column) -> Column:
    """Display colour of a class; NULL without class."""
    pairs = []
    for name in RISK_CLASSES:
        pairs += [F.lit(name), F.lit(RISK_COLOURS[name])]
    return F.when(cls.isNotNull(), F.try_element_at(F.create_map(*pairs), cls))
