"""Jobs that watch the data and the alerts: late counts, fire events, feature drift, alert precision."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberpanel.config import FEATURES as MODEL_FEATURES
from emberpanel.operators import drift, events
from emberpanel.operators.panel import add_features, unit_thresholds
from emberpanel.operators.splits import split_label
from emberpanel.plans import staged
from emberpanel.plans.duckdb_sql import (BASE_PANEL, CLEAN, CLIMATE, FEATURES, LOCATED, PANEL_PREFIX,
                                         feature_panel_cte, with_ctes)
from emberpanel.sources.detections import month_start


def count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each unit's monthly count had landed when the month closed and a month later."""
    known = staged.located(spark, data_dir).select("unit_id", month_start().alias("data"), "landed_at")

    def before(months: int):
        return F.count_if(F.col("landed_at") < F.add_months("data", months).cast("timestamp_ntz"))

    counts = known.groupBy("unit_id", "data").agg(
        F.count(F.lit(1)).alias("focos"), before(1).alias("known_at_close"), before(2).alias("known_month_later"),
        F.to_date(F.max("landed_at")).alias("complete_on"))
    return counts.select("unit_id", "data", "focos", "known_at_close", "known_month_later",
                         (F.col("known_at_close") / F.col("focos")).alias("share_at_close"), "complete_on")


COUNT_REVISIONS_SQL = with_ctes(FEATURES, CLEAN, LOCATED) + """
SELECT unit_id, data, count(*) AS focos,
       count(*) FILTER (WHERE landed_at < data + INTERVAL 1 MONTH) AS known_at_close,
       count(*) FILTER (WHERE landed_at < data + INTERVAL 2 MONTH) AS known_month_later,
       count(*) FILTER (WHERE landed_at < data + INTERVAL 1 MONTH) / count(*) AS share_at_close,
       CAST(max(landed_at) AS DATE) AS complete_on
FROM located GROUP BY unit_id, data"""


def fire_events(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """Clean detections grouped into events, so that a long fire counts once and not once per satellite pass."""
    return events.fire_events(staged.clean(spark, data_dir), days)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of every model feature since the training years, to decide when to train again."""
    return drift.feature_drift(staged.features(spark, data_dir).withColumn("split", split_label()), MODEL_FEATURES)


FEATURE_DRIFT_SQL = PANEL_PREFIX + f""",
v AS (
  UNPIVOT (SELECT CASE WHEN data < DATE '2023-01-01' THEN 'train' WHEN data < DATE '2024-01-01' THEN 'validation'
                  ELSE 'test' END AS side, {", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in MODEL_FEATURES)} FROM panel)
  ON {", ".join(MODEL_FEATURES)} INTO NAME feature VALUE value
),
steps AS (
  SELECT s.split, feature, round(value, 6) AS x, count(*) FILTER (WHERE side = 'train') AS t,
         count(*) FILTER (WHERE side = s.split) AS o
  FROM v, (VALUES ('validation'), ('test')) s(split) GROUP BY ALL
),
shares AS (
  SELECT split, feature, sum(t) OVER w / nullif(sum(t) OVER f, 0) - sum(o) OVER w / nullif(sum(o) OVER f, 0) AS gap
  FROM steps WINDOW w AS (PARTITION BY split, feature ORDER BY x), f AS (PARTITION BY split, feature)
),
ks AS (SELECT split, feature, max(abs(gap)) AS ks FROM shares GROUP BY ALL)
SELECT k.split, k.feature, avg(value) FILTER (WHERE side = 'train') AS train_mean,
       avg(value) FILTER (WHERE side = k.split) AS split_mean, any_value(k.ks) AS ks
FROM ks k JOIN v USING (feature) GROUP BY ALL"""


def alert_precision(spark: SparkSession, data_dir: str, quantiles: Sequence[float] = (0.5, 0.75, 0.875)) -> DataFrame:
    """Share of alerts that a positive next-month target follows, for several alert thresholds.

    The stream's final alerts are the unit-months whose whole count exceeds the unit's threshold, so they
    are derived here from the counts.
    """
    base = staged.base_panel(spark, data_dir)
    outcomes = add_features(base).select("unit_id", "data", "target")
    limits = reduce(DataFrame.unionByName, [
        unit_thresholds(base, q).select("unit_id", F.lit(q).alias("q"), "threshold_mun") for q in quantiles])
    alert = F.col("focos") > F.coalesce("threshold_mun", F.lit(1.0))
    found = (
        staged.counts(spark, data_dir).withColumn("q", F.explode(F.array(*map(F.lit, quantiles))))
        .join(limits, ["unit_id", "q"], "left").where(alert).join(outcomes, ["unit_id", "data"], "left")
        .groupBy("q").agg(F.count(F.lit(1)).alias("alerts"), F.count("target").alias("judged"),
                          F.count_if(F.col("target") == 1).alias("hits"))
    )
    every = outcomes.agg(F.count_if(F.col("target") == 1).alias("positives")).select(
        "positives", F.explode(F.array(*map(F.lit, quantiles))).alias("q"))
    return every.join(found, "q", "left").na.fill(0, ["alerts", "judged", "hits"]).select(
        "q", "alerts", "judged", "hits", "positives", F.try_divide("hits", "judged").alias("precision"),
        F.try_divide("hits", "positives").alias("recall"))


ALERT_PRECISION_SQL = with_ctes(FEATURES, CLEAN, LOCATED, CLIMATE, BASE_PANEL, feature_panel_cte()) + """,
outcomes AS (SELECT unit_id, data, CAST(coalesce(next_focos > threshold_mun, false) AS INT) AS target FROM lagged),
limits AS (
  SELECT unit_id, q, coalesce(quantile_cont(focos, 0.5) FILTER (WHERE train AND q = 0.5),
                              quantile_cont(focos, 0.75) FILTER (WHERE train AND q = 0.75),
                              quantile_cont(focos, 0.875) FILTER (WHERE train AND q = 0.875), 1.0) AS threshold
  FROM (SELECT *, data < DATE '2023-01-01' AS train FROM base), (VALUES (0.5), (0.75), (0.875)) v(q) GROUP BY ALL
),
alerts AS (
  SELECT v.q, o.target FROM counts c CROSS JOIN (VALUES (0.5), (0.75), (0.875)) v(q)
  LEFT JOIN limits l ON l.unit_id = c.unit_id AND l.q = v.q LEFT JOIN outcomes o ON o.unit_id = c.unit_id AND o.data = c.data
  WHERE c.focos > coalesce(l.threshold, 1.0)
),
p AS (SELECT count(*) FILTER (WHERE target = 1) AS positives FROM outcomes)
SELECT CAST(q AS DOUBLE) AS q, count(*) AS alerts, count(target) AS judged, count(*) FILTER (WHERE target = 1) AS hits,
       any_value(positives) AS positives, count(*) FILTER (WHERE target = 1) / nullif(count(target), 0) AS precision,
       count(*) FILTER (WHERE target = 1) / nullif(any_value(positives), 0) AS recall
FROM alerts, p GROUP BY q"""
