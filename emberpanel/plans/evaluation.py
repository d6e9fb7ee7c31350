"""Metric jobs over stand-in scores computed from the feature panel.

The stand-in score focos_lag1 / (focos_lag1 + threshold_mun + 1) is a fixed,
reproducible function of the panel, so every metric job has an exact expected
result; the same operators score the learned models in :mod:`emberpanel.plans.models`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberpanel.config import TEST_START, TRAIN_END
from emberpanel.operators import metrics
from emberpanel.plans import staged
from emberpanel.plans.duckdb_sql import PANEL_PREFIX


def standin_score() -> Column:
    lag1 = F.col("focos_lag1").cast("double")
    return lag1 / (lag1 + F.col("threshold_mun") + F.lit(1.0))


def standin_scores(spark: SparkSession, data_dir: str, split: str = "validation") -> DataFrame:
    """unit_id, data, y, score for one split of the feature panel."""
    panel = staged.features(spark, data_dir)
    d = F.col("data")
    where = {
        "train": d < F.lit(TRAIN_END).cast("date"),
        "validation": (d >= F.lit(TRAIN_END).cast("date")) & (d < F.lit(TEST_START).cast("date")),
        "test": d >= F.lit(TEST_START).cast("date"),
        "all": F.lit(True),
    }[split]
    return panel.where(where).select("unit_id", "data", F.col("target").alias("y"), standin_score().alias("score"))


_SCORED_SQL = PANEL_PREFIX + """,
scored AS (
  SELECT unit_id, data, target AS y, CAST(focos_lag1 AS DOUBLE) / (CAST(focos_lag1 AS DOUBLE) + threshold_mun + 1.0) AS score,
         CASE WHEN data < DATE '2023-01-01' THEN 'train' WHEN data < DATE '2024-01-01' THEN 'validation'
              ELSE 'test' END AS split
  FROM panel
),
val AS (SELECT * FROM scored WHERE split = 'validation'),
per_score AS (
  SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM val GROUP BY score
),
points AS (
  SELECT score AS threshold, pos,
         sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
         sum(pos) OVER () AS P
  FROM per_score
),
curve AS (
  SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, tp / (tp + fp) AS precision,
         CASE WHEN P > 0 THEN tp / P END AS recall, pos, P
  FROM points
),
fb AS (
  SELECT threshold, precision, recall,
         coalesce(CASE WHEN 4 * precision + recall <> 0 THEN 5 * precision * recall / (4 * precision + recall) END, 0.0) AS fbeta
  FROM curve
)"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC (average ranks for ties) of the stand-in validation scores."""
    return metrics.roc_auc(standin_scores(spark, data_dir))


ROC_AUC_SQL = _SCORED_SQL + """,
ranked AS (SELECT y, avg(r) OVER (PARTITION BY score) AS ar FROM (SELECT *, row_number() OVER (ORDER BY score) AS r FROM val))
SELECT count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y = 0) AS negatives,
       CASE WHEN count(*) FILTER (WHERE y = 1) > 0 AND count(*) FILTER (WHERE y = 0) > 0 THEN
         (sum(ar) FILTER (WHERE y = 1) - count(*) FILTER (WHERE y = 1) * (count(*) FILTER (WHERE y = 1) + 1) / 2.0)
         / (count(*) FILTER (WHERE y = 1) * count(*) FILTER (WHERE y = 0)) END AS auc
FROM ranked"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct validation score, plus the final (1, 0) point."""
    return metrics.pr_curve(standin_scores(spark, data_dir))


PRECISION_RECALL_CURVE_SQL = _SCORED_SQL + """
SELECT threshold, tp, fp, precision, recall FROM curve
UNION ALL SELECT NULL, NULL, NULL, 1.0, 0.0"""


def pr_at_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at the first curve point whose threshold is at least 0.5."""
    return metrics.pr_at(standin_scores(spark, data_dir), 0.5)


PR_AT_HALF_SQL = _SCORED_SQL + """
SELECT min(threshold) AS threshold, CASE WHEN count(*) = 0 THEN 1.0 ELSE arg_min(precision, threshold) END AS precision,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE arg_min(recall, threshold) END AS recall
FROM curve WHERE threshold >= 0.5"""


def break_even_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curve point where precision and recall are closest (lowest threshold on ties)."""
    return metrics.break_even(standin_scores(spark, data_dir))


BREAK_EVEN_POINT_SQL = _SCORED_SQL + """
SELECT threshold, precision, recall FROM (SELECT NULL) dummy
LEFT JOIN (SELECT threshold, precision, recall FROM curve
           ORDER BY abs(precision - recall), threshold LIMIT 1) ON true"""


def fbeta_threshold(spark: SparkSession, data_dir: str, beta: float = 2.0) -> DataFrame:
    """Threshold maximising F-beta over all distinct validation scores (lowest on ties)."""
    return metrics.best_fbeta(standin_scores(spark, data_dir), beta)


FBETA_THRESHOLD_SQL = _SCORED_SQL + """
SELECT threshold, fbeta, precision, recall FROM (SELECT NULL) dummy
LEFT JOIN (SELECT threshold, fbeta, precision, recall FROM fb ORDER BY fbeta DESC, threshold LIMIT 1) ON true"""


def classification_report(spark: SparkSession, data_dir: str, beta: float = 2.0) -> DataFrame:
    """Per-class quality on test rows at the F-beta threshold tuned on validation rows."""
    best = metrics.best_fbeta(standin_scores(spark, data_dir), beta)
    test = standin_scores(spark, data_dir, "test")
    # One-row threshold attached to every test row by a broadcast join on a constant key.
    with_t = test.join(F.broadcast(best.select(F.col("threshold").alias("t"))), how="left")
    return metrics.classification_report(with_t, F.col("t"))


CLASSIFICATION_REPORT_SQL = _SCORED_SQL + """,
best AS (SELECT threshold FROM fb ORDER BY fbeta DESC, threshold LIMIT 1),
test AS (SELECT y, CAST(score >= (SELECT threshold FROM best) AS INT) AS pred FROM scored WHERE split = 'test'),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE y = 0 AND pred = 1) AS fp,
             count(*) FILTER (WHERE y = 1 AND (pred = 0 OR pred IS NULL)) AS fn,
             count(*) FILTER (WHERE y = 0 AND (pred = 0 OR pred IS NULL)) AS tn FROM test),
m AS (SELECT *, coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             tp + fp + fn + tn AS n FROM c),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
             coalesce((tp + tn) / nullif(n, 0), 0) AS acc FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(tn + fp AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, tp + fn FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * (tn + fp) + p1 * (tp + fn)) / nullif(n, 0), 0),
                 coalesce((r0 * (tn + fp) + r1 * (tp + fn)) / nullif(n, 0), 0),
                 coalesce((f0 * (tn + fp) + f1 * (tp + fn)) / nullif(n, 0), 0), n FROM f"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-sum average precision of the stand-in validation scores."""
    return metrics.average_precision(standin_scores(spark, data_dir))


AVERAGE_PRECISION_SQL = _SCORED_SQL + """
SELECT CASE WHEN max(P) > 0 THEN sum(pos / P * precision) END AS ap FROM curve"""


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-decreasing calibration map from validation scores to outcome rates."""
    table, _ = metrics.isotonic_table(standin_scores(spark, data_dir))
    return table


# Max-min characterisation of the isotonic fit: fitted(i) = max over a <= i of
# min over b >= i of the weighted mean of pooled points a..b.
ISOTONIC_CALIBRATION_SQL = _SCORED_SQL + """,
pooled AS (SELECT score, count(*) AS weight, sum(y) AS ysum, row_number() OVER (ORDER BY score) AS i
           FROM val GROUP BY score),
cum AS (SELECT *, sum(weight) OVER (ORDER BY i) AS cw, sum(ysum) OVER (ORDER BY i) AS cy FROM pooled),
blocks AS (SELECT a.i AS a, b.i AS b, (b.cy - a.cy + a.ysum) / (b.cw - a.cw + a.weight) AS mean
           FROM cum a JOIN cum b ON a.i <= b.i),
inner_min AS (SELECT p.i, blk.a, min(blk.mean) AS m FROM pooled p JOIN blocks blk ON blk.a <= p.i AND blk.b >= p.i
              GROUP BY p.i, blk.a)
SELECT p.score, CAST(p.weight AS BIGINT) AS weight, max(im.m) AS fitted
FROM pooled p JOIN inner_min im USING (i) GROUP BY p.score, p.weight"""
