"""Metric jobs against their DuckDB reference SQL, plus metric properties on made-up scores."""

import pytest
from pyspark.sql import functions as F

from emberpanel.operators import metrics
from emberpanel.plans import evaluation as ev
from tests.helpers import assert_same

CASES = [
    (ev.roc_auc, ev.ROC_AUC_SQL),
    (ev.precision_recall_curve, ev.PRECISION_RECALL_CURVE_SQL),
    (ev.pr_at_half, ev.PR_AT_HALF_SQL),
    (ev.break_even_point, ev.BREAK_EVEN_POINT_SQL),
    (ev.fbeta_threshold, ev.FBETA_THRESHOLD_SQL),
    (ev.classification_report, ev.CLASSIFICATION_REPORT_SQL),
    (ev.average_precision, ev.AVERAGE_PRECISION_SQL),
    (ev.isotonic_calibration, ev.ISOTONIC_CALIBRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, tol=1e-9)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "score double, y int")


def test_auc_with_ties_and_many_buckets(spark):
    # Made-up scores with ties; brute-force pair count as the expectation.
    rows = [(0.1, 0), (0.4, 1), (0.4, 0), (0.35, 1), (0.8, 1), (0.8, 0), (0.05, 0), (0.9, 1)]
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    for buckets in (1, 3, 64):
        got = metrics.roc_auc(_scored(spark, rows), buckets=buckets).first()
        assert got["auc"] == pytest.approx(wins / (len(pos) * len(neg)))
        assert (got["positives"], got["negatives"]) == (4, 4)


def test_auc_invariant_under_monotone_map(spark):
    rows = [(i / 37.0, int((i * 7) % 5 < 2)) for i in range(37)]
    df = _scored(spark, rows)
    a = metrics.roc_auc(df).first()["auc"]
    b = metrics.roc_auc(df.withColumn("score", F.exp(F.col("score") * 3) - 5)).first()["auc"]
    assert a == pytest.approx(b)


def test_pr_at_half_without_scores_above(spark):
    got = metrics.pr_at(_scored(spark, [(0.1, 1), (0.2, 0)]), 0.5).first()
    assert (got["threshold"], got["precision"], got["recall"]) == (None, 1.0, 0.0)


def test_report_without_predicted_positives(spark):
    df = _scored(spark, [(0.1, 1), (0.2, 0)]).withColumn("t", F.lit(0.9))
    rows = {r["label"]: r for r in metrics.classification_report(df, F.col("t")).collect()}
    assert rows["1"]["precision"] == 0.0 and rows["1"]["support"] == 1
    assert rows["accuracy"]["f1"] == 0.5


def test_fbeta_ties_take_lowest_threshold(spark):
    # Two thresholds with identical confusion counts cannot happen; equal F-beta can.
    rows = [(0.9, 1), (0.8, 0), (0.7, 1), (0.6, 0)]
    got = metrics.best_fbeta(_scored(spark, rows)).first()
    pts = metrics.fbeta_points(_scored(spark, rows)).collect()
    top = max(p["fbeta"] for p in pts)
    assert got["threshold"] == min(p["threshold"] for p in pts if p["fbeta"] == top)


def test_isotonic_is_monotone_and_mean_preserving(spark):
    rows = [(0.1, 1), (0.1, 0), (0.2, 1), (0.3, 0), (0.3, 0), (0.5, 1), (0.7, 0), (0.9, 1), (0.9, 1)]
    table, _ = metrics.isotonic_table(_scored(spark, rows))
    t = sorted((r["score"], r["weight"], r["fitted"]) for r in table.collect())
    fitted = [f for _, _, f in t]
    assert fitted == sorted(fitted)
    mean = sum(w * f for _, w, f in t) / sum(w for _, w, _ in t)
    assert mean == pytest.approx(sum(y for _, y in rows) / len(rows))


def test_metrics_share_one_ranking(spark):
    """Each metric gives the same from the rows and from their ranked totals, tied scores included."""
    rows = spark.createDataFrame([(k % 7 / 7, k % 3 % 2) for k in range(40)], "score double, y int")
    ranked = metrics.ranked_scores(rows).cache()
    for metric in (metrics.roc_auc, metrics.pr_at, metrics.break_even, metrics.average_precision, metrics.best_fbeta):
        assert metric(ranked).first() == metric(rows).first()
    assert sorted(metrics.pr_points(ranked).collect()) == sorted(metrics.pr_points(rows).collect())
