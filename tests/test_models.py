"""Model jobs: exact rows and labels against DuckDB, learned scores by their properties."""

import pytest
from pyspark.sql import functions as F

from emberpanel.config import FEATURES, MIN_MEAN_AUC
from emberpanel.ml import trees
from emberpanel.operators import metrics
from emberpanel.plans import models
from emberpanel.plans.duckdb_sql import BASE_PANEL, CLEAN, CLIMATE, LOCATED, PANEL_PREFIX, feature_panel_cte, with_ctes
from emberpanel.plans.duckdb_sql import FEATURES as FEATURES_SQL
from emberpanel.plans.panel import MONTH_FOLDS_SQL
from tests.helpers import assert_same, duck_rows

VALIDATION_ROWS_SQL = PANEL_PREFIX + """
SELECT unit_id, data, CAST(target AS INT) AS y FROM panel
WHERE data >= DATE '2023-01-01' AND data < DATE '2024-01-01'"""

FITS = [models.random_forest_fit, models.extra_trees_fit, models.boosted_trees_fit, models.calibrated_boosted_fit]


@pytest.mark.parametrize("job", FITS, ids=[f.__name__ for f in FITS])
def test_fit_scores_every_validation_row(spark, sf001, job):
    scored = job(spark, sf001).cache()
    assert scored.columns == ["unit_id", "data", "y", "score"]
    assert_same(scored.select("unit_id", "data", "y"), sf001, VALIDATION_ROWS_SQL)
    bounds = scored.agg(F.min("score").alias("lo"), F.max("score").alias("hi")).first()
    assert 0.0 <= bounds["lo"] <= bounds["hi"] <= 1.0
    assert metrics.roc_auc(scored).first()["auc"] > 0.7


def test_calibration_is_monotone_and_mean_preserving(spark, sf001):
    raw = models.boosted_trees_fit(spark, sf001).withColumnRenamed("score", "raw")
    cal = models.calibrated_boosted_fit(spark, sf001)
    pairs = sorted((r["raw"], r["score"]) for r in raw.join(cal, ["unit_id", "data", "y"]).collect())
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(pairs, pairs[1:]))
    means = cal.agg(F.avg("score").alias("s"), F.avg("y").alias("y")).first()
    assert means["s"] == pytest.approx(means["y"], abs=1e-9)


def test_model_selection_chooses_highest_auc(spark, sf001):
    table = {r["model"]: r for r in models.model_selection(spark, sf001).collect()}
    assert set(table) == set(models.MODELS)
    assert sum(r["chosen"] for r in table.values()) == 1
    best = max(models.MODELS, key=lambda m: (table[m]["auc"], -models.MODELS.index(m)))
    assert table[best]["chosen"]
    rf = models.random_forest_fit(spark, sf001)
    assert table["random_forest"]["auc"] == pytest.approx(metrics.roc_auc(rf).first()["auc"], abs=1e-12)


def test_shapley_values_add_up_to_the_margin(spark, sf001):
    phis = models.shap_attribution(spark, sf001).cache()
    per_row = phis.groupBy("unit_id", "data").agg(
        F.count(F.lit(1)).alias("n"), F.sum("phi").alias("total"), F.first("base").alias("base"),
        F.first("margin").alias("margin"))
    worst = per_row.agg(F.max(F.abs(F.col("total") + F.col("base") - F.col("margin"))).alias("err"),
                        F.min("n").alias("lo"), F.max("n").alias("hi")).first()
    assert worst["err"] < 1e-6
    assert worst["lo"] == worst["hi"] == len(FEATURES)
    summary = phis.groupBy("feature").agg(F.avg(F.abs("phi")).alias("a"), F.first("mean_abs_phi").alias("m"))
    assert summary.where(F.abs(F.col("a") - F.col("m")) > 1e-12).count() == 0


def test_fold_table_and_gate(spark, sf001):
    table = models.fold_auc_validation(spark, sf001).orderBy("fold").collect()
    sql = ("SELECT f.fold, count(*) FILTER (WHERE f.role = 'train') AS train_rows, "
           "count(*) FILTER (WHERE f.role = 'validation') AS validation_rows "
           f"FROM ({MONTH_FOLDS_SQL}) f JOIN ({PANEL_PREFIX} SELECT * FROM panel) p USING (data) "
           "GROUP BY f.fold ORDER BY f.fold")
    _, expected = duck_rows(sf001, sql)
    assert [(r["fold"], r["train_rows"], r["validation_rows"]) for r in table] == [tuple(e) for e in expected]
    aucs = [r["auc"] for r in table]
    mean = sum(aucs) / len(aucs)
    assert table[0]["mean_auc"] == pytest.approx(mean)
    assert table[0]["std_auc"] == pytest.approx((sum((a - mean) ** 2 for a in aucs) / len(aucs)) ** 0.5)
    assert all(r["passed"] == (mean >= MIN_MEAN_AUC) for r in table)


def test_fold_importances_are_ranked_shares(spark, sf001):
    rows = models.fold_feature_stability(spark, sf001).collect()
    for fold in (1, 2, 3):
        own = sorted((r for r in rows if r["fold"] == fold), key=lambda r: r["rank"])
        assert sorted(r["feature"] for r in own) == sorted(FEATURES)
        assert [r["rank"] for r in own] == list(range(1, len(FEATURES) + 1))
        assert [r["importance"] for r in own] == sorted((r["importance"] for r in own), reverse=True)
        assert sum(r["importance"] for r in own) == pytest.approx(1)
    for r in rows:
        ranks = [o["rank"] for o in rows if o["feature"] == r["feature"]]
        assert (r["best_rank"], r["worst_rank"]) == (min(ranks), max(ranks))


def test_forecast_covers_the_units_of_the_newest_month(spark, sf001):
    forecast = models.next_month_forecast(spark, sf001)
    newest = with_ctes(FEATURES_SQL, CLEAN, LOCATED, CLIMATE, BASE_PANEL, feature_panel_cte()) + """
    SELECT unit_id, CAST(data + INTERVAL 1 MONTH AS DATE) AS forecast_month, threshold_mun FROM lagged
    WHERE data = (SELECT max(data) FROM climate)"""
    assert_same(forecast.select("unit_id", "forecast_month", "threshold_mun"), sf001, newest)
    rows = forecast.collect()
    assert any(r["score"] is not None for r in rows)
    assert all((r["alert"] is None) if r["score"] is None else r["alert"] == (r["score"] >= r["threshold"]) for r in rows)


@pytest.mark.parametrize("model", models.MODELS)
def test_every_model_scores_new_rows(spark, sf001, model):
    known = models.scored_rows(spark, sf001, model).limit(5).collect()
    rows = models.model_rows(spark, sf001).drop("label", "y", "split")
    scores = {(r["unit_id"], r["data"]): r["score"] for r in models.model_scores(spark, sf001, model, rows).collect()}
    assert all(scores[r["unit_id"], r["data"]] == pytest.approx(r["score"]) for r in known)


def test_quality_gate_stops_a_weak_model(spark):
    # A made-up fold table below the gate.
    weak = spark.createDataFrame([(1, 0.55, False)], "fold int, mean_auc double, passed boolean")
    with pytest.raises(models.QualityGateError):
        models.require_quality(weak)


def test_test_report_and_scoring(spark, sf001):
    report = {r["label"]: r for r in models.test_evaluation(spark, sf001).collect()}
    assert set(report) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    _, test_rows = duck_rows(sf001, PANEL_PREFIX + " SELECT count(*) FROM panel WHERE data >= DATE '2024-01-01'")
    assert report["0"]["support"] + report["1"]["support"] == test_rows[0][0]
    assert len({r["threshold"] for r in report.values()}) == 1
    scored = models.batch_scoring(spark, sf001)
    assert_same(scored.select("unit_id", "data", "y"), sf001,
                PANEL_PREFIX + " SELECT unit_id, data, CAST(target AS INT) AS y FROM panel")
    top = models.feature_importance(spark, sf001).collect()
    assert len(top) <= 15 and [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(r["feature"] in FEATURES for r in top)


def test_whole_run_classes_follow_the_closed_form(spark, sf001):
    table = models.risk_classification_run(spark, sf001).collect()
    probs = [r["prob"] for r in table]
    lo, hi = min(probs), max(probs)
    span = hi - lo
    # With q < p < v the veto never binds: a unit reaches profile k when
    # prob >= b_k - (p - cut * (p - q)).
    cuts = [lo + span * f - (0.20 * span - 0.65 * (0.20 - 0.10) * span) for f in (0.30, 0.55, 0.88)]
    for r in table:
        expected = sum(r["prob"] >= c - 1e-12 for c in cuts) if span > 0 else 3
        assert r["class_rank"] == expected or abs(min(abs(r["prob"] - c) for c in cuts)) < 1e-9
        assert r["class"] == ("Low", "Moderate", "High", "Critical")[r["class_rank"]]
    _, units = duck_rows(sf001, PANEL_PREFIX + " SELECT count(DISTINCT unit_id) FROM panel")
    assert len(table) == units[0][0]


def test_boosting_history(spark, sf001):
    """Areas by round are those of the model cut there, and the model in use ends at the last gain."""
    history = {r["round"]: r for r in models.boosting_history(spark, sf001).collect()}
    assert sorted(history) == list(range(1, len(history) + 1)) and len(history) <= 40
    best, last = None, 0
    for i in sorted(history):
        gain = best is None or history[i].validation_ap > best
        assert history[i].gain == gain
        if gain:
            best, last = history[i].validation_ap, i
    assert [i for i in sorted(history) if history[i].kept] == list(range(1, last + 1))
    used = metrics.average_precision(models.boosted_trees_fit(spark, sf001)).first().ap
    assert abs(used - history[last].validation_ap) < 1e-9
    full, rows = models.boosted_rounds(spark, sf001), models.model_rows(spark, sf001).where("data < '2023-01-01'")
    for i in (1, 5):  # after one round, leaves that differ by rounding alone may count as tied or not
        scored = trees.score(trees.first_rounds(full, i), rows)
        assert abs(metrics.average_precision(scored).first().ap - history[i].train_ap) < (0.01 if i == 1 else 1e-9)


def test_fitted_models_score_without_another_class_check(spark, sf001, monkeypatch):
    expected = models.model_selection(spark, sf001).count()

    def asked_again(*_):
        raise AssertionError("the classes were checked when the models were fitted")

    monkeypatch.setattr(models, "class_presence", asked_again)
    assert models.model_selection(spark, sf001).count() == expected
    for name in models.MODELS:
        assert models.validation_scores(spark, sf001, name).count() > 0
    assert models.batch_scoring(spark, sf001).count() > 0
