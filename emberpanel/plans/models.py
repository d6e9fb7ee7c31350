"""Model jobs: fits on training months, validation scores, model choice, test report, scoring.

Fitted models are stages: each is saved under the stage folder once per data folder,
parameters and library version, and loaded by later jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberpanel.config import FEATURES, MIN_MEAN_AUC, TEST_START
from emberpanel.ml import trees
from emberpanel.ml.attribution import attribution, leaf_paths, tree_nodes
from emberpanel.ml.extra_trees import forest_scores, grow_forest, importances
from emberpanel.ml.features import class_weights, in_split, labelled
from emberpanel.ml.random_forest import grow_random_forest
from emberpanel.operators import baselines, electre, metrics, splits
from emberpanel.operators.panel import add_features
from emberpanel.operators.splits import class_presence, require_both_classes
from emberpanel.plans import staged
from emberpanel.sources import collection as collection_ops
from emberpanel.sources.stages import WorkTables, stage
from emberpanel.sources.tables import read_table, table_path

_INPUTS = ("climate_responses", "detections", "boundaries", "states")


def _inputs(data_dir: str) -> list[str]:
    return [table_path(data_dir, t) for t in _INPUTS]


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-panel rows with label, y and split, to score by a model that is fitted already."""
    return labelled(staged.features(spark, data_dir))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`labelled_rows` to fit a model on; stops when train or validation has one class."""
    require_both_classes(class_presence(spark, staged.features(spark, data_dir)))
    return labelled_rows(spark, data_dir)


def random_forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest as a stage: its node table (tree, node, feature, cut, gain, value)."""
    work = WorkTables(spark, "random-forest")

    def build() -> DataFrame:
        train = model_rows(spark, data_dir).where(in_split("train"))
        return grow_random_forest(train.select(F.xxhash64("unit_id", "data").alias("id"), F.array(*FEATURES).alias("x"), "y"),
                                  work, class_weights(train))

    try:
        return stage(spark, "random_forest", build, _inputs(data_dir))
    finally:
        work.close()


def boosting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall area of the boosted trees after each round, and which rounds the model keeps (a stage)."""
    work = WorkTables(spark, "boosting-history")

    def build() -> DataFrame:
        boosted, rows = boosted_rounds(spark, data_dir), labelled_rows(spark, data_dir)
        return trees.boosting_history(boosted, rows.where(in_split("train")), rows.where(in_split("validation")), work)

    try:
        return stage(spark, "boosting_history", build, _inputs(data_dir))
    finally:
        work.close()


def boosted_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted trees of all rounds, before any are dropped."""
    return stage(spark, "boosted_rounds", lambda: trees.fit_rounds(model_rows(spark, data_dir).where(in_split("train"))),
                 _inputs(data_dir))


def boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted trees up to the last round that raised the validation area."""
    def fit() -> DataFrame:
        kept = boosting_history(spark, data_dir).where("kept").count()
        return trees.first_rounds(boosted_rounds(spark, data_dir), kept)

    return stage(spark, "boosted_trees", fit, _inputs(data_dir))


def calibrated_model(spark: SparkSession, data_dir: str) -> DataFrame:
    def fit() -> DataFrame:
        return trees.calibrate(boosted_model(spark, data_dir), labelled_rows(spark, data_dir).where(in_split("validation")))

    return stage(spark, "calibrated_boosted", fit, _inputs(data_dir))


def _scores(model: DataFrame, rows: DataFrame, calibrated: bool = False) -> DataFrame:
    return trees.score(model, rows, calibrated).select("unit_id", "data", "y", "score")


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted random forest fitted on training months; validation rows with their scores."""
    return validation_scores(spark, data_dir, "random_forest").select("unit_id", "data", "y", "score")


def boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees stopped on validation PR area; validation rows with their scores."""
    return _scores(boosted_model(spark, data_dir), labelled_rows(spark, data_dir).where(in_split("validation")))


def calibrated_boosted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree scores calibrated by an isotonic map fitted on the validation months."""
    return _scores(calibrated_model(spark, data_dir), labelled_rows(spark, data_dir).where(in_split("validation")), calibrated=True)


def extra_trees_nodes(spark: SparkSession, data_dir: str, trees_n: int = 300, max_depth: int = 25,
                      min_leaf: int = 3) -> DataFrame:
    """Extra-trees model as a stage: its node table (tree, node, feature, cut, gain, value)."""
    work = WorkTables(spark, "extra-trees")

    def build() -> DataFrame:
        train = model_rows(spark, data_dir).where(in_split("train"))
        return grow_forest(train.select(F.array(*FEATURES).alias("x"), "y"), work, class_weights(train),
                           trees_n, max_depth, min_leaf)

    try:
        return stage(spark, "extra_trees", build, _inputs(data_dir),
                     {"trees": trees_n, "depth": max_depth, "min_leaf": min_leaf})
    finally:
        work.close()


def extra_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extremely randomised trees fitted on training months; validation rows with their scores."""
    return validation_scores(spark, data_dir, "extra_trees").select("unit_id", "data", "y", "score")


# The three candidate models, in tie-break order.
MODELS = ("random_forest", "extra_trees", "calibrated_boosted")


def model_scores(spark: SparkSession, data_dir: str, model: str, rows: DataFrame) -> DataFrame:
    """``rows`` (with all features, none NULL) with their ``score`` under the saved ``model``."""
    if model == "random_forest":
        return forest_scores(rows.withColumn("x", F.array(*FEATURES)), random_forest_nodes(spark, data_dir))
    if model == "calibrated_boosted":
        return trees.score(calibrated_model(spark, data_dir), rows, calibrated=True).select(*rows.columns, "score")
    if model == "extra_trees":
        return forest_scores(rows.withColumn("x", F.array(*FEATURES)), extra_trees_nodes(spark, data_dir))
    raise ValueError(f"unknown model {model}")


def scored_rows(spark: SparkSession, data_dir: str, model: str, rows: DataFrame | None = None) -> DataFrame:
    """unit_id, data, split, y, score of panel rows under ``model`` (all rows by default)."""
    base = rows if rows is not None else labelled_rows(spark, data_dir)
    return model_scores(spark, data_dir, model, base).select("unit_id", "data", "split", "y", "score")


def validation_scores(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    rows = labelled_rows(spark, data_dir).where(in_split("validation"))
    return scored_rows(spark, data_dir, model, rows)


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models on validation: AUC, precision/recall at 0.5, break-even threshold, chosen.

    Written as a stage (three rows), so the jobs that need the chosen model read it back
    instead of rescoring every model.
    """
    work = WorkTables(spark, "model-selection")

    def build() -> DataFrame:
        ranked = _ranked_models(spark, data_dir, work)
        auc, half, even = ({r["model"]: r for r in table.collect()} for table in (  # a row per model
            metrics.roc_auc(ranked, by=["model"]), metrics.pr_at(ranked, 0.5, by=["model"]), metrics.break_even(ranked, by=["model"])))
        # The best AUC wins, ties in model order.
        best = max(MODELS, key=lambda name: -1.0 if auc[name]["auc"] is None else auc[name]["auc"])
        return spark.createDataFrame(
            [(name, auc[name]["auc"], half[name]["precision"], half[name]["recall"], even[name]["threshold"], name == best) for name in MODELS],
            "model string, auc double, precision_at_half double, recall_at_half double, break_even_threshold double, chosen boolean")

    try:
        return stage(spark, "model_selection", build, _inputs(data_dir))
    finally:
        work.close()


def _ranked_models(spark: SparkSession, data_dir: str, work: WorkTables) -> DataFrame:
    """``model`` and the totals at every distinct validation score (see :func:`metrics.ranked_scores`) of all models."""
    parts = [validation_scores(spark, data_dir, name).select(F.lit(name).alias("model"), "y", "score") for name in MODELS]
    scores = work.save(parts[0].unionByName(parts[1]).unionByName(parts[2]), "scores")
    return work.save(metrics.ranked_scores(scores, by=["model"]), "ranked")


def chosen_model(spark: SparkSession, data_dir: str) -> str:
    """Name of the model chosen on validation (a three-row table read on the driver)."""
    return model_selection(spark, data_dir).where("chosen").first()["model"]


def test_evaluation(spark: SparkSession, data_dir: str, beta: float = 2.0) -> DataFrame:
    """Chosen model: F-beta threshold tuned on validation, classification report and AUC on test rows (a stage)."""
    name = chosen_model(spark, data_dir)
    return stage(spark, "test_report", lambda: _test_report(batch_scoring(spark, data_dir), beta), _inputs(data_dir),
                 {"model": name, "beta": beta})


def _test_report(all_rows: DataFrame, beta: float) -> DataFrame:
    best = metrics.best_fbeta(all_rows.where(F.col("split") == "validation"), beta).first()["threshold"]
    threshold = F.lit(best).cast("double")
    test = all_rows.where(F.col("split") == "test")
    return metrics.classification_report(test, threshold).select(
        "*", threshold.alias("threshold"), F.lit(metrics.roc_auc(test).first()["auc"]).cast("double").alias("test_auc"))


def batch_scoring(spark: SparkSession, data_dir: str, where: str | None = None) -> DataFrame:
    """Every panel row (or those passing ``where``) scored by the chosen model; writes the scored table."""
    name = chosen_model(spark, data_dir)
    rows = labelled_rows(spark, data_dir)
    if where:
        rows = rows.where(where)
    return stage(spark, "scored_rows", lambda: scored_rows(spark, data_dir, name, rows),
                 _inputs(data_dir), {"model": name, "where": where or ""}).select(
        "unit_id", "data", "split", "y", "score")


def next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units expected to exceed their threshold in the month after the newest climate data (a stage).

    The saved model and decision threshold are used. A unit that lacks a feature has no score and no alert.
    """
    name = chosen_model(spark, data_dir)
    threshold = test_evaluation(spark, data_dir).select("threshold").first()["threshold"]

    def build() -> DataFrame:
        panel = add_features(staged.base_panel(spark, data_dir))
        newest = staged.climate(spark, data_dir).agg(F.max("data").alias("data"))
        # Lags and thresholds need earlier months, so the month is picked after they are computed.
        rows = panel.join(F.broadcast(newest), "data")
        scored = model_scores(spark, data_dir, name, rows.select("unit_id", *FEATURES).na.drop()).select("unit_id", "score")
        return rows.join(scored, "unit_id", "left").select(
            "unit_id", F.add_months("data", 1).alias("forecast_month"), "threshold_mun", "score",
            F.lit(threshold).cast("double").alias("threshold"), (F.col("score") >= F.lit(threshold)).cast("int").alias("alert"))

    return stage(spark, "next_month_forecast", build, _inputs(data_dir), {"model": name, "threshold": threshold})


def feature_importance(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Top features of the chosen model by impurity importance; empty for the calibrated model."""
    name = chosen_model(spark, data_dir)
    if name == "random_forest":
        values = importances(random_forest_nodes(spark, data_dir), len(FEATURES))
    elif name == "extra_trees":
        values = importances(extra_trees_nodes(spark, data_dir), len(FEATURES))
    else:
        values = []
    table = spark.createDataFrame([(f, float(v), i) for i, (f, v) in enumerate(zip(FEATURES, values))],
                                  "feature string, importance double, position int")
    ranked = table.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), F.col("position"))).cast("int"))
    return ranked.where(F.col("rank") <= top).select("feature", "importance", "rank")


def model_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points and step-sum average precision of each model on validation."""
    ranked = _ranked_models(spark, data_dir, WorkTables(spark, "precision-recall"))
    areas = spark.createDataFrame(metrics.average_precision(ranked, by=["model"]).collect(), "model string, ap double")  # a row per model
    points = metrics.pr_points(ranked, by=["model"]).select("model", "threshold", "precision", "recall")
    final = areas.select("model", F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(final).join(F.broadcast(areas), "model").select("model", "threshold", "precision", "recall", "ap")


def shap_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test row and feature: tree Shapley value of the uncalibrated boosted margin, base, margin,
    and the feature's mean absolute value over test rows."""
    model = boosted_model(spark, data_dir)
    leaves, expected = leaf_paths(tree_nodes(model))
    rows = labelled_rows(spark, data_dir).where(in_split("test"))
    margins = trees.margin(model, rows).select("unit_id", "data", "margin")
    # Saved, as the values and their summary both read it.
    phis = WorkTables(spark, "attributions").save(attribution(rows, FEATURES, leaves, expected), "values")
    summary = phis.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    return (phis.join(margins, ["unit_id", "data"]).join(F.broadcast(summary), "feature")
            .select("unit_id", "data", "feature", "phi", "base", "margin", "mean_abs_phi"))


def baseline_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen model on the test months beside the unit's usual season and its present state, to see what it adds."""
    panel = staged.features(spark, data_dir)
    scores = batch_scoring(spark, data_dir).select("unit_id", "data", F.col("score").alias("model"))
    test = panel.where(F.col("data") >= F.lit(TEST_START).cast("date")).join(scores, ["unit_id", "data"])
    rows = baselines.with_simple_forecasts(test, panel.where(in_split("train"))).withColumn("y", F.col("target"))
    return baselines.forecast_skill(WorkTables(spark, "baseline-skill").save(rows.select("mes", "y", *baselines.FORECASTS), "forecasts"))


def risk_history(scored: DataFrame, months: int = 3, first: str = TEST_START) -> DataFrame:
    """unit_id, data, months_scored, prob, class, class_rank, change per unit and month from ``first`` on.

    ``prob`` is the unit's mean score over the month and the ``months`` - 1 before it. Each score is sent to
    the months whose window holds it, which then are one aggregate. One set of profiles judges all rows.
    """
    ahead = F.sequence(F.lit(0), F.lit(months - 1))
    tested = scored.where(F.col("data") >= F.lit(first).cast("date")).select("data").distinct()
    means = (
        scored.select("unit_id", "score", F.explode(F.transform(ahead, lambda k: F.add_months("data", k))).alias("data"))
        .join(F.broadcast(tested), "data")
        .groupBy("unit_id", "data").agg(F.count("score").cast("int").alias("months_scored"), F.avg("score").alias("prob"))
    )
    keyed = means.select(F.struct("unit_id", "data", "months_scored").alias("unit_id"), "prob")
    classes = electre.classify(keyed, electre.profiles(keyed)).select("unit_id.*", "prob", "class", "class_rank")
    before = classes.select("unit_id", F.add_months("data", 1).alias("data"), F.col("class_rank").alias("earlier"))
    return classes.join(before, ["unit_id", "data"], "left").select(
        "unit_id", "data", "months_scored", "prob", "class", "class_rank", (F.col("class_rank") - F.col("earlier")).alias("change"))


def unit_risk_history(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """Risk class of every unit in each test month, from its mean score over a trailing window."""
    return risk_history(batch_scoring(spark, data_dir), months)


class QualityGateError(RuntimeError):
    """The cross-validated AUC is below the quality gate; no model should be trusted."""


def _fold_rows(spark: SparkSession, data_dir: str, k: int) -> list[DataFrame]:
    """Panel rows of each month fold with their ``role`` (train or validation)."""
    rows = model_rows(spark, data_dir)
    folds = splits.month_folds(staged.features(spark, data_dir), k)
    splits.require_no_leak(splits.fold_bounds(folds))
    # One row per calendar month and role: small enough to broadcast at any data size.
    return [rows.join(F.broadcast(folds.where(F.col("fold") == fold).select("data", "role")), "data")
            for fold in range(1, k + 1)]


def fold_models(spark: SparkSession, data_dir: str, k: int = 3, rounds: int = 300, depth: int = 5) -> list[DataFrame]:
    """The saved boosted-tree model of each month fold, fitted where none is saved."""
    def fit(fold: int, rows: DataFrame) -> DataFrame:
        return stage(
            spark, "fold_boosted", lambda: trees.fit_boosted_plain(rows.where(F.col("role") == "train"), rounds=rounds, depth=depth),
            _inputs(data_dir), {"k": k, "fold": fold, "rounds": rounds, "depth": depth})

    # The fold models are independent: fitting them from parallel threads lets Spark run
    # their many small per-round jobs side by side.
    with ThreadPoolExecutor(max_workers=k) as pool:
        return list(pool.map(fit, range(1, k + 1), _fold_rows(spark, data_dir, k)))


def fold_auc_table(spark: SparkSession, data_dir: str, k: int = 3, rounds: int = 300, depth: int = 5) -> DataFrame:
    """Stage: per month fold, training and validation rows and the fold model's exact AUC,
    with the mean, population spread and gate outcome on every row."""
    params = {"k": k, "rounds": rounds, "depth": depth}
    work = WorkTables(spark, "fold-scores")

    def build() -> DataFrame:
        fitted, scores, sizes = fold_models(spark, data_dir, k, rounds, depth), [], []
        for fold, (in_fold, model) in enumerate(zip(_fold_rows(spark, data_dir, k), fitted), 1):
            own = F.lit(fold).alias("fold")
            scores.append(trees.score(model, in_fold.where(F.col("role") == "validation")).select(own, "y", "score"))
            sizes.append(in_fold.select(own, "role"))
        auc = metrics.roc_auc(work.save(reduce(DataFrame.unionByName, scores), "scores"), by=["fold"]).select("fold", "auc")
        table = reduce(DataFrame.unionByName, sizes).groupBy("fold").agg(
            F.count_if(F.col("role") == "train").alias("train_rows"),
            F.count_if(F.col("role") == "validation").alias("validation_rows")).join(F.broadcast(auc), "fold", "left")
        every = Window.partitionBy()  # k rows
        return (table.withColumn("mean_auc", F.avg("auc").over(every))
                .withColumn("std_auc", F.stddev_pop("auc").over(every))
                .withColumn("passed", F.coalesce(F.col("mean_auc") >= F.lit(MIN_MEAN_AUC), F.lit(False))))

    try:
        return stage(spark, "fold_auc", build, _inputs(data_dir), params).select(
            "fold", "train_rows", "validation_rows", "auc", "mean_auc", "std_auc", "passed")
    finally:
        work.close()


def fold_feature_stability(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Impurity importance and rank of every feature in each fold model, and how far they vary over the folds."""
    months = splits.month_folds(staged.features(spark, data_dir), k).where(F.col("role") == "validation").groupBy("fold").agg(
        F.min("data").alias("first_validation"), F.max("data").alias("last_validation"))
    values = [(fold, name, float(value), place) for fold, model in enumerate(fold_models(spark, data_dir, k), 1)
              for place, (name, value) in enumerate(zip(FEATURES, importances(model, len(FEATURES))))]
    table = spark.createDataFrame(values, "fold int, feature string, importance double, place int")
    ranked = table.withColumn("rank", F.row_number().over(
        Window.partitionBy("fold").orderBy(F.col("importance").desc(), "place")).cast("int"))
    over_folds = ranked.groupBy("feature").agg(
        F.avg("importance").alias("mean_importance"), F.stddev_pop("importance").alias("std_importance"),
        F.min("rank").alias("best_rank"), F.max("rank").alias("worst_rank"))
    return ranked.join(over_folds, "feature").join(months, "fold").select(
        "fold", "feature", "first_validation", "last_validation", "importance", "rank", "mean_importance",
        "std_importance", "best_rank", "worst_rank")


def require_quality(table: DataFrame) -> DataFrame:
    """Raise QualityGateError when the fold table says the mean AUC is under the gate."""
    row = table.select("mean_auc", "passed").first()
    if row is None or not row["passed"]:
        mean = None if row is None else row["mean_auc"]
        raise QualityGateError(f"mean cross-validated AUC {mean} is below {MIN_MEAN_AUC}; stopping the run")
    return table


def fold_auc_validation(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Boosted trees cross-validated over month folds: AUC per fold, mean and spread.

    The table is written first, then the run stops with QualityGateError when the mean
    AUC is below the gate.
    """
    return require_quality(fold_auc_table(spark, data_dir, k))


def risk_classification_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run, landed files to unit risk table; every step is a stage reused when complete.

    Order: units, climate panel, monthly counts, feature panel, request triage, the
    cross-validated quality gate (stops the run below it), the three model fits, model
    choice, test report, scoring of every row, then ELECTRE Tri-B classes of the units'
    mean scores with profiles calibrated to those scores.
    """
    staged.units(spark, data_dir)
    staged.climate(spark, data_dir)
    staged.counts(spark, data_dir)
    staged.features(spark, data_dir)
    stage(spark, "request_triage", lambda: collection_ops.triage(read_table(spark, data_dir, "request_log")),
          [table_path(data_dir, "request_log")])
    fold_auc_validation(spark, data_dir)
    # The three fits read the same written panel and write their own stages: run them side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        fits = [pool.submit(fit, spark, data_dir) for fit in (random_forest_nodes, extra_trees_nodes,
                                                                calibrated_model)]
        for done in fits:
            done.result()
    chosen = chosen_model(spark, data_dir)
    test_evaluation(spark, data_dir)
    scored = batch_scoring(spark, data_dir)

    def build() -> DataFrame:
        probs = electre.unit_probabilities(scored)
        classes = electre.classify(probs, electre.profiles(probs))
        names = staged.units(spark, data_dir).select("unit_id", "name")
        return classes.join(names, "unit_id", "left").select("unit_id", "name", "prob", "class", "class_rank")

    return stage(spark, "risk_table", build, _inputs(data_dir), {"model": chosen})
