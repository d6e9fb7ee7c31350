"""Jobs over the feature panel: thresholds, summaries, splits, folds and guards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberpanel.config import TRAIN_END
from emberpanel.operators import splits
from emberpanel.operators.panel import PANEL_COLUMNS, unit_thresholds as thresholds_of
from emberpanel.plans import staged
from emberpanel.plans.duckdb_sql import (BASE_PANEL, CLEAN, CLIMATE, FEATURES, LOCATED, PANEL_PREFIX,
                                         feature_panel_cte, with_ctes)
from emberpanel.sources.files import land_source_files


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-by-month feature panel with lags, rolling values, season, threshold and target.

    Writes the climate and count stages first and logs the rows removed by the NULL drop.
    """
    return staged.features(spark, data_dir, report=True).select(*PANEL_COLUMNS)


def panel_from_files(spark: SparkSession, source_dir: str, states: DataFrame, work_dir: str) -> DataFrame:
    """The feature panel from the sources' own files (see :func:`emberpanel.sources.files.land_source_files`).

    ``work_dir`` keeps the progress of the climate collection, so a stopped run goes on where it was.
    """
    landed, _ = land_source_files(spark, source_dir, states, work_dir)
    return feature_panel(spark, landed)


FEATURE_PANEL_SQL = PANEL_PREFIX + "\nSELECT * FROM panel"


def month_spine_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature panel over a complete monthly calendar per unit, so lags are calendar months."""
    return staged.features(spark, data_dir, spine=True, report=True).select(*PANEL_COLUMNS)


MONTH_SPINE_PANEL_SQL = with_ctes(FEATURES, CLEAN, LOCATED, CLIMATE, """
spans AS (SELECT unit_id, min(data) AS d0, max(data) AS d1, max(name) AS unit_name FROM climate GROUP BY unit_id),
spine AS (
  SELECT s.unit_id, CAST(m.data AS DATE) AS data, s.unit_name
  FROM spans s, LATERAL (SELECT unnest(generate_series(s.d0, s.d1, INTERVAL 1 MONTH)) AS data) m
),
spine_climate AS (
  SELECT sp.data, c.T2M, c.T2M_MAX, c.PRECTOTCORR, c.RH2M, c.WS2M, c.ALLSKY_SFC_SW_DWN, sp.unit_id,
         coalesce(c.name, sp.unit_name) AS name
  FROM spine sp LEFT JOIN climate c USING (unit_id, data)
),
base AS (
  SELECT c.*, CAST(coalesce(m.focos, 0) AS BIGINT) AS focos
  FROM spine_climate c LEFT JOIN counts m USING (unit_id, data)
)""", feature_panel_cte()) + "\nSELECT * FROM panel"


def panel_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many panel rows each column's missing values cost, to repair data gaps before training."""
    return staged.losses(spark, data_dir)


PANEL_LOSS_REPORT_SQL = PANEL_PREFIX + r""",
places AS (SELECT row_number() OVER () AS place, row_number() OVER (PARTITION BY unit_id ORDER BY data) <= 3 AS early, * FROM all_rows),
gaps AS (SELECT place AS row_place, early AS row_early, COLUMNS('(.*)') IS NULL AS '\1' FROM places),
fields AS (UNPIVOT gaps ON COLUMNS(* EXCLUDE (row_place, row_early, place, early)) INTO NAME field VALUE missing),
causes AS (SELECT *, count(*) FILTER (WHERE missing) OVER (PARTITION BY row_place) AS n FROM fields)
SELECT field, count(*) FILTER (WHERE missing) AS null_rows, count(*) FILTER (WHERE missing AND n = 1) AS only_cause,
       count(*) FILTER (WHERE missing AND row_early) AS first_rows, count(*) AS rows, count(*) FILTER (WHERE n > 0) AS removed,
       100.0 * count(*) FILTER (WHERE n > 0) / count(*) AS pct_removed
FROM causes GROUP BY field"""


def unit_thresholds(spark: SparkSession, data_dir: str, q: float = 0.75, cutoff: str = TRAIN_END) -> DataFrame:
    """Per unit: training months and the q quantile of their monthly counts (1.0 without any)."""
    return thresholds_of(staged.base_panel(spark, data_dir), q, cutoff)


UNIT_THRESHOLDS_SQL = with_ctes(FEATURES, CLEAN, LOCATED, CLIMATE, BASE_PANEL) + """
SELECT unit_id, count(*) FILTER (WHERE data < DATE '2023-01-01') AS train_months,
       coalesce(quantile_cont(focos, 0.75) FILTER (WHERE data < DATE '2023-01-01'), 1.0) AS threshold_mun
FROM base GROUP BY unit_id"""


def count_summary(spark: SparkSession, data_dir: str, cutoff: str = TRAIN_END) -> DataFrame:
    """min, max, median and upper quartile of monthly counts, and the training upper quartile."""
    base = staged.base_panel(spark, data_dir)
    train = F.when(F.col("data") < F.lit(cutoff).cast("date"), F.col("focos"))
    return base.agg(
        F.min("focos").alias("min_focos"), F.max("focos").alias("max_focos"),
        F.percentile("focos", F.lit(0.5)).alias("p50"), F.percentile("focos", F.lit(0.75)).alias("p75"),
        F.percentile(train, F.lit(0.75)).alias("train_p75"),
    )


COUNT_SUMMARY_SQL = with_ctes(FEATURES, CLEAN, LOCATED, CLIMATE, BASE_PANEL) + """
SELECT min(focos) AS min_focos, max(focos) AS max_focos,
       quantile_cont(focos, 0.5) AS p50, quantile_cont(focos, 0.75) AS p75,
       quantile_cont(focos, 0.75) FILTER (WHERE data < DATE '2023-01-01') AS train_p75
FROM base"""

_SPLIT_SQL = ("CASE WHEN data < DATE '2023-01-01' THEN 'train' "
              "WHEN data < DATE '2024-01-01' THEN 'validation' ELSE 'test' END")


def panel_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature-panel row with its chronological split."""
    return staged.features(spark, data_dir).select("unit_id", "data", splits.split_label().alias("split"))


PANEL_SPLIT_SQL = PANEL_PREFIX + f"\nSELECT unit_id, data, {_SPLIT_SQL} AS split FROM panel"


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, units, first and last month, detections and positives per split."""
    return splits.split_profile(staged.features(spark, data_dir))


SPLIT_PROFILE_SQL = PANEL_PREFIX + f"""
SELECT {_SPLIT_SQL} AS split, count(*) AS rows, count(DISTINCT unit_id) AS units,
       min(data) AS first_month, max(data) AS last_month,
       CAST(sum(focos) AS BIGINT) AS focos_total, CAST(sum(target) AS BIGINT) AS positives
FROM panel GROUP BY 1"""


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of the next-month target per split and overall, empty classes as 0."""
    return splits.target_distribution(spark, staged.features(spark, data_dir))


TARGET_DISTRIBUTION_SQL = PANEL_PREFIX + f""",
labelled AS (SELECT {_SPLIT_SQL} AS split, target FROM panel UNION ALL SELECT 'all', target FROM panel),
grid AS (SELECT s AS split, t AS target FROM (VALUES ('train'), ('validation'), ('test'), ('all')) a(s),
                                             (VALUES (0), (1)) b(t)),
counted AS (SELECT split, target, count(*) AS rows FROM labelled GROUP BY ALL)
SELECT g.split, g.target, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows,
       coalesce(c.rows, 0) / nullif(sum(coalesce(c.rows, 0)) OVER (PARTITION BY g.split), 0) AS share
FROM grid g LEFT JOIN counted c USING (split, target)"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights and the negative-to-positive ratio on training rows."""
    return splits.class_weights(staged.features(spark, data_dir))


CLASS_WEIGHTS_SQL = PANEL_PREFIX + """,
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE target = 1) AS n_pos,
             count(*) FILTER (WHERE target = 0) AS n_neg
      FROM panel WHERE data < DATE '2023-01-01')
SELECT n, n_pos, n_neg, n / nullif(2 * n_pos, 0) AS w_pos, n / nullif(2 * n_neg, 0) AS w_neg,
       n_neg / nullif(n_pos, 0) AS pos_ratio FROM c"""


def single_class_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes present in train and validation; raises when either lacks a class."""
    result = splits.class_presence(spark, staged.features(spark, data_dir))
    return splits.require_both_classes(result)


SINGLE_CLASS_GUARD_SQL = PANEL_PREFIX + f""",
present AS (SELECT {_SPLIT_SQL} AS split, count(DISTINCT target) AS classes FROM panel GROUP BY 1)
SELECT g.split, CAST(coalesce(p.classes, 0) AS INT) AS classes, coalesce(p.classes, 0) = 2 AS ok
FROM (VALUES ('train'), ('validation')) g(split) LEFT JOIN present p USING (split)"""


def month_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Expanding-window folds over whole months: fold, data, role."""
    return splits.month_folds(staged.features(spark, data_dir), k)


def _folds_sql(k: int = 3) -> str:
    return f""",
months AS (SELECT data, row_number() OVER (ORDER BY data) - 1 AS i, count(*) OVER () AS n
           FROM (SELECT DISTINCT data FROM panel)),
blocks AS (SELECT *, n // {k + 1} AS b FROM months),
folds AS (
  SELECT CAST(f AS INT) AS fold, data,
         CASE WHEN i >= n - ({k} - f + 1) * b AND i < n - ({k} - f) * b THEN 'validation'
              WHEN i < n - ({k} - f + 1) * b THEN 'train' END AS role
  FROM blocks, (SELECT unnest(generate_series(1, {k})) AS f) ff
  WHERE b > 0
)"""


MONTH_FOLDS_SQL = PANEL_PREFIX + _folds_sql() + "\nSELECT fold, data, role FROM folds WHERE role IS NOT NULL"


def fold_leak_check(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per fold: last training month, first validation month, ok; raises on a leaking fold."""
    bounds = splits.fold_bounds(splits.month_folds(staged.features(spark, data_dir), k))
    return splits.require_no_leak(bounds)


FOLD_LEAK_CHECK_SQL = PANEL_PREFIX + _folds_sql() + """
SELECT fold, max(data) FILTER (WHERE role = 'train') AS last_train,
       min(data) FILTER (WHERE role = 'validation') AS first_validation,
       coalesce(max(data) FILTER (WHERE role = 'train') < min(data) FILTER (WHERE role = 'validation'), true) AS ok
FROM folds WHERE role IS NOT NULL GROUP BY fold"""
