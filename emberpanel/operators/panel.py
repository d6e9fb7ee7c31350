"""Unit-by-month panels: monthly counts, lags, rolling values, thresholds and target.

All per-unit columns share one window partitioning (``unit_id``), so the panel costs a
single exchange and sort whatever the number of feature columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberpanel.config import CLIMATE_VARIABLES, TRAIN_END
from emberpanel.sources.detections import month_start

PANEL_COLUMNS = (
    "unit_id", "name", "data", *CLIMATE_VARIABLES,
    "focos", "focos_lag1", "focos_lag2", "focos_lag3", "focos_media3m",
    *[f"{v}_lag1" for v in CLIMATE_VARIABLES],
    "precip_acum3m", "mes", "trimestre", "threshold_mun", "target",
)


def monthly_counts(located: DataFrame) -> DataFrame:
    """unit_id, data (month start), focos: detections per unit and month.

    Counting is a partial-then-final aggregate, so a hot unit is reduced map-side.
    """
    return (
        located.groupBy("unit_id", month_start("acq_date").alias("data"))
        .agg(F.count(F.lit(1)).alias("focos"))
    )


def joined_panel(climate: DataFrame, counts: DataFrame) -> DataFrame:
    """Climate rows left-joined to monthly counts on (unit_id, data); no count means 0."""
    return (
        climate.join(counts.select("unit_id", "data", "focos"), ["unit_id", "data"], "left")
        .withColumn("focos", F.coalesce(F.col("focos"), F.lit(0)).cast("long"))
    )


def by_unit() -> Window:
    return Window.partitionBy("unit_id").orderBy("data")


def train_quantile(value: str, q: float, cutoff: str) -> Column:
    """Exact ``q`` quantile (linear interpolation) of ``value`` over the unit's rows before cutoff."""
    train_value = F.when(F.col("data") < F.lit(cutoff).cast("date"), F.col(value))
    return F.percentile(train_value, F.lit(q)).over(Window.partitionBy("unit_id"))


def add_features(panel: DataFrame, q: float = 0.75, cutoff: str = TRAIN_END,
                 variables: Sequence[str] = CLIMATE_VARIABLES) -> DataFrame:
    """Lags, three-row rolling values, calendar parts, per-unit threshold and next-row target.

    Lags are by row within the unit. A three-row value is NULL unless all three earlier
    rows exist and are non-NULL, which the sum of three lags gives directly. The target
    is 1 when the next row's count is strictly above the unit's threshold, 0 otherwise
    (including the unit's last row).
    """
    w = by_unit()
    lags = [F.lag("focos", k).over(w).alias(f"focos_lag{k}") for k in (1, 2, 3)]
    var_lags = [F.lag(v, 1).over(w).alias(f"{v}_lag1") for v in variables]
    p1, p2, p3 = (F.lag("PRECTOTCORR", k).over(w) for k in (1, 2, 3))
    withlags = panel.select(
        *panel.columns, *lags, *var_lags,
        ((p3 + p2) + p1).alias("precip_acum3m"),
        F.month("data").alias("mes"),
        F.quarter("data").alias("trimestre"),
        F.coalesce(train_quantile("focos", q, cutoff), F.lit(1.0)).alias("threshold_mun"),
        F.lead("focos", 1).over(w).alias("next_focos"),
    )
    three = (F.col("focos_lag3") + F.col("focos_lag2")) + F.col("focos_lag1")
    return withlags.select(
        "unit_id", "name", "data", *variables, "focos",
        "focos_lag1", "focos_lag2", "focos_lag3",
        (three / F.lit(3.0)).alias("focos_media3m"),
        *[f"{v}_lag1" for v in variables],
        "precip_acum3m", "mes", "trimestre", "threshold_mun",
        F.coalesce(F.col("next_focos") > F.col("threshold_mun"), F.lit(False)).cast("int").alias("target"),
    )


def _missing(df: DataFrame, name: str) -> Column:
    if dict(df.dtypes)[name] in ("double", "float"):
        return F.col(name).isNull() | F.isnan(name)
    return F.col(name).isNull()


def panel_losses(features: DataFrame) -> DataFrame:
    """What the drop of incomplete rows costs, one row per column of ``features`` (before the drop).

    field, null_rows, only_cause (no other column is missing), first_rows (among the unit's first three months, whose
    lags cannot be complete), and over all rows: rows, removed, pct_removed. One pass; each row names its missing columns.
    """
    missing = F.filter(F.array(*[F.when(_missing(features, c), F.lit(c)) for c in features.columns]), lambda c: c.isNotNull())
    early = F.col("focos_lag3").isNull()  # counts themselves are never missing
    kinds = features.select(missing.alias("missing"), early.alias("early")).groupBy("missing", "early").agg(F.count("*").alias("n"))
    totals = kinds.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                       F.coalesce(F.sum(F.when(F.size("missing") > 0, F.col("n"))), F.lit(0)).alias("removed"))
    per_field = kinds.select(F.explode("missing").alias("field"), (F.size("missing") == 1).alias("only"), "early", "n").groupBy("field").agg(
        F.sum("n").alias("null_rows"), F.sum(F.when(F.col("only"), F.col("n"))).alias("only_cause"),
        F.sum(F.when(F.col("early"), F.col("n"))).alias("first_rows"))
    fields = totals.select(F.explode(F.array(*map(F.lit, features.columns))).alias("field"), "rows", "removed")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return fields.join(per_field, "field", "left").select(
        "field", count("null_rows"), count("only_cause"), count("first_rows"), "rows", "removed",
        F.coalesce(F.try_divide(100.0 * F.col("removed"), F.col("rows")), F.lit(0.0)).alias("pct_removed"))


def unit_thresholds(panel: DataFrame, q: float = 0.75, cutoff: str = TRAIN_END) -> DataFrame:
    """unit_id, train_months, threshold_mun (q quantile of training counts, 1.0 without any)."""
    is_train = F.col("data") < F.lit(cutoff).cast("date")
    return panel.groupBy("unit_id").agg(
        F.count_if(is_train).cast("long").alias("train_months"),
        F.coalesce(F.percentile(F.when(is_train, F.col("focos")), F.lit(q)), F.lit(1.0)).alias("threshold_mun"),
    )


def month_spine(climate: DataFrame) -> DataFrame:
    """Every calendar month from each unit's first to last climate month.

    Added months carry NULL climate values and the unit's name.
    """
    span = climate.groupBy("unit_id").agg(
        F.min("data").alias("first"), F.max("data").alias("last"), F.max("name").alias("unit_name")
    )
    months = span.select(
        "unit_id", "unit_name",
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("data"),
    )
    return (
        months.join(climate, ["unit_id", "data"], "left")
        .withColumn("name", F.coalesce(F.col("name"), F.col("unit_name")))
        .drop("unit_name")
    )
