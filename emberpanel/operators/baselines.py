"""Simple forecasts of the next-month target, and how a model compares with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberpanel.operators import metrics

FORECASTS = ("model", "season", "persistence")


def with_simple_forecasts(test: DataFrame, train: DataFrame) -> DataFrame:
    """``test`` with ``season`` and ``persistence``, forecasts between 0 and 1.

    season: the unit's share of positive targets in the same calendar month of ``train``, or without such rows the share over
    all of ``train``. persistence: 1 while the unit's count is above its threshold. Both need unit_id, mes, focos,
    threshold_mun and target.
    """
    usual = train.groupBy("unit_id", "mes").agg(F.avg("target").alias("usual"))
    overall = train.agg(F.avg("target").alias("overall"))  # one row
    return (
        test.join(usual, ["unit_id", "mes"], "left").crossJoin(F.broadcast(overall))
        .withColumns({"season": F.coalesce("usual", "overall"),
                      "persistence": (F.col("focos") > F.col("threshold_mun")).cast("double")})
        .drop("usual", "overall")
    )


def forecast_skill(rows: DataFrame) -> DataFrame:
    """forecast, mes, rows, positives, brier, and over all months total_brier, auc, ap and skill.

    ``rows`` has mes, y and a column for each of ``FORECASTS``. brier is the mean squared error. skill is the part of the seasonal
    forecast's total error that a forecast avoids: 0 for that forecast itself, NULL where it makes no error.
    """
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("forecast"), F.col(f).cast("double").alias("value")) for f in FORECASTS]))
    each_row = rows.select("mes", "y", each.alias("f")).select("mes", "y", "f.forecast", "f.value")
    errors = each_row.withColumn("error", F.pow(F.col("value") - F.col("y"), 2))
    months = errors.groupBy("forecast", "mes").agg(
        F.count("*").alias("rows"), F.count_if(F.col("y") == 1).alias("positives"), F.avg("error").alias("brier"))
    season = errors.where(F.col("forecast") == "season").agg(F.avg("error").alias("season_brier"))
    ranked = metrics.ranked_scores(each_row, score="value", by=["forecast"])
    ranks = metrics.roc_auc(ranked, by=["forecast"]).select("forecast", "auc").join(
        metrics.average_precision(ranked, by=["forecast"]), "forecast")
    totals = errors.groupBy("forecast").agg(F.avg("error").alias("total_brier")).join(ranks, "forecast").crossJoin(season)
    return months.join(F.broadcast(totals), "forecast").select(  # one row per forecast
        "forecast", "mes", "rows", "positives", "brier", "total_brier", "auc", "ap",
        F.when(F.col("season_brier") > 0, 1 - F.col("total_brier") / F.col("season_brier")).alias("skill"))
