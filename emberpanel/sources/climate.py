"""Climate responses: nested variable -> month -> value maps to a unit-month panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberpanel.config import CLIMATE_VARIABLES
from emberpanel.functions.keys import padded_code

MISSING_SENTINEL = -999.0


def month_keys(parameter: str = "parameter") -> str:
    """SQL: the distinct ``YYYYMM`` keys over all variables that have a map, months 1-12 only."""
    return (
        f"filter(array_distinct(flatten(transform(filter(map_values({parameter}), m -> m IS NOT NULL), "
        f"m -> map_keys(m)))), "
        f"k -> length(k) = 6 AND try_cast(substr(k, 1, 4) AS INT) IS NOT NULL "
        f"AND try_cast(substr(k, 5, 2) AS INT) BETWEEN 1 AND 12)"
    )


def latest_months(responses: DataFrame, variables: Sequence[str] = CLIMATE_VARIABLES) -> DataFrame:
    """unit_id, k (``YYYYMM``), values (a struct of the variables as landed) for every month in any response.

    Of several responses with one month the latest landing wins, ties by the highest response id. Months
    held by an earlier response only are kept. ``max_by`` combines map-side, so a unit landed many times
    costs one row per month and task before the shuffle.
    """
    values = F.struct(*[
        F.try_element_at(F.try_element_at(F.col("parameter"), F.lit(v)), F.col("k")).alias(v) for v in variables])
    return (
        responses.select(padded_code(F.col("unit_code")).alias("unit_id"), "landed_at", "response_id", "parameter",
                         F.explode(F.expr(month_keys())).alias("k"))
        .select("unit_id", "k", F.struct("landed_at", "response_id").alias("landing"), values.alias("values"))
        .groupBy("unit_id", "k").agg(F.max_by("values", "landing").alias("values"))
    )


def climate_rows(months: DataFrame, variables: Sequence[str] = CLIMATE_VARIABLES) -> DataFrame:
    """One row per unit and month with one column per variable; the sentinel -999.0 becomes NULL."""
    month = F.make_date(F.substring("k", 1, 4).cast("int"), F.substring("k", 5, 2).cast("int"), F.lit(1))
    values = [F.nullif(F.col("values")[v], F.lit(MISSING_SENTINEL)).alias(v) for v in variables]
    return months.select(month.alias("data"), *values, "unit_id")
