"""Jobs that turn landed files into the unit, climate, detection and count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberpanel.config import CLIMATE_VARIABLES, OBSERVATION_COLUMNS
from emberpanel.operators.panel import monthly_counts
from emberpanel.plans import staged
from emberpanel.plans.duckdb_sql import CLEAN, CLIMATE, FEATURES, LOCATED, with_ctes
from emberpanel.sources.detections import month_start


def unit_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unit: padded code, name, state, area-weighted centroid and polygon parts.

    Writes the unit stage; fails when no feature was landed; features without a code
    property are logged as errors (see :func:`staged.boundary_errors`).
    """
    return staged.units(spark, data_dir).select(
        "unit_id", "name", "state_code", "state_name", "lon", "lat", "parts")


UNIT_BOUNDARIES_SQL = with_ctes(FEATURES) + """
SELECT unit_id, name, state_code, state_name, lon, lat, parts FROM unit_rows"""


def climate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unit and month with the six climate variables (latest landing per unit)."""
    return staged.climate(spark, data_dir).select("data", *CLIMATE_VARIABLES, "unit_id", "name")


CLIMATE_PANEL_SQL = with_ctes(FEATURES, CLIMATE) + """
SELECT data, T2M, T2M_MAX, PRECTOTCORR, RH2M, WS2M, ALLSKY_SFC_SW_DWN, unit_id, name FROM climate"""


def detections_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct confident detections inside the collection box, each with its first landing.

    Writes the raw and clean detection stages and logs the row count after each step.
    """
    return staged.clean(spark, data_dir, report=True).select(*OBSERVATION_COLUMNS, "window_id", "landed_at")


DETECTIONS_CLEAN_SQL = with_ctes(CLEAN) + "\nSELECT * FROM clean"


def detections_in_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean detection strictly inside a unit, with the unit and the month."""
    return staged.located(spark, data_dir).select(
        "latitude", "longitude", "acq_date", "acq_time", "satellite", "confidence", "frp",
        "unit_id", month_start("acq_date").alias("data"))


DETECTIONS_IN_UNITS_SQL = with_ctes(FEATURES, CLEAN, LOCATED) + """
SELECT latitude, longitude, acq_date, acq_time, satellite, confidence, frp, unit_id, data FROM located"""


def monthly_detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean detections inside each unit per month (unit_id, data, focos); writes the count stage."""
    return staged.counts(spark, data_dir).select("unit_id", "data", "focos")


MONTHLY_DETECTION_COUNTS_SQL = with_ctes(FEATURES, CLEAN, LOCATED) + "\nSELECT unit_id, data, focos FROM counts"


def detections_power_capped(spark: SparkSession, data_dir: str, cap: float = 500.0) -> DataFrame:
    """Monthly unit counts of clean detections whose radiative power is at most ``cap``.

    NULL power is dropped. The power filter runs before the point-in-polygon test.
    """
    capped = staged.clean(spark, data_dir).where(F.col("frp") <= F.lit(cap))
    located = staged.points_in_units(capped.select("longitude", "latitude", "acq_date"),
                                     staged.tiles(spark, data_dir), staged.DEFAULT_CELL)
    return monthly_counts(located).select("unit_id", "data", "focos")


DETECTIONS_POWER_CAPPED_SQL = with_ctes(FEATURES, CLEAN, LOCATED) + """
SELECT unit_id, data, count(*) AS focos FROM located WHERE frp <= 500 GROUP BY unit_id, data"""
