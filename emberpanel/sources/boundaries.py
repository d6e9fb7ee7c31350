"""Unit boundaries: landed polygon features to one row per unit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberpanel.config import CODE_KEYS
from emberpanel.functions.geometry import centroid, parts_from_geojson
from emberpanel.functions.keys import first_present, unit_code, unit_name


def parse_features(boundaries: DataFrame) -> DataFrame:
    """Resolve code, name and shape of every landed feature (one row per feature).

    ``unit_id`` is NULL for a feature without any code property; such rows are
    errors to report (see :func:`feature_errors`), never silently joined.
    """
    props = F.col("properties")
    code = unit_code(props)
    return boundaries.select(
        "feature_id",
        "state_code",
        first_present(props, CODE_KEYS).alias("raw_code"),
        code.alias("unit_id"),
        unit_name(props, code).alias("name"),
        props.getItem("AREA_KM2").try_cast("double").alias("area_km2"),
        parts_from_geojson(F.col("geometry")).alias("parts"),
    )


def feature_errors(features: DataFrame) -> DataFrame:
    """Features that name no unit code."""
    return features.where(F.col("unit_id").isNull()).select("feature_id", "state_code")


def distinct_units(features: DataFrame) -> DataFrame:
    """One feature per unit: repeated landings of a unit are identical, the first id stands.

    ``min_by`` aggregates map-side first, so a unit landed many times is combined
    before the shuffle.
    """
    kept = F.min_by(
        F.struct("feature_id", "state_code", "name", "area_km2", "parts"), F.col("feature_id")
    )
    return (
        features.where(F.col("unit_id").isNotNull())
        .groupBy("unit_id")
        .agg(kept.alias("f"))
        .select("unit_id", "f.*")
    )


def unit_table(boundaries: DataFrame, states: DataFrame) -> DataFrame:
    """unit_id, name, state_code, state_name, lon, lat (area-weighted centroid), parts, area_km2.

    ``area_km2`` is the declared area of the unit's first feature (NULL when absent or not numeric).
    """
    units = distinct_units(parse_features(boundaries))
    names = states.select("state_code", "state_name")
    return (
        units.join(names, "state_code", "left")
        .withColumn("c", centroid("parts"))
        .select("unit_id", "name", "state_code", "state_name",
                F.col("c.lon").alias("lon"), F.col("c.lat").alias("lat"), "parts", "area_km2")
    )
