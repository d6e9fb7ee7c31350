"""Point detections: remove repeated landings, low-confidence rows and points outside the box."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberpanel.config import COLLECTION_BOX, LOW_CONFIDENCE, OBSERVATION_COLUMNS


def confident() -> Column:
    """Confidence is not exactly the low value; NULL and other spellings are kept."""
    return ~F.col("confidence").eqNullSafe(LOW_CONFIDENCE)


def in_box(box: tuple[float, float, float, float] = COLLECTION_BOX) -> Column:
    """Inside the collection box, edges included; written as plain ranges so Parquet prunes."""
    west, south, east, north = box
    return F.col("longitude").between(west, east) & F.col("latitude").between(south, north)


def clean_detections(detections: DataFrame, box=COLLECTION_BOX) -> DataFrame:
    """One row per distinct confident observation in the box, with its earliest landing.

    Both filters read only observation columns, which are the grouping key, so filtering
    first gives the same result as deduplicating first and lets the scan push them down.
    The earliest landing (smallest landed_at, then window_id) is a ``min`` of a struct,
    combined map-side, so an observation landed very many times never crowds one task.
    """
    first = F.min(F.struct("landed_at", "window_id"))
    return (
        detections.where(confident() & in_box(box))
        .groupBy(*OBSERVATION_COLUMNS)
        .agg(first.alias("first"))
        .select(*OBSERVATION_COLUMNS, F.col("first.window_id").alias("window_id"),
                F.col("first.landed_at").alias("landed_at"))
    )


def month_start(date_col: str = "acq_date") -> Column:
    """First day of the date's month, as DATE."""
    return F.trunc(F.col(date_col), "month")
