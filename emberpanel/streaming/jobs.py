"""The detections table of a data folder read as a stream of landed files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from emberpanel.plans import panel, staged
from emberpanel.plans.duckdb_sql import BASE_PANEL, CLEAN, CLIMATE, FEATURES, LOCATED, with_ctes
from emberpanel.session import checkpoint_root
from emberpanel.sources.stages import WorkTables
from emberpanel.sources.tables import table_path
from emberpanel.streaming.detections import StreamTables, alert_table, catch_up, clean_table, count_table


def _landing(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """Folder to stream, and the one file in it to read when the table is a single file."""
    path = table_path(data_dir, "detections")
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path, None) if fs.getFileStatus(hadoop_path).isDirectory() else tuple(path.rsplit("/", 1))


def ingest(spark: SparkSession, data_dir: str, alerts: bool = False, root: str | None = None) -> StreamTables:
    """Process every detection file not yet read into the stream's tables under ``root``.

    The same ``root`` goes on where the last run stopped; without one a new stream starts.
    """
    tables = StreamTables(root or f"{checkpoint_root(spark)}/emberpanel-streams/{uuid.uuid4().hex}")
    folder, file_name = _landing(spark, data_dir)
    limits = None
    if alerts:
        # Written once, so that micro-batches read it instead of computing it again.
        limits = WorkTables(spark, "alert-thresholds").save(panel.unit_thresholds(spark, data_dir), "limits")
    catch_up(spark, folder, tables, staged.tiles(spark, data_dir), thresholds=limits, file_name=file_name)
    return tables


def detection_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned detections, ingested file by file; each observation once, with its earliest landing."""
    return clean_table(spark, ingest(spark, data_dir)).select(
        "latitude", "longitude", "acq_date", "acq_time", "satellite", "confidence", "frp", "window_id")


def monthly_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly detections per unit, kept up to date as files land."""
    return count_table(spark, ingest(spark, data_dir))


def hotspot_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for each unit and month whose count passed the unit's threshold as files landed."""
    return alert_table(spark, ingest(spark, data_dir, alerts=True))


DETECTION_STREAM_INGEST_SQL = with_ctes(CLEAN) + """
SELECT latitude, longitude, acq_date, acq_time, satellite, confidence, frp, window_id FROM clean"""

MONTHLY_COUNTS_STREAM_SQL = with_ctes(FEATURES, CLEAN, LOCATED) + "\nSELECT unit_id, data, focos FROM counts"

HOTSPOT_ALERTS_STREAM_SQL = with_ctes(FEATURES, CLEAN, LOCATED, CLIMATE, BASE_PANEL) + """,
limits AS (
  SELECT unit_id, coalesce(quantile_cont(focos, 0.75) FILTER (WHERE data < DATE '2023-01-01'), 1.0) AS threshold_mun
  FROM base GROUP BY unit_id
)
SELECT c.unit_id, c.data, c.focos, coalesce(l.threshold_mun, 1.0) AS threshold_mun
FROM counts c LEFT JOIN limits l USING (unit_id)
WHERE c.focos > coalesce(l.threshold_mun, 1.0)"""
