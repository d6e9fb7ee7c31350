"""Read the landed Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("states", "boundaries", "climate_responses", "fetch_windows", "detections", "request_log")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table; Parquet gives column pruning and filter pushdown at the scan."""
    return spark.read.parquet(table_path(data_dir, name))
