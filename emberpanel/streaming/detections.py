"""Detection files ingested as they land, with Structured Streaming.

One streaming query reads a landing folder of detection files. The file source records
in the checkpoint which files it has read, so each file is read once across runs, and a
run started with ``availableNow`` processes whatever landed since the last run and stops.

Each micro-batch:

1. keeps confident rows inside the collection box and folds repeats within the batch
   to their earliest landing (the same rule as the batch cleaner);
2. drops observations the stored table already holds with the same or an earlier landing: a
   null-safe anti-join on the observation columns, reading only the months the batch touches;
3. attaches the unit that strictly contains each row left (NULL for none) and appends the
   rows to the stored table, partitioned by month. An earlier landing that arrives in a later
   file is stored beside the later one, and readers take the earliest of each observation;
4. recounts the touched months from the cleaned table and overwrites only those month
   partitions of the count table, so each (unit, month) key is updated in place;
5. when thresholds are given, appends an alert for each touched (unit, month) whose count
   now exceeds its threshold and that has no alert yet.

The stored table is the deduplication state: it is exact, it lives in shared storage,
and it is read one month partition at a time, so no per-observation state accumulates in
the streaming state store. Every step derives its output from the tables, not from what
the batch did before, so a batch replayed after a stop writes nothing twice: its rows
are already in the cleaned table, its months recount to the same values, and its alerts
already exist. Late rows of any age are welcome; they only add an older month to the
batch's touched months.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberpanel.config import OBSERVATION_COLUMNS
from emberpanel.operators.sizing import broadcast_if_small
from emberpanel.operators.spatial import DEFAULT_CELL, units_of_points
from emberpanel.sources.detections import clean_detections, month_start
from emberpanel.sources.stages import path_exists

log = logging.getLogger(__name__)

# Every read names its schema: a folder may hold no file yet, after a batch without rows or a stopped write.
CLEAN_SCHEMA = (
    "latitude DOUBLE, longitude DOUBLE, bright_ti4 DOUBLE, scan DOUBLE, track DOUBLE, acq_date DATE, "
    "acq_time STRING, satellite STRING, instrument STRING, confidence STRING, version STRING, "
    "bright_ti5 DOUBLE, frp DOUBLE, daynight STRING, window_id BIGINT, landed_at TIMESTAMP_NTZ, unit_id STRING, month DATE"
)
COUNT_SCHEMA = "unit_id STRING, focos BIGINT, month DATE"
ALERT_SCHEMA = "unit_id STRING, month DATE, focos_at_alert BIGINT, threshold_mun DOUBLE, batch_id BIGINT"

# Schema of a landed detection file: the source's columns plus the two landing columns.
DETECTION_SCHEMA = (
    "latitude DOUBLE, longitude DOUBLE, bright_ti4 DOUBLE, scan DOUBLE, track DOUBLE, acq_date DATE, "
    "acq_time STRING, satellite STRING, instrument STRING, confidence STRING, version STRING, "
    "bright_ti5 DOUBLE, frp DOUBLE, daynight STRING, window_id BIGINT, landed_at TIMESTAMP_NTZ"
)


@dataclass(frozen=True)
class StreamTables:
    """Folders of the tables one detection stream keeps, all under ``root`` (shared storage)."""

    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/clean_detections"

    @property
    def counts(self) -> str:
        return f"{self.root}/monthly_counts"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Table at ``path``, empty when nothing was written there yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _earliest(stored: DataFrame) -> DataFrame:
    """Stored rows folded to the earliest landing of each observation."""
    first = F.min(F.struct("landed_at", "window_id")).alias("first")
    return stored.groupBy(*OBSERVATION_COLUMNS, "unit_id", "month").agg(first).select(
        *OBSERVATION_COLUMNS, F.col("first.window_id").alias("window_id"), F.col("first.landed_at").alias("landed_at"),
        "unit_id", "month")


def _same_observation(left: DataFrame, right: DataFrame) -> list:
    return [left[c].eqNullSafe(right[c]) for c in OBSERVATION_COLUMNS]


class DetectionBatch:
    """The ``foreachBatch`` step: clean, deduplicate against the table, locate, count, alert."""

    def __init__(self, tables: StreamTables, tiles: DataFrame, cell: float = DEFAULT_CELL,
                 thresholds: DataFrame | None = None):
        self.tables = tables
        self.tiles = tiles
        self.cell = cell
        self.thresholds = thresholds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = clean_detections(batch).withColumn("month", month_start()).cache()
        try:
            # Distinct months of one batch: bounded by the calendar span, not by the rows.
            months = [r["month"] for r in fresh.select("month").distinct().collect()]
            if not months:
                return
            self._append_new(spark, fresh, months)
            counts = self._recount(spark, months)
            if self.thresholds is not None:
                self._alert(spark, counts, batch_id)
            log.info("detection batch %d: %d months touched", batch_id, len(months))
        finally:
            fresh.unpersist()

    def _append_new(self, spark: SparkSession, fresh: DataFrame, months: list) -> None:
        stored = _table(spark, self.tables.clean, CLEAN_SCHEMA).where(F.col("month").isin(months))
        seen = stored.select("month", *OBSERVATION_COLUMNS, F.struct("landed_at", "window_id").alias("landing"))
        # Months are never NULL here and spread the rows; the other columns compare null-safe.
        known = _same_observation(fresh, seen) + [fresh["month"] == seen["month"],
                                                  seen["landing"] <= F.struct(fresh["landed_at"], fresh["window_id"])]
        new = fresh.join(seen, known, "left_anti").cache()
        try:
            located = units_of_points(new, self.tiles, self.cell)
            located.select(*OBSERVATION_COLUMNS, "window_id", "landed_at", "unit_id", "month").write.mode(
                "append").partitionBy("month").parquet(self.tables.clean)
        finally:
            new.unpersist()

    def _recount(self, spark: SparkSession, months: list) -> DataFrame:
        touched = _table(spark, self.tables.clean, CLEAN_SCHEMA).where(F.col("month").isin(months))
        counts = (_earliest(touched.where(F.col("unit_id").isNotNull()))
                  .groupBy("unit_id", "month").agg(F.count(F.lit(1)).alias("focos")))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(self.tables.counts))
        return _table(spark, self.tables.counts, COUNT_SCHEMA).where(F.col("month").isin(months))

    def _alert(self, spark: SparkSession, counts: DataFrame, batch_id: int) -> None:
        limits = broadcast_if_small(self.thresholds.select("unit_id", "threshold_mun"))
        over = (counts.join(limits, "unit_id", "left")
                .withColumn("threshold_mun", F.coalesce(F.col("threshold_mun"), F.lit(1.0)))
                .where(F.col("focos") > F.col("threshold_mun")))
        raised = _table(spark, self.tables.alerts, ALERT_SCHEMA).select("unit_id", "month")
        over = over.join(raised, ["unit_id", "month"], "left_anti")
        (over.select("unit_id", "month", F.col("focos").alias("focos_at_alert"), "threshold_mun",
                     F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("append").parquet(self.tables.alerts))


def start_detection_stream(spark: SparkSession, landing_dir: str, tables: StreamTables, tiles: DataFrame,
                           cell: float = DEFAULT_CELL, thresholds: DataFrame | None = None,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           interval: str = "1 minute", schema: str = DETECTION_SCHEMA,
                           file_name: str | None = None) -> StreamingQuery:
    """Start the stream from ``landing_dir`` into ``tables``.

    ``tiles`` is the unit tile index (see :func:`emberpanel.operators.spatial.tile_index`);
    ``thresholds`` (unit_id, threshold_mun) turns on alerts. With ``available_now`` the
    query processes every file not yet read and stops; otherwise it polls every ``interval``.
    ``file_name`` (a glob) leaves out other files of the folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    writer = (reader.parquet(landing_dir).writeStream
              .foreachBatch(DetectionBatch(tables, tiles, cell, thresholds))
              .option("checkpointLocation", tables.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def catch_up(spark: SparkSession, landing_dir: str, tables: StreamTables, tiles: DataFrame, **options) -> None:
    """Process every landed file not yet read, then return (one ``availableNow`` run)."""
    query = start_detection_stream(spark, landing_dir, tables, tiles, available_now=True, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_table(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The cleaned detections so far, each with its earliest landing."""
    return _earliest(_table(spark, tables.clean, CLEAN_SCHEMA))


def count_table(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """unit_id, data, focos: the monthly counts the stream keeps."""
    return _table(spark, tables.counts, COUNT_SCHEMA).select("unit_id", F.col("month").alias("data"), "focos")


def alert_table(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """unit_id, data, focos (current count), threshold_mun: every alert raised so far."""
    alerts = _table(spark, tables.alerts, ALERT_SCHEMA)
    counts = _table(spark, tables.counts, COUNT_SCHEMA)
    return alerts.join(counts, ["unit_id", "month"]).select(
        "unit_id", F.col("month").alias("data"), "focos", "threshold_mun")
