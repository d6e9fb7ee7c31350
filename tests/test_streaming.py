"""Detection stream: exact once-only tables across stops, replays and reruns."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from emberpanel.config import OBSERVATION_COLUMNS
from emberpanel.operators.panel import monthly_counts
from emberpanel.operators.spatial import points_in_units
from emberpanel.plans import staged
from emberpanel.sources.detections import clean_detections
from emberpanel.streaming.detections import (DETECTION_SCHEMA, DetectionBatch, StreamTables, alert_table, catch_up,
                                             clean_table, count_table)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _odd_rows(spark, real):
    """Made-up landings: a repeat of a real row landed later, spelling variants of confidence,
    a low-confidence row, a point outside the box and a very late acquisition date."""
    first = real.orderBy("landed_at", "window_id").first().asDict()
    later = dict(first, window_id=first["window_id"] + 1000, landed_at=first["landed_at"] + dt.timedelta(days=40))
    variants = [dict(first, confidence=c, acq_time="0001", landed_at=later["landed_at"]) for c in (None, " l", "L", "l")]
    outside = dict(first, longitude=-70.0, acq_time="0002", landed_at=later["landed_at"])
    late = dict(first, acq_date=dt.date(2019, 1, 2), acq_time="0003", landed_at=later["landed_at"])
    return spark.createDataFrame([later, *variants, outside, late], DETECTION_SCHEMA)


def test_stream_is_exact_across_stops_and_replays(spark, sf0001):
    root = tempfile.mkdtemp(prefix="emberpanel-stream-test-")
    landing = os.path.join(root, "landing")
    tables = StreamTables(os.path.join(root, "tables"))
    real = spark.read.schema(DETECTION_SCHEMA).parquet(os.path.join(sf0001, "detections.parquet"))
    middle = real.agg(F.percentile_approx(F.col("landed_at").cast("timestamp").cast("double"), 0.5)).first()[0]
    early = real.where(F.col("landed_at").cast("timestamp").cast("double") <= middle)
    rest = real.where(F.col("landed_at").cast("timestamp").cast("double") > middle)
    odd = _odd_rows(spark, real)
    tiles = staged.tiles(spark, sf0001)
    limits = spark.createDataFrame([], "unit_id string, threshold_mun double")

    early.coalesce(1).write.parquet(landing, mode="append")
    catch_up(spark, landing, tables, tiles, thresholds=limits)
    rest.coalesce(1).write.parquet(landing, mode="append")
    odd.coalesce(1).write.parquet(landing, mode="append")
    catch_up(spark, landing, tables, tiles, thresholds=limits, max_files_per_trigger=1)
    clean_once, counts_once = _rows(clean_table(spark, tables)), _rows(count_table(spark, tables))
    alerts_once = _rows(alert_table(spark, tables))

    # A replayed batch (a stop after writing, before the checkpoint commit) and a rerun
    # with no new file change nothing.
    DetectionBatch(tables, tiles, thresholds=limits)(early, 0)
    DetectionBatch(tables, tiles, thresholds=limits)(odd, 2)
    catch_up(spark, landing, tables, tiles, thresholds=limits)
    assert _rows(clean_table(spark, tables)) == clean_once
    assert _rows(count_table(spark, tables)) == counts_once
    assert _rows(alert_table(spark, tables)) == alerts_once

    # The same as cleaning, locating and counting everything landed in one batch.
    landed = early.unionByName(rest).unionByName(odd)
    expected_clean = clean_detections(landed)
    got = clean_table(spark, tables).select(*OBSERVATION_COLUMNS, "window_id", "landed_at")
    assert _rows(got) == _rows(expected_clean)
    assert got.where(F.col("confidence").eqNullSafe("l")).count() == 0
    assert got.where(F.col("acq_time").isin("0001", "0003")).count() == 4
    expected_counts = monthly_counts(points_in_units(expected_clean, tiles))
    assert counts_once == _rows(expected_counts.select("unit_id", "data", "focos"))
    # Every threshold defaults to 1.0: an alert per (unit, month) with more than one detection.
    assert alerts_once == _rows(expected_counts.where("focos > 1").select(
        "unit_id", "data", "focos", F.lit(1.0).alias("threshold_mun")))
