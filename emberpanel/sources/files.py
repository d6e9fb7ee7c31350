"""The sources' own files: detection CSV, boundary FeatureCollections and climate JSON, landed as tables.

Nothing changes on the way: missing and empty text stay apart, and spaces, case and leading zeros are kept. What cannot be
read is set aside and listed with its file, and the rest still counts.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberpanel.config import OBSERVATION_COLUMNS
from emberpanel.sources.stages import path_exists, require_rows

log = logging.getLogger(__name__)

_NUMBERS = ("latitude", "longitude", "bright_ti4", "scan", "track", "bright_ti5", "frp")
DETECTION_SCHEMA = ", ".join(
    f"{c} {'double' if c in _NUMBERS else 'date' if c == 'acq_date' else 'string'}" for c in OBSERVATION_COLUMNS)
FEATURES_SCHEMA = "features array<struct<properties: map<string, string>, geometry: string>>"
CLIMATE_SCHEMA = ("response_id long, unit_code string, landed_at timestamp_ntz, "
                  "properties struct<parameter: map<string, map<string, double>>>")
# Climate files read between two saves of the progress.
FILES_PER_SAVE = 20
_BROKEN = "_broken"
# Stands for a quoted empty field while a line is parsed, as Spark takes plain empty text for NULL.
_EMPTY = "\ue000"


def _text(reader, folder: str, whole: bool) -> DataFrame:
    """file, value: every line, or every whole file, below ``folder``."""
    return (reader.format("text").option("wholetext", whole).option("recursiveFileLookup", True).option("ignoreCorruptFiles", True)
            .load(folder).select(F.col("_metadata.file_path").alias("file"), "value"))


def read_detection_files(spark: SparkSession, folder: str) -> DataFrame:
    """file, the detection columns, and ``_broken``: the line itself where it does not fit them.

    Each file has a header and one detection a line. An unquoted empty field is NULL, a quoted one is empty text.
    """
    parsed = F.from_csv("value", f"{DETECTION_SCHEMA}, {_BROKEN} string",
                        {"columnNameOfCorruptRecord": _BROKEN, "escape": '"', "emptyValue": _EMPTY})
    lines = _text(spark.read, folder, whole=False).where((F.col("value") != ",".join(OBSERVATION_COLUMNS)) & (F.trim("value") != ""))
    rows = lines.select("file", parsed.alias("row")).select("file", "row.*")
    texts = [c for c, kind in rows.dtypes if kind == "string" and c not in ("file", _BROKEN)]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)) for c in texts})


def read_boundary_files(spark: SparkSession, folder: str) -> DataFrame:
    """file, feature_id, state_code, properties, geometry and ``_broken``, one row per feature.

    Each file is a FeatureCollection in a folder ``state_code=<code>``. Geometries stay text here, as their depth depends on
    their type. A file that is no FeatureCollection gives one row with its text in ``_broken``.
    """
    parsed = F.from_json("value", f"{FEATURES_SCHEMA}, {_BROKEN} string", {"columnNameOfCorruptRecord": _BROKEN})
    files = _text(spark.read, folder, whole=True).select("file", "value", parsed.alias("all"))
    broken = F.when(F.col("all.features").isNull(), F.coalesce(f"all.{_BROKEN}", "value"))
    return files.select("file", broken.alias(_BROKEN), F.explode_outer("all.features").alias("feature")).select(
        "file", F.monotonically_increasing_id().alias("feature_id"), F.regexp_extract("file", "state_code=([^/]+)", 1).alias("state_code"),
        "feature.properties", "feature.geometry", _BROKEN)


def climate_collection(spark: SparkSession, folder: str, progress_dir: str, files_per_save: int = FILES_PER_SAVE) -> DataStreamWriter:
    """A stream that adds climate files to ``progress_dir`` and saves its place after every ``files_per_save`` of them.

    Started again after a stop, it goes on behind the last save, and no file is in the result twice.
    """
    parsed = F.from_json("value", f"{CLIMATE_SCHEMA}, {_BROKEN} string", {"columnNameOfCorruptRecord": _BROKEN})
    rows = _text(spark.readStream.option("maxFilesPerTrigger", files_per_save), folder, whole=True).select("file", "value", parsed.alias("row"))
    parameter = F.col("row.properties.parameter")
    return rows.select(
        "file", "row.response_id", "row.unit_code", "row.landed_at", parameter.alias("parameter"),
        F.when(parameter.isNull() | F.col("row.unit_code").isNull(), F.coalesce(f"row.{_BROKEN}", "value")).alias(_BROKEN),
    ).writeStream.format("parquet").option("path", f"{progress_dir}/responses").option("checkpointLocation", f"{progress_dir}/checkpoint")


def read_climate_files(spark: SparkSession, folder: str, progress_dir: str, files_per_save: int = FILES_PER_SAVE) -> DataFrame:
    """file, response_id, unit_code, landed_at, parameter and ``_broken`` for every climate file so far, new ones included."""
    climate_collection(spark, folder, progress_dir, files_per_save).trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{progress_dir}/responses")


def _unread(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """file, broken: how many lines or features of a file are set aside, NULL where nothing at all was read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select(F.col("path").alias("file"))
    plain = F.regexp_replace("file", "^file:/+", "/")
    seen = rows.groupBy(plain.alias("file")).agg(F.count_if(F.col(_BROKEN).isNotNull()).alias("broken"))
    return files.select(plain.alias("file")).join(seen, "file", "left").where("broken is null or broken > 0")


def land_source_files(spark: SparkSession, source_dir: str, states: DataFrame, work_dir: str) -> tuple[str, DataFrame]:
    """Land the files below ``source_dir`` (``detections``, ``boundaries``, ``climate``) as tables in a new folder.

    Returns that folder and a report of files that were not read or not read in full (source, file, broken). Fails
    when a source delivers nothing. The climate progress stays in ``work_dir`` from run to run.
    """
    landed = f"{work_dir}/landed-{uuid.uuid4().hex}"
    tables = {"detections": "detections", "boundaries": "boundaries", "climate": "climate_responses"}
    report = None
    for source, table in tables.items():
        folder = f"{source_dir}/{source}"
        if not path_exists(spark, folder):
            raise FileNotFoundError(f"no folder {folder}")
        if source == "detections":
            rows = read_detection_files(spark, folder).withColumns(
                {"window_id": F.lit(None).cast("long"), "landed_at": F.lit(None).cast("timestamp_ntz")})
        elif source == "boundaries":
            rows = read_boundary_files(spark, folder)
        else:
            rows = read_climate_files(spark, folder, f"{work_dir}/climate-progress")
        rows.write.mode("errorifexists").parquet(f"{landed}/read/{table}")
        rows = spark.read.parquet(f"{landed}/read/{table}")
        problems = _unread(spark, folder, rows).select(F.lit(source).alias("source"), "file", "broken")
        report = problems if report is None else report.unionByName(problems)
        good = rows.where(F.col(_BROKEN).isNull()).drop(_BROKEN, "file")
        require_rows(good, f"readable {source} files").write.mode("errorifexists").parquet(f"{landed}/{table}.parquet")
    states.write.mode("errorifexists").parquet(f"{landed}/states.parquet")
    report.write.mode("errorifexists").parquet(f"{landed}/unread_files.parquet")
    report = spark.read.parquet(f"{landed}/unread_files.parquet")
    for row in report.limit(20).collect():
        log.warning("%s file %s: %s", row.source, row.file, "nothing read" if row.broken is None else f"{row.broken} parts set aside")
    return landed, report
