"""Collection planning, request triage, coverage and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberpanel.config import CODE_KEYS
from emberpanel.functions.keys import first_present, padded_code
from emberpanel.operators import quality
from emberpanel.plans import staged
from emberpanel.plans.duckdb_sql import CLEAN, FEATURES, LOCATED, OBS, pad, with_ctes
from emberpanel.sources import collection
from emberpanel.sources.climate import latest_months
from emberpanel.sources.tables import read_table


def collection_plan_climate(spark: SparkSession, data_dir: str, start_year: int = 2019,
                            run_date: str | None = None, lag_months: int = 12) -> DataFrame:
    """One climate request per unit over the year span, at its centroid rounded to 4 decimals."""
    run = F.lit(run_date).cast("date") if run_date else None
    return collection.climate_plan(staged.units(spark, data_dir), start_year, run, lag_months)


COLLECTION_PLAN_CLIMATE_SQL = with_ctes(FEATURES) + """
SELECT unit_id, round(lat, 4) AS lat, round(lon, 4) AS lon, 2019 AS start_year,
       CAST(year(current_date - INTERVAL 12 MONTH) AS INT) AS end_year
FROM unit_rows WHERE 2019 <= year(current_date - INTERVAL 12 MONTH)"""


def collection_plan_detections(spark: SparkSession, data_dir: str, first_year: int = 2019,
                               last_year: int = 2025) -> DataFrame:
    """One detection request per year and quarter with its day range and the collection box."""
    return collection.detection_plan(read_table(spark, data_dir, "states"), first_year, last_year)


COLLECTION_PLAN_DETECTIONS_SQL = """
WITH box AS (SELECT any_value(west) AS west, any_value(south) AS south, any_value(east) AS east,
                    any_value(north) AS north FROM states),
q AS (SELECT CAST(y AS INT) AS year, CAST(qq AS INT) AS quarter, make_date(y, qq * 3 - 2, 1) AS day_start
      FROM (SELECT unnest(generate_series(2019, 2025)) AS y) a, (SELECT unnest(generate_series(1, 4)) AS qq) b)
SELECT year, quarter, day_start, CAST(last_day(day_start + INTERVAL 2 MONTH) AS DATE) AS day_end,
       west, south, east, north FROM q, box"""


def request_triage(spark: SparkSession, data_dir: str, max_attempts: int = 3) -> DataFrame:
    """State of each request item from its logged attempts: landed, retry, abandoned or gave_up."""
    return collection.triage(read_table(spark, data_dir, "request_log"), max_attempts)


REQUEST_TRIAGE_SQL = """
WITH rows AS (SELECT * FROM request_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY logged_at) = 1),
last AS (SELECT item, count(DISTINCT attempt) OVER (PARTITION BY item) AS attempts, attempt, status, error
         FROM rows QUALIFY row_number() OVER (PARTITION BY item ORDER BY attempt DESC, logged_at DESC) = 1),
base AS (SELECT *, CASE WHEN status = 200 THEN 'landed' WHEN status = 422 THEN 'abandoned'
                        WHEN error = 'connection' THEN 'abandoned' ELSE 'retry' END AS a FROM last)
SELECT item, CAST(attempts AS INT) AS attempts, status AS last_status,
       CASE WHEN a = 'retry' AND attempt >= 3 THEN 'gave_up' ELSE a END AS action,
       CAST(CASE WHEN a = 'retry' AND attempt < 3 THEN
            CASE WHEN status = 429 THEN 10 * attempt ELSE 2 * attempt END END AS INT) AS wait_seconds
FROM base"""


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which units have landed climate data, how many responses, and the landed share."""
    units = staged.units(spark, data_dir).select("unit_id")
    return collection.coverage(units, read_table(spark, data_dir, "climate_responses"))


COLLECTION_COVERAGE_SQL = with_ctes(FEATURES) + f""",
landed AS (SELECT {pad('unit_code')} AS unit_id, count(*) AS responses FROM climate_responses GROUP BY 1),
per_unit AS (SELECT u.unit_id, l.responses IS NOT NULL AS landed, CAST(coalesce(l.responses, 0) AS BIGINT) AS responses
             FROM units u LEFT JOIN landed l USING (unit_id))
SELECT unit_id, landed, responses, count(*) FILTER (WHERE landed) OVER () AS landed_units,
       count(*) OVER () AS total_units,
       100.0 * count(*) FILTER (WHERE landed) OVER () / count(*) OVER () AS pct
FROM per_unit"""


def climate_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units still to collect: a boundary but no landed climate response, with rounded centroid."""
    units = staged.units(spark, data_dir)
    pending = collection.pending_units(units, read_table(spark, data_dir, "climate_responses"))
    return pending.select("unit_id", F.round("lat", 4).alias("lat"), F.round("lon", 4).alias("lon"))


CLIMATE_INGEST_RESUME_SQL = with_ctes(FEATURES) + f"""
SELECT unit_id, round(lat, 4) AS lat, round(lon, 4) AS lon FROM unit_rows
WHERE unit_id NOT IN (SELECT {pad('unit_code')} FROM climate_responses)"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each cleaning step, from landed rows to detections inside units."""
    raw = read_table(spark, data_dir, "detections")
    flags = quality.observation_flags(raw)
    inside = staged.located(spark, data_dir).select("unit_id")
    return quality.funnel(raw, flags, inside)


CLEANING_FUNNEL_SQL = with_ctes(FEATURES, CLEAN, LOCATED) + f""",
distinct_obs AS (SELECT DISTINCT {OBS} FROM detections),
c AS (SELECT (SELECT count(*) FROM detections) AS landed,
             (SELECT count(*) FROM distinct_obs) AS d,
             (SELECT count(*) FROM distinct_obs WHERE confidence IS DISTINCT FROM 'l') AS confident,
             (SELECT count(*) FROM clean) AS in_box,
             (SELECT count(*) FROM located) AS in_unit),
steps AS (
  SELECT 1 AS step_no, 'landed' AS step, landed AS rows, landed AS before FROM c
  UNION ALL SELECT 2, 'distinct', d, landed FROM c
  UNION ALL SELECT 3, 'confident', confident, d FROM c
  UNION ALL SELECT 4, 'in_box', in_box, confident FROM c
  UNION ALL SELECT 5, 'in_unit', in_unit, in_box FROM c
)
SELECT CAST(step_no AS INT) AS step_no, step, CAST(rows AS BIGINT) AS rows, CAST(before - rows AS BIGINT) AS removed,
       CASE WHEN before > 0 THEN 100.0 * (before - rows) / before ELSE 0.0 END AS pct_removed
FROM steps"""


def duplicate_detections_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations landed more than once, with copies, windows and first/last landing."""
    return quality.duplicate_observations(read_table(spark, data_dir, "detections"))


DUPLICATE_DETECTIONS_REPORT_SQL = f"""
SELECT latitude, longitude, acq_date, acq_time, satellite, count(*) AS copies, count(DISTINCT window_id) AS windows,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM detections GROUP BY {OBS} HAVING count(*) > 1"""


def late_detections_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: rows, rows acquired before or after the window's days, largest lateness."""
    return quality.late_by_window(read_table(spark, data_dir, "detections"),
                                  read_table(spark, data_dir, "fetch_windows"))


LATE_DETECTIONS_REPORT_SQL = """
SELECT d.window_id, w.day_start, count(*) AS rows, count(*) FILTER (WHERE d.acq_date < w.day_start) AS late,
       count(*) FILTER (WHERE d.acq_date > w.day_end) AS early,
       CAST(max(w.day_start - d.acq_date) FILTER (WHERE d.acq_date < w.day_start) AS INT) AS max_days_late
FROM detections d LEFT JOIN fetch_windows w USING (window_id) GROUP BY d.window_id, w.day_start"""


def window_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day ranges of the collection span covered by no successfully landed window."""
    return quality.coverage_gaps(read_table(spark, data_dir, "fetch_windows"),
                                 read_table(spark, data_dir, "request_log"))


WINDOW_COVERAGE_GAPS_SQL = """
WITH landed AS (SELECT * FROM fetch_windows WHERE 'detections/' || window_id IN
                  (SELECT item FROM request_log WHERE status = 200)),
covered AS (SELECT DISTINCT CAST(unnest(generate_series(day_start, day_end, INTERVAL 1 DAY)) AS DATE) AS day FROM landed),
span AS (SELECT CAST(unnest(generate_series(min(day_start), max(day_end), INTERVAL 1 DAY)) AS DATE) AS day
         FROM fetch_windows),
open AS (SELECT day FROM span WHERE day NOT IN (SELECT day FROM covered)),
g AS (SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INT) AS grp FROM open)
SELECT min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INT) AS days FROM g GROUP BY grp"""


def window_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection windows that never landed, merged into contiguous day ranges per product, to request again."""
    return quality.retry_windows(read_table(spark, data_dir, "fetch_windows"), read_table(spark, data_dir, "request_log"))


WINDOW_RETRY_PLAN_SQL = """
WITH again AS (
  SELECT * FROM fetch_windows w WHERE day_end >= day_start
    AND NOT EXISTS (SELECT 1 FROM request_log l WHERE l.item = 'detections/' || w.window_id AND l.status = 200)
),
days AS (SELECT DISTINCT product, CAST(unnest(generate_series(day_start, day_end, INTERVAL 1 DAY)) AS DATE) AS day FROM again),
runs AS (
  SELECT product, min(day) AS day_start, max(day) AS day_end
  FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY product ORDER BY day) AS INT) AS g FROM days)
  GROUP BY product, g
)
SELECT r.product, r.day_start, r.day_end, CAST(r.day_end - r.day_start + 1 AS INT) AS days, count(*) AS windows,
       min(a.west) AS west, min(a.south) AS south, max(a.east) AS east, max(a.north) AS north
FROM runs r JOIN again a ON a.product IS NOT DISTINCT FROM r.product AND a.day_start BETWEEN r.day_start AND r.day_end
GROUP BY r.product, r.day_start, r.day_end"""


def climate_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing monthly climate values per unit and variable: sentinel, absent and total."""
    return quality.missing_climate(latest_months(read_table(spark, data_dir, "climate_responses")))


CLIMATE_MISSING_REPORT_SQL = f"""
WITH held AS (
  SELECT DISTINCT {pad('unit_code')} AS unit_id, m.key AS k, landed_at, response_id
  FROM climate_responses, LATERAL (SELECT unnest(map_entries(parameter)) AS v) vv,
       LATERAL (SELECT unnest(map_entries(vv.v.value)) AS m) mm
  WHERE length(m.key) = 6 AND TRY_CAST(substr(m.key, 1, 4) AS INT) IS NOT NULL
    AND TRY_CAST(substr(m.key, 5, 2) AS INT) BETWEEN 1 AND 12
),
months AS (
  SELECT unit_id, k, response_id FROM held
  QUALIFY row_number() OVER (PARTITION BY unit_id, k ORDER BY landed_at DESC, response_id DESC) = 1
),
vars AS (SELECT unnest(['T2M', 'T2M_MAX', 'PRECTOTCORR', 'RH2M', 'WS2M', 'ALLSKY_SFC_SW_DWN']) AS variable),
cells AS (
  SELECT m.unit_id, v.variable, l.parameter[v.variable][m.k] AS value
  FROM months m JOIN climate_responses l USING (response_id), vars v
)
SELECT unit_id, variable, count(*) AS months, count(*) FILTER (WHERE value = -999.0) AS sentinel,
       count(*) FILTER (WHERE value IS NULL) AS absent,
       count(*) FILTER (WHERE value = -999.0) + count(*) FILTER (WHERE value IS NULL) AS missing
FROM cells GROUP BY unit_id, variable"""


def unit_code_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded unit codes on either side (boundaries, climate) with the raw forms seen for each."""
    raw_b = read_table(spark, data_dir, "boundaries").select(
        first_present(F.col("properties"), CODE_KEYS).alias("raw")).where(F.col("raw").isNotNull())
    raw_c = read_table(spark, data_dir, "climate_responses").select(F.col("unit_code").alias("raw"))
    both = (raw_b.withColumn("side", F.lit("b")).unionByName(raw_c.withColumn("side", F.lit("c")))
            .withColumn("unit_id", padded_code(F.col("raw"))))
    return both.groupBy("unit_id").agg(
        F.count_if(F.col("side") == "b").alias("nb"), F.count_if(F.col("side") == "c").alias("nc"),
        F.array_sort(F.collect_set("raw")).alias("raw_forms"),
    ).select("unit_id", (F.col("nb") > 0).alias("in_boundaries"), (F.col("nc") > 0).alias("in_climate"),
             "raw_forms", F.exists("raw_forms", lambda r: r != F.col("unit_id")).alias("needed_padding"))


UNIT_CODE_RECONCILIATION_SQL = f"""
WITH raw AS (
  SELECT coalesce(properties['codarea'], properties['CD_MUN'], properties['id'], properties['code']) AS raw, 'b' AS side
  FROM boundaries
  UNION ALL SELECT unit_code, 'c' FROM climate_responses
),
padded AS (SELECT raw, side, {pad('raw')} AS unit_id FROM raw WHERE raw IS NOT NULL)
SELECT unit_id, bool_or(side = 'b') AS in_boundaries, bool_or(side = 'c') AS in_climate,
       list_sort(list_distinct(list(raw))) AS raw_forms, bool_or(raw <> unit_id) AS needed_padding
FROM padded GROUP BY unit_id"""
