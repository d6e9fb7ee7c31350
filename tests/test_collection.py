"""Collection and data-quality jobs against their DuckDB reference SQL, plus triage cases."""

import datetime as dt

import pytest

from emberpanel.plans import collection as col
from emberpanel.sources.collection import triage
from tests.helpers import assert_same

CASES = [
    (col.collection_plan_climate, col.COLLECTION_PLAN_CLIMATE_SQL),
    (col.collection_plan_detections, col.COLLECTION_PLAN_DETECTIONS_SQL),
    (col.request_triage, col.REQUEST_TRIAGE_SQL),
    (col.collection_coverage, col.COLLECTION_COVERAGE_SQL),
    (col.climate_ingest_resume, col.CLIMATE_INGEST_RESUME_SQL),
    (col.cleaning_funnel, col.CLEANING_FUNNEL_SQL),
    (col.duplicate_detections_report, col.DUPLICATE_DETECTIONS_REPORT_SQL),
    (col.late_detections_report, col.LATE_DETECTIONS_REPORT_SQL),
    (col.window_coverage_gaps, col.WINDOW_COVERAGE_GAPS_SQL),
    (col.window_retry_plan, col.WINDOW_RETRY_PLAN_SQL),
    (col.climate_missing_report, col.CLIMATE_MISSING_REPORT_SQL),
    (col.unit_code_reconciliation, col.UNIT_CODE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, tol=1e-9)


def test_triage_rules(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up request log rows covering each rule; log id 2 is landed twice (a copy).
    rows = [
        (1, "a", 1, 200, None, t), (2, "b", 1, 429, None, t), (2, "b", 1, 429, None, t),
        (3, "c", 1, 500, "other", t), (4, "c", 2, 500, "other", t), (5, "c", 3, None, "timeout", t),
        (6, "d", 1, 422, None, t), (7, "e", 1, None, "connection", t), (8, "f", 2, None, "timeout", t),
    ]
    log = spark.createDataFrame(rows, "log_id long, item string, attempt int, status int, error string, logged_at timestamp")
    got = {r["item"]: (r["attempts"], r["action"], r["wait_seconds"]) for r in triage(log).collect()}
    assert got == {"a": (1, "landed", None), "b": (1, "retry", 10), "c": (3, "gave_up", None),
                   "d": (1, "abandoned", None), "e": (1, "abandoned", None), "f": (1, "retry", 4)}
