"""Landing jobs against their DuckDB reference SQL."""

import pytest

from emberpanel.plans import ingest, panel
from tests.helpers import assert_same

CASES = [
    (ingest.unit_boundaries, ingest.UNIT_BOUNDARIES_SQL),
    (ingest.climate_panel, ingest.CLIMATE_PANEL_SQL),
    (ingest.detections_clean, ingest.DETECTIONS_CLEAN_SQL),
    (ingest.detections_in_units, ingest.DETECTIONS_IN_UNITS_SQL),
    (ingest.monthly_detection_counts, ingest.MONTHLY_DETECTION_COUNTS_SQL),
    (ingest.detections_power_capped, ingest.DETECTIONS_POWER_CAPPED_SQL),
    (panel.feature_panel, panel.FEATURE_PANEL_SQL),
    (panel.panel_loss_report, panel.PANEL_LOSS_REPORT_SQL),
    (panel.month_spine_panel, panel.MONTH_SPINE_PANEL_SQL),
    (panel.unit_thresholds, panel.UNIT_THRESHOLDS_SQL),
    (panel.count_summary, panel.COUNT_SUMMARY_SQL),
    (panel.panel_split, panel.PANEL_SPLIT_SQL),
    (panel.split_profile, panel.SPLIT_PROFILE_SQL),
    (panel.target_distribution, panel.TARGET_DISTRIBUTION_SQL),
    (panel.class_weights, panel.CLASS_WEIGHTS_SQL),
    (panel.single_class_guard, panel.SINGLE_CLASS_GUARD_SQL),
    (panel.month_folds, panel.MONTH_FOLDS_SQL),
    (panel.fold_leak_check, panel.FOLD_LEAK_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
