"""Stream jobs: after all files land over separate runs, the tables equal the batch results."""

import pytest

from emberpanel.streaming import jobs
from tests.helpers import assert_same

CASES = [
    (jobs.detection_stream_ingest, jobs.DETECTION_STREAM_INGEST_SQL),
    (jobs.monthly_counts_stream, jobs.MONTHLY_COUNTS_STREAM_SQL),
    (jobs.hotspot_alerts_stream, jobs.HOTSPOT_ALERTS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
