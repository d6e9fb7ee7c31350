"""Monitoring jobs against DuckDB reference SQL, and fire events against every pair of detections."""

import datetime
import random

import pytest

from emberpanel.operators.events import fire_events
from emberpanel.plans import monitoring as mo
from tests.helpers import assert_same

CASES = [
    (mo.count_revisions, mo.COUNT_REVISIONS_SQL),
    (mo.feature_drift, mo.FEATURE_DRIFT_SQL),
    (mo.alert_precision, mo.ALERT_PRECISION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_events_join_every_chain_of_near_detections(spark):
    chance = random.Random(3)
    start = datetime.date(2024, 8, 1)
    # Made-up detections on a small patch; the last one has no radiative power and no neighbour.
    made = [(-50.0 + chance.randrange(25) / 100 + 0.005, -3.0 + chance.randrange(25) / 100 + 0.005,
             start + datetime.timedelta(chance.randrange(60)), chance.random()) for _ in range(220)]
    made.append((-47.005, -1.005, start, None))
    cells = [(int(x * 100 // 1), int(y * 100 // 1), day) for x, y, day, _ in made]
    event = list(range(len(made)))
    while True:
        nearest = [min(event[j] for j, (u, v, other) in enumerate(cells)
                       if abs(u - x) <= 1 and abs(v - y) <= 1 and abs((other - day).days) <= 3) for x, y, day in cells]
        if nearest == event:
            break
        event = nearest
    expected = set()
    for e in set(event):
        own = [i for i in range(len(made)) if event[i] == e]
        day, x, y = min((cells[i][2], *cells[i][:2]) for i in own)
        expected.add((day, x, y, max(cells[i][2] for i in own), len(own), len({cells[i][:2] for i in own}),
                      max((made[i][3] for i in own if made[i][3] is not None), default=None)))
    table = spark.createDataFrame(made, "longitude double, latitude double, acq_date date, frp double")
    found = list(map(tuple, fire_events(table).collect()))
    assert len(found) == len(expected) > 20 and set(found) == expected
