"""Results written out by hand for small made-up inputs."""

import datetime as dt
import os
import tempfile

from emberpanel.operators.metrics import pr_at
from emberpanel.operators.quality import missing_climate, retry_windows
from emberpanel.operators.spatial import tile_index
from emberpanel.plans.models import risk_history
from emberpanel.plans.risk import outer_edges, risk_clusters
from emberpanel.sources.climate import climate_rows, latest_months
from emberpanel.sources.stages import stage
from emberpanel.streaming.detections import DETECTION_SCHEMA, StreamTables, catch_up, clean_table, count_table

RESPONSES = "response_id long, unit_code string, landed_at timestamp, parameter map<string, map<string, double>>"
UNITS = "unit_id string, parts array<array<array<array<double>>>>"


def square(x, y, size=1.0):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def test_climate_takes_the_latest_landing_of_each_month(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [
        (1, "123", day(1), {"T2M": {"202001": 10.0, "202002": 11.0, "202013": 9.0}, "RH2M": None}),
        (2, "0000123", day(2), {"T2M": {"202002": 12.0, "202003": -999.0}}),
        (3, "9", day(1), {"T2M": None, "WS2M": {"202001": 3.0}}),
        (4, "9", day(1), None),
    ]
    months = latest_months(spark.createDataFrame(rows, RESPONSES))
    got = {(r.unit_id, str(r.data)): (r.T2M, r.WS2M) for r in climate_rows(months).collect()}
    assert got == {("0000123", "2020-01-01"): (10.0, None), ("0000123", "2020-02-01"): (12.0, None),
                   ("0000123", "2020-03-01"): (None, None), ("0000009", "2020-01-01"): (None, 3.0)}
    missing = {r.unit_id: (r.months, r.sentinel, r.absent) for r in missing_climate(months).where("variable = 'T2M'").collect()}
    assert missing == {"0000123": (3, 1, 0), "0000009": (1, 0, 1)}


def test_an_edge_shared_by_two_parts_is_no_outer_edge(spark):
    units = spark.createDataFrame([("a", [[square(0.0, 0.0)], [square(1.0, 0.0)]])], UNITS)
    assert outer_edges(units).count() == 6


def test_units_link_over_an_edge_that_a_third_unit_shares(spark):
    shared = [[0.0, 0.0], [1.0, 0.0]]
    triangle = lambda x, y: [[[*shared, [x, y], shared[0]]]]
    units = spark.createDataFrame([("a", triangle(0.5, 1.0)), ("b", triangle(0.5, 2.0)), ("c", triangle(0.5, -1.0))], UNITS)
    classes = spark.createDataFrame([("a", 0), ("b", 2), ("c", 3)], "unit_id string, class_rank int")
    assert sorted(tuple(r) for r in risk_clusters(units, classes).collect()) == [("b", "b", 2), ("c", "b", 2)]


def test_recall_without_positives_is_unknown(spark):
    scored = lambda rows: spark.createDataFrame(rows, "score double, y int")
    assert tuple(pr_at(scored([(0.7, 0), (0.2, 0)])).first()) == (0.7, 0.0, None)
    assert tuple(pr_at(scored([(0.3, 1), (0.2, 0)])).first()) == (None, 1.0, 0.0)


def test_retry_windows_merge_by_product(spark):
    day = lambda d: dt.date(2024, 5, d)
    rows = [(1, "p", day(1), day(3), 0.0), (2, "p", day(4), day(5), -1.0), (3, "p", day(7), day(8), 0.0),
            (4, "p", day(6), day(6), 0.0), (5, "q", day(2), day(9), 0.0), (6, "q", day(3), day(4), 0.0), (7, "p", day(9), day(2), 0.0)]
    windows = spark.createDataFrame([(*r, 0.0, 1.0, 1.0) for r in rows],
                                    "window_id long, product string, day_start date, day_end date, west double, "
                                    "south double, east double, north double")
    log = spark.createDataFrame([("detections/4", 200), ("detections/1", 500), ("detections/1", None)], "item string, status int")
    got = sorted((r.product, r.day_start.day, r.day_end.day, r.days, r.windows, r.west) for r in retry_windows(windows, log).collect())
    assert got == [("p", 1, 5, 5, 2, -1.0), ("p", 7, 8, 2, 1, 0.0), ("q", 2, 9, 8, 2, 0.0)]


def test_risk_history_uses_a_trailing_window(spark):
    month = lambda m: dt.date(2024, m, 1)
    rows = [("a", dt.date(2023, 12, 1), 0.0), ("a", month(1), 1.0), ("a", month(3), 1.0), ("b", month(1), 0.0), ("b", month(2), 0.0)]
    got = {(r.unit_id, r.data.month): (r.months_scored, r.prob, r["class"], r.change)
           for r in risk_history(spark.createDataFrame(rows, "unit_id string, data date, score double"), 2).collect()}
    assert got == {("a", 1): (2, 0.5, "High", None), ("a", 2): (1, 1.0, "Critical", 1), ("a", 3): (1, 1.0, "Critical", 0),
                   ("b", 1): (1, 0.0, "Low", None), ("b", 2): (2, 0.0, "Low", 0), ("b", 3): (1, 0.0, "Low", 0)}


def test_stage_is_built_again_when_its_input_grows(spark):
    folder = tempfile.mkdtemp(prefix="emberpanel-inputs-")
    table, stages = f"{folder}/numbers", f"{folder}/stages"
    read = lambda: stage(spark, "copy", lambda: spark.read.parquet(table), [table], stage_dir=stages).count()
    spark.range(3).write.parquet(table)
    assert (read(), read()) == (3, 3)
    assert len(os.listdir(f"{stages}/copy")) == 1
    spark.range(4).write.mode("append").parquet(table)
    assert read() == 7


def detection(**changed):
    row = dict(latitude=-3.5, longitude=-50.5, bright_ti4=300.0, scan=1.0, track=1.0, acq_date=dt.date(2024, 5, 2),
               acq_time="0100", satellite="N", instrument="V", confidence="n", version="2", bright_ti5=None, frp=5.0,
               daynight="D", window_id=7, landed_at=dt.datetime(2024, 5, 9))
    return tuple((row | changed).values())


def test_stream_takes_an_earlier_landing_from_a_later_file(spark):
    root = tempfile.mkdtemp(prefix="emberpanel-stream-")
    tables = StreamTables(f"{root}/tables")
    tiles = tile_index(spark.createDataFrame([("u", [[square(-51.0, -4.0)]])], UNITS))
    land = lambda *rows: spark.createDataFrame(rows, DETECTION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    # A stopped first write leaves a folder without data, and the first batch has nothing inside a unit.
    os.makedirs(f"{tables.clean}/_temporary")
    land(detection(longitude=-49.5))
    catch_up(spark, f"{root}/landing", tables, tiles)
    assert (clean_table(spark, tables).count(), count_table(spark, tables).count()) == (1, 0)
    land(detection())
    catch_up(spark, f"{root}/landing", tables, tiles)
    land(detection(window_id=3, landed_at=dt.datetime(2024, 5, 4)), detection(window_id=9, landed_at=dt.datetime(2024, 6, 4)))
    catch_up(spark, f"{root}/landing", tables, tiles)
    assert sorted((r.longitude, r.window_id, r.unit_id) for r in clean_table(spark, tables).collect()) == [(-50.5, 3, "u"), (-49.5, 7, None)]
    assert [tuple(r) for r in count_table(spark, tables).collect()] == [("u", dt.date(2024, 5, 1), 1)]
