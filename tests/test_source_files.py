"""Reading the sources' own files. All files are made up for these tests, broken ones included."""

import json
import time

import pytest

from emberpanel.config import OBSERVATION_COLUMNS
from emberpanel.sources import files
from emberpanel.sources.stages import EmptySourceError

ROW = "-5.5,-50.25,300.5,0.4,0.4,2020-08-01,0312,N,VIIRS,{},2.0,290.1,{},D"


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def climate(i):
    return json.dumps({"response_id": i, "unit_code": f"0{i}", "landed_at": "2025-01-02T03:04:05.000006",
                       "properties": {"parameter": {"T2M": {"202001": i + 0.5, "202013": None}}}})


@pytest.fixture
def delivered(tmp_path):
    square = {"type": "Polygon", "coordinates": [[[-51, -6], [-50, -6], [-50, -5], [-51, -5], [-51, -6]]]}
    feature = {"type": "Feature", "properties": {"codarea": "0123", "NM_MUN": " São  X "}, "geometry": square}
    header = ",".join(OBSERVATION_COLUMNS)
    write(tmp_path / "in/detections/a.csv", "\n".join([header, ROW.format("", "1.5"), ROW.format('""', ""), ROW.format(" l", "2"), ""]))
    write(tmp_path / "in/detections/b.csv", f"{header}\n<html>Service unavailable</html>\n")
    write(tmp_path / "in/boundaries/state_code=05/a.json", json.dumps({"type": "FeatureCollection", "features": [feature]}))
    write(tmp_path / "in/boundaries/state_code=06/a.json", '{"type": "FeatureCollection", "features": [{"type": ')
    for i in range(7):
        write(tmp_path / f"in/climate/{i}.json", climate(i))
    write(tmp_path / "in/climate/bad.json", "Too many requests")
    return tmp_path


def test_good_files_land_and_bad_ones_are_listed(spark, delivered):
    states = spark.createDataFrame([("05", "Five")], "state_code string, state_name string")
    landed, report = files.land_source_files(spark, f"{delivered}/in", states, f"{delivered}/work")
    read = lambda table: spark.read.parquet(f"{landed}/{table}.parquet")
    assert {(r.confidence, r.frp) for r in read("detections").collect()} == {(None, 1.5), ("", None), (" l", 2.0)}
    unit = read("boundaries").first()
    assert (unit.state_code, unit.properties["codarea"], unit.properties["NM_MUN"]) == ("05", "0123", " São  X ")
    responses = {r.response_id: r for r in read("climate_responses").collect()}
    assert sorted(responses) == list(range(7)) and responses[3].unit_code == "03"
    assert responses[3].parameter == {"T2M": {"202001": 3.5, "202013": None}} and responses[3].landed_at.microsecond == 6
    assert {(r.source, r.file.rsplit("/in/")[1], r.broken) for r in report.collect()} == {
        ("detections", "detections/b.csv", 1), ("boundaries", "boundaries/state_code=06/a.json", 1), ("climate", "climate/bad.json", 1)}


def test_a_stopped_collection_goes_on_without_repeats(spark, delivered):
    folder, progress = f"{delivered}/in/climate", f"{delivered}/work/progress"
    query = files.climate_collection(spark, folder, progress, files_per_save=2).start()
    while not query.recentProgress:
        time.sleep(0.05)
    query.stop()
    write(delivered / "in/climate/late.json", climate(90))
    for _ in range(2):
        rows = files.read_climate_files(spark, folder, progress, files_per_save=2)
        assert sorted(r.response_id for r in rows.where("_broken is null").collect()) == [*range(7), 90]
        assert rows.select("file").distinct().count() == rows.count() == 9


def test_a_source_without_rows_fails(spark, delivered, tmp_path):
    states = spark.createDataFrame([("05", "Five")], "state_code string, state_name string")
    write(tmp_path / "none/detections/a.csv", ",".join(OBSERVATION_COLUMNS))
    with pytest.raises(EmptySourceError):
        files.land_source_files(spark, f"{tmp_path}/none", states, f"{tmp_path}/other")
