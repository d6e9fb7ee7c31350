"""Simple forecasts and their comparison, on rows with results worked out by hand."""

import pytest

from emberpanel.operators import baselines

PANEL = "unit_id string, mes int, focos long, threshold_mun double, target int"


def test_simple_forecasts(spark):
    train = spark.createDataFrame([("a", 1, 0, 1.0, 1), ("a", 1, 0, 1.0, 0), ("a", 2, 0, 1.0, 0), ("b", 1, 0, 1.0, 0)], PANEL)
    test = spark.createDataFrame([("a", 1, 2, 1.0, 0), ("a", 3, 1, 1.0, 0), ("c", 1, 0, 1.0, 0)], PANEL)
    got = {(r.unit_id, r.mes): (r.season, r.persistence) for r in baselines.with_simple_forecasts(test, train).collect()}
    assert got == {("a", 1): (0.5, 1.0), ("a", 3): (0.25, 0.0), ("c", 1): (0.25, 0.0)}


def test_skill_against_the_season(spark):
    rows = spark.createDataFrame([(1, 1, 1.0, 0.5, 1.0), (1, 0, 0.0, 0.5, 1.0), (2, 0, 0.5, 0.0, 0.0)],
                                 "mes int, y int, model double, season double, persistence double")
    got = {(r.forecast, r.mes): r for r in baselines.forecast_skill(rows).collect()}
    assert len(got) == 6
    model, season, present = (got[f, 1] for f in baselines.FORECASTS)
    assert (model.rows, model.positives, model.brier, got["model", 2].brier) == (2, 1, 0.0, 0.25)
    assert [r.total_brier for r in (model, season, present)] == pytest.approx([0.25 / 3, 0.5 / 3, 1 / 3])
    assert [r.skill for r in (model, season, present)] == pytest.approx([0.5, 0, -1])
    assert [r.auc for r in (model, season, present)] == pytest.approx([1, 0.75, 0.75])
    assert [r.ap for r in (model, season, present)] == pytest.approx([1, 0.5, 0.5])


def test_no_errors_to_avoid(spark):
    rows = spark.createDataFrame([(1, 1, 0.5, 1.0, 1.0)], "mes int, y int, model double, season double, persistence double")
    assert {(r.skill, r.auc) for r in baselines.forecast_skill(rows).collect()} == {(None, None)}
