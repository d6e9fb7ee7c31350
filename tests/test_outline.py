"""The dissolved outline: small made-up units by hand, the landed units against their unshared edges."""

import pytest

from emberpanel.functions.geometry import unit_edges_sql
from emberpanel.operators.outline import dissolved_rings
from emberpanel.plans import risk

UNITS = "unit_id string, parts array<array<array<array<double>>>>"


def box(x1, y1, x2, y2):
    return [[x1, y1], [x2, y1], [x2, y2], [x1, y2], [x1, y1]]


def rings(spark, *parts):
    units = spark.createDataFrame([(str(i), p) for i, p in enumerate(parts)], UNITS)
    return sorted(([tuple(p) for p in r.points], r.hole, round(r.area, 9)) for r in dissolved_rings(units).collect())


def test_neighbours_with_different_vertices(spark):
    tall = [[[0.0, 0.0], [1.0, 0.0], [1.0, 2.0], [0.0, 2.0]]]  # left open, one edge beside two units
    low, high = [box(1.0, 0.0, 2.0, 1.0)[::-1]], [box(1.0 + 4e-10, 1.0, 2.0, 2.0)]
    (points, hole, area), = rings(spark, [tall], [low], [high], None)
    assert [(round(x, 6), y) for x, y in points] == [(0, 0), (1, 0), (2, 0), (2, 1), (2, 2), (1, 2), (0, 2), (0, 0)]
    assert (hole, area) == (False, 4.0)


def test_holes_and_touching_points(spark):
    # A hole that touches the outer ring in a point, and a second unit that touches it in a corner.
    frame = [box(0.0, 0.0, 4.0, 4.0), [[0.0, 2.0], [1.0, 1.0], [2.0, 2.0], [1.0, 3.0], [0.0, 2.0]]]
    got = rings(spark, [frame], [[box(4.0, 4.0, 5.0, 5.0)]])
    assert got == [
        ([(0, 0), (4, 0), (4, 4), (0, 4), (0, 2), (0, 0)], False, 16.0),
        ([(0, 2), (1, 3), (2, 2), (1, 1), (0, 2)], True, 2.0),
        ([(4, 4), (5, 4), (5, 5), (4, 5), (4, 4)], False, 1.0),
    ]
    # Another unit fills the hole.
    assert [r[1:] for r in rings(spark, [frame], [[frame[1]]])] == [(False, 16.0)]


def test_no_units(spark):
    assert rings(spark, None) == []


def test_landed_units(spark, sf0001):
    found = risk.dissolved_outline(spark, sf0001).cache()
    whole = found.selectExpr("sum(IF(hole, -area, area))").first()[0]
    ground = sum((-1 if k else 1) * abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:] + ring[:1]))) / 2
                 for u in risk.staged.units(spark, sf0001).collect() for part in u.parts or [] for k, ring in enumerate(part))
    assert whole == pytest.approx(ground, rel=1e-9)
    edges = found.selectExpr(f"explode({unit_edges_sql('array(array(points))')}) AS e").selectExpr(
        "least(array(e.x1, e.y1), array(e.x2, e.y2)) AS a", "greatest(array(e.x1, e.y1), array(e.x2, e.y2)) AS b")
    unshared = risk.unit_outer_boundary(spark, sf0001).selectExpr("array(x1, y1) AS a", "array(x2, y2) AS b")
    assert edges.count() == unshared.count() and edges.exceptAll(unshared).isEmpty()
