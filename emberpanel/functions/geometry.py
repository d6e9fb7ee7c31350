"""Planar geometry as column expressions over nested coordinate arrays.

A unit's shape is ``parts``: ARRAY of polygons, each an ARRAY of rings, each an
ARRAY of [lon, lat] points. The first ring of a polygon is its shell, the others
are holes. All arithmetic is plain degrees, as the boundaries are given.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.ArrayType(T.DoubleType())
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
PARTS = T.ArrayType(POLYGON)

EDGE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("x1", "y1", "x2", "y2")])


def parts_from_geojson(geometry: Column) -> Column:
    """GeoJSON ``Polygon`` / ``MultiPolygon`` text to ``parts`` (a Polygon becomes one part)."""
    kind = F.get_json_object(geometry, "$.type")
    coordinates = F.get_json_object(geometry, "$.coordinates")
    return (
        F.when(kind == "Polygon", F.array(F.from_json(coordinates, POLYGON)))
        .when(kind == "MultiPolygon", F.from_json(coordinates, PARTS))
    )


def ring_edges_sql(ring: str) -> str:
    """SQL for the edges of ``ring``: consecutive point pairs, closing the ring if open.

    Zero-length pairs (the repeated closing point, doubled vertices) are left out.
    """
    return (
        f"filter(transform(sequence(0, size({ring}) - 1), i -> named_struct("
        f"'x1', {ring}[i][0], 'y1', {ring}[i][1], "
        f"'x2', {ring}[(i + 1) % size({ring})][0], 'y2', {ring}[(i + 1) % size({ring})][1])), "
        f"e -> NOT (e.x1 = e.x2 AND e.y1 = e.y2))"
    )


def unit_edges_sql(parts: str) -> str:
    """SQL for all edges of all rings of all parts, as one array of (x1, y1, x2, y2)."""
    ring_edges = ring_edges_sql("r")
    return (
        f"flatten(transform(filter(flatten({parts}), r -> size(r) >= 2), r -> {ring_edges}))"
    )


def ring_sums_sql(ring: str) -> str:
    """Signed doubled area and doubled first moments of one ring (shoelace sums)."""
    cross = "(e.x1 * e.y2 - e.x2 * e.y1)"
    return (
        f"aggregate({ring_edges_sql(ring)}, named_struct('a', 0D, 'mx', 0D, 'my', 0D), "
        f"(acc, e) -> named_struct('a', acc.a + {cross}, "
        f"'mx', acc.mx + (e.x1 + e.x2) * {cross}, 'my', acc.my + (e.y1 + e.y2) * {cross}))"
    )


def centroid(parts_col: str = "parts") -> Column:
    """Area-weighted planar centroid (lon, lat) of a unit: shells add, holes subtract.

    Each ring's signed shoelace sums are taken with the sign of its own area, so ring
    direction does not matter; holes (second and later rings of a part) subtract.
    NULL for a shape with no area.
    """
    ring = ring_sums_sql("r")
    per_ring = (
        f"flatten(transform({parts_col}, p -> transform(filter(p, r -> size(r) >= 2), "
        f"(r, k) -> named_struct('s', IF(k = 0, 1D, -1D), 'sums', {ring}))))"
    )
    totals = (
        f"aggregate({per_ring}, named_struct('a', 0D, 'mx', 0D, 'my', 0D), "
        f"(acc, x) -> named_struct("
        f"'a', acc.a + x.s * abs(x.sums.a), "
        f"'mx', acc.mx + x.s * sign(x.sums.a) * x.sums.mx, "
        f"'my', acc.my + x.s * sign(x.sums.a) * x.sums.my))"
    )
    t = F.expr(totals)
    area = t["a"]
    return F.struct(
        F.when(area != 0, t["mx"] / (area * 3)).alias("lon"),
        F.when(area != 0, t["my"] / (area * 3)).alias("lat"),
    )
