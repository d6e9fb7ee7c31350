"""The outline of the ground that all units cover together, as closed rings.

Every ring edge is turned so that its unit lies on the left. A border between two units then has one edge in each
direction, and the two cancel. That settles all borders whose vertices agree, by one aggregation. Only what is left is
compared by place: edges are split at vertices that lie on them, and cancelled again. The remaining edges are grouped
by connected component, and each component is walked into rings. A ring is one row of the result, so it has to fit into
one task, but nothing larger does.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberpanel.functions.geometry import ring_edges_sql, ring_sums_sql
from emberpanel.operators.graph import connected_components
from emberpanel.sources.stages import WorkTables

ENDS = ["x1", "y1", "x2", "y2"]
RINGS = "points array<array<double>>, hole boolean, area double"


def _turned_edges(units: DataFrame) -> DataFrame:
    """x1, y1, x2, y2, n = 1: every edge with its unit on the left, whichever way the rings were drawn."""
    rings = (
        units.select(F.explode("parts").alias("part")).select(F.posexplode("part").alias("k", "ring")).where("size(ring) > 2")
        .select(((F.col("k") == 0) == (F.expr(ring_sums_sql("ring"))["a"] > 0)).alias("ahead"), "ring")
    )
    edges = rings.select("ahead", F.explode(F.expr(ring_edges_sql("ring"))).alias("e"))
    # Adding 0 makes a negative zero equal to zero in text, too.
    return edges.select(*[(F.when(F.col("ahead"), F.col(f"e.{a}")).otherwise(F.col(f"e.{b}")) + F.lit(0.0)).alias(a)
                          for a, b in zip(ENDS, ENDS[2:] + ENDS[:2])], F.lit(1).alias("n"))


def _cancelled(edges: DataFrame) -> DataFrame:
    """Edges left when those in opposite directions cancel; ``n`` says how often each occurs."""
    a, b = (F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in (ENDS[:2], ENDS[2:]))
    net = (
        edges.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), F.when(a < b, F.col("n")).otherwise(-F.col("n")).alias("n"))
        .groupBy("a", "b").agg(F.sum("n").alias("n")).where("n != 0")
    )
    start, end = (F.when(F.col("n") > 0, F.col(p)).otherwise(F.col(q)) for p, q in ("ab", "ba"))
    return net.select(start["x"].alias("x1"), start["y"].alias("y1"), end["x"].alias("x2"), end["y"].alias("y2"), F.abs("n").alias("n"))


def _vertices(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("x1").alias("x"), F.col("y1").alias("y")).distinct()


def _cells(low: Column, high: Column, size: float) -> Column:
    return F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))


def _joined_vertices(edges: DataFrame, tolerance: float) -> DataFrame:
    """Edges with vertices closer than ``tolerance`` to a smaller one moved there."""
    size = 1000 * tolerance
    own = _vertices(edges).withColumns({"cx": F.floor(F.col("x") / size), "cy": F.floor(F.col("y") / size)})
    other = (
        _vertices(edges).withColumn("cx", _cells(F.col("x") - tolerance, F.col("x") + tolerance, size))
        .withColumn("cy", _cells(F.col("y") - tolerance, F.col("y") + tolerance, size))
        .withColumnsRenamed({"x": "to_x", "y": "to_y"})
    )
    moved = (
        own.join(other, ["cx", "cy"]).where(F.struct("to_x", "to_y") < F.struct("x", "y"))
        .where(F.hypot(F.col("x") - F.col("to_x"), F.col("y") - F.col("to_y")) <= tolerance)
        .groupBy("x", "y").agg(F.min(F.struct("to_x", "to_y")).alias("to"))
    )
    for x, y in (ENDS[:2], ENDS[2:]):
        edges = edges.join(moved.withColumnsRenamed({"x": x, "y": y}), [x, y], "left").withColumns(
            {x: F.coalesce("to.to_x", x), y: F.coalesce("to.to_y", y)}).drop("to")
    return edges


def _split(edges: DataFrame, tolerance: float, cell: float) -> DataFrame:
    """Edges cut at every vertex within ``tolerance`` of them."""
    tiled = (
        edges.withColumn("cx", _cells(F.least("x1", "x2") - tolerance, F.greatest("x1", "x2") + tolerance, cell))
        .withColumn("cy", _cells(F.least("y1", "y2") - tolerance, F.greatest("y1", "y2") + tolerance, cell))
    )
    vertices = _vertices(edges).withColumns({"cx": F.floor(F.col("x") / cell), "cy": F.floor(F.col("y") / cell)})
    dx, dy, px, py = (F.col(a) - F.col(b) for a, b in (("x2", "x1"), ("y2", "y1"), ("x", "x1"), ("y", "y1")))
    along = (px * dx + py * dy) / (dx * dx + dy * dy)
    is_end = ((F.col("x") == F.col("x1")) & (F.col("y") == F.col("y1"))) | ((F.col("x") == F.col("x2")) & (F.col("y") == F.col("y2")))
    cuts = (
        tiled.join(vertices, ["cx", "cy"]).where(~is_end & (along > 0) & (along < 1))
        .where(F.abs(px * dy - py * dx) <= tolerance * F.hypot(dx, dy))
        .groupBy(*ENDS).agg(F.array_sort(F.collect_list(F.struct(along.alias("along"), "x", "y"))).alias("cuts"))
    )
    stops = F.expr("concat(array(struct(0D AS along, x1 AS x, y1 AS y)), coalesce(cuts, array()), array(struct(1D AS along, x2 AS x, y2 AS y)))")
    return (
        edges.join(cuts, ENDS, "left").select("n", stops.alias("stops"))
        .select("n", F.explode(F.expr("zip_with(slice(stops, 1, size(stops) - 1), slice(stops, 2, size(stops) - 1), (a, b) -> struct(a, b))")).alias("e"))
        .select(F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"), F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"), "n")
    )


def closed_rings(edges) -> list[list[tuple[float, float]]]:
    """Rings of directed edges ((x, y), (x, y)) with the region on their left; no ring passes a point twice.

    Where several edges leave a point, the walk takes the one that bounds the same piece of the region. When
    it comes back to a point, the part since then is a ring of its own.
    """
    onward = defaultdict(list)
    for start, end in edges:
        onward[start].append(end)

    def turn(before, at, after):
        """Clockwise angle from the way back to the way on."""
        back, on = (math.atan2(p[1] - at[1], p[0] - at[0]) for p in (before, after))
        return (back - on) % math.tau or math.tau

    rings = []
    for first in list(onward):
        path, place, before = [first], {first: 0}, None
        while onward[path[-1]]:
            at, ways = path[-1], onward[path[-1]]
            on = ways[0] if len(ways) == 1 or before is None else min(ways, key=lambda way: turn(before, at, way))
            ways.remove(on)
            before = at
            if on in place:
                rings.append(path[place[on]:])
                for point in path[place[on] + 1:]:
                    del place[point]
                del path[place[on] + 1:]
            else:
                place[on] = len(path)
                path.append(on)
    return rings


def _ring_rows(table: pa.Table) -> pa.Table:
    x1, y1, x2, y2, n = (table.column(c).to_pylist() for c in (*ENDS, "n"))
    rows = []
    for ring in closed_rings(((a, b), (c, d)) for a, b, c, d, times in zip(x1, y1, x2, y2, n) for _ in range(times)):
        low = ring.index(min(ring))
        ring = ring[low:] + ring[: low + 1]
        x0, y0 = ring[0]
        area = math.fsum((a - x0) * (d - y0) - (c - x0) * (b - y0) for (a, b), (c, d) in zip(ring, ring[1:])) / 2
        rows.append({"points": ring, "hole": area < 0, "area": abs(area)})
    return pa.Table.from_pylist(rows, pa.schema(
        [("points", pa.list_(pa.list_(pa.float64()))), ("hole", pa.bool_()), ("area", pa.float64())]))


def dissolved_rings(units: DataFrame, tolerance: float = 1e-9, cell: float = 0.05) -> DataFrame:
    """points, hole, area: the rings around the ground covered by all ``parts`` of ``units``.

    Outer rings run counterclockwise, holes clockwise, each from its smallest point back to it. Neighbours may have
    different vertices along a border: a vertex within ``tolerance`` degrees of an edge lies on it. ``cell`` is the
    side of the tiles in which vertices and edges meet. Units must not overlap. Units without ``parts`` cover nothing.
    """
    work = WorkTables(units.sparkSession, "outline")
    unmatched = work.save(_cancelled(_turned_edges(units)), "unmatched")
    joined = work.save(_cancelled(_joined_vertices(unmatched, tolerance)), "joined")
    outline = work.save(_cancelled(_split(joined, tolerance, cell)), "outline")
    named = outline.withColumns({"a": F.concat_ws(" ", "x1", "y1"), "b": F.concat_ws(" ", "x2", "y2")})
    groups = connected_components(named.select(F.col("a").alias("node")), named.select("a", "b"))
    return named.join(groups.withColumnRenamed("node", "a"), "a").select("component", *ENDS, "n").groupBy("component").applyInArrow(_ring_rows, RINGS)
