"""Point-in-polygon join through a tile index, and edge-based polygon operators.

Spark has no spatial predicate, so the join is an equi-join on grid tiles plus an
exact test:

* every unit's bounding box is cut into square tiles of ``cell`` degrees;
* a tile that some edge of the unit touches is a *boundary* tile and carries the
  unit's edges that can meet a rightward ray from inside the tile (edges in the
  tile's row band reaching at least its west side);
* a tile no edge touches lies wholly inside or wholly outside; a ray from its centre
  decides, and only *interior* tiles are kept.

A point joins its tile on (tx, ty). Points in interior tiles are inside with no
further work; points in boundary tiles pass the even-odd test over the carried
edges, and points on an edge or vertex are excluded. The index grows with the
units' outline and the tile size, never with the number of points, and its row
count is checked before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberpanel.functions.geometry import unit_edges_sql
from emberpanel.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

DEFAULT_CELL = 0.05


def unit_edges(units: DataFrame) -> DataFrame:
    """One row per edge: unit_id, x1, y1, x2, y2 (all rings of all parts)."""
    return units.select("unit_id", F.explode(F.expr(unit_edges_sql("parts"))).alias("e")).select(
        "unit_id", "e.*"
    )


def _tile(value, cell: float):
    return F.floor(value / F.lit(cell)).cast("long")


def tile_index(units: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """tx, ty, unit_id, interior, edges (NULL for interior tiles)."""
    edges = unit_edges(units).select(
        "unit_id", "x1", "y1", "x2", "y2",
        _tile(F.least("x1", "x2"), cell).alias("tx0"), _tile(F.greatest("x1", "x2"), cell).alias("tx1"),
        _tile(F.least("y1", "y2"), cell).alias("ty0"), _tile(F.greatest("y1", "y2"), cell).alias("ty1"),
    )
    # Edge rows: each edge once per tile row its y-range meets.
    banded = edges.withColumn("ty", F.explode(F.sequence("ty0", "ty1")))
    boundary = (
        banded.withColumn("tx", F.explode(F.sequence("tx0", "tx1")))
        .select("unit_id", "tx", "ty").distinct()
    )
    band_edges = banded.select(
        "unit_id", "ty", F.col("tx1").alias("edge_tx1"),
        F.struct("x1", "y1", "x2", "y2").alias("edge"),
    )
    boundary_tiles = (
        boundary.join(band_edges, ["unit_id", "ty"])
        .where(F.col("edge_tx1") >= F.col("tx"))
        .groupBy("unit_id", "tx", "ty")
        .agg(F.collect_list("edge").alias("edges"))
        .withColumn("interior", F.lit(False))
    )
    # Tiles of the unit's box that no edge touches: inside iff a ray from the centre
    # crosses the unit's outline an odd number of times.
    box = edges.groupBy("unit_id").agg(
        F.min("tx0").alias("bx0"), F.max("tx1").alias("bx1"),
        F.min("ty0").alias("by0"), F.max("ty1").alias("by1"),
    )
    box_tiles = (
        box.withColumn("tx", F.explode(F.sequence("bx0", "bx1")))
        .withColumn("ty", F.explode(F.sequence("by0", "by1")))
        .select("unit_id", "tx", "ty")
    )
    open_tiles = box_tiles.join(boundary, ["unit_id", "tx", "ty"], "left_anti")
    yc = (F.col("ty") + F.lit(0.5)) * F.lit(cell)
    crossings = (
        banded.where((F.col("y1") > yc) != (F.col("y2") > yc))
        .select(
            "unit_id", "ty",
            (F.col("x1") + (yc - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1")))
            .alias("cx"),
        )
    )
    xc = (F.col("tx") + F.lit(0.5)) * F.lit(cell)
    interior_tiles = (
        open_tiles.join(crossings, ["unit_id", "ty"])
        .where(F.col("cx") > xc)
        .groupBy("unit_id", "tx", "ty")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") % 2 == 1)
        .select("unit_id", "tx", "ty", F.lit(True).alias("interior"),
                F.lit(None).cast(boundary_tiles.schema["edges"].dataType).alias("edges"))
    )
    return boundary_tiles.select("unit_id", "tx", "ty", "interior", "edges").unionByName(interior_tiles)


# Even-odd test of (px, py) against an array of edges, and the on-edge test. The
# crossing test is multiplied out (no division), so horizontal edges are safe.
_CROSSES = (
    "size(filter({edges}, e -> ((e.y1 > {py}) <> (e.y2 > {py})) AND "
    "(({px} - e.x1) * abs(e.y2 - e.y1) < (e.x2 - e.x1) * ({py} - e.y1) * sign(e.y2 - e.y1)))) % 2 = 1"
)
_ON_EDGE = (
    "exists({edges}, e -> ({px} - e.x1) * (e.y2 - e.y1) = (e.x2 - e.x1) * ({py} - e.y1) "
    "AND {px} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) "
    "AND {py} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))"
)


def strictly_inside(px: str, py: str, edges: str = "edges") -> str:
    """SQL condition: point strictly inside by even-odd over ``edges``, not on any edge."""
    fields = {"px": px, "py": py, "edges": edges}
    return f"({_CROSSES.format(**fields)} AND NOT {_ON_EDGE.format(**fields)})"


def points_in_units(points: DataFrame, index: DataFrame, cell: float = DEFAULT_CELL,
                    lon: str = "longitude", lat: str = "latitude",
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``unit_id`` to each point strictly inside a unit; drop points in no unit.

    ``index`` is :func:`tile_index` built with the same ``cell``. Units tile the ground,
    so a point matches at most one unit.
    """
    tiled = points.withColumn("tx", _tile(F.col(lon), cell)).withColumn("ty", _tile(F.col(lat), cell))
    lookup = broadcast_if_small(index, max_broadcast_rows)
    inside = F.col("interior") | F.expr(strictly_inside(f"`{lon}`", f"`{lat}`"))
    return tiled.join(lookup, ["tx", "ty"]).where(inside).drop("tx", "ty", "interior", "edges")


def units_of_points(points: DataFrame, index: DataFrame, cell: float = DEFAULT_CELL,
                    lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Every point with the ``unit_id`` that strictly contains it, NULL for none.

    A tile's units and edges are gathered first, so each point meets one row and is never repeated.
    """
    tiles = index.groupBy("tx", "ty").agg(F.collect_list(F.struct("unit_id", "interior", "edges")).alias("units"))
    tiled = points.withColumn("tx", _tile(F.col(lon), cell)).withColumn("ty", _tile(F.col(lat), cell))
    inside = F.expr(f"element_at(transform(filter(units, u -> u.interior OR {strictly_inside(lon, lat, 'u.edges')}), "
                    "u -> u.unit_id), 1)")
    return tiled.join(broadcast_if_small(tiles), ["tx", "ty"], "left").withColumn(
        "unit_id", F.when(F.expr(f"exists(units, u -> u.interior OR {strictly_inside(lon, lat, 'u.edges')})"), inside)
    ).drop("tx", "ty", "units")


def undirected_edges(units: DataFrame) -> DataFrame:
    """unit_id, x1, y1, x2, y2 with (x1, y1) the lexicographically smaller endpoint."""
    e = unit_edges(units)
    first = F.struct(F.col("x1").alias("x"), F.col("y1").alias("y"))
    second = F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))
    lo = F.least(first, second)
    hi = F.greatest(first, second)
    return e.select("unit_id", lo["x"].alias("x1"), lo["y"].alias("y1"),
                    hi["x"].alias("x2"), hi["y"].alias("y2"))
