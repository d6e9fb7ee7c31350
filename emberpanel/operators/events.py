"""Fire events: detections close in space and time, joined however long the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberpanel.operators.graph import connected_components
from emberpanel.sources.stages import WorkTables

# Cells per degree.
CELLS = 100
# Half of a cell's neighbours, so that each pair of touching cells is visited once.
AHEAD = ((0, 1), (1, -1), (1, 0), (1, 1))


def fire_events(detections: DataFrame, days: int = 3) -> DataFrame:
    """first_day, cell_x, cell_y, last_day, detections, cells, max_frp: one row per event.

    Two detections are linked when their cells touch (or are the same) and their dates are at most ``days``
    apart. Each cell's days are first put together into spells without longer gaps. Spells of touching cells
    are linked when the pause between them is no longer than that, as one then has a day near a day of the other.
    """
    work = WorkTables(detections.sparkSession, "fire-events")
    cell_x, cell_y = F.floor(F.col("longitude") * CELLS).alias("x"), F.floor(F.col("latitude") * CELLS).alias("y")
    daily = detections.groupBy(cell_x, cell_y, F.col("acq_date").alias("day")).agg(
        F.count(F.lit(1)).alias("detections"), F.max("frp").alias("max_frp"))
    # A whole number for each spell: its first day, then its cell (at most 36,000 by 18,000 of them).
    node = (F.unix_date("first_day").cast("long") * 40_000 + F.col("x") + 20_000) * 20_000 + F.col("y") + 10_000
    in_order = Window.partitionBy("x", "y").orderBy("day")
    pause = F.date_diff("day", F.lag("day").over(in_order))
    spells = work.save(
        daily.withColumn("new", F.coalesce(pause > days, F.lit(True)).cast("int")).withColumn("spell", F.sum("new").over(in_order))
        .groupBy("x", "y", "spell").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                        F.sum("detections").alias("detections"), F.max("max_frp").alias("max_frp"))
        .select(node.alias("node"), "x", "y", "first_day", "last_day", "detections", "max_frp"), "spells")

    ahead = F.explode(F.array(*[F.struct((F.col("x") + dx).alias("x"), (F.col("y") + dy).alias("y")) for dx, dy in AHEAD]))
    here = spells.select(F.col("node").alias("a"), ahead.alias("to"), F.col("first_day").alias("from"), F.col("last_day").alias("until"))
    near = (
        (F.col("to.x") == F.col("x")) & (F.col("to.y") == F.col("y"))
        & (F.date_diff("first_day", "until") <= days) & (F.date_diff("from", "last_day") <= days))
    links = work.save(here.join(spells, near).select("a", F.col("node").alias("b")), "links")
    events = connected_components(spells.select("node"), links)
    return (
        spells.join(events, "node").groupBy("component").agg(
            F.min(F.struct("first_day", "x", "y")).alias("start"), F.max("last_day").alias("last_day"), F.sum("detections").alias("detections"),
            F.countDistinct("x", "y").alias("cells"), F.max("max_frp").alias("max_frp"))
        .select("start.first_day", F.col("start.x").alias("cell_x"), F.col("start.y").alias("cell_y"),
                "last_day", "detections", "cells", "max_frp"))
