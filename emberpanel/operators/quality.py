"""Data-quality reports over landed detections, windows, logs and climate responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberpanel.config import CLIMATE_VARIABLES, OBSERVATION_COLUMNS
from emberpanel.sources.climate import MISSING_SENTINEL
from emberpanel.sources.detections import confident, in_box


def observation_flags(raw: DataFrame) -> DataFrame:
    """One row per distinct observation with its confidence and box flags (one shuffle)."""
    return raw.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).select(
        confident().alias("ok_conf"), in_box().alias("ok_box"))


def funnel(landed: int | DataFrame, flags: DataFrame, in_unit: DataFrame) -> DataFrame:
    """step_no, step, rows, removed, pct_removed for landed, distinct, confident, in_box, in_unit."""
    counts = flags.agg(
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(F.col("ok_conf")).alias("confident"),
        F.count_if(F.col("ok_conf") & F.col("ok_box")).alias("in_box"),
    )
    inside = in_unit.agg(F.count(F.lit(1)).alias("in_unit"))
    landed_n = landed.agg(F.count(F.lit(1)).alias("landed"))
    # Three one-row aggregates side by side (joins on a constant key, each side one row).
    k = F.lit(1).alias("_k")
    row = landed_n.select("*", k).join(counts.select("*", k), "_k").join(inside.select("*", k), "_k")
    names = ["landed", "distinct", "confident", "in_box", "in_unit"]
    steps = []
    for i, name in enumerate(names):
        before = F.col(names[i - 1]) if i else F.col(name)
        removed = before - F.col(name)
        pct = F.when(before > 0, 100.0 * removed / before).otherwise(F.lit(0.0))
        steps.append(F.struct(F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"),
                              F.col(name).cast("long").alias("rows"), removed.cast("long").alias("removed"),
                              pct.cast("double").alias("pct_removed")))
    return row.select(F.inline(F.array(*steps)))


def duplicate_observations(raw: DataFrame) -> DataFrame:
    """Observations landed more than once: copies, distinct windows, first and last landing.

    All aggregates combine map-side (the distinct window count first de-duplicates
    (observation, window) pairs), so an observation landed very often stays cheap.
    """
    agg = raw.groupBy(*OBSERVATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("window_id").alias("windows"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    return agg.where(F.col("copies") > 1).select(
        "latitude", "longitude", "acq_date", "acq_time", "satellite", "copies", "windows",
        "first_landed", "last_landed")


def late_by_window(raw: DataFrame, windows: DataFrame) -> DataFrame:
    """window_id, day_start, rows, late, early, max_days_late per window that has detections.

    Detections are counted per window and day before the join, so a large window is a few rows there.
    """
    w = windows.select("window_id", "day_start", "day_end")
    joined = raw.groupBy("window_id", "acq_date").agg(F.count(F.lit(1)).alias("n")).join(w, "window_id", "left")
    late = F.col("acq_date") < F.col("day_start")
    early = F.col("acq_date") > F.col("day_end")
    return joined.groupBy("window_id", "day_start").agg(
        F.sum("n").alias("rows"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late"),
        F.sum(F.when(early, F.col("n")).otherwise(0)).alias("early"),
        F.max(F.when(late, F.datediff("day_start", "acq_date"))).cast("int").alias("max_days_late"))


def coverage_gaps(windows: DataFrame, log: DataFrame) -> DataFrame:
    """gap_start, gap_end, days: maximal runs of span days covered by no landed window.

    Landed windows are exploded to the days they cover (distinct days are bounded by the
    calendar span, whatever the number of windows); the uncovered days of the span are
    grouped into runs by the day-minus-rank trick over that small calendar.
    """
    ok_items = log.where(F.col("status") == 200).select(
        F.regexp_extract("item", r"^detections/(\d+)$", 1).alias("wid")).where(F.col("wid") != "").distinct()
    landed = windows.join(ok_items, windows["window_id"].cast("string") == ok_items["wid"], "left_semi")
    covered = landed.select(F.explode(F.sequence("day_start", "day_end")).alias("day")).distinct()
    span = windows.agg(F.min("day_start").alias("d0"), F.max("day_end").alias("d1"))
    days = span.select(F.explode(F.sequence("d0", "d1")).alias("day"))
    open_days = days.join(covered, "day", "left_anti")
    grp = F.date_sub(F.col("day"), F.row_number().over(Window.orderBy("day")).cast("int"))
    return open_days.withColumn("g", grp).groupBy("g").agg(
        F.min("day").alias("gap_start"), F.max("day").alias("gap_end"),
        F.count(F.lit(1)).cast("int").alias("days")).drop("g")


def missing_climate(months: DataFrame, variables: Sequence[str] = CLIMATE_VARIABLES) -> DataFrame:
    """unit_id, variable, months, sentinel, absent, missing over the latest landing of each month."""
    cells = months.select("unit_id", F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col("values")[v].alias("value")) for v in variables])).alias("c"))
    value = F.col("c.value")
    return cells.groupBy("unit_id", F.col("c.variable").alias("variable")).agg(
        F.count(F.lit(1)).alias("months"),
        F.count_if(value == MISSING_SENTINEL).alias("sentinel"),
        F.count_if(value.isNull()).alias("absent"),
    ).withColumn("missing", F.col("sentinel") + F.col("absent"))


def retry_windows(windows: DataFrame, log: DataFrame) -> DataFrame:
    """product, day_start, day_end, days, windows and their common box: day ranges to request again.

    A window is requested again when no logged attempt at it has status 200. Windows of one product that
    overlap or follow each other day by day are merged. They are first reduced to one row per product and
    first day, so the running window sees at most the days of the calendar.
    """
    landed = log.where(F.col("status") == 200).select("item").distinct()
    item = F.concat(F.lit("detections/"), F.col("window_id").cast("string"))
    box = [F.min("west").alias("west"), F.min("south").alias("south"), F.max("east").alias("east"), F.max("north").alias("north")]
    by_start = (
        windows.where(F.col("day_end") >= F.col("day_start")).withColumn("item", item).join(landed, "item", "left_anti")
        .groupBy("product", "day_start").agg(F.max("day_end").alias("day_end"), F.count(F.lit(1)).alias("windows"), *box)
    )
    ordered = Window.partitionBy("product").orderBy("day_start")
    reached = F.max("day_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("day_start") > F.date_add(reached, 1), F.lit(True)).cast("int")
    runs = by_start.withColumn("opens", opens).withColumn("run", F.sum("opens").over(ordered))
    return runs.groupBy("product", "run").agg(
        F.min("day_start").alias("day_start"), F.max("day_end").alias("day_end"), F.sum("windows").alias("windows"), *box,
    ).select("product", "day_start", "day_end", (F.datediff("day_end", "day_start") + 1).alias("days"), "windows",
             "west", "south", "east", "north")
