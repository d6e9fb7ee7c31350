"""Collection planning and bookkeeping over landed responses and the request log.

Live requests are not made here; the jobs plan work items, read what landed and
decide what is left, so a stopped collection resumes without repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberpanel.functions.keys import padded_code


def end_year(run_date: Column, lag_months: int = 12) -> Column:
    """Year of the run date minus ``lag_months`` months: the last year with complete data."""
    return F.year(F.add_months(run_date, -lag_months))


def climate_plan(units: DataFrame, start_year: int = 2019, run_date: Column | None = None,
                 lag_months: int = 12) -> DataFrame:
    """unit_id, lat, lon (centroid at 4 decimals), start_year, end_year; none when the span is empty."""
    run = run_date if run_date is not None else F.current_date()
    plan = units.select(
        "unit_id", F.round("lat", 4).alias("lat"), F.round("lon", 4).alias("lon"),
        F.lit(start_year).cast("int").alias("start_year"), end_year(run, lag_months).cast("int").alias("end_year"))
    return plan.where(F.col("start_year") <= F.col("end_year"))


def detection_plan(states: DataFrame, first_year: int = 2019, last_year: int = 2025) -> DataFrame:
    """year, quarter, day_start, day_end and the collection box: one request per quarter."""
    box = states.agg(*[F.first(c).alias(c) for c in ("west", "south", "east", "north")])
    quarters = (
        box.withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
        .withColumn("quarter", F.explode(F.sequence(F.lit(1), F.lit(4))))
    )
    start = F.make_date(F.col("year"), F.col("quarter") * 3 - 2, F.lit(1))
    return quarters.select(
        F.col("year").cast("int"), F.col("quarter").cast("int"), start.alias("day_start"),
        F.last_day(F.add_months(start, 2)).alias("day_end"), "west", "south", "east", "north")


def triage(log: DataFrame, max_attempts: int = 3) -> DataFrame:
    """item, attempts, last_status, action (landed/retry/abandoned/gave_up), wait_seconds.

    Copies of a log row (same log_id) count once. The highest attempt decides, ties
    by the latest logged_at.
    """
    rows = log.dropDuplicates(["log_id"])
    last = F.max_by(F.struct("attempt", "status", "error"), F.struct("attempt", "logged_at"))
    per_item = rows.groupBy("item").agg(
        F.countDistinct("attempt").cast("int").alias("attempts"), last.alias("last"))
    status, error, attempt = F.col("last.status"), F.col("last.error"), F.col("last.attempt")
    wait = F.when(status == 429, attempt * 10).otherwise(attempt * 2)
    base = (
        F.when(status == 200, F.lit("landed"))
        .when(status == 422, F.lit("abandoned"))
        .when(error == "connection", F.lit("abandoned"))
        .otherwise(F.lit("retry"))
    )
    action = F.when((base == "retry") & (attempt >= max_attempts), F.lit("gave_up")).otherwise(base)
    return per_item.select(
        "item", "attempts", status.alias("last_status"), action.alias("action"),
        F.when(action == "retry", wait).cast("int").alias("wait_seconds"))


def landed_codes(responses: DataFrame) -> DataFrame:
    """unit_id, responses: landed climate responses per padded unit code (repeats included)."""
    return responses.groupBy(padded_code(F.col("unit_code")).alias("unit_id")).agg(
        F.count(F.lit(1)).alias("responses"))


def coverage(unit_ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Per unit: landed, responses, and landed_units, total_units, pct over all units."""
    per_unit = unit_ids.join(landed_codes(responses), "unit_id", "left").select(
        "unit_id", F.col("responses").isNotNull().alias("landed"),
        F.coalesce(F.col("responses"), F.lit(0)).cast("long").alias("responses"))
    totals = per_unit.agg(F.count_if("landed").alias("landed_units"), F.count(F.lit(1)).alias("total_units"))
    pct = 100.0 * F.col("landed_units") / F.col("total_units")
    one = F.lit(1).alias("_k")
    return per_unit.select("*", one).join(F.broadcast(totals.select("*", one)), "_k").select(
        "unit_id", "landed", "responses", "landed_units", "total_units", pct.alias("pct"))


def pending_units(units: DataFrame, responses: DataFrame) -> DataFrame:
    """Units with a boundary and no landed response (codes compared as padded text)."""
    return units.join(landed_codes(responses), "unit_id", "left_anti")
