"""Lines that stand on many sites (menus, notices, share prompts), removed from documents.

A line's spread is the number of distinct sites that hold it. HyperLogLog sketches per line merge in
any order, so a line on millions of pages costs one small sketch per task. Where an estimate is near
the threshold, the sites are counted exactly.

Only the number of sites decides, whether a line is one word or a long notice. The document with the
smallest id keeps the line, so that no text is lost altogether, copied documents included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberpanel.sources.stages import WorkTables

MIN_SITES = 12
# 2**10 registers: a standard error of about 3 in 100; estimates within 15 in 100 are counted exactly.
SKETCH_BITS, NEAR = 10, 0.15


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """line (hash), first_id, for lines held by at least ``min_sites`` sites; a null site is a site."""
    lines = _line_rows(docs.withColumn("site", F.coalesce(F.col(site).cast("string"), F.lit(""))), "site")
    work = WorkTables(docs.sparkSession, "line-spread")
    spread = work.save(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
                                  F.min("doc_id").alias("first_id"))
        .where(F.col("sites") >= min_sites * (1 - NEAR)), "spread")
    near = F.col("sites") <= min_sites * (1 + NEAR)
    counted = (
        lines.join(spread.where(near), "line").groupBy("line", "first_id")
        .agg(F.countDistinct("site").alias("sites")).where(F.col("sites") >= min_sites)
    )
    return spread.where(~near).select("line", "first_id").unionByName(counted.select("line", "first_id"))


def _line_rows(docs: DataFrame, *keep: str) -> DataFrame:
    trimmed = F.trim("raw")
    return (
        docs.select("doc_id", *keep, F.posexplode(_lines(F.col("text"))).alias("place", "raw"))
        .select("doc_id", *keep, "place", trimmed.alias("trimmed"))
        .where(F.col("trimmed").rlike(r"\S"))
        .select("doc_id", *keep, "place", F.xxhash64("trimmed").alias("line"))
    )


def remove_widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """The input with boilerplate lines taken out of ``text``, and their number as ``lines_removed``.

    ``docs`` needs ``doc_id``, ``text`` and the ``site`` column; all columns are returned. Texts that lose
    nothing stay as they are, null texts included; a text may become empty. Rows that repeat an id lose
    the same lines. Rows without an id lose none.
    """
    named = docs.select("doc_id", "text", F.col(site).alias("site")).where(F.col("doc_id").isNotNull())
    found = widespread_lines(named, "site", min_sites)
    gone = (
        _line_rows(named).join(found, "line").where(F.col("doc_id") != F.col("first_id"))
        .groupBy("doc_id").agg(F.collect_set("place").alias("_places_gone"))
    )
    left = F.array_join(F.filter(_lines(F.col("text")), lambda x, i: ~F.array_contains("_places_gone", i)), "\n")
    joined = docs.join(gone, "doc_id", "left")
    return joined.select(
        *[F.when(F.col("_places_gone").isNull(), F.col("text")).otherwise(left).alias(c) if c == "text" else F.col(c)
          for c in docs.columns if c != "lines_removed"],
        F.coalesce(F.size("_places_gone"), F.lit(0)).alias("lines_removed"))


def widespread_lines_report(spark, data_dir: str) -> DataFrame:
    """The documents table without lines that stand on many sources."""
    cleaned = remove_widespread_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "text", "lines_removed")
