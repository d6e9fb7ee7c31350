"""Exact copies of texts, found by comparing full content, safe against one text with very many copies.

Rows are combined in three steps, each comparing the texts themselves: within each task (the
aggregation's map side), then per digest and salt, then over the salts. A text held by a third of
all rows so reaches the last step as one row per salt. Digests only spread the work and lead each
row back to its group, by digest and salt, so that no task meets all rows of one text there either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALTS = 32


def exact_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """doc_id, keep_id (largest id with the same text), group_size, kept, text_sha256; one row per input row.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A null text equals an empty
    one. Rows without an id count in their group; they are kept only where no row of the group has an id.
    Rows that repeat both id and text are all kept or all dropped.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       F.sha2(text, 256).alias("text_sha256"), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"))
    salted = (
        rows.groupBy("text_sha256", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    same = Window.partitionBy("text_sha256", "text")
    groups = salted.select("text_sha256", "salt", F.max("keep_id").over(same).alias("keep_id"),
                           F.sum("group_size").over(same).alias("group_size"))
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return rows.select("doc_id", "text_sha256", "salt").join(groups, ["text_sha256", "salt"]).select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def exact_copies_report(spark, data_dir: str) -> DataFrame:
    """Every row of the documents table with the copy that stays of its text."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))


EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
