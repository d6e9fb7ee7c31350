"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept, as a table read back from storage, so a stage that fails
starts again from there. All but the last return the columns of the documents table, further ones included.

Null texts are read as empty ones and stay null. Rows that repeat an id share its fate, rows without an id
are judged by the quality stage only. A stage without documents returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberpanel.llm import boilerplate, contamination, neardup, packing, quality
from emberpanel.sources.stages import WorkTables

MIN_QUALITY = 0.3
# Share of common word shingles, in percent, from which documents count as near duplicates.
SIMILAR = 80


def _without(docs: DataFrame, gone: DataFrame, job: str) -> DataFrame:
    """``docs`` without the ids in ``gone``, which are saved first so that Spark knows how many there are."""
    ids = WorkTables(docs.sparkSession, job).save(gone.select("doc_id").distinct(), "gone")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all but the ``used`` columns in one column ``rest``, so that no name clashes with an operator's."""
    return docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in used]).alias("rest"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.train_quality_model(quality.labelled_documents(docs, labels))
    good = quality.score_quality(_apart(docs, "text"), model).where(F.col("score") >= MIN_QUALITY)
    return good.select("text", "rest.*").select(*docs.columns)


def drop_widespread_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that stand on many sources."""
    cleaned = boilerplate.remove_widespread_lines(_apart(docs, "doc_id", "text", "source", "n_chars"))
    return (cleaned.withColumn("n_chars", F.length("text").cast("long"))
            .select("doc_id", "text", "source", "n_chars", "rest.*").select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, neardup.near_duplicate_groups(docs, percent=SIMILAR).where(~F.col("kept")), "near-duplicate-ids")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, contamination.contaminated_documents(docs, items).where("contaminated"), "contaminated-ids")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_widespread_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    work = WorkTables(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
