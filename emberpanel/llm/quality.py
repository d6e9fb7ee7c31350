"""Text quality as a logistic regression over hashed word n-grams.

Every word counts in two forms: itself in lower case, and its outline, where letters and digits stand
for their kind, runs of a kind for one of it, and other marks for themselves. A word equal to the one
before it has an outline of its own. One to three outlines in a row and single words are hashed to
``BUCKETS`` weights; a text's value for a weight is the share of its n-grams that fall there. So a text
of any length is scored whole, as one sparse dot product.

Weights are learned with follow-the-regularised-leader updates on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from emberpanel.llm import wordhash as wh

BUCKETS = 1 << 18
# Labelled texts used for fitting, at most. They are the ones with the smallest id hashes.
SAMPLE_ROWS = 8_000

# Byte outlines: letters (also beyond ASCII) by case, digits, everything else itself.
OUTLINE = np.arange(256, dtype=np.uint8)
OUTLINE[97:123] = OUTLINE[128:] = 97
OUTLINE[65:91] = 65
OUTLINE[48:58] = 48
_REPEATED = np.uint64(0x5BD1E9955BD1E995)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight index of every n-gram of every text, and where each text's n-grams start."""
    data, at = wh.text_buffer(column)
    starts, ends = wh.word_spans(data, at)
    bounds = np.searchsorted(starts, at)
    words = wh.span_hashes(data, starts, ends, wh.LOWER)

    kinds = OUTLINE[data]
    keep = np.ones(len(kinds), bool)
    keep[1:] = (kinds[1:] != kinds[:-1]) | wh.SPACE[data[1:]]
    keep[starts] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    outlines = wh.span_hashes(kinds[keep], place[starts], place[ends])
    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    same[bounds[:-1][bounds[:-1] < len(words)]] = False
    outlines = np.where(same, _REPEATED, outlines)

    # Four n-grams end at each word: the word, and its outline alone, after one and after two others.
    grams = np.empty((len(words), 4), np.uint64)
    before = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    one = np.where(before >= 1, np.roll(outlines, 1), np.uint64(1))
    two = np.where(before >= 2, np.roll(outlines, 2), np.uint64(2))
    grams[:, 0], grams[:, 1] = words, wh.mix(outlines + np.uint64(3))
    grams[:, 2] = wh.mix(grams[:, 1] ^ one)
    grams[:, 3] = wh.mix(grams[:, 2] + two)
    return (grams.reshape(-1) & np.uint64(BUCKETS - 1)).astype(np.int64), bounds * 4


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of good quality for every text; a text without words gets the bias alone."""
        index, at = features(column)
        # Every text is summed by itself, in 64-bit numbers, so that its neighbours do not change its score.
        sums = np.bincount(np.repeat(np.arange(len(column)), np.diff(at)), self.weights[index], len(column))
        margin = self.bias + sums / np.maximum(np.diff(at), 1)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(texts: pa.Array, labels: np.ndarray, passes: int = 4, alpha: float = 8.0, beta: float = 1.0,
        l1: float = 1e-4, l2: float = 1e-3) -> QualityModel:
    """One weight per bucket, each with its own learning rate, updated text by text."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    examples = []
    for part in wh.slices([pa.record_batch([texts, pa.array(labels)], ["text", "label"])]):
        index, at = features(part.column("text"))
        for i, label in enumerate(part.column("label").to_pylist()):
            own, count = np.unique(index[at[i] : at[i + 1]], return_counts=True)
            examples.append((np.append(own, BUCKETS).astype(np.int32),
                             np.append(count / max(1, at[i + 1] - at[i]), 1.0).astype(np.float32), label))

    def weight(i):
        return np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for turn in range(passes):
        for k in np.random.default_rng(turn).permutation(len(examples)):
            i, x, label = examples[k]
            w = weight(i)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[i] += gradient - (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / alpha * w
            n[i] += gradient**2
    w = weight(np.arange(BUCKETS + 1))
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def train_quality_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on ``labelled`` (doc_id, text, label 0 or 1), on at most ``sample_rows`` rows of it.

    The sample is fitted in one task; its model of ``BUCKETS`` weights comes to the driver. Rows without a
    label are left out. Without any row, or with one label only, the model is still defined.
    """
    sample = (
        labelled.where(F.col("label").isNotNull()).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"])
        model = fit(pa.array(rows["text"], pa.large_string()), rows["label"].to_numpy(np.float64))
        return pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    row = sample.groupBy(F.lit(1).alias("all")).applyInPandas(fitted, "weights binary, bias double").first()
    if row is None:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    return QualityModel(np.frombuffer(row.weights, np.float32), row.bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The input with column ``score`` (0 to 1, higher is better); null texts are scored as empty ones.

    ``docs`` needs ``text``; a column ``score`` it already has is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score").withColumn("text", F.col("text").cast("string"))

    def rows(batches):
        for part in wh.slices(batches):
            yield part.append_column("score", pa.array(shared.value.scores(part.column("text")), pa.float64()))

    return docs.mapInArrow(rows, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, by a checksum of the id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text, label for the labelled documents a model may learn from."""
    known = labels.where(~held_out()).select("doc_id", F.col("quality").cast("double").alias("label"))
    # The bounded sample is drawn from ids before the texts are joined.
    sample = known.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    return docs.select("doc_id", "text").join(sample, "doc_id")


def quality_report(spark, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, from a model fitted on labelled documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_quality_model(labelled_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
