"""Benchmark passages in documents: a prefix-filtered join of item windows with document words.

Every benchmark item is cut into windows of ``window`` consecutive words. A document can hold a
window only if it holds each of its words, so one word is enough to join on, and the rarest one in
the corpus gives the fewest candidates. Its place in the window fixes where the window would start
in the document (positional bound); the window must fit there (length bound); then all of its words
are compared.

The benchmark is the stated query set. It is cut into blocks of bounded size, and each block is
broadcast and matched against all documents, so any number of items can be searched.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberpanel.sources.stages import WorkTables

# What stands between words: ASCII other than digits and letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Benchmark characters matched at once. Its windows take about 13 times as many bytes when broadcast.
BLOCK_CHARS = 2_000_000


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    folded = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(folded)


def words_of(text: Column) -> Column:
    """Words of a text in their original case; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), GAP), "")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """words, item_ids: every distinct window with the items it stands in."""
    words = F.transform(words_of(F.col("text")), lower_ascii)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        items.select("item_id", words.alias("words")).where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("words"))
        .groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
    )


def _spelled(doc_words: DataFrame) -> DataFrame:
    """doc_id, n_words, doc_words, place, word: one row per word, and one without a word for a document with none."""
    # The outer form keeps wordless documents, and keeps Spark from splitting every text twice for a filter.
    return doc_words.select(
        "doc_id", F.size("doc_words").alias("n_words"), "doc_words", F.posexplode_outer("doc_words").alias("place", "spelled")
    ).withColumn("word", lower_ascii(F.col("spelled")))


def rarest_words(doc_words: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """word, offset, words, item_ids: each window under the word that is rarest over all documents."""
    windows = item_windows(items, window)
    placed = windows.select("words", "item_ids", F.posexplode("words").alias("offset", "word"))
    counts = (
        _spelled(doc_words).select("word").join(F.broadcast(placed.select("word").distinct()), "word", "left_semi")
        .groupBy("word").count()
    )
    # A window with a word that no document has cannot match; the rarest word then counts 0.
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset")).alias("rarest")
    return (
        placed.join(counts, "word", "left").groupBy("words").agg(rarest, F.first("item_ids").alias("item_ids"))
        .where("rarest.count > 0").select("rarest.word", "rarest.offset", "words", "item_ids")
    )


def _matches(doc_words: DataFrame, rarest: DataFrame) -> DataFrame:
    """doc_id, n_words, start, length, item_ids: windows found, and at least one row for every document."""
    wanted = F.broadcast(rarest.select("word").distinct().withColumn("wanted", F.lit(True)))
    # Every word of every document passes this first join, so it stays free of array work. What goes on
    # are candidates and each document's last word, which carries the document itself.
    few = (
        _spelled(doc_words).join(wanted, "word", "left")
        .where(F.col("wanted") | F.col("place").isNull() | (F.col("place") == F.col("n_words") - 1))
    )
    start, length = F.col("place") - F.col("offset"), F.size("words")
    found = F.transform(F.slice("doc_words", F.greatest(start, F.lit(0)) + 1, length), lower_ascii)
    matches = (start >= 0) & (start + length <= F.col("n_words")) & (found == F.col("words"))
    return few.join(F.broadcast(rarest), "word", "left").select(
        "doc_id", "n_words", F.when(matches, F.struct(start.alias("start"), length.alias("length"))).alias("at"),
        F.when(matches, F.col("item_ids")).alias("item_ids"))


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = 13, share: int = 20,
                           block_chars: int = BLOCK_CHARS) -> DataFrame:
    """doc_id, n_words, n_hit, item_ids, contaminated; one row per distinct doc_id.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are
    ignored. An item shorter than ``window`` words is one window; one without words matches nothing. A
    document is contaminated when its hit words are at least one in ``share``. Null texts have no words.
    Rows that repeat an id are read as one document of the longest one's length; a missing id is an id.
    """
    work = WorkTables(docs.sparkSession, "contamination")
    items = items.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    of_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    doc_words = docs.select("doc_id", words_of(F.col("text")).alias("doc_words"))
    found = []
    for k in range(blocks):
        rarest = work.save(rarest_words(doc_words, items.where(of_block == k), window), f"rarest-{k}")
        found.append(_matches(doc_words, rarest))
    places = F.flatten(F.transform(F.collect_set("at"), lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1)))
    n_words, n_hit = F.col("n_words"), F.col("n_hit")
    return (
        reduce(DataFrame.unionByName, found).groupBy("doc_id").agg(
            F.coalesce(F.greatest(F.max("n_words"), F.lit(0)), F.lit(0)).cast("long").alias("n_words"),
            F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
            F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
        .withColumn("contaminated", (n_hit > 0) & (share * n_hit >= n_words))
    )


def contamination_report(spark, data_dir: str) -> DataFrame:
    """Benchmark items found in each row of the documents table, with a digest of their ids."""
    found = contaminated_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                   spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")
