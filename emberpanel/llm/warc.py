"""Web archives (WARC 1.1): writing pages as records, and reading them back in parallel.

Reading cannot trust the magic line ``WARC/1.1``, as it may also stand inside a payload. Every task
therefore reports each magic as a candidate with the offset of the record that would follow it, by
its declared length. Candidates that follow each other without a gap form runs. From the run at the
start of a file, pointer jumping over the runs' exits finds which runs the file's own chain of records
enters and where; only candidates from there on are records.

Pages with equal payloads are stored once: the largest page id has the payload, the others are
``revisit`` records that refer to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberpanel.session import checkpoint_root
from emberpanel.sources.stages import WorkTables

MAGIC = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
# Smaller payloads are stored again; a revisit record would hardly be shorter.
MIN_REVISIT_BYTES = 1000
RECORD_ID = "urn:page:"
SALTS = 32


def archive_records(pages: DataFrame, work: WorkTables, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC record per page in the single column ``value``, without its last line feed."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("payload"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    # Salted, so that no task meets all pages with one payload.
    large = rows.where((F.col("bytes") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull()).select(
        "page_id", "digest", "bytes", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).alias("salt"))
    same = Window.partitionBy("digest", "bytes")
    repeated = (
        large.groupBy("digest", "bytes", "salt").agg(F.max("page_id").alias("last"), F.min("page_id").alias("first"))
        .select("digest", "bytes", "salt", F.max("last").over(same).alias("refers_to"), F.min("first").over(same).alias("other"))
        .where("refers_to != other").drop("other")
    )
    # Saved first: its size then tells Spark whether it can join the pages without moving payloads.
    revisits = work.save(large.join(repeated, ["digest", "bytes", "salt"]).where("page_id != refers_to")
                         .select("page_id", "refers_to").distinct(), "revisits")

    crlf = F.lit("\r\n")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(BLANK))
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    target = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", ""), F.concat(F.lit(RECORD_ID), page_id))
    return (
        rows.join(revisits, "page_id", "left").withColumn("http", http).withColumn("block", block)
        .select(F.concat(
            F.lit(MAGIC), F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")), crlf,
            F.lit("WARC-Target-URI: "), target, crlf, F.lit(f"WARC-Date: {date}\r\n"),
            F.lit(f"WARC-Record-ID: <{RECORD_ID}"), page_id, F.lit(">\r\n"),
            F.when(revisit, F.concat(
                F.lit(f"WARC-Refers-To: <{RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">\r\n"),
                F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))).otherwise(F.lit("")),
            F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), crlf,
            F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
            F.octet_length("block").cast("string"), F.lit(BLANK), F.col("block"), F.lit("\r\n\r")).alias("value"))
    )


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one archive file per partition into the new folder ``folder``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; a null page has an empty payload, and a null url is
    replaced by the page's record id.
    """
    work = WorkTables(pages.sparkSession, "archives")
    archive_records(pages, work).write.mode("errorifexists").option("lineSep", "\n").text(folder)
    work.close()


def _header(text: Column, name: str) -> Column:
    found = F.regexp_extract(text, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r]*)", 1)
    return F.when(found != "", found)


def _fragments(spark: SparkSession, folder: str) -> DataFrame:
    """What stands between one magic and the next, in file order: file, part, place, value."""
    return (
        spark.read.option("lineSep", MAGIC).text(folder)
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
                F.monotonically_increasing_id().alias("place"), "value")
    )


def _with_offsets(fragments: DataFrame, size: Column) -> DataFrame:
    """Adds ``at``, the offset of the magic before each fragment; the bytes before the first one go."""
    before = Window.partitionBy("file").orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    end = F.sum(size + len(MAGIC)).over(before)
    return fragments.withColumn("at", end - len(MAGIC)).where(F.col("at").isNotNull())


def _parsed(value: Column) -> dict[str, Column]:
    """Fields of a record that starts right after its magic; ``size`` is null where it is none."""
    head = F.substring_index(value, BLANK, 1)
    declared = _header(head, "Content-Length").try_cast("long")
    body = F.expr(f"substring(cast(value as binary), octet_length(substring_index(value, '\\r\\n\\r\\n', 1)) + {len(BLANK) + 1})")
    return {"head": head, "declared": declared, "body": body}


def _payload(body: Column, declared: Column) -> Column:
    """Payload bytes of an HTTP response block."""
    http = F.octet_length(F.substring_index(body.cast("string"), BLANK, 1)) + len(BLANK)
    return F.substring(body, http + 1, F.greatest(declared - http, F.lit(0)).cast("int"))


def record_offsets(candidates: DataFrame, work: WorkTables) -> DataFrame:
    """The rows of ``candidates`` (file, at, next, ...) that the chain from offset 0 of their file reaches."""
    ordered = Window.partitionBy("file").orderBy("at")
    follows = F.coalesce(F.lag("next").over(ordered) == F.col("at"), F.lit(False))
    runs = work.save(
        candidates.withColumn("new", (~follows).cast("int")).withColumn("run", F.sum("new").over(ordered)).drop("new"), "runs")
    exits = runs.groupBy("file", "run").agg(F.max_by("next", "at").alias("at"))
    jumps = work.save(exits.join(runs.select("file", "at", F.col("run").alias("to")), ["file", "at"])
                      .select("file", "run", "to", "at"), "jumps-0")
    entered = runs.where("at = 0").select("file", "run", F.col("at").alias("entry"))
    turn = 0
    # After each turn every jump leads twice as far, and all runs within that reach are entered.
    while not jumps.isEmpty():
        turn += 1
        reached = (
            entered.join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), F.col("at").alias("entry"))
            .join(entered.select("file", "run"), ["file", "run"], "left_anti")
        )
        entered = work.save(entered.unionByName(reached), f"entered-{turn}")
        further = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("last"), F.col("at").alias("entry"))
        jumps = work.save(jumps.join(further, ["file", "to"])
                          .select("file", "run", F.col("last").alias("to"), F.col("entry").alias("at")), f"jumps-{turn}")
    return runs.join(entered, ["file", "run"]).where("at >= entry").drop("run", "entry")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, record_type, refers_to, payload_bytes, payload_digest for every record under ``folder``.

    Sizes and digests are computed from the payloads as read; for revisit records they are those of the
    payload referred to, as their own headers give them. An empty folder or file has no records.
    """
    work = WorkTables(spark, "archive-records")
    field = _parsed(F.col("value"))
    size = F.octet_length("value")
    length = F.octet_length(F.col("head")) + 2 * len(BLANK) + F.col("declared")
    whole = F.col("length") == F.col("size")
    page = lambda name: F.regexp_extract(_header(F.col("head"), name), rf"{RECORD_ID}(-?\d+)", 1).try_cast("long")
    scanned = work.save(
        _fragments(spark, folder).withColumn("size", size).withColumn("head", field["head"])
        .withColumn("declared", field["declared"]).withColumn("length", length).withColumn("body", field["body"])
        .select("file", "part", "place", "size", "length", _header(F.col("head"), "WARC-Type").alias("record_type"),
                page("WARC-Record-ID").alias("page_id"), page("WARC-Refers-To").alias("refers_to"),
                F.regexp_extract(_header(F.col("head"), "WARC-Payload-Digest"), "sha1:(.*)", 1).alias("declared_digest"),
                F.when(whole, F.sha1(_payload(F.col("body"), F.col("declared")))).alias("digest"),
                F.when(whole, F.octet_length(_payload(F.col("body"), F.col("declared")))).alias("bytes"),
                F.when(whole, _header(F.substring_index(F.col("body").cast("string"), BLANK, 1), "Content-Length")
                       .try_cast("long")).alias("http_length")), "fragments")
    candidates = (
        _with_offsets(scanned, F.col("size")).where(F.col("length").isNotNull())
        .withColumn("next", F.col("at") + len(MAGIC) + F.col("length"))
    )
    records = work.save(record_offsets(candidates, work), "records")

    # Records whose payload holds a magic lie in several fragments, which are put together again.
    cut = records.where(~whole).select("file", F.col("at").alias("start"), "next")
    pieces = (
        _with_offsets(_fragments(spark, folder).join(cut.select("file").distinct(), "file", "left_semi"), size)
        .join(cut, "file").where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("next")))
        .groupBy("file", F.col("start").alias("at"))
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]), MAGIC).alias("value"))
        .withColumn("head", field["head"]).withColumn("declared", field["declared"]).withColumn("body", field["body"])
        .select("file", "at", F.sha1(_payload(F.col("body"), F.col("declared"))).alias("joined_digest"),
                F.octet_length(_payload(F.col("body"), F.col("declared"))).alias("joined_bytes"))
    ) if not cut.isEmpty() else cut.select("file", F.col("start").alias("at"), F.lit(None).cast("string").alias("joined_digest"),
                                           F.lit(None).cast("int").alias("joined_bytes"))
    revisit = F.col("record_type") == "revisit"
    return (
        records.join(pieces, ["file", "at"], "left")
        .select("page_id", "record_type", "refers_to",
                F.when(revisit, F.col("http_length")).otherwise(F.coalesce("joined_bytes", "bytes").cast("long")).alias("payload_bytes"),
                F.when(revisit, F.col("declared_digest"))
                .otherwise(F.coalesce("joined_digest", "digest")).alias("payload_digest"))
    )


def archive_round_trip(spark, data_dir: str) -> DataFrame:
    """Archive every row of the pages table and list the records read back from the files."""
    folder = f"{checkpoint_root(spark)}/emberpanel-archives/{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
