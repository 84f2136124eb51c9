"""Web archives (WARC 1.0): writing pages, and finding the records of an archive in parallel.

A large archive is read in splits, and a split can only look for the record
magic ``WARC/1.0``, which a page may contain as well.  So every occurrence is
a candidate that names its own offset and, from its length field, the offset
of its successor.  Only candidates that the chain of successors reaches from
the start of the file are records.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.common import saved, text_or_empty

MAGIC = "WARC/1.0\r\n"
GAP = "\r\n\r\n"  # ends a record's header, and the record
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + GAP
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32: every five hexadecimal digits are four digits of base 32."""
    hexadecimal = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexadecimal, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                  min_bytes: int = 0) -> None:
    """Write one record per page into archive files below ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest id is stored as a response and the others as revisits that
    refer to it, without a payload of their own; rows that repeat that largest
    id are all responses.  A null payload is empty; a null id or url leaves
    its field out; line breaks in a url are percent-encoded.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).cast("string").alias("url"),
                        text_or_empty(payload).alias("body"))
    rows = rows.withColumn("digest", payload_digest(F.col("body")))
    copies = (rows.where(F.octet_length("body") >= min_bytes).groupBy("digest")
              .agg(F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1 and holder is not null"))
    rows = rows.join(saved(copies.select("digest", "holder"), "copies"), "digest", "left")
    revisit = F.col("holder").isNotNull() & ~F.col("id").eqNullSafe(F.col("holder"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def uri(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    block = F.when(revisit, "").otherwise(F.concat(F.lit(HTTP_HEAD), F.col("body")))
    safe_url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit(MAGIC), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", uri("id")), F.lit(f"WARC-Date: {date}\r\n"), field("WARC-Target-URI", safe_url),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Refers-To", F.when(revisit, uri("holder"))),
        field("WARC-Profile", F.when(revisit, F.lit(IDENTICAL))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(GAP), block)
    # A record ends with the same four bytes that the text writer puts after every row.
    rows.select(record.alias("value")).write.option("lineSep", GAP).text(path)


def _parts(spark: SparkSession, path: str) -> DataFrame:
    """The texts between one magic and the next, with ``part``, which tells different texts apart."""
    texts = spark.read.option("lineSep", MAGIC).text(path)
    return texts.select("*", "_metadata", F.struct(F.xxhash64("value").alias("a"), F.hash("value").alias("b"),
                                                   F.octet_length("value").alias("size")).alias("part"))


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every occurrence of the magic: its file, offset, the offset at which the next one starts and that at which
    its own length field puts its successor, and what the record says and holds."""
    text = F.col("value")
    raw = text.cast("binary")
    head = F.substring_index(text, GAP, 1)
    head_bytes = F.octet_length(head) + len(GAP)
    http_bytes = F.when(F.expr("length") > 0, F.octet_length(F.substring_index(text, GAP, 2)) + len(GAP)
                        - F.col("head_bytes")).otherwise(0)

    def field(name: str, pattern: str) -> Column:
        found = F.regexp_extract(F.col("head"), rf"(?m)^{name}: {pattern}\r?$", 1)
        return F.when(found != "", found)

    parts = (_parts(spark, path)
             .select("value", "part", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("split"),
                     F.monotonically_increasing_id().alias("seq"), F.octet_length(text).cast("long").alias("size"),
                     head.alias("head"), head_bytes.alias("head_bytes"))
             .withColumn("length", field("Content-Length", r"(\d{1,18})").cast("long"))
             .withColumn("http_bytes", http_bytes))
    body = F.substring(raw, F.col("head_bytes") + F.col("http_bytes") + 1, F.col("length") - F.col("http_bytes"))
    parts = saved(parts.select(
        "file", "split", "seq", "part", "size", "head_bytes", "http_bytes", "length",
        field("WARC-Type", r"(\S+)").alias("type"), field("WARC-Record-ID", r"<urn:page:(.*)>").alias("id"),
        field("WARC-Refers-To", r"<urn:page:(.*)>").alias("refers_to"),
        field("WARC-Payload-Digest", r"sha1:(\S+)").alias("stated_digest"),
        F.when(F.col("length") > 0, payload_digest(body)).alias("digest")), "archive-parts")

    # Offsets: splits of a file follow one another, and so do the parts within a split.
    taken = F.col("size") + len(MAGIC)
    splits = parts.groupBy("file", "split").agg(F.sum(taken).alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("file", "split").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum(taken).over(within), F.lit(0))
    return (parts.join(splits, ["file", "split"])
            .withColumn("offset", start - len(MAGIC)).where("offset >= 0")  # what precedes the first magic is no record
            .withColumn("next_magic", F.col("offset") + len(MAGIC) + F.col("size"))
            .withColumn("successor", F.col("offset") + len(MAGIC) + F.col("head_bytes") + F.col("length") + len(GAP))
            .drop("split", "seq", "base", "size"))


def _reachable(candidates: DataFrame) -> DataFrame:
    """The candidates with ``reached``: does the chain of successors lead to them from the start of their file?

    Runs of candidates that each lead to the next one are contracted first.
    Pointer jumping then doubles the stretch of the chain that is known in
    every round, so its rounds follow the logarithm of the number of runs; a
    file without stray magics is a single run.
    """
    by_file = Window.partitionBy("file").orderBy("offset")
    astray = F.col("successor").isNull() | (F.col("successor") != F.col("next_magic"))
    targets = candidates.where(astray).select("file", F.col("successor").alias("offset"),
                                              F.lit(True).alias("target")).where("offset is not null").distinct()
    marked = candidates.join(targets, ["file", "offset"], "left")
    opens = F.coalesce(F.lag(astray).over(by_file), F.lit(True)) | F.col("target").isNotNull()
    run = F.max(F.when(F.col("opens"), F.col("offset"))).over(by_file)
    in_runs = saved(marked.withColumn("opens", opens).withColumn("run", run).drop("opens", "target"), "archive-runs")

    jumps = in_runs.groupBy("file", "run").agg(F.max_by("successor", "offset").alias("next"))
    most = jumps.groupBy("file").count().agg(F.max("count")).first()[0] or 1
    reached = jumps.where("run = 0").select("file", "run")
    if most > 1:
        reached, jumps = saved(reached, "reached"), saved(jumps, "jumps")
        for _ in range(math.ceil(math.log2(most))):
            further = reached.join(jumps, ["file", "run"]).select("file", F.col("next").alias("run"))
            reached = saved(reached.union(further).distinct(), "reached")
            second = jumps.select("file", F.col("run").alias("next"), F.col("next").alias("after"))
            jumps = saved(jumps.join(second, ["file", "next"]).select("file", "run", F.col("after").alias("next")),
                          "jumps")
    return (in_runs.join(reached.withColumn("reached", F.lit(True)), ["file", "run"], "left").drop("run")
            .withColumn("reached", F.col("reached").isNotNull()))


def fetch_payloads(spark: SparkSession, path: str, records: DataFrame) -> DataFrame:
    """Add the ``payload`` bytes of given records of :func:`read_archive`; only their own texts are shuffled."""
    wanted = records.select("file", "offset", F.posexplode("parts").alias("i", "part"))
    texts = _parts(spark, path).join(saved(wanted.select("part").distinct(), "wanted-parts"), "part")
    texts = texts.select("part", "value").dropDuplicates(["part"])
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("i", "value"))), lambda p: p.value)
    whole = wanted.join(texts, "part").groupBy("file", "offset").agg(F.array_join(in_order, MAGIC).cast("binary").alias("text"))
    start = (F.col("payload_start") - F.col("offset") - len(MAGIC) + 1).cast("int")
    return (records.join(whole, ["file", "offset"])
            .withColumn("payload", F.substring(F.col("text"), start, F.col("payload_size").cast("int"))).drop("text"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files below ``path``, as an index.

    Returns file, offset, payload_start and payload_size (where the stored
    payload lies; empty for a revisit), type, id, refers_to, digest, which
    is computed from the stored payload (a revisit has the one it states), and
    parts (the texts that the record consists of, for :func:`fetch_payloads`).
    An archive without records gives an empty table.
    """
    found = saved(_reachable(_candidates(spark, path)).withColumn("cut", F.col("successor") != F.col("next_magic")),
                  "archive-records")
    # A payload that contains the magic was cut there: what follows up to the next record belongs to it.
    record = F.last(F.when(F.col("reached"), F.col("offset")), ignorenulls=True).over(
        Window.partitionBy("file").orderBy("offset"))
    pieces = F.transform(F.array_sort(F.collect_list(F.struct("offset", "part"))), lambda p: p.part)
    joined = (found.where("cut or not reached").withColumn("record", record).groupBy("file", F.col("record").alias("offset"))
              .agg(pieces.alias("pieces")))
    records = found.where("reached").join(joined, ["file", "offset"], "left").select(
        "file", "offset", (F.col("offset") + len(MAGIC) + F.col("head_bytes") + F.col("http_bytes"))
        .alias("payload_start"), (F.col("length") - F.col("http_bytes")).alias("payload_size"), "type", "id",
        "refers_to", F.coalesce("digest", "stated_digest").alias("digest"),
        F.coalesce("pieces", F.array("part")).alias("parts"), "cut")
    whole = fetch_payloads(spark, path, saved(records.where("cut"), "cut-records"))
    whole = whole.withColumn("digest", payload_digest(F.col("payload"))).drop("payload")
    return records.where("not cut").unionByName(whole).drop("cut")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit the payload size of the record it refers to."""
    stored = records.where("type = 'response' and id is not null").groupBy(F.col("id").alias("refers_to")).agg(
        F.max("payload_size").alias("stored_size"))
    return (records.join(stored, "refers_to", "left")
            .withColumn("payload_size", F.when(F.col("type") == "revisit", F.col("stored_size"))
                        .otherwise(F.col("payload_size"))).drop("stored_size"))
