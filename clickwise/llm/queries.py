"""The corpus operators applied to the raw tables of a folder, with production settings.

Every function is a job (spark, folder) -> DataFrame over whole tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import (bpe, decontaminate, html_text, packed_ids, quality, secrets, simhash, top_k, toxicity, url_filter,
                           warc, whitening)
from clickwise.llm.common import saved, table
from clickwise.session import run_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2          # closes every document in the token files
TOXIC_FROM = 0.5

# Which pages to keep, by host and beginning of the path; the longest fitting rule decides.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def vocabulary(folder: str | None = None, name: str = BYTE_VOCABULARY) -> str:
    """The JSON definition of a published tokenizer; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _new_path(spark: SparkSession, name: str) -> str:
    return run_path(spark, "corpus", f"{name}-{uuid.uuid4().hex[:12]}")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return (html_text.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages in web archives, equal ones once, and list what the archives hold."""
    path = _new_path(spark, "archive")
    pages = table(spark, folder, "pages")
    warc.write_archive(pages, path)
    id_type = pages.schema["page_id"].dataType
    return warc.resolve_revisits(warc.read_archive(spark, path)).select(
        F.col("id").cast(id_type).alias("page_id"), F.col("payload_size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("refers_to").cast(id_type).alias("refers_to"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of one another, give or take a few words?"""
    return (simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_bits=4)
            .select("doc_id", simhash.hex_fingerprint("fingerprint").alias("fingerprint"), "component_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good is the text of every document?  A fifth of the labels is held out for evaluation."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")

    def held_out(doc_id: Column) -> Column:
        return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))

    model = quality.fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality.quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of the benchmark, and how much of them is benchmark text?"""
    found = decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), size=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"), F.array_join("near_items", ",").alias("near_items"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where do documents contain passwords, keys and tokens?"""
    found = table(spark, folder, "documents").select("doc_id", secrets.secrets("text").alias("spans"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("spans", lambda s: s.kind.isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *map(count, secrets.BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is every document toxic, and how badly?"""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    return (toxicity.score_toxicity(docs, model).select("doc_id", "toxicity.*")
            .withColumnRenamed("toxic", "score").withColumn("toxic", F.col("score") >= TOXIC_FROM))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and list what the files hold."""
    path = _new_path(spark, "token-ids")
    packed_ids.write_token_ids(table(spark, folder, "documents"), path, vocabulary(), END_ID)
    return packed_ids.read_token_ids(spark, path, with_ids=False)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode them again and give digests of both."""
    both = table(spark, folder, "documents").select("doc_id", bpe.recoded("text", vocabulary()).alias("both"))
    return both.select(
        "doc_id", F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("both.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors most similar to every twentieth one."""
    return top_k.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest principal components of every vector, at unit variance."""
    found = whitening.whiten(table(spark, folder, "embeddings"), components=4, scale=256)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """May each page be used, by the rules for its address and for its other addresses?"""
    pages = table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages.select("page_id", "url"), rules, url_filter.alias_links(pages)).select(
        "page_id", "host", "path", "rule", "verdict")


# Stages of the corpus pipeline: (spark, documents, folder) -> documents

def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects; those without text stay."""
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.where(F.col("toxicity.toxic") < TOXIC_FROM).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, or without one if none has any.

    Documents without text are copies of one another.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"), F.struct("*").alias("row"))
    groups = saved(simhash.near_duplicates(rows, shingle_words=4, max_bits=4, keep=("copy",)), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "copy"))
    kept = groups.groupBy("group").agg(first.alias("k")).select("k.doc_id", "k.copy").distinct()
    same = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows["copy"] == kept["copy"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "copy"]).select("row.*")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a passage of the benchmark, also with single words changed or inserted.

    Items of fewer than ten words occur by chance, so these only count where they make up half of a document.
    Documents without text or id are judged like others.
    """
    found = decontaminate.contamination(docs, table(spark, folder, "benchmark"), size=10)
    hit = saved(found.where("passage or n_hit > 0 and 2 * n_hit >= n_words").select("doc_id", "copy").distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(hit["doc_id"]) & (F.xxhash64(docs["text"]) == hit["copy"])
    return docs.join(hit, same, "left_anti")


def with_masked_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in the texts; every document stays, and null texts stay null."""
    masked = docs.withColumn("text", secrets.masked("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def as_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts, and check that the ids decode to them; null counts as an empty text."""
    both = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), bpe.recoded("text", vocabulary()).alias("both"))
    return both.select("doc_id", "both.ids", F.size("both.ids").cast("long").alias("n_tokens"),
                       (F.col("both.decoded") == F.col("text")).alias("decodes"))
