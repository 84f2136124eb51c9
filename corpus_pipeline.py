"""From raw documents to token ids: toxicity filter, one document per group of near copies, no benchmark passages, no
secrets, then encoding.

Each stage is written as Parquet, and the next one reads that table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickwise.llm import queries
from clickwise.llm.common import table
from clickwise.session import run_path

STAGES = [
    ("toxicity", queries.without_toxic),
    ("near_duplicates", queries.without_near_duplicates),
    ("decontamination", queries.without_benchmark_passages),
    ("secrets", queries.with_masked_secrets),
    ("token_ids", queries.as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    folder = run_path(spark, "pipeline", uuid.uuid4().hex[:12])
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
