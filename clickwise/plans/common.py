"""Shared pieces of the job plans: parameters and memoised stage outputs.

A job plan is a function ``(spark, base) -> DataFrame`` where ``base`` is the
folder holding the raw tables.  Stages that many jobs share (prepared
interactions, mined rules, fitted models) are written once per application
run under the run folder and read back, which also cuts their lineage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickwise.session import run_path

# The reference date of the subscriber jobs (the profile's "now").
AS_OF = "2025-12-01 00:00:00"


def folder_key(base: str) -> str:
    """A short name for an input folder, the same in every process."""
    return hashlib.sha1(base.encode()).hexdigest()[:16]


_STAGES: dict[tuple[str, str, str], str] = {}


def stage(spark: SparkSession, base: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Build a stage once per (application, input folder) and reuse its
    written output afterwards."""
    key = (spark.sparkContext.applicationId, base, name)
    path = _STAGES.get(key)
    if path is None:
        path = run_path(spark, "stages", folder_key(base), name)
        build().write.mode("overwrite").parquet(path)
        _STAGES[key] = path
    return spark.read.parquet(path)
