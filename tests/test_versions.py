"""A table whose writes fail half-way keeps its rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickwise.operators import profile
from clickwise.plans import io
from clickwise.sources.versions import read_version, write_version


def test_a_failed_write_leaves_the_old_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_version(spark, path)
    numbers = spark.range(100, numPartitions=4)
    write_version(numbers, path, replace=True)
    write_version(numbers, path, replace=False)
    broken = numbers.select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("lost"))).alias("id"))
    for replace in (True, False):
        with pytest.raises(Exception, match="lost"):
            write_version(broken, path, replace)
        assert read_version(spark, path).count() == 200
    write_version(numbers.limit(3), path, replace=True)
    assert read_version(spark, path).count() == 3


def test_label_families_share_a_profile(spark, small, tmp_path, monkeypatch):
    path = str(tmp_path / "profile")
    first = io.run_label_family(spark, small, profile.TV_SPEND, path, first=True).count()
    second = io.run_label_family(spark, small, profile.BRAND, path, first=False).count()
    assert first and second and read_version(spark, path).count() == first + second
    with pytest.raises(KeyError):
        io.run_label_family(spark, small, "no such family", path, first=True)
    assert read_version(spark, path).count() == first + second
    io.run_label_family(spark, small, profile.BRAND, path, first=True)
    assert read_version(spark, path).count() == second
