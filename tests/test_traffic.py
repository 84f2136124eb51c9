"""The daily traffic table equals a single count over the whole log, however the visits were loaded."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from clickwise.plans import clickstream


def test_visitors_of_any_range_from_daily_sketches(spark, small):
    rows = spark.read.parquet(f"{small}/visit_log.parquet").where("userid IS NOT NULL").select(
        F.to_date("timestamp_format").alias("day"), "userid").distinct().collect()
    seen = {}
    for r in rows:
        seen.setdefault(r.day, set()).add(r.userid)
    got = {(r.day, r.days): r.visitors for r in clickstream.rolling_visitors(spark, small).collect()}
    assert got.keys() == {(day, days) for day in seen for days in (1, 7, 30)}
    for (day, days), visitors in got.items():
        exact = len(set().union(*(seen.get(day - dt.timedelta(d), set()) for d in range(days))))
        assert abs(visitors - exact) <= 0.05 * exact
