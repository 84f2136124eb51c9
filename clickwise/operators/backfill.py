"""Backfill operators: replay one day's rows on another day and move billing
periods, keeping the relations between dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shift_day_slice(df: DataFrame, anchor: str, source_day: str, target_day: str, pin: Sequence[str] = (),
                    shift: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``anchor`` falls on ``source_day``, with ``pin`` columns set
    to the target date (time of day kept) and ``shift`` columns moved by the
    same number of days.  The day filter reaches the scan as a time range."""
    days = (date.fromisoformat(target_day) - date.fromisoformat(source_day)).days
    start = F.lit(source_day).cast("timestamp")
    end = F.lit(date.fromordinal(date.fromisoformat(source_day).toordinal() + 1).isoformat()).cast("timestamp")
    rows = df.where((F.col(anchor) >= start) & (F.col(anchor) < end))
    moved = {c: F.timestamp_add("DAY", F.lit(days), F.col(c)) for c in [*pin, *shift]}
    return rows.select(*[moved[c].alias(c) if c in moved else F.col(c) for c in df.columns])


def shift_months(df: DataFrame, col: str, n: int) -> DataFrame:
    """``col`` moved n months later (clamped to month end), at midnight."""
    return df.withColumn(col, F.add_months(F.col(col), n).cast("timestamp"))
