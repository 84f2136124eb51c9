"""What the status of an account was when something happened on it.

An account is a subscriber's phone_no with a brand (sm_name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.temporal import as_of, touched_periods

ACCOUNT = ("phone_no", "sm_name")
BLOCKED = "暂停|销户"  # statuses of suspended and closed accounts
HOUR_US = 3_600_000_000


def account_states(events: DataFrame) -> DataFrame:
    """One status per account and time; of several at one time, the smallest name counts."""
    return (events.where("run_time IS NOT NULL AND run_name IS NOT NULL").groupBy(*ACCOUNT, F.col("run_time").alias("status_since"))
            .agg(F.min("run_name").alias("status")))


def status_at_order(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Every order with its account's status when it was placed, and since when; NULL before the first event."""
    asked = orders.select(*ACCOUNT, "orderno", "optdate", "prodname")
    states = account_states(events).withColumn("since", F.col("status_since"))
    return as_of(asked, states, ACCOUNT, "optdate", "since", ["status", "status_since"])


def blocked_viewing(viewing: DataFrame, events: DataFrame) -> DataFrame:
    """Viewings and hours watched in each period during which the account was suspended or closed.

    A viewing that touches two periods counts in both, with its time in each.
    """
    start = F.unix_micros("origin_time")
    spans = (viewing.select(*ACCOUNT, start.alias("start"), (start + F.col("duration") * 1000).alias("end")).where("end > start"))
    states = account_states(events).select(*ACCOUNT, F.unix_micros("status_since").alias("since"), "status")
    found = touched_periods(spans, states, ACCOUNT, "start", "end", "since", ["status"], 6 * HOUR_US, F.col("status").rlike(BLOCKED))
    inside = F.least("end", F.coalesce("until", "end")) - F.greatest("start", "since")
    return found.groupBy(*ACCOUNT, F.timestamp_micros("since").alias("since"), "status").agg(
        F.count(F.lit(1)).alias("viewings"), (F.sum(inside) / HOUR_US).alias("watched_hours"))
