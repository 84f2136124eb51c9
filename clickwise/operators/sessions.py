"""Visitor sessions, what they lead to, and how many visitors return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.columns import ASK_PAGE, is_success, true_or_false
from clickwise.operators.relational import distinct_content


def visit_sessions(visits: DataFrame, gap: str = "30 MINUTES", ask_page: str = ASK_PAGE) -> DataFrame:
    """One row per session: a user's visits with no pause longer than ``gap``.

    Visits are distinct over their content; those without a user or a time are
    left out.  ``asked`` marks sessions that reached the consultation form or
    posted a consultation, ``converted`` those that posted one.

    Pauses are found hour by hour.  Only a user's hours, not its visits, are
    then put in one order, so a crawler's visits spread over many tasks.
    """
    known = visits.where(F.col("userid").isNotNull() & F.col("timestamp_format").isNotNull())
    rows = (distinct_content(known, keep=("userid", "timestamp_format", "fullurl", "source", "pagetitle"))
            .select("userid", F.col("timestamp_format").alias("ts"), "fullurl", "source", is_success().alias("success"))
            .withColumn("hour", F.date_trunc("hour", "ts")))
    in_hour = Window.partitionBy("userid", "hour").orderBy("ts")
    opens = F.col("ts") > F.lag("ts").over(in_hour) + F.expr(f"INTERVAL {gap}")
    rows = rows.withColumn("opens", true_or_false(opens).cast("int"))

    earlier = Window.partitionBy("userid").orderBy("hour")
    hours = rows.groupBy("userid", "hour").agg(F.min("ts").alias("first"), F.max("ts").alias("last"),
                                               F.sum("opens").alias("opened"))
    pause = F.col("first") > F.lag("last").over(earlier) + F.expr(f"INTERVAL {gap}")
    hours = hours.withColumn("opened_at_start", F.coalesce(pause, F.lit(True)).cast("int"))
    before = F.sum(F.col("opened") + F.col("opened_at_start")).over(earlier) - F.col("opened")
    numbered = rows.join(hours.select("userid", "hour", before.alias("before")), ["userid", "hour"]).withColumn(
        "session_no", F.col("before") + F.sum("opens").over(in_hour))

    def at_entry(column: str) -> Column:
        """The smallest value among the visits at the session's first moment."""
        return F.min(F.struct("ts", F.col(column).isNull(), column))[column]

    asked = F.col("success") | true_or_false(F.col("fullurl").contains(ask_page))
    return numbered.groupBy("userid", "session_no").agg(
        F.min("ts").alias("start_time"), F.max("ts").alias("end_time"), F.count(F.lit(1)).alias("visits"),
        F.count_distinct("fullurl").alias("pages"), at_entry("fullurl").alias("entry_url"),
        at_entry("source").alias("entry_source"), F.max("success").alias("converted"), F.max(asked).alias("asked"))


def source_conversion(sessions: DataFrame) -> DataFrame:
    """Per traffic source: sessions, visitors, bounces, and how many asked and converted."""
    out = sessions.groupBy("entry_source").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("userid").alias("visitors"),
        F.count_if(F.col("visits") == 1).alias("bounces"), F.count_if("asked").alias("asked"),
        F.count_if("converted").alias("converted"))
    return out.withColumn("conversion_share", 100 * F.col("converted") / F.col("sessions"))


def return_cohorts(visits: DataFrame) -> DataFrame:
    """Per week of first visits: how many of its users came back n weeks later."""
    week = F.to_date(F.date_trunc("week", "timestamp_format"))
    weeks = visits.where(F.col("userid").isNotNull() & F.col("timestamp_format").isNotNull()).select(
        "userid", week.alias("week")).distinct()
    first = weeks.groupBy("userid").agg(F.min("week").alias("cohort_week"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = weeks.join(first, "userid").groupBy("cohort_week", later.alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("users"))
    # Everyone visits in the first week; one row per pair of weeks is left here.
    everyone = F.max("users").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", everyone).withColumn("share", 100 * F.col("users") / F.col("cohort_users"))
