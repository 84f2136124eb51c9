"""How many subscribers watch a TV channel, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def channel_hours(viewing: DataFrame) -> DataFrame:
    """Per channel and clock hour: viewers, hours watched and the most viewings at one moment.

    A viewing lasts from origin_time for ``duration`` milliseconds, its end
    excluded, and counts in every hour it touches.  Viewings that begin and
    end at the same moment are summed up first, so the peak of a popular
    channel's hour is found over its distinct moments, not over its viewings.
    """
    start, hour_us = F.unix_micros("origin_time"), 3_600_000_000
    spans = viewing.select("station_name", "phone_no", start.alias("start"), (start + F.col("duration") * 1000).alias("end"))
    hours = F.sequence(F.floor(F.col("start") / hour_us), F.floor((F.col("end") - 1) / hour_us))
    parts = (spans.where("end > start").withColumn("hour", F.explode(hours)).select(
        "station_name", "hour", "phone_no", F.greatest("start", F.col("hour") * hour_us).alias("start"),
        F.least("end", (F.col("hour") + 1) * hour_us).alias("end")))
    totals = parts.groupBy("station_name", "hour").agg(
        F.count_distinct("phone_no").alias("viewers"), (F.sum(F.col("end") - F.col("start")) / hour_us).alias("watched_hours"))

    changes = F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    moments = parts.select("station_name", "hour", changes).groupBy("station_name", "hour", "at").agg(
        F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("station_name", "hour").orderBy("at"))
    peaks = moments.withColumn("running", running).groupBy("station_name", "hour").agg(F.max("running").alias("peak"))

    t, p = totals.alias("t"), peaks.alias("p")
    same = F.col("t.station_name").eqNullSafe(F.col("p.station_name")) & (F.col("t.hour") == F.col("p.hour"))
    return t.join(p, same).select("t.station_name", F.timestamp_seconds(F.col("t.hour") * 3600).alias("hour_start"),
                                  "viewers", "watched_hours", "peak")
