"""Order-stream jobs: drain the order feed into the metric store once per
run and read the live metrics from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.plans.common import folder_key
from clickwise.session import run_path
from clickwise.sources.tables import ORDER_FEED
from clickwise.streaming import orders

FEED_FILES = f"{ORDER_FEED}.parquet"
_DRAINED: dict[tuple, str] = {}


def metric_store(spark: SparkSession, base: str) -> str:
    """Run the order stream over the feed in ``base`` (once per application
    run) and return the store folder."""
    key = (spark.sparkContext.applicationId, base)
    if key not in _DRAINED:
        tag = folder_key(base)
        store = run_path(spark, "streams", tag, "store")
        orders.run_order_metrics(spark, base, store, run_path(spark, "streams", tag, "checkpoint"), FEED_FILES)
        _DRAINED[key] = store
    return _DRAINED[key]


def parsed_orders(spark: SparkSession, base: str) -> DataFrame:
    tag = folder_key(base)
    sink = run_path(spark, "streams", tag, "parsed")
    orders.run_order_parse(spark, base, sink, run_path(spark, "streams", tag, "parsed_checkpoint"), FEED_FILES)
    return spark.read.parquet(sink)


def ten_second_metrics(spark: SparkSession, base: str) -> DataFrame:
    return orders.slice_metrics(spark, metric_store(spark, base))


def all_time_totals(spark: SparkSession, base: str) -> DataFrame:
    return orders.running_totals(spark, metric_store(spark, base))


def hourly_totals(spark: SparkSession, base: str) -> DataFrame:
    return orders.hourly_snapshots(spark, metric_store(spark, base))


def metric_cells(spark: SparkSession, base: str) -> DataFrame:
    return orders.metric_cells(spark, metric_store(spark, base))


def landed_orders(spark: SparkSession, base: str) -> DataFrame:
    """The order table that the feed's lines land in."""
    tag = folder_key(base)
    table, rejects, checkpoint = (run_path(spark, "streams", tag, name)
                                  for name in ("orders", "rejects", "landing_checkpoint"))
    orders.land_orders(spark, base, table, rejects, checkpoint, FEED_FILES)
    return spark.read.parquet(table)
