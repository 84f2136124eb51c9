"""Reading the raw tables.

Each raw table is one Parquet dataset ``<base>/<name>.parquet``.  Reads are
lazy, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VISIT_LOG = "visit_log"
TV_VIEWING = "tv_viewing"
SUBSCRIBER_MSG = "subscriber_msg"
ACCOUNT_EVENTS = "account_events"
BILL_EVENTS = "bill_events"
PRODUCT_ORDERS = "product_orders"
ORDER_FEED = "order_feed"
JOB_LOG = "job_log"
LABEL_RULES = "label_rules"
URL_RULES = "url_rules"

SUBSCRIBER_TABLES = (TV_VIEWING, SUBSCRIBER_MSG, ACCOUNT_EVENTS, BILL_EVENTS, PRODUCT_ORDERS)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, cols: list[str] | None = None) -> DataFrame:
    """Scan one raw table, optionally projected.

    The raw times are UTC instants and every day, hour and second rule of the
    jobs is meant in UTC, so the session's time zone is set to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(table_path(base, name))
    return df.select(*cols) if cols else df
