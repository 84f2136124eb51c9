"""Loading and publishing jobs: raw-file loads, cleaned-table rebuilds,
partitioned writes, look-back loads, document and message exports, the SQL
runner, bulk and incremental visit-log imports, label-family runs and the
backfill replays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.columns import parse_json_tags
from clickwise.operators import backfill, cleaning, profile, rules
from clickwise.plans import models, subscribers
from clickwise.plans.common import AS_OF, folder_key
from clickwise.session import run_path
from clickwise.sources import catalog, files
from clickwise.sources.tables import (
    ACCOUNT_EVENTS,
    BILL_EVENTS,
    PRODUCT_ORDERS,
    SUBSCRIBER_MSG,
    SUBSCRIBER_TABLES,
    TV_VIEWING,
    VISIT_LOG,
    read_table,
)
from clickwise.sources.versions import read_version, write_version

# Field separator of each raw subscriber extract.
TEXT_SEPARATORS = {TV_VIEWING: ";", SUBSCRIBER_MSG: ";", ACCOUNT_EVENTS: ",", BILL_EVENTS: ";", PRODUCT_ORDERS: ";"}

CLEANERS = {
    TV_VIEWING: cleaning.clean_viewing,
    SUBSCRIBER_MSG: cleaning.clean_master,
    BILL_EVENTS: cleaning.clean_bills,
    PRODUCT_ORDERS: cleaning.clean_orders,
    ACCOUNT_EVENTS: cleaning.clean_status_events,
}


def load_text_tables(spark: SparkSession, folder: str, schemas: dict[str, str], tables: Sequence[str] = SUBSCRIBER_TABLES
                     ) -> DataFrame:
    """Load each raw extract ``<folder>/<table>`` (delimited text with a
    header) with its declared schema and save it as a table; returns the rows
    loaded per table."""
    counts = []
    for t in tables:
        df = files.read_delimited(spark, f"{folder}/{t}", schemas[t], sep=TEXT_SEPARATORS[t])
        saved = catalog.save_table(df, f"raw_{t}", "overwrite", run_path(spark, "tables", f"raw_{t}"))
        counts.append((t, saved.count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def rebuild_cleaned_tables(spark: SparkSession, base: str) -> DataFrame:
    """Clean the five raw subscriber tables and overwrite one cleaned table
    for each; rows in and out per table."""
    counts = []
    for t in SUBSCRIBER_TABLES:
        raw = read_table(spark, base, t)
        cleaned = catalog.save_table(CLEANERS[t](raw), f"clean_{t}", "overwrite", run_path(spark, "tables", f"clean_{t}"))
        counts.append((t, raw.count(), cleaned.count()))
    return spark.createDataFrame(counts, "table_name string, rows_in bigint, rows_out bigint")


LOOKBACK_COLUMNS = ("phone_no", "origin_time", "end_time", "duration", "station_name", "res_type", "sm_name")


def viewing_lookback(spark: SparkSession, base: str) -> DataFrame:
    """The last month of viewing before as_of (no upper bound), chosen
    columns, saved as a table."""
    df = files.load_lookback(read_table(spark, base, TV_VIEWING), LOOKBACK_COLUMNS, "origin_time", 1, "M", AS_OF)
    return catalog.save_table(df, "viewing_lookback", "overwrite", run_path(spark, "tables", "viewing_lookback"))


def _weeks_path(spark: SparkSession, base: str) -> str:
    return run_path(spark, "tables", f"viewing_weeks-{folder_key(base)}")


def viewing_week_partitions(spark: SparkSession, base: str) -> DataFrame:
    counts = files.write_week_partitions(read_table(spark, base, TV_VIEWING), _weeks_path(spark, base),
                                         mode="overwrite")
    return counts.select(F.col("week"), F.col("rows"))


def viewing_recent_days(spark: SparkSession, base: str) -> DataFrame:
    """Ten days before as_of, read from the week partitions only."""
    viewing_week_partitions(spark, base)
    cols = read_table(spark, base, TV_VIEWING).columns
    return files.load_period_partitions(spark, _weeks_path(spark, base), AS_OF, 10, "day").select(*cols)


def order_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every product order as one JSON document, read back."""
    src = read_table(spark, base, PRODUCT_ORDERS)
    path = run_path(spark, "exports", "order_documents")
    files.write_documents(src, path, mode="overwrite")
    return files.read_documents(spark, path, src.schema)


def order_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every product order published as a JSON message (text files here)."""
    path = run_path(spark, "exports", "order_topic")
    files.publish_rows(read_table(spark, base, PRODUCT_ORDERS), path, mode="overwrite")
    return spark.read.text(path)


FEE_CODE_COUNTS_SQL = "select phone_no, fee_code, count(*) as n from bill_events group by phone_no, fee_code"


def fee_code_counts(spark: SparkSession, base: str, mode: str = "overwrite") -> DataFrame:
    """The SQL runner over the catalog with a caller's statement."""
    read_table(spark, base, BILL_EVENTS).createOrReplaceTempView("bill_events")
    return catalog.sql_to_sink(spark, FEE_CODE_COUNTS_SQL, "fee_code_counts", mode,
                               run_path(spark, "tables", "fee_code_counts"))


def imported_visit_log(spark: SparkSession, base: str, readers: int = 20) -> DataFrame:
    """Bulk import of the whole visit log into a catalog table (replacing the
    old one), which one scan deals to as many id ranges as given."""
    src = read_table(spark, base, VISIT_LOG).repartitionByRange(readers, "id")
    return catalog.save_table(src, "visit_log_import", "overwrite",
                              run_path(spark, "tables", "visit_log_import"))


def viewing_tags(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TV_VIEWING).select("terminal_no", "phone_no", "origin_time",
                                                      parse_json_tags("vod_cat_tags").alias("cat_tags"))


def replay_order_day(spark: SparkSession, base: str) -> DataFrame:
    return backfill.shift_day_slice(read_table(spark, base, PRODUCT_ORDERS), "optdate", "2025-06-15", "2025-12-01",
                                    pin=["optdate"], shift=["effdate", "expdate", "orderdate"])


def bills_three_months_on(spark: SparkSession, base: str) -> DataFrame:
    return backfill.shift_months(read_table(spark, base, BILL_EVENTS), "year_month", 3)


FAMILY_INPUTS = {
    profile.FEE_CONTENT: (BILL_EVENTS, lambda df, r: profile.label_fee_content(cleaning.clean_bills(df), r)),
    profile.TV_SPEND: (BILL_EVENTS, lambda df, r: profile.label_tv_spend(cleaning.clean_bills(df), r)),
    profile.BROADBAND_SPEND: (BILL_EVENTS, lambda df, r: profile.label_broadband_spend(cleaning.clean_bills(df), r)),
    profile.BANDWIDTH: (PRODUCT_ORDERS, lambda df, r: profile.label_bandwidth(cleaning.clean_orders(df), AS_OF, r)),
    profile.OFFERS: (PRODUCT_ORDERS, lambda df, r: profile.label_offers(cleaning.clean_orders(df), AS_OF, r)),
    profile.BRAND: (SUBSCRIBER_MSG, lambda df, r: profile.label_brand(cleaning.clean_master(df), r)),
    profile.TV_TENURE: (SUBSCRIBER_MSG, lambda df, r: profile.label_tv_tenure(cleaning.clean_master(df), AS_OF, r)),
    profile.BROADBAND_TENURE: (SUBSCRIBER_MSG,
                               lambda df, r: profile.label_broadband_tenure(cleaning.clean_master(df), AS_OF, r)),
}


def run_label_family(spark: SparkSession, base: str, family: str, profile_path: str, first: bool) -> DataFrame:
    """Compute one family named by a trigger and store it in the profile.

    The family must exist in the rule table, otherwise nothing is written.
    The first family of a rebuild replaces the profile, later ones append.
    A run that fails at any point leaves the profile as it was.
    """
    rule_table = subscribers.rules(spark, base)
    if rule_table.where(F.col("family") == family).limit(1).count() == 0 or family not in FAMILY_INPUTS:
        raise KeyError(f"unknown label family {family!r}")
    table, compute = FAMILY_INPUTS[family]
    return write_version(compute(read_table(spark, base, table), rule_table), profile_path, replace=first)


def scheduled_tv_spend(spark: SparkSession, base: str) -> DataFrame:
    path = run_path(spark, "tables", "profile_scheduled")
    run_label_family(spark, base, profile.TV_SPEND, path, first=True)
    return read_version(spark, path)


def rebuilt_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the profile: every rule family in one plan, retention labels
    from the latest scores appended as a side step, one new version."""
    rows = subscribers.profile_rows(spark, base)
    path = run_path(spark, "tables", "profile")
    retention = models.retention_labels(spark, base)
    write_version(rows.unionByName(retention), path, replace=True)
    return read_version(spark, path).where(F.col("parent_label") != profile.RETENTION)


def published_recommendations(spark: SparkSession, prefix: str, relational_path: str, cells_path: str,
                              mode: str = "errorifexists") -> DataFrame:
    """Union every recommendation shard table by name prefix and write the
    relational and the wide-column copies (``mode="overwrite"`` replaces
    earlier contents)."""
    union = catalog.union_by_prefix(spark, prefix)
    union.write.mode(mode).parquet(relational_path)
    rules.kv_cells(union).write.mode(mode).parquet(cells_path)
    return spark.read.parquet(relational_path)
