"""Visit-log jobs: cleaning, segment selection and exploration reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickwise.functions import columns as C
from clickwise.operators import cleaning, explore, relational, sessions, traffic
from clickwise.plans.common import stage
from clickwise.sources.tables import JOB_LOG, URL_RULES, VISIT_LOG, read_table
from clickwise.session import run_path


def visits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, VISIT_LOG)


def cleaned_visit_log(spark: SparkSession, base: str) -> DataFrame:
    """Basic cleaning job; the cleaned table is saved, then returned."""
    path = run_path(spark, "tables", "visit_log_clean")
    cleaning.clean_visit_log(visits(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def paged_urls_restored(spark: SparkSession, base: str) -> DataFrame:
    return visits(spark, base).select("id", "fullurl", C.restore_paged_url().alias("url"))


def query_strings_cut(spark: SparkSession, base: str) -> DataFrame:
    return visits(spark, base).select("id", "fullurl", C.strip_query().alias("url"))


def url_variants(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.find_url_variants(visits(spark, base))


def marriage_article_visits(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.filter_visits(visits(spark, base), category=C.ARTICLE_CATEGORY, contains="hunyin", suffix=".html")


def frequent_user_visits(spark: SparkSession, base: str) -> DataFrame:
    return relational.keep_frequent(visits(spark, base), "userid", 3)


def last_week_visits(spark: SparkSession, base: str) -> DataFrame:
    return relational.last_n_days(visits(spark, base), "ymd", 7)


def first_visits_per_user(spark: SparkSession, base: str) -> DataFrame:
    return relational.first_n_per_user(visits(spark, base), 5)


def first_visit_per_page(spark: SparkSession, base: str) -> DataFrame:
    return relational.first_visit_per_item(visits(spark, base))


def url_dictionary(spark: SparkSession, base: str) -> DataFrame:
    return relational.dense_ids(visits(spark, base), "fullurl", id_col="id", value_col="value")


def visit_log_split(spark: SparkSession, base: str) -> DataFrame:
    split = relational.time_split(visits(spark, base).select("id", "timestamp_format"), "timestamp_format",
                                  (0.8, 0.1, 0.1), ("train", "valid", "test"))
    return split.select("id", "part")


def converting_user_rows(spark: SparkSession, base: str) -> DataFrame:
    return explore.converting_cohort(visits(spark, base))


def summary(spark: SparkSession, base: str) -> DataFrame:
    return explore.dataset_summary(visits(spark, base))


def daily_traffic(spark: SparkSession, base: str) -> DataFrame:
    return explore.traffic_by_period(visits(spark, base), "day")


def monthly_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Visits and fraction of all visits per calendar month."""
    return explore.traffic_by_period(visits(spark, base), "month")


def title_category_variety_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Users by the number of distinct title categories they visited."""
    return explore.variety_per_user_dist(visits(spark, base), "pagetitlecategoryid")


def clicks_distribution(spark: SparkSession, base: str) -> DataFrame:
    return explore.clicks_per_user_dist(visits(spark, base))


def active_days_distribution(spark: SparkSession, base: str) -> DataFrame:
    return explore.active_days_dist(visits(spark, base))


def click_rate_distribution(spark: SparkSession, base: str) -> DataFrame:
    return explore.daily_click_rate_dist(visits(spark, base))


def category_variety_distribution(spark: SparkSession, base: str) -> DataFrame:
    return explore.variety_per_user_dist(visits(spark, base), "fullurlid")


def visits_per_page(spark: SparkSession, base: str) -> DataFrame:
    return explore.page_clicks(visits(spark, base))


def page_popularity(spark: SparkSession, base: str) -> DataFrame:
    return explore.page_popularity_dist(visits(spark, base))


def long_tail(spark: SparkSession, base: str) -> DataFrame:
    return explore.long_tail_pages(visits(spark, base), 10)


def pair_repeats(spark: SparkSession, base: str) -> DataFrame:
    return explore.pair_frequency_dist(visits(spark, base))


def categories(spark: SparkSession, base: str) -> DataFrame:
    return explore.category_share(visits(spark, base))


def category_tree(spark: SparkSession, base: str) -> DataFrame:
    return explore.category_tree_share(visits(spark, base))


def article_page_types(spark: SparkSession, base: str) -> DataFrame:
    return explore.page_type_share(visits(spark, base))


def url_rule_check(spark: SparkSession, base: str) -> DataFrame:
    return explore.url_rule_audit(visits(spark, base), read_table(spark, base, URL_RULES))


def title_categories(spark: SparkSession, base: str) -> DataFrame:
    return explore.category_pairs(visits(spark, base))


def success_marker_check(spark: SparkSession, base: str) -> DataFrame:
    return explore.conversion_marker_audit(visits(spark, base))


def cohort_categories(spark: SparkSession, base: str) -> DataFrame:
    return explore.cohort_category_mix(visits(spark, base))


def cohort_keyword_reach(spark: SparkSession, base: str) -> DataFrame:
    return explore.cohort_reach(visits(spark, base))


def conversion_rates(spark: SparkSession, base: str) -> DataFrame:
    return explore.conversion_rate(visits(spark, base))


def first_gap_distribution(spark: SparkSession, base: str) -> DataFrame:
    return explore.first_gap_dist(visits(spark, base), 30)


def network_prefixes(spark: SparkSession, base: str) -> DataFrame:
    return explore.ip_prefix_counts(visits(spark, base))


def scheduler_daily_status(spark: SparkSession, base: str) -> DataFrame:
    return explore.job_status_by_day(read_table(spark, base, JOB_LOG), "2025-10-01 00:00:00", "2025-10-31 23:59:59")



def _sessions(spark: SparkSession, base: str) -> DataFrame:
    return stage(spark, base, "visit_sessions", lambda: sessions.visit_sessions(visits(spark, base)))


def visitor_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each visitor's sessions; the session table is written."""
    return _sessions(spark, base).drop("asked")


def source_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Which traffic sources bring visitors who post a consultation?"""
    return sessions.source_conversion(_sessions(spark, base))


def weekly_return_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """How many new visitors of each week come back later?"""
    return sessions.return_cohorts(visits(spark, base))


def rolling_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Daily, weekly and monthly active visitors for every day, from stored daily sketches."""
    store = run_path(spark, "tables", f"daily-visitors-{uuid.uuid4().hex[:12]}")
    traffic.store_daily_visitors(read_table(spark, base, VISIT_LOG), store)
    return traffic.rolling_visitors(spark, store)
