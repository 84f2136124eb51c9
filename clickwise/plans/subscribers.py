"""Subscriber jobs: cleaning, profile labels and profile reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import accounts, audience, cleaning, profile
from clickwise.plans.common import AS_OF, stage
from clickwise.session import run_path
from clickwise.sources.tables import (
    ACCOUNT_EVENTS,
    BILL_EVENTS,
    LABEL_RULES,
    PRODUCT_ORDERS,
    SUBSCRIBER_MSG,
    TV_VIEWING,
    read_table,
)


def rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LABEL_RULES)


# Every label family and model reads the cleaned tables; each is cleaned once
# per run and written, as the cleaning job does, then read back.


def cleaned_bills(spark: SparkSession, base: str) -> DataFrame:
    return stage(spark, base, "clean_bills", lambda: cleaning.clean_bills(read_table(spark, base, BILL_EVENTS)))


def cleaned_master(spark: SparkSession, base: str) -> DataFrame:
    return stage(spark, base, "clean_master", lambda: cleaning.clean_master(read_table(spark, base, SUBSCRIBER_MSG)))


def cleaned_orders(spark: SparkSession, base: str) -> DataFrame:
    return stage(spark, base, "clean_orders", lambda: cleaning.clean_orders(read_table(spark, base, PRODUCT_ORDERS)))


def cleaned_viewing(spark: SparkSession, base: str) -> DataFrame:
    return stage(spark, base, "clean_viewing", lambda: cleaning.clean_viewing(read_table(spark, base, TV_VIEWING)))


def cleaned_status_events(spark: SparkSession, base: str) -> DataFrame:
    return stage(spark, base, "clean_status_events",
                 lambda: cleaning.clean_status_events(read_table(spark, base, ACCOUNT_EVENTS)))


def account_status_events(spark: SparkSession, base: str) -> DataFrame:
    """Status changes of served accounts, whatever the status."""
    return cleaning.clean_accounts(read_table(spark, base, ACCOUNT_EVENTS))


def order_account_status(spark: SparkSession, base: str) -> DataFrame:
    """Which status did the account have when each order was placed?"""
    return accounts.status_at_order(cleaned_orders(spark, base), account_status_events(spark, base))


def blocked_account_viewing(spark: SparkSession, base: str) -> DataFrame:
    """What was watched on suspended and closed accounts?"""
    return accounts.blocked_viewing(cleaned_viewing(spark, base), account_status_events(spark, base))


def tv_spend_labels(spark: SparkSession, base: str) -> DataFrame:
    """Which TV spending band is each subscriber in?"""
    return profile.label_tv_spend(cleaned_bills(spark, base), rules(spark, base))


def broadband_spend_labels(spark: SparkSession, base: str) -> DataFrame:
    return profile.label_broadband_spend(cleaned_bills(spark, base), rules(spark, base))


def fee_content_labels(spark: SparkSession, base: str) -> DataFrame:
    return profile.label_fee_content(cleaned_bills(spark, base), rules(spark, base))


def fee_content_rule_rows(spark: SparkSession, base: str) -> DataFrame:
    """The fee-content family applied row by row, repeats kept."""
    return profile.apply_rules(cleaned_bills(spark, base), profile.FEE_CONTENT, rules(spark, base))


def bandwidth_labels(spark: SparkSession, base: str) -> DataFrame:
    return profile.label_bandwidth(cleaned_orders(spark, base), AS_OF, rules(spark, base))


def offer_labels(spark: SparkSession, base: str) -> DataFrame:
    return profile.label_offers(cleaned_orders(spark, base), AS_OF, rules(spark, base))


def brand_labels(spark: SparkSession, base: str) -> DataFrame:
    return profile.label_brand(cleaned_master(spark, base), rules(spark, base))


def tv_tenure_labels(spark: SparkSession, base: str) -> DataFrame:
    return profile.label_tv_tenure(cleaned_master(spark, base), AS_OF, rules(spark, base))


def broadband_tenure_labels(spark: SparkSession, base: str) -> DataFrame:
    return profile.label_broadband_tenure(cleaned_master(spark, base), AS_OF, rules(spark, base))


def district_counts(spark: SparkSession, base: str) -> DataFrame:
    """Subscribers per district; the area table is overwritten."""
    path = run_path(spark, "tables", "area_counts")
    profile.area_counts(read_table(spark, base, SUBSCRIBER_MSG)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def activity_flags(spark: SparkSession, base: str) -> DataFrame:
    return profile.active_flag(cleaned_master(spark, base), cleaned_viewing(spark, base),
                               cleaned_orders(spark, base), AS_OF)


def retention_feature_rows(spark: SparkSession, base: str) -> DataFrame:
    return profile.retention_features(cleaned_bills(spark, base), cleaned_status_events(spark, base),
                                      cleaned_viewing(spark, base), AS_OF)


def retention_training_rows(spark: SparkSession, base: str) -> DataFrame:
    return stage(spark, base, "retention_training_set", lambda: profile.retention_training_set(
        retention_feature_rows(spark, base), cleaned_master(spark, base), activity_flags(spark, base)))


def profile_rows(spark: SparkSession, base: str) -> DataFrame:
    """All rule families of the profile, as one lazy plan."""
    return profile.build_profile(cleaned_bills(spark, base), cleaned_master(spark, base),
                                 cleaned_orders(spark, base), AS_OF, rules(spark, base))


def profile_view_rows(spark: SparkSession, base: str) -> DataFrame:
    return profile.profile_view(profile_rows(spark, base))


def profile_label_stats(spark: SparkSession, base: str) -> DataFrame:
    return profile.label_stats(profile_rows(spark, base))


def profile_changes(spark: SparkSession, base: str, since: str = "2025-11-01 00:00:00") -> DataFrame:
    """Which labels did subscribers gain or lose within the last month?"""
    tables = cleaned_master(spark, base), cleaned_orders(spark, base)
    before, after = (profile.dated_labels(*tables, as_of, rules(spark, base)) for as_of in (since, AS_OF))
    return profile.label_changes(before, after)


def channel_hour_ratings(spark: SparkSession, base: str) -> DataFrame:
    """How many subscribers watch each channel in every hour?"""
    return audience.channel_hours(cleaned_viewing(spark, base))
