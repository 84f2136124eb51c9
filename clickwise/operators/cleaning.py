"""Cleaning of the subscriber tables and of the visit log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.columns import (
    ARTICLE_CATEGORY,
    QUESTION_CATEGORY,
    SUCCESS_MARKER,
    paged_guard,
    restore_paged_url,
    strip_query,
    true_or_false,
)
from clickwise.operators.relational import (
    distinct_content,
    first_visit_per_item,
    keep_frequent,
    last_n_days,
    latest_rows,
)

# Corporate account tiers, excluded from every subscriber table.
CORPORATE_TIERS = ("EA级", "EB级", "EC级", "ED级", "EE级")
# Special line codes, excluded from every subscriber table.
SPECIAL_LINES = ("02", "09", "10")
# The four brands the operator serves; other brands are dropped.
SERVED_BRANDS = ("珠江宽频", "数字电视", "互动电视", "甜果电视")
# Accepted account statuses: normal, paused, suspended for arrears, closed.
ACCEPTED_STATUSES = ("正常", "主动暂停", "欠费暂停", "主动销户")
# Test account excluded from viewing data.
TEST_ACCOUNTS = ("5401487",)
# Plausible viewing durations in milliseconds (20 seconds to 5 hours).
MIN_DURATION_MS = 20_000
MAX_DURATION_MS = 18_000_000


def clean_accounts(df: DataFrame, tiers: Sequence[str] = CORPORATE_TIERS, lines: Sequence[str] = SPECIAL_LINES,
                   brands: Sequence[str] = SERVED_BRANDS) -> DataFrame:
    """Shared account cleaning: distinct rows without corporate tiers, special
    lines or other brands.  A NULL in any of the three columns drops the row.
    The filter is pushed below the dedupe's shuffle by the optimizer."""
    return df.distinct().where(
        ~F.col("owner_name").isin(*tiers) & ~F.col("owner_code").isin(*lines) & F.col("sm_name").isin(*brands)
    )


def keep_status(df: DataFrame, statuses: Sequence[str] = ACCEPTED_STATUSES, col: str = "run_name") -> DataFrame:
    return df.where(F.col(col).isin(*statuses))


def clean_viewing(df: DataFrame, min_ms: int = MIN_DURATION_MS, max_ms: int = MAX_DURATION_MS,
                  test_accounts: Sequence[str] = TEST_ACCOUNTS) -> DataFrame:
    """Viewing sessions: account cleaning, plausible durations, no test
    account, and no live placeholder whose start and end are on second 00."""
    placeholder_ok = (F.col("res_type") != 0) | (F.second("origin_time") != 0) | (F.second("end_time") != 0)
    return clean_accounts(df).where(
        F.col("duration").between(min_ms, max_ms) & ~F.col("phone_no").isin(*test_accounts) & placeholder_ok
    )


def clean_master(df: DataFrame) -> DataFrame:
    """Subscriber master: account cleaning, each subscriber's newest version
    (ties kept), then the accepted statuses."""
    return keep_status(latest_rows(clean_accounts(df), "phone_no", "run_time"))


def clean_bills(df: DataFrame) -> DataFrame:
    """Bill lines get the shared account cleaning only."""
    return clean_accounts(df)


def clean_orders(df: DataFrame) -> DataFrame:
    return keep_status(clean_accounts(df))


def clean_status_events(df: DataFrame) -> DataFrame:
    return keep_status(clean_accounts(df))


def effective_at(df: DataFrame, as_of, start: str = "effdate", end: str = "expdate") -> DataFrame:
    """Rows in effect at ``as_of``: start < as_of < end, both strict."""
    t = F.lit(as_of).cast("timestamp")
    return df.where((F.col(start) < t) & (t < F.col(end)))


# --- visit log ---------------------------------------------------------------


def clean_visit_log(df: DataFrame) -> DataFrame:
    """Distinct content rows, paged article URLs restored to page one, then
    query strings cut (except on the catch-all category).  Adds ``url`` and
    ``is_paged``; there is no second dedupe on ``url``."""
    rows = distinct_content(df)
    restored = restore_paged_url("fullurl", "fullurlid")
    return rows.select(
        *rows.columns,
        strip_query(restored, "fullurlid").alias("url"),
        paged_guard("fullurl", "fullurlid").alias("is_paged"),
    )


def filter_visits(df: DataFrame, category: str | None = None, area: int | None = None, contains: str | None = None,
                  excludes: str | None = None, suffix: str | None = None) -> DataFrame:
    """A visit segment; NULLs fail every test."""
    cond = F.lit(True)
    if category is not None:
        cond = cond & (F.col("fullurlid") == category)
    if area is not None:
        cond = cond & (F.col("realareacode") == area)
    if contains is not None:
        cond = cond & F.col("fullurl").contains(contains)
    if excludes is not None:
        cond = cond & ~F.col("fullurl").contains(excludes)
    if suffix is not None:
        cond = cond & F.col("fullurl").endswith(suffix)
    return df.where(cond)


def find_url_variants(df: DataFrame) -> DataFrame:
    """Visits whose URL has a query string or looks paged."""
    has_query = F.col("fullurl").contains("?")
    looks_paged = F.col("fullurl").rlike(r"_.\.html")
    return (df.where(F.col("fullurl").isNotNull() & (has_query | looks_paged))
            .select("id", "fullurl", has_query.alias("has_query"), looks_paged.alias("looks_paged")))


def prepare_interactions(df: DataFrame, days: int = 30, category: str = QUESTION_CATEGORY) -> DataFrame:
    """Question-page interactions for recommendation, before id encoding.

    Latest days -> distinct content -> repeat users -> category -> no success
    pages -> query cut -> distinct (user, url, time) -> repeat users again.
    """
    recent = distinct_content(last_n_days(df, "ymd", days))
    rows = keep_frequent(recent, "userid", 1)
    rows = rows.where((F.col("fullurlid") == category) & ~true_or_false(F.col("fullurl").contains(SUCCESS_MARKER))
                      & F.col("fullurl").isNotNull())
    rows = rows.select("userid", strip_query("fullurl", None).alias("fullurl"), "timestamp_format").distinct()
    return keep_frequent(rows, "userid", 1)


def clean_paths(df: DataFrame, topic: str = "hunyin", min_page_rows: int = 10, min_user_rows: int = 1,
                category: str = ARTICLE_CATEGORY) -> tuple[DataFrame, list[tuple[str, DataFrame]]]:
    """Topic article visits prepared for path analysis.

    Popular pages -> first visit per (user, page) -> content pages -> repeat
    users.  Returns the result and the intermediate steps, so a caller can
    report the rows left after each one.
    """
    base = df.where((F.col("fullurlid") == category) & F.col("fullurl").contains(topic))
    base = base.select("id", "userid", "fullurl", "timestamp_format")
    popular = keep_frequent(base, "fullurl", min_page_rows).where(F.col("userid").isNotNull())
    first = first_visit_per_item(popular, tiebreak="id").select("userid", "fullurl", "timestamp_format")
    content = first.where(F.col("fullurl").endswith(".html"))
    repeat = keep_frequent(content, "userid", min_user_rows)
    steps = [("topic", base), ("popular_pages", popular), ("first_visit", first), ("content_pages", content),
             ("repeat_users", repeat)]
    return repeat, steps

