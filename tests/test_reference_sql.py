"""Each query with reference SQL returns the rows the SQL states."""

from __future__ import annotations

import os

import pytest

from clickwise.plans import clickstream, io, models, paths, recommendation, streams, subscribers
from clickwise.plans import clickstream_sql as CS
from clickwise.plans import subscribers_sql as SS
from tests.reference import assert_same

CASES = [
    (clickstream.visits_per_page, CS.VISITS_PER_PAGE_SQL),
    (clickstream.categories, CS.CATEGORY_SHARE_SQL),
    (clickstream.clicks_distribution, CS.CLICKS_PER_USER_DIST_SQL),
    (clickstream.active_days_distribution, CS.ACTIVE_DAYS_DIST_SQL),
    (clickstream.click_rate_distribution, CS.DAILY_CLICK_RATE_DIST_SQL),
    (clickstream.category_variety_distribution, CS.CATEGORY_VARIETY_DIST_SQL),
    (clickstream.page_popularity, CS.PAGE_POPULARITY_DIST_SQL),
    (clickstream.long_tail, CS.LONG_TAIL_PAGES_SQL),
    (clickstream.pair_repeats, CS.PAIR_FREQUENCY_DIST_SQL),
    (clickstream.category_tree, CS.CATEGORY_TREE_SHARE_SQL),
    (clickstream.article_page_types, CS.PAGE_TYPE_SHARE_SQL),
    (clickstream.daily_traffic, CS.DAILY_TRAFFIC_SQL),
    (clickstream.summary, CS.DATASET_SUMMARY_SQL),
    (clickstream.conversion_rates, CS.CONVERSION_RATE_SQL),
    (clickstream.cohort_keyword_reach, CS.COHORT_REACH_SQL),
    (clickstream.cohort_categories, CS.COHORT_CATEGORY_MIX_SQL),
    (clickstream.converting_user_rows, CS.COHORT_ROWS_SQL),
    (clickstream.network_prefixes, CS.NETWORK_PREFIXES_SQL),
    (clickstream.scheduler_daily_status, CS.SCHEDULER_DAILY_STATUS_SQL),
    (clickstream.frequent_user_visits, CS.FREQUENT_USER_VISITS_SQL),
    (clickstream.last_week_visits, CS.LAST_WEEK_VISITS_SQL),
    (clickstream.marriage_article_visits, CS.MARRIAGE_ARTICLE_VISITS_SQL),
    (clickstream.url_variants, CS.URL_VARIANTS_SQL),
    (clickstream.query_strings_cut, CS.QUERY_STRINGS_CUT_SQL),
    (clickstream.paged_urls_restored, CS.PAGED_URLS_RESTORED_SQL),
    (clickstream.first_visits_per_user, CS.FIRST_VISITS_PER_USER_SQL),
    (clickstream.first_visit_per_page, CS.FIRST_VISIT_PER_PAGE_SQL),
    (clickstream.url_dictionary, CS.URL_DICTIONARY_SQL),
    (clickstream.success_marker_check, CS.SUCCESS_MARKER_CHECK_SQL),
    (clickstream.title_categories, CS.TITLE_CATEGORIES_SQL),
    (clickstream.url_rule_check, CS.URL_RULE_CHECK_SQL),
    (clickstream.first_gap_distribution, CS.FIRST_GAP_DIST_SQL),
    (subscribers.cleaned_bills, SS.CLEANED_BILLS_SQL),
    (subscribers.cleaned_orders, SS.CLEANED_ORDERS_SQL),
    (subscribers.cleaned_status_events, SS.CLEANED_STATUS_EVENTS_SQL),
    (subscribers.cleaned_viewing, SS.CLEANED_VIEWING_SQL),
    (subscribers.cleaned_master, SS.CLEANED_MASTER_SQL),
    (subscribers.order_account_status, SS.ORDER_ACCOUNT_STATUS_SQL),
    (subscribers.blocked_account_viewing, SS.BLOCKED_ACCOUNT_VIEWING_SQL),
    (subscribers.tv_spend_labels, SS.TV_SPEND_LABELS_SQL),
    (subscribers.broadband_spend_labels, SS.BROADBAND_SPEND_LABELS_SQL),
    (subscribers.fee_content_labels, SS.FEE_CONTENT_LABELS_SQL),
    (subscribers.brand_labels, SS.BRAND_LABELS_SQL),
    (subscribers.tv_tenure_labels, SS.TV_TENURE_LABELS_SQL),
    (subscribers.broadband_tenure_labels, SS.BROADBAND_TENURE_LABELS_SQL),
    (subscribers.district_counts, SS.DISTRICT_COUNTS_SQL),
    (subscribers.activity_flags, SS.ACTIVITY_FLAGS_SQL),
    (subscribers.retention_feature_rows, SS.RETENTION_FEATURE_ROWS_SQL),
    (subscribers.retention_training_rows, SS.RETENTION_TRAINING_ROWS_SQL),
    (subscribers.fee_content_rule_rows, SS.FEE_CONTENT_RULE_ROWS_SQL),
    (io.scheduled_tv_spend, SS.TV_SPEND_LABELS_SQL),
    (io.rebuild_cleaned_tables, SS.CLEANED_TABLE_COUNTS_SQL),
    (io.order_documents, SS.ORDER_DOCUMENTS_SQL),
    (streams.metric_cells, SS.METRIC_CELLS_SQL),
    (io.bills_three_months_on, SS.BILLS_THREE_MONTHS_ON_SQL),
    (io.fee_code_counts, SS.FEE_CODE_COUNTS_REFERENCE_SQL),
    (io.replay_order_day, SS.REPLAY_ORDER_DAY_SQL),
    (io.viewing_lookback, SS.VIEWING_LOOKBACK_SQL),
    (io.viewing_tags, SS.VIEWING_TAGS_SQL),
    (clickstream.cleaned_visit_log, CS.CLEANED_VISIT_LOG_SQL),
    (clickstream.visit_log_split, CS.VISIT_LOG_SPLIT_SQL),
    (recommendation.interactions, CS.INTERACTIONS_SQL),
    (recommendation.interaction_ratings, CS.INTERACTION_RATINGS_SQL),
    (recommendation.split_ratings, CS.SPLIT_RATINGS_SQL),
    (recommendation.rule_baskets, CS.RULE_BASKETS_SQL),
    (recommendation.next_visit_pairs, CS.NEXT_VISIT_PAIRS_SQL),
    (recommendation.window_pairs, CS.WINDOW_PAIRS_SQL),
    (models.conversion_rows, CS.CONVERSION_ROWS_SQL),
    (models.capped_rows, CS.CAPPED_ROWS_SQL),
    (models.feature_summary, CS.FEATURE_SUMMARY_SQL),
    (models.visit_count_histogram, CS.VISIT_COUNT_HISTOGRAM_SQL),
    (models.scaled_rows, CS.SCALED_ROWS_SQL),
    (models.feature_correlations, CS.FEATURE_CORRELATIONS_SQL),
    (io.imported_visit_log, CS.IMPORTED_VISIT_LOG_SQL),
    (clickstream.monthly_traffic, CS.MONTHLY_TRAFFIC_SQL),
    (paths.cleaned_path_rows, CS.CLEANED_PATH_ROWS_SQL),
    (paths.user_paths, CS.USER_PATHS_SQL),
    (paths.vectors, CS.PATH_VECTORS_SQL),
    (paths.position_distribution, CS.POSITION_DISTRIBUTION_SQL),
    (clickstream.title_category_variety_distribution, CS.TITLE_CATEGORY_VARIETY_DIST_SQL),
    (io.viewing_week_partitions, SS.VIEWING_WEEK_PARTITIONS_SQL),
    (io.viewing_recent_days, SS.VIEWING_RECENT_DAYS_SQL),
    (streams.parsed_orders, SS.PARSED_ORDERS_SQL),
    (streams.all_time_totals, SS.ALL_TIME_TOTALS_SQL),
    (streams.ten_second_metrics, SS.TEN_SECOND_METRICS_SQL),
    (streams.hourly_totals, SS.HOURLY_TOTALS_SQL),
    (clickstream.visitor_sessions, CS.VISITOR_SESSIONS_SQL),
    (clickstream.source_conversions, CS.SOURCE_CONVERSIONS_SQL),
    (clickstream.weekly_return_cohorts, CS.WEEKLY_RETURN_COHORTS_SQL),
    (subscribers.profile_changes, SS.PROFILE_CHANGES_SQL),
    (subscribers.channel_hour_ratings, SS.CHANNEL_HOUR_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, job, sql, scale):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("job,sql", [(subscribers.bandwidth_labels, SS.BANDWIDTH_LABELS_SQL),
                                     (subscribers.offer_labels, SS.OFFER_LABELS_SQL)],
                         ids=["bandwidth_labels", "offer_labels"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_newest_row_labels_pick_one_tied_row(spark, data_dir, job, sql, scale):
    """Where several rows share the newest time any one of them is right: the
    SQL lists every tied row, the job must return a sub-multiset of them with
    exactly one pick per subscriber and part."""
    from collections import Counter

    from tests.reference import canonical, duckdb_rows

    folder = os.path.join(data_dir, scale)
    df = job(spark, folder)
    got = Counter(canonical([tuple(r) for r in df.collect()], df.columns, df.columns))
    cols, rows = duckdb_rows(folder, sql)
    want = Counter(canonical(rows, cols, df.columns))
    assert not (got - want)
    assert set(p for p, _, _ in want) == set(p for p, _, _ in got)
