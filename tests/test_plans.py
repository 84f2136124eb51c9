"""Physical plans of data-sized queries: no Python row UDFs, no exchange to
a single partition, and filters and projections reaching the scan."""

from __future__ import annotations

import os

import pytest

from clickwise.operators import classify, relational
from clickwise.plans import clickstream, recommendation, subscribers

DATA_SIZED = [
    clickstream.first_visits_per_user, clickstream.first_visit_per_page, clickstream.frequent_user_visits,
    clickstream.visits_per_page, clickstream.converting_user_rows, clickstream.paged_urls_restored,
    clickstream.url_variants, subscribers.cleaned_viewing, subscribers.tv_spend_labels,
    recommendation.window_pairs,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", DATA_SIZED, ids=[j.__name__ for j in DATA_SIZED])
def test_no_python_udf_or_single_partition(spark, small, job):
    plan = physical_plan(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_top_n_per_user_limits_before_the_shuffle(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(clickstream.first_visits_per_user(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = physical_plan(clickstream.marriage_article_visits(spark, small))
    assert "PushedFilters: [IsNotNull(fullurlid), IsNotNull(fullurl), EqualTo(fullurlid,107001)" in plan
    plan = physical_plan(clickstream.visits_per_page(spark, small))
    assert "ReadSchema: struct<fullurl:string>" in plan
    assert os.path.isdir(small)


def test_visits_of_frequent_users_are_not_sorted(spark):
    visits = spark.range(9).selectExpr("id % 3 AS userid", "id")
    plan = physical_plan(relational.keep_frequent(visits, "userid", 2))
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def made_up_visits(spark):
    return spark.range(9).selectExpr("string(id % 3) AS userid", "timestamp_seconds(id) AS timestamp_format",
                                     "string(id) AS fullurl", "string(-id) AS pagetitle")


def test_conversion_features_do_not_sort_visits(spark):
    plan = physical_plan(classify.conversion_features(made_up_visits(spark)))
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_conversion_features_shuffle_no_page_texts(spark):
    plan = physical_plan(classify.conversion_features(made_up_visits(spark)))
    keys = [line for line in plan.splitlines() if "keys=" in line]
    assert keys and not [line for line in keys if "fullurl" in line or "pagetitle" in line]
