"""Exploration of the visit log: headline counts, distributions and shares.

Counts are exact.  Shares are percentages unless a docstring says fraction.
Totals for shares are taken with an unpartitioned window only over results
whose size is bounded by a count (distributions, categories, days), never
over data-sized results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.columns import (
    ARTICLE_CATEGORY,
    CATCH_ALL_CATEGORY,
    SUCCESS_MARKER,
    SUCCESS_TITLE,
    ip_prefix,
    is_success,
    true_or_false,
)
from clickwise.operators.relational import LOAD_COLUMNS, cohort_rows, first_n_per_key


def _all() -> Window:
    """The whole (small, already aggregated) result as one window."""
    return Window.partitionBy()


def _pct(part: Column, total: Column) -> Column:
    return F.lit(100.0) * part / total


def dataset_summary(df: DataFrame, user: str = "userid", url: str = "fullurl",
                    excluded: Sequence[str] = LOAD_COLUMNS) -> DataFrame:
    """Rows, distinct users, distinct URLs (NULL counts as one value) and rows
    that repeat the content of another row.

    Two passes: one grouping-sets aggregate counts the distinct users and
    URLs together, one distinct over the content columns counts repeats.
    """
    spark = df.sparkSession
    keys = df.select(user, url).groupingSets([[user], [url]], user, url).agg(F.grouping(user).alias("_gu"))
    per_kind = keys.groupBy("_gu").count().collect()
    counts = {r["_gu"]: r["count"] for r in per_kind}
    content = [c for c in df.columns if c not in excluded]
    per_row = df.groupBy(*content).count().agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct"))
    totals = per_row.first()
    rows = int(totals["rows"] or 0)
    return spark.createDataFrame([(rows, counts.get(0, 0), counts.get(1, 0), rows - int(totals["distinct"] or 0))],
                                 "rows bigint, users bigint, urls bigint, duplicate_rows bigint")


def traffic_by_period(df: DataFrame, grain: str = "day", ts: str = "timestamp_format") -> DataFrame:
    """Visits and fraction of all visits per day (or month)."""
    period = F.to_date(F.col(ts)) if grain == "day" else F.to_date(F.date_trunc("month", F.col(ts)))
    out = df.groupBy(period.alias(grain)).agg(F.count(F.lit(1)).alias("visits"))
    return out.withColumn("share", F.col("visits") / F.sum("visits").over(_all()))


def per_user_then_count(df: DataFrame, measure: Column, name: str, user: str = "userid") -> DataFrame:
    """Aggregate a measure per user (NULL user as one), then count users per
    value.  Both steps combine map-side."""
    per_user = df.groupBy(user).agg(measure.alias(name))
    return per_user.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("users"))


def clicks_per_user_dist(df: DataFrame, user: str = "userid") -> DataFrame:
    out = per_user_then_count(df, F.count(F.lit(1)), "clicks", user)
    return out.select(
        "clicks", "users",
        _pct(F.col("users"), F.sum("users").over(_all())).alias("user_share"),
        _pct(F.col("clicks") * F.col("users"), F.sum(F.col("clicks") * F.col("users")).over(_all())).alias("click_share"),
    )


def active_days_dist(df: DataFrame, user: str = "userid", day: str = "ymd") -> DataFrame:
    out = per_user_then_count(df, F.count_distinct(day), "days", user)
    return out.select("days", "users", _pct(F.col("users"), F.sum("users").over(_all())).alias("share"))


def daily_click_rate_dist(df: DataFrame, user: str = "userid", day: str = "ymd") -> DataFrame:
    rate = F.try_divide(F.count(F.lit(1)).cast("double"), F.count_distinct(day).cast("double"))
    rate = F.when(F.count_distinct(day) > 0, rate)
    out = per_user_then_count(df, rate, "rate", user)
    return out.select("rate", "users", _pct(F.col("users"), F.sum("users").over(_all())).alias("share"))


def variety_per_user_dist(df: DataFrame, col: str = "fullurlid", user: str = "userid") -> DataFrame:
    out = per_user_then_count(df, F.count_distinct(col), "categories", user)
    return out.select("categories", "users", _pct(F.col("users"), F.sum("users").over(_all())).alias("share"))


def page_clicks(df: DataFrame, url: str = "fullurl") -> DataFrame:
    return df.groupBy(url).agg(F.count(F.lit(1)).alias("visits"))


def page_popularity_dist(df: DataFrame, url: str = "fullurl") -> DataFrame:
    out = page_clicks(df, url).groupBy("visits").agg(F.count(F.lit(1)).alias("pages"))
    return out.select("visits", "pages", _pct(F.col("pages"), F.sum("pages").over(_all())).alias("share"))


def long_tail_pages(df: DataFrame, n: int = 10, url: str = "fullurl") -> DataFrame:
    """Pages with at most ``n`` visits and the rows they account for."""
    tail = F.col("visits") <= n
    out = page_clicks(df, url).agg(
        F.count_if(tail).alias("pages"),
        F.coalesce(F.sum(F.when(tail, F.col("visits"))), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("_all_pages"),
        F.sum("visits").alias("_all_rows"),
    )
    return out.select("pages", "rows", _pct(F.col("pages"), F.col("_all_pages")).alias("page_share"),
                      _pct(F.col("rows"), F.col("_all_rows")).alias("row_share"))


def pair_frequency_dist(df: DataFrame, user: str = "userid", item: str = "fullurl") -> DataFrame:
    """(user, item) pairs by repeat count, with the fraction of all pairs."""
    pairs = df.groupBy(user, item).agg(F.count(F.lit(1)).alias("repeats"))
    out = pairs.groupBy("repeats").agg(F.count(F.lit(1)).alias("pairs"))
    return out.withColumn("fraction", F.col("pairs") / F.sum("pairs").over(_all()))


def category_share(df: DataFrame, col: str = "fullurlid") -> DataFrame:
    out = df.groupBy(col).agg(F.count(F.lit(1)).alias("visits"))
    return out.withColumn("share", _pct(F.col("visits"), F.sum("visits").over(_all())))


def category_tree_share(df: DataFrame, col: str = "fullurlid", prefix_len: int = 3) -> DataFrame:
    """Visits per category family (prefix) and per category, both as shares
    of the grand total, from one ``rollup``."""
    pre = F.substring(F.col(col), 1, prefix_len)
    rolled = (df.select(pre.alias("prefix"), F.col(col).alias(col))
              .rollup("prefix", col)
              .agg(F.count(F.lit(1)).alias("visits"), F.grouping("prefix").alias("_gp"), F.grouping(col).alias("_gc")))
    rolled = rolled.where(F.col("_gp") == 0)
    grand = F.sum(F.when(F.col("_gc") == 1, F.col("visits"))).over(_all())
    return rolled.select("prefix", col, (F.col("_gc") == 1).alias("is_total"), "visits",
                         _pct(F.col("visits"), grand).alias("share"))


def page_type_share(df: DataFrame, category: str = ARTICLE_CATEGORY, url: str = "fullurl") -> DataFrame:
    """Article visits as content (.html), home (/) or list pages."""
    u = F.col(url)
    kind = (F.when(true_or_false(u.endswith(".html")), "content")
            .when(true_or_false(u.endswith("/")), "home").otherwise("list"))
    out = df.where(F.col("fullurlid") == category).groupBy(kind.alias("page_type")).agg(F.count(F.lit(1)).alias("visits"))
    return out.withColumn("share", _pct(F.col("visits"), F.sum("visits").over(_all())))


def url_rule_expression(rules: DataFrame) -> Column:
    """First matching (category, LIKE pattern) rule's tag, else the URL.

    The rule table is configuration, and becomes one CASE expression.
    """
    expr = None
    for r in rules.orderBy("rule_no").collect():
        cond = (F.col("fullurlid") == F.lit(r["fullurlid"])) & F.col("fullurl").like(r["pattern"])
        expr = F.when(cond, F.lit(r["tag"])) if expr is None else expr.when(cond, F.lit(r["tag"]))
    return F.col("fullurl") if expr is None else expr.otherwise(F.col("fullurl"))


def url_rule_audit(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct (category, rule tag); unmatched URLs surface as themselves."""
    return df.select("fullurlid", url_rule_expression(rules).alias("tag")).distinct()


def category_pairs(df: DataFrame, a: str = "pagetitlecategoryid", b: str = "pagetitlecategoryname",
                   skip_value: str = "0") -> DataFrame:
    """Distinct (id, name) pairs and the number of names per id."""
    pairs = df.select(a, b).distinct().where(F.col(b).isNull() | (F.col(b) != skip_value))
    per_id = pairs.groupBy(F.col(a).alias("_id")).agg(F.count(F.lit(1)).alias("names_per_id"))
    return pairs.join(per_id, F.col(a).eqNullSafe(F.col("_id"))).select(a, b, "names_per_id")


def conversion_marker_audit(df: DataFrame) -> DataFrame:
    """Titles of URLs with the success marker, and URLs with the success title
    but no marker."""
    marked = true_or_false(F.col("fullurl").contains(SUCCESS_MARKER))
    titled = true_or_false(F.col("pagetitle").contains(SUCCESS_TITLE))
    a = df.where(marked).groupBy(F.col("pagetitle").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    b = df.where(titled & ~marked).groupBy(F.col("fullurl").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return (a.select(F.lit("marker_title").alias("kind"), "value", "rows")
            .unionByName(b.select(F.lit("title_no_marker").alias("kind"), "value", "rows")))


def converting_cohort(df: DataFrame) -> DataFrame:
    return cohort_rows(df, is_success())


def cohort_category_mix(df: DataFrame) -> DataFrame:
    return category_share(converting_cohort(df))


def cohort_reach(df: DataFrame, keywords: Sequence[str] = ("/ask/question_", "/info/")) -> DataFrame:
    """Share of converting users who ever visited a URL with a keyword."""
    hit = F.lit(False)
    for k in keywords:
        hit = hit | true_or_false(F.col("fullurl").contains(k))
    per_user = (df.where(F.col("userid").isNotNull())
                .groupBy("userid").agg(F.bool_or(is_success()).alias("_conv"), F.bool_or(hit).alias("_reach")))
    out = per_user.agg(F.count_if("_conv").alias("converting_users"),
                       F.count_if(F.col("_conv") & F.col("_reach")).alias("reached_users"))
    return out.withColumn("share", F.when(F.col("converting_users") > 0,
                                          _pct(F.col("reached_users"), F.col("converting_users"))))


def conversion_rate(df: DataFrame) -> DataFrame:
    """Success pages within the catch-all category, and converting users
    among all users, from one pass of per-user flags."""
    in_cat = F.col("fullurlid") == CATCH_ALL_CATEGORY
    per_user = df.groupBy("userid").agg(
        F.count_if(in_cat & true_or_false(F.col("fullurl").contains(SUCCESS_MARKER))).alias("_s"),
        F.count_if(in_cat).alias("_c"),
        F.bool_or(is_success()).alias("_conv"),
    )
    out = per_user.agg(
        F.sum("_s").alias("success_rows"), F.sum("_c").alias("category_rows"),
        F.count_if(F.col("userid").isNotNull() & F.col("_conv")).alias("converting_users"),
        F.count_if(F.col("userid").isNotNull()).alias("users"),
    )
    return out.select(
        F.col("success_rows").cast("bigint").alias("success_rows"), F.col("category_rows").cast("bigint").alias("category_rows"),
        F.when(F.col("category_rows") > 0, _pct(F.col("success_rows"), F.col("category_rows"))).alias("row_share"),
        "converting_users", "users",
        F.when(F.col("users") > 0, _pct(F.col("converting_users"), F.col("users"))).alias("user_share"),
    )


def first_gap_dist(df: DataFrame, max_minutes: int = 30, user: str = "userid", ts: str = "timestamp_format") -> DataFrame:
    """Seconds between each user's first two visits, by minute: cumulative
    share within m minutes and the share in [m, m+1) minutes."""
    first_two = first_n_per_key(df.where(F.col(user).isNotNull()).select(user, ts), user, [F.col(ts)], 2)
    gaps = (first_two.groupBy(user)
            .agg(F.count(F.lit(1)).alias("_n"),
                 ((F.unix_micros(F.max(ts)) - F.unix_micros(F.min(ts))) / 1e6).alias("gap"))
            .where((F.col("_n") == 2) & (F.col("gap") > 0)))
    aggs = [F.count(F.lit(1)).alias("_total")]
    for m in range(1, max_minutes + 1):
        aggs.append(F.count_if(F.col("gap") <= 60 * m).alias(f"w{m}"))
        aggs.append(F.count_if((F.col("gap") >= 60 * m) & (F.col("gap") < 60 * (m + 1))).alias(f"b{m}"))
    wide = gaps.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("minutes"), F.col(f"w{m}").alias("within"),
                                        F.col(f"b{m}").alias("_bin")) for m in range(1, max_minutes + 1)]))
    out = wide.select("_total", rows.alias("r")).select("r.*", "_total")
    return out.select(
        "minutes", "within",
        F.when(F.col("_total") > 0, _pct(F.col("within"), F.col("_total"))).alias("cum_share"),
        F.when(F.col("_total") > 0, _pct(F.col("_bin"), F.col("_total"))).alias("bin_share"),
    )


def ip_prefix_counts(df: DataFrame, parts: int = 2) -> DataFrame:
    return (df.groupBy(ip_prefix("realip", parts).alias("prefix"))
            .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("userid").alias("users")))


def job_status_by_day(log: DataFrame, start: str, end: str, ts: str = "trigger_time", code: str = "handle_code") -> DataFrame:
    """Runs per day in [start, end]: total, running (0), succeeded (200) and
    failed (the rest), plus one overall row with day NULL (a ``rollup``)."""
    rows = log.where(F.col(ts).between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))
    out = rows.rollup(F.to_date(ts).alias("day")).agg(
        F.count(code).alias("total"),
        F.count_if(F.col(code) == 0).alias("running"),
        F.count_if(F.col(code) == 200).alias("succeeded"),
    )
    return out.select("day", "total", "running", "succeeded",
                      (F.col("total") - F.col("running") - F.col("succeeded")).alias("failed"))
