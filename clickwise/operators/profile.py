"""Subscriber profile labels.

A label family is an ordered list of rules ``(label, predicate, literal)``:
the first true SQL predicate gives the label, a literal rule yields its text
and a non-literal one the value of the column its label names.  The rules
come from a rule table (one row per rule) and are folded into one CASE
expression, so every family runs as plain JVM-side Spark SQL.

Every family returns ``(phone_no, label, parent_label)`` from cleaned input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.cleaning import effective_at
from clickwise.operators.relational import latest_one, latest_rows

# Family names (parent labels) in the order the profile view shows them.
FEE_CONTENT = "消费内容"
TV_SPEND = "电视消费水平"
BROADBAND_SPEND = "宽带消费水平"
TV_TENURE = "电视入网程度"
BROADBAND_TENURE = "宽带入网程度"
OFFERS = "销售品名称"
BRAND = "业务品牌"
BANDWIDTH = "宽带产品带宽"
RETENTION = "用户是否挽留"
FAMILY_ORDER = (FEE_CONTENT, TV_SPEND, BROADBAND_SPEND, TV_TENURE, BROADBAND_TENURE, OFFERS, BRAND, BANDWIDTH, RETENTION)

BROADBAND_BRAND = "珠江宽频"
TV_MARK = "电视"

# The project's default label rules: (family, position, label, predicate, literal).
DEFAULT_LABEL_RULES = [
    (FEE_CONTENT, 1, "直播", "fee_code in ('0J','0B','0Y')", True),
    (FEE_CONTENT, 2, "应用", "fee_code = '0X'", True),
    (FEE_CONTENT, 3, "付费频道", "fee_code = '0T'", True),
    (FEE_CONTENT, 4, "宽带", "fee_code in ('0W','0L','0Z','0K')", True),
    (FEE_CONTENT, 5, "点播", "fee_code = '0D'", True),
    (FEE_CONTENT, 6, "回看", "fee_code = '0H'", True),
    (FEE_CONTENT, 7, "有线电视收视费", "fee_code = '0U'", True),
    (TV_SPEND, 1, "电视超低消费", "fee_per_month > -26.5 and fee_per_month < 26.5", True),
    (TV_SPEND, 2, "电视低消费", "fee_per_month >= 26.5 and fee_per_month < 46.5", True),
    (TV_SPEND, 3, "电视中等消费", "fee_per_month >= 46.5 and fee_per_month < 66.5", True),
    (TV_SPEND, 4, "电视高消费", "fee_per_month >= 66.5", True),
    (BROADBAND_SPEND, 1, "宽带低消费", "fee_per_month <= 25", True),
    (BROADBAND_SPEND, 2, "宽带中消费", "fee_per_month > 25 and fee_per_month <= 45", True),
    (BROADBAND_SPEND, 3, "宽带高消费", "fee_per_month > 45", True),
    (BANDWIDTH, 1, "prodname", "prodname = prodname", False),
    (RETENTION, 1, "挽留用户", "label = 1", True),
    (RETENTION, 2, "非挽留用户", "label = 0", True),
    (OFFERS, 1, "offername", "offername = offername", False),
    (BRAND, 1, "互动电视", "sm_name = '互动电视'", True),
    (BRAND, 2, "数字电视", "sm_name = '数字电视'", True),
    (BRAND, 3, "甜果电视", "sm_name = '甜果电视'", True),
    (BRAND, 4, "珠江宽频", "sm_name = '珠江宽频'", True),
    (TV_TENURE, 1, "老用户", "T > 8", True),
    (TV_TENURE, 2, "中等用户", "T > 4 and T <= 8", True),
    (TV_TENURE, 3, "新用户", "T <= 4", True),
    (BROADBAND_TENURE, 1, "老用户", "T > 6", True),
    (BROADBAND_TENURE, 2, "中等用户", "T > 2 and T <= 6", True),
    (BROADBAND_TENURE, 3, "新用户", "T <= 2", True),
]

# The scheduler's preset: the same families with other cuts for broadband
# spend (20 / 50), TV tenure (3 / 6) and broadband tenure (2 / 4).
SCHEDULER_LABEL_RULES = [r for r in DEFAULT_LABEL_RULES if r[0] not in (BROADBAND_SPEND, TV_TENURE, BROADBAND_TENURE)] + [
    (BROADBAND_SPEND, 1, "宽带低消费", "fee_per_month <= 20", True),
    (BROADBAND_SPEND, 2, "宽带中消费", "fee_per_month > 20 and fee_per_month <= 50", True),
    (BROADBAND_SPEND, 3, "宽带高消费", "fee_per_month > 50", True),
    (TV_TENURE, 1, "老用户", "T > 6", True),
    (TV_TENURE, 2, "中等用户", "T > 3 and T <= 6", True),
    (TV_TENURE, 3, "新用户", "T <= 3", True),
    (BROADBAND_TENURE, 1, "老用户", "T > 4", True),
    (BROADBAND_TENURE, 2, "中等用户", "T > 2 and T <= 4", True),
    (BROADBAND_TENURE, 3, "新用户", "T <= 2", True),
]

RULE_SCHEMA = "family string, position int, label string, rule string, literal boolean"


def default_rules(spark: SparkSession, preset: str = "project") -> DataFrame:
    """The built-in rule table: the project's cuts or the scheduler's."""
    rows = SCHEDULER_LABEL_RULES if preset == "scheduler" else DEFAULT_LABEL_RULES
    return spark.createDataFrame(rows, RULE_SCHEMA)


def family_rules(rules: DataFrame, family: str) -> list[tuple[str, str, bool]]:
    """The family's (label, predicate, literal) rules in position order.
    They are configuration, and become one expression."""
    rows = rules.where(F.col("family") == family).orderBy("position").select("label", "rule", "literal").collect()
    if not rows:
        raise KeyError(f"no label rules for family {family!r}")
    return [(r["label"], r["rule"], bool(r["literal"])) for r in rows]


def rule_expression(rules: Sequence[tuple[str, str, bool]]) -> Column:
    """The first true predicate's label; no true predicate gives NULL."""
    expr = None
    for label, predicate, literal in rules:
        value = F.lit(label) if literal else F.col(label).cast("string")
        expr = F.when(F.expr(predicate), value) if expr is None else expr.when(F.expr(predicate), value)
    return expr


def apply_rules(df: DataFrame, family: str, rules: DataFrame, key: str = "phone_no") -> DataFrame:
    """Label every input row by the family's ordered rules."""
    expr = rule_expression(family_rules(rules, family))
    return df.select(F.col(key).alias("phone_no"), expr.alias("label"), F.lit(family).alias("parent_label"))


def _rules_or_default(df: DataFrame, rules: DataFrame | None) -> DataFrame:
    return rules if rules is not None else default_rules(df.sparkSession)


def label_fee_content(bills: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Distinct services each subscriber is billed for, from fee codes."""
    return apply_rules(bills, FEE_CONTENT, _rules_or_default(bills, rules)).distinct()


def monthly_net_fee(bills: DataFrame, months: int = 3) -> DataFrame:
    """Per subscriber: sum(due - discount) / months, exact in decimal."""
    net = F.coalesce(F.col("should_pay"), F.lit(0)) - F.coalesce(F.col("favour_fee"), F.lit(0))
    return bills.groupBy("phone_no").agg((F.sum(net) / F.lit(months)).alias("fee_per_month"))


def label_tv_spend(bills: DataFrame, rules: DataFrame | None = None, months: int = 3) -> DataFrame:
    tv = bills.where(F.col("sm_name").contains(TV_MARK))
    return apply_rules(monthly_net_fee(tv, months), TV_SPEND, _rules_or_default(bills, rules))


def label_broadband_spend(bills: DataFrame, rules: DataFrame | None = None, months: int = 3) -> DataFrame:
    bb = bills.where(F.col("sm_name") == BROADBAND_BRAND)
    return apply_rules(monthly_net_fee(bb, months), BROADBAND_SPEND, _rules_or_default(bills, rules))


def label_bandwidth(orders: DataFrame, as_of: str, rules: DataFrame | None = None,
                    newest: Callable[[DataFrame, str, str], DataFrame] = latest_one) -> DataFrame:
    """The product of each subscriber's newest effective order (any brand),
    emitted only when that order is broadband.  ``newest`` picks one of tied
    orders; pass ``latest_rows`` to keep them all."""
    orders_now = newest(effective_at(orders, as_of), "phone_no", "optdate")
    return apply_rules(orders_now.where(F.col("sm_name") == BROADBAND_BRAND), BANDWIDTH, _rules_or_default(orders, rules))


def label_offers(orders: DataFrame, as_of: str, rules: DataFrame | None = None,
                 newest: Callable[[DataFrame, str, str], DataFrame] = latest_one) -> DataFrame:
    """Newest main TV offer, every add-on TV offer and the newest broadband
    offer in effect, repeats kept.  ``newest`` is as in ``label_bandwidth``."""
    base = effective_at(orders, as_of).where((F.col("cost") > 0) & ~F.col("offername").contains("空包"))
    tv = base.where(F.col("sm_name").contains(TV_MARK) & (F.col("mode_time") == "Y") & (F.col("prodstatus") == "YY"))
    main = newest(tv.where(F.col("offertype") == 0), "phone_no", "optdate")
    addon = tv.where(F.col("offertype") == 1)
    broadband = newest(base.where(F.col("sm_name").contains(BROADBAND_BRAND)), "phone_no", "optdate")
    r = _rules_or_default(orders, rules)
    return apply_rules(main, OFFERS, r).unionByName(apply_rules(addon, OFFERS, r)).unionByName(apply_rules(broadband, OFFERS, r))


def label_brand(master: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    return apply_rules(master, BRAND, _rules_or_default(master, rules))


def tenure_years(master: DataFrame, as_of: str) -> DataFrame:
    """T = greatest (days from open date to as_of date) / 365 per subscriber."""
    days = F.datediff(F.to_date(F.lit(as_of).cast("timestamp")), F.to_date("open_time"))
    return master.groupBy("phone_no").agg((F.max(days) / F.lit(365)).alias("T"))


def label_tv_tenure(master: DataFrame, as_of: str, rules: DataFrame | None = None) -> DataFrame:
    tv = master.where(F.col("sm_name").contains(TV_MARK) & F.col("open_time").isNotNull())
    return apply_rules(tenure_years(tv, as_of), TV_TENURE, _rules_or_default(master, rules))


def label_broadband_tenure(master: DataFrame, as_of: str, rules: DataFrame | None = None) -> DataFrame:
    bb = master.where((F.col("sm_name") == BROADBAND_BRAND) & (F.col("sm_code") == "b0")
                      & F.col("force").contains("宽带生效"))
    return apply_rules(tenure_years(bb, as_of), BROADBAND_TENURE, _rules_or_default(master, rules))


def dated_labels(master: DataFrame, orders: DataFrame, as_of: str, rules: DataFrame | None = None) -> DataFrame:
    """The distinct labels that depend on the date: bandwidth, offers and tenure.  Tied newest orders all count."""
    parts = [label_bandwidth(orders, as_of, rules, latest_rows), label_offers(orders, as_of, rules, latest_rows),
             label_tv_tenure(master, as_of, rules), label_broadband_tenure(master, as_of, rules)]
    return reduce(DataFrame.unionByName, parts).where(F.col("label").isNotNull()).select(
        "phone_no", "parent_label", "label").distinct()


def label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Labels held on one of two dates only, as 'gained' or 'lost'."""
    both = before.withColumn("_then", F.lit(True)).unionByName(after.withColumn("_then", F.lit(False)))
    held = both.groupBy(*before.columns).agg(F.bool_or("_then").alias("_before"), F.bool_and("_then").alias("_gone"))
    once = held.where(F.col("_before") == F.col("_gone"))
    return once.select(*before.columns, F.when(F.col("_gone"), "lost").otherwise("gained").alias("change"))


def label_retention(scores: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Retention predictions (label 1 stays, 0 leaves) as profile labels."""
    return apply_rules(scores, RETENTION, _rules_or_default(scores, rules))


def build_profile(bills: DataFrame, master: DataFrame, orders: DataFrame, as_of: str,
                  rules: DataFrame | None = None) -> DataFrame:
    """All rule families from cleaned tables as one lazy union (repeats and
    NULL labels kept)."""
    parts = [
        label_fee_content(bills, rules), label_tv_spend(bills, rules), label_broadband_spend(bills, rules),
        label_bandwidth(orders, as_of, rules), label_offers(orders, as_of, rules), label_brand(master, rules),
        label_tv_tenure(master, as_of, rules), label_broadband_tenure(master, as_of, rules),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_view(profile: DataFrame, families: Sequence[str] = FAMILY_ORDER, shown: int = 6) -> DataFrame:
    """Per subscriber: the first ``shown`` families mapped to sorted label
    arrays (empty when none), and whether any profile row exists."""
    fams = list(families)[:shown]
    per = profile.groupBy("phone_no").agg(
        *[F.sort_array(F.collect_list(F.when(F.col("parent_label") == f, F.col("label")))).alias(f"_f{i}")
          for i, f in enumerate(fams)],
        (F.count(F.lit(1)) > 0).alias("has_labels"),
    )
    entries = F.map_from_arrays(F.array(*[F.lit(f) for f in fams]), F.array(*[F.col(f"_f{i}") for i in range(len(fams))]))
    return per.select("phone_no", entries.alias("labels"), "has_labels")


def label_stats(profile: DataFrame) -> DataFrame:
    """Rows per (family, label) and per family, from one grouping-sets pass."""
    out = profile.groupingSets([["parent_label", "label"], ["parent_label"]], "parent_label", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping("label").alias("_gl"))
    return out.select("parent_label", "label", (F.col("_gl") == 1).alias("is_total"), "rows")


# District keywords tested in order; the label drops a trailing 区.
DISTRICTS = ("天河区", "海珠区", "增城", "花都", "黄埔", "越秀", "南沙", "荔湾", "白云", "从化", "番禺", "萝岗")
OTHER_AREA = "其他"


def area_counts(master: DataFrame, districts: Sequence[str] = DISTRICTS) -> DataFrame:
    """Distinct subscribers per district of their installation address."""
    expr = None
    for d in districts:
        name = d[:-1] if d.endswith("区") else d
        cond = F.col("addressoj").contains(d)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    area = expr.otherwise(F.lit(OTHER_AREA))
    pairs = master.select("phone_no", area.alias("area")).distinct()
    return pairs.groupBy("area").agg(F.count("phone_no").alias("subscribers"))


# Offer names that are not a genuine purchase.
NON_GENUINE_OFFERS = ("废", "赠送", "免费体验", "提速", "提价", "转网优惠", "测试", "虚拟", "空包")
ACTIVE_VIEWING_MS = 18_936_000


def active_flag(master: DataFrame, viewing: DataFrame, orders: DataFrame, as_of: str,
                months: int = 1, min_ms: int = ACTIVE_VIEWING_MS) -> DataFrame:
    """1 when a subscriber watched more than ``min_ms`` since as_of minus
    ``months`` and has a normal-status genuine non-broadband offer order."""
    since = F.add_months(F.lit(as_of).cast("timestamp"), -months).cast("timestamp")
    watched = (viewing.where(F.col("origin_time") >= since).groupBy("phone_no")
               .agg(F.sum("duration").alias("_ms")).where(F.col("_ms") > min_ms).select("phone_no"))
    genuine = (orders.where((F.col("run_name") == "正常") & F.col("offername").isNotNull()
                            & ~F.col("offername").isin(*NON_GENUINE_OFFERS) & ~F.col("offername").contains("宽带"))
               .select("phone_no").distinct())
    both = watched.join(genuine, "phone_no", "left_semi").withColumn("_a", F.lit(1))
    subs = master.select("phone_no").distinct()
    return subs.join(both, "phone_no", "left").select("phone_no", F.coalesce("_a", F.lit(0)).cast("int").alias("active"))


def retention_features(bills: DataFrame, events: DataFrame, viewing: DataFrame, as_of: str, months: int = 3) -> DataFrame:
    """Monthly non-broadband spend, account age in years and mean hours per
    viewing; subscribers present in all three inputs."""
    consume = (bills.where(~F.col("sm_name").contains(BROADBAND_BRAND)).groupBy("phone_no")
               .agg((F.sum("should_pay").cast("double") / months).alias("consume")))
    as_of_day = F.to_date(F.lit(as_of).cast("timestamp")).cast("timestamp")
    join_time = events.groupBy("phone_no").agg(
        (F.max(F.months_between(as_of_day, F.col("run_time"), roundOff=True)) / 12).alias("join_time"))
    duration = viewing.groupBy("phone_no").agg(
        (F.sum("duration").cast("double") / 3_600_000 / F.count(F.lit(1))).alias("count_duration"))
    return consume.join(join_time, "phone_no").join(duration, "phone_no").select(
        "phone_no", "consume", "join_time", "count_duration")


LEAVER_STATUSES = ("主动销户", "主动暂停")


def retention_training_set(features: DataFrame, master: DataFrame, active: DataFrame) -> DataFrame:
    """Leavers get 0 and active stayers 1; 0 wins when both apply."""
    leavers = master.where(F.col("run_name").isin(*LEAVER_STATUSES)).select("phone_no").distinct().withColumn("_l", F.lit(1))
    stayers = active.where(F.col("active") == 1).select("phone_no").distinct().withColumn("_s", F.lit(1))
    out = features.join(leavers, "phone_no", "left").join(stayers, "phone_no", "left")
    out = out.where(F.col("_l").isNotNull() | F.col("_s").isNotNull())
    return out.select("phone_no", "consume", "join_time", "count_duration",
                      F.when(F.col("_l").isNotNull(), 0.0).otherwise(1.0).alias("label"))
