"""Association-rule recommendation: baskets, frequent itemsets, rules, the
rule recommender, holdouts and ranking metrics.

Rules are formed from the itemsets with joins, so one mining run at the lowest
thresholds serves every (support, confidence) cell of a grid by filtering.
Matching rules to users is an equi-join on antecedent items plus a count, never a collected rule list.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.itemsets import frequent_sets
from clickwise.operators.relational import first_n_per_key


def baskets(df: DataFrame, key: str = "userid", item: str = "fullurl", min_size: int = 2) -> DataFrame:
    """Sorted distinct items per key, keeping baskets of ``min_size`` or more."""
    out = df.where(F.col(key).isNotNull() & F.col(item).isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_set(item)).alias("items"))
    return out.where(F.size("items") >= min_size)


# Baskets that an itemset needs at the very least, whatever the relative support.
MIN_BASKETS = 3


def needed_baskets(n_baskets: int, min_support: float) -> int:
    """Baskets that must contain an itemset for it to be frequent."""
    return max(MIN_BASKETS, math.ceil(min_support * n_baskets))


def frequent_itemsets(basket_df: DataFrame, min_support: float, items: str = "items") -> DataFrame:
    """Every itemset that at least ``max(3, min_support * N)`` of the N
    baskets contain, with its basket count; items sorted ascending.

    A support that only one or two baskets reach would list every subset of a
    large basket, which is why three are the least; ``closed_sets`` has no
    such limit.  The itemsets are mined once and checkpointed, so later
    thresholds filter them without mining again."""
    least = needed_baskets(basket_df.count(), min_support)
    return frequent_sets(basket_df, least, items).checkpoint()


def rules_from_itemsets(itemsets: DataFrame) -> DataFrame:
    """Rules S - {c} -> {c} for every frequent S of two or more items, with
    confidence = freq(S) / freq(S - {c}) and the itemset count ``freq``."""
    big = itemsets.where(F.size("items") >= 2)
    split = big.select(F.col("items").alias("_s"), F.col("freq"), F.explode("items").alias("_c"))
    split = split.select("_s", "freq", "_c", F.array_remove("_s", F.col("_c")).alias("antecedent"))
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_afreq"))
    return split.join(ante, "antecedent").select(
        "antecedent", F.array("_c").alias("consequent"), (F.col("freq") / F.col("_afreq")).alias("confidence"), "freq")


def filter_rules(rules: DataFrame, n_baskets: int, min_support: float, min_confidence: float) -> DataFrame:
    """Rules whose itemset is frequent at ``min_support`` and whose confidence
    reaches ``min_confidence``."""
    return rules.where((F.col("freq") >= F.lit(needed_baskets(n_baskets, min_support))) & (F.col("confidence") >= min_confidence))


def association_rules(basket_df: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules with a one-item consequent from freshly mined itemsets."""
    n = basket_df.count()
    rules = rules_from_itemsets(frequent_itemsets(basket_df, min_support))
    return filter_rules(rules, n, min_support, min_confidence).select("antecedent", "consequent", "confidence")


def top_rules(rules: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` rules with the highest confidence, ranked 1..n."""
    w = Window.orderBy(F.col("confidence").desc(), F.col("antecedent"), F.col("consequent"))
    top = rules.orderBy(F.col("confidence").desc(), F.col("antecedent"), F.col("consequent")).limit(k)
    return top.select("antecedent", "consequent", "confidence", F.row_number().over(w).cast("int").alias("rank"))


def firing_rules(history: DataFrame, rules: DataFrame, user: str = "userid", item: str = "fullurl",
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """(user, rule) pairs whose antecedent lies within the user's items.

    A rule is first tried on the users of its rarest item only, so a popular
    page does not meet all of its rules.  The other items of these few pairs
    are then looked up in the history.  ``group_cols`` are rule attributes (for
    example a grid cell) carried along, so one pass serves several rule sets.
    """
    h = history.select(F.col(user).alias("_u"), F.col(item).alias("_a")).distinct()
    rule = [*group_cols, "antecedent", "_item_c", "confidence", "antecedent_size"]
    listed = rules.select(*group_cols, "antecedent", F.col("consequent")[0].alias("_item_c"), "confidence",
                          F.size("antecedent").alias("antecedent_size"))
    users_of = h.groupBy("_a").agg(F.count(F.lit(1)).alias("_n"))
    rarest = (listed.select("*", F.explode("antecedent").alias("_a")).join(users_of, "_a", "left")
              .groupBy(*rule).agg(F.min(F.struct(F.coalesce("_n", F.lit(0)), "_a")).getField("_a").alias("_a")))
    tried = h.join(rarest, "_a")
    single = F.col("antecedent_size") == 1
    others = tried.where(~single).withColumn("_a", F.explode(F.array_except("antecedent", F.array("_a"))))
    whole = (others.join(h, ["_u", "_a"]).groupBy("_u", *rule).agg(F.count(F.lit(1)).alias("_m"))
             .where(F.col("_m") == F.col("antecedent_size") - 1))
    return tried.where(single).select("_u", *rule).unionByName(whole.drop("_m"))


def recommend_by_rules(history: DataFrame, rules: DataFrame, k: int | None = 10, user: str = "userid",
                       item: str = "fullurl", exclude_seen: bool = True, group_cols: Sequence[str] = ()) -> DataFrame:
    """Top ``k`` items per user from the firing rules.

    Each item keeps its best firing rule (longest antecedent, then highest
    confidence); items rank by that, then by item ascending.  Returns
    ``(user, rank, item, confidence, antecedent_size)``.
    """
    fired = firing_rules(history, rules, user, item, group_cols)
    if exclude_seen:
        seen = history.select(F.col(user).alias("_u"), F.col(item).alias("_item_c")).distinct()
        fired = fired.join(seen, ["_u", "_item_c"], "left_anti")
    best = fired.groupBy(*group_cols, "_u", "_item_c").agg(
        F.max(F.struct("antecedent_size", "confidence")).alias("_b"))
    best = best.select(*group_cols, "_u", "_item_c", F.col("_b.antecedent_size").alias("antecedent_size"),
                       F.col("_b.confidence").alias("confidence"))
    w = Window.partitionBy(*group_cols, "_u").orderBy(F.col("antecedent_size").desc(), F.col("confidence").desc(),
                                                      F.col("_item_c"))
    ranked = best.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(*group_cols, F.col("_u").alias(user), "rank", F.col("_item_c").alias(item), "confidence",
                         F.col("antecedent_size").cast("int").alias("antecedent_size"))


def match_rules(requests: DataFrame, rules: DataFrame, user: str = "userid", item: str = "fullurl") -> DataFrame:
    """Every firing rule's unseen consequent per request, by confidence
    descending then item; a consequent reached by several rules repeats."""
    fired = firing_rules(requests, rules, user, item)
    seen = requests.select(F.col(user).alias("_u"), F.col(item).alias("_item_c")).distinct()
    fired = fired.join(seen, ["_u", "_item_c"], "left_anti")
    w = Window.partitionBy("_u").orderBy(F.col("confidence").desc(), F.col("_item_c"), F.col("antecedent"))
    return fired.select(F.col("_u").alias(user), F.row_number().over(w).cast("int").alias("position"),
                        F.col("_item_c").alias(item), "confidence")


# --- holdouts ----------------------------------------------------------------


def next_visit_holdout(visits: DataFrame, minutes: float = 6, user: str = "userid", item: str = "fullurl",
                       ts: str = "timestamp_format") -> DataFrame:
    """Each user's first item, and the next one when it follows in under
    ``minutes``; users whose two earliest visits share a time are dropped."""
    two = first_n_per_key(visits.where(F.col(user).isNotNull()), user, [F.col(ts), F.col(item)], 2, seq_col="_seq")
    per = two.groupBy(user).agg(
        F.max(F.when(F.col("_seq") == 1, F.struct(ts, item))).alias("_a"),
        F.max(F.when(F.col("_seq") == 2, F.struct(ts, item))).alias("_b"))
    gap = F.unix_micros(F.col(f"_b.{ts}")) - F.unix_micros(F.col(f"_a.{ts}"))
    per = per.where(F.col("_b").isNull() | (gap > 0))
    return per.select(user, F.col(f"_a.{item}").alias("first_url"),
                      F.when(gap < int(minutes * 60 * 1_000_000), F.col(f"_b.{item}")).alias("next_url"))


def window_holdout(visits: DataFrame, minutes: float = 7, user: str = "userid", item: str = "fullurl",
                   ts: str = "timestamp_format", inclusive: bool = True, include_seed: bool = False) -> DataFrame:
    """Each user's first item as input, and the other items visited within
    ``minutes`` of it as truth (possibly empty)."""
    v = visits.where(F.col(user).isNotNull())
    first = v.groupBy(user).agg(F.min(F.struct(ts, item)).alias("_f"))
    first = first.select(user, F.col(f"_f.{ts}").alias("_t0"), F.col(f"_f.{item}").alias("_i0"))
    limit = F.col("_t0") + F.make_dt_interval(secs=F.lit(float(minutes * 60)))
    within = (F.col(ts) <= limit) if inclusive else (F.col(ts) < limit)
    near = v.join(first, user).where(within)
    if not include_seed:
        near = near.where(F.col(item) != F.col("_i0"))
    truth = near.groupBy(user).agg(F.sort_array(F.collect_set(item)).alias("urls_out"))
    out = first.join(truth, user, "left")
    return out.select(user, F.array("_i0").alias("urls_in"),
                      F.coalesce("urls_out", F.array().cast("array<string>")).alias("urls_out"))


# --- metrics -----------------------------------------------------------------


def ranking_metrics(users: DataFrame, recs: DataFrame, actual: DataFrame, ks: Sequence[int],
                    user: str = "userid", item: str = "fullurl", rank: str = "rank",
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Mean precision, recall and F1 over ``users`` for each k, on sets.

    Per user: hits = |top-k ∩ actual|, precision = hits / |top-k|, recall =
    hits / |actual|, F1 = 2PR / (P + R), each 0 when there are no hits, so a
    user without recommendations adds zeros: sums run over users with
    recommendations and means divide by the user count.  ``group_cols`` are
    attributes of the recommendations (for example a grid cell); a group
    without any recommendation has no row.  Everything is aggregated per user;
    no per-user list is collected.
    """
    spark = users.sparkSession
    u = users.select(user).distinct()
    n_users = u.count()
    a = actual.select(user, item).distinct()
    n_act = a.groupBy(user).agg(F.count(F.lit(1)).alias("_na"))
    flagged = recs.select(*group_cols, user, item, rank).join(a.withColumn("_hit", F.lit(1)), [user, item], "left")
    per_rec = flagged.groupBy(*group_cols, user).agg(
        *[F.count_if(F.col(rank) <= k).alias(f"_nr{k}") for k in ks],
        *[F.count_if((F.col(rank) <= k) & F.col("_hit").isNotNull()).alias(f"_h{k}") for k in ks])
    per_rec = per_rec.join(u, user, "left_semi").join(n_act, user, "left")
    rows = []
    for k in ks:
        h = F.col(f"_h{k}")
        p = F.when(h > 0, h / F.col(f"_nr{k}")).otherwise(0.0)
        r = F.when(h > 0, h / F.col("_na")).otherwise(0.0)
        rows.append(F.struct(F.lit(k).alias("k"), p.alias("p"), r.alias("r")))
    per_k = per_rec.select(*group_cols, user, F.explode(F.array(*rows)).alias("_m")).select(
        *group_cols, user, "_m.k", "_m.p", "_m.r")
    f1 = F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)
    sums = per_k.withColumn("f1", f1).groupBy(*group_cols, "k").agg(
        F.sum("p").alias("sum_precision"), F.sum("r").alias("sum_recall"), F.sum("f1").alias("sum_f1"))
    if not group_cols:
        # One row per k even when nothing was recommended (k values are a short list).
        all_k = spark.createDataFrame([(int(k),) for k in ks], "k int")
        sums = all_k.join(sums, "k", "left")
    sums = sums.select(*group_cols, "k", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in
                                           ("sum_precision", "sum_recall", "sum_f1")])
    n = F.lit(n_users)
    return sums.select(*group_cols, "k", n.cast("bigint").alias("users"),
                       F.when(n > 0, F.col("sum_precision") / n).alias("mean_precision"),
                       F.when(n > 0, F.col("sum_recall") / n).alias("mean_recall"),
                       F.when(n > 0, F.col("sum_f1") / n).alias("mean_f1"),
                       "sum_precision", "sum_recall", "sum_f1")


def rec_metrics(recs: DataFrame, actual: DataFrame, user: str = "userid", item: str = "fullurl") -> DataFrame:
    """Mean and summed precision, recall and F1 over users with a non-empty
    actual set; a user with no recommendation counts with zeros."""
    users = actual.where(F.col(item).isNotNull()).select(user).distinct()
    r = recs.select(user, item).distinct().withColumn("rank", F.lit(1))
    out = ranking_metrics(users, r, actual.where(F.col(item).isNotNull()), [1], user, item)
    return out.select("users", "mean_precision", "mean_recall", "mean_f1", "sum_precision", "sum_recall", "sum_f1")


def array_items(df: DataFrame, user: str, arr: str, item: str = "fullurl") -> DataFrame:
    """(user, item) rows from an array column."""
    return df.select(user, F.explode(arr).alias(item))


def recs_wide(recs: DataFrame, k: int = 10, user: str = "userid", item: str = "fullurl", rank: str = "rank") -> DataFrame:
    """One row per user with ``rec1..reck`` (NULL for missing ranks)."""
    out = recs.where(F.col(rank) <= k).groupBy(user).pivot(rank, list(range(1, k + 1))).agg(F.first(item))
    return out.select(user, *[F.col(str(i)).alias(f"rec{i}") for i in range(1, k + 1)])


def kv_cells(recs: DataFrame, user: str = "userid", family: str = "rec") -> DataFrame:
    """Wide-column cells: per recommendation a 'url' and a 'rating' cell,
    cell version = rank."""
    cells = F.explode(F.array(
        F.struct(F.lit("url").alias("qualifier"), F.col("fullurl").alias("value")),
        F.struct(F.lit("rating").alias("qualifier"), F.col("confidence").cast("string").alias("value"))))
    return recs.select(F.col(user).alias("row_key"), F.lit(family).alias("family"), F.col("rank").cast("int").alias("version"),
                       cells.alias("_c")).select("row_key", "family", "_c.qualifier", "version", "_c.value")


def lookup_recs(recs: DataFrame, users: DataFrame, k: int = 10, user: str = "userid") -> DataFrame:
    """Stored recommendations of the listed users, best first."""
    return recs.where(F.col("rank") <= k).join(users.select(user).distinct(), user, "left_semi")


# --- threshold searches over one mining run -------------------------------------


def rule_threshold_sweep(itemsets: DataFrame, candidates: DataFrame, n_baskets: int, supports: Sequence[float],
                         confidences: Sequence[float], length_confidence: float) -> DataFrame:
    """Itemsets per support, rules per confidence (at the lowest support) and
    rules per antecedent length, from itemsets and candidate rules mined once
    at the lowest support.  Returns (kind, threshold, length, n)."""
    spark = itemsets.sparkSession
    low = min(supports)
    cand = filter_rules(candidates, n_baskets, low, 0.0)
    a = itemsets.agg(*[F.count_if(F.col("freq") >= F.lit(needed_baskets(n_baskets, s))).alias(f"s{i}")
                       for i, s in enumerate(supports)]).first()
    r = cand.agg(*[F.count_if(F.col("confidence") >= c).alias(f"c{i}") for i, c in enumerate(confidences)]).first()
    head = [("itemsets", float(s), None, a[f"s{i}"]) for i, s in enumerate(supports)]
    head += [("rules", float(c), None, r[f"c{i}"]) for i, c in enumerate(confidences)]
    lengths = (cand.where(F.col("confidence") >= length_confidence)
               .groupBy(F.size("antecedent").cast("int").alias("length")).agg(F.count(F.lit(1)).alias("n")))
    return spark.createDataFrame(head, "kind string, threshold double, length int, n bigint").unionByName(
        lengths.select(F.lit("length").alias("kind"), F.lit(None).cast("double").alias("threshold"), "length", "n"))


def evaluate_protocols(rule_set: DataFrame, protocols: Sequence[tuple[str, DataFrame, DataFrame, DataFrame]],
                       ks: Sequence[int], user: str = "userid", item: str = "fullurl") -> DataFrame:
    """Score the rule recommender under each (name, users, history, actual)
    protocol for every k: recommendations are ranked once at the largest k."""
    out = None
    for name, users, history, actual in protocols:
        recs = recommend_by_rules(history, rule_set, max(ks), user, item)
        m = ranking_metrics(users, recs, actual, ks, user, item).select(
            F.lit(name).alias("protocol"), F.col("k").cast("int").alias("k"), "users", "mean_precision",
            "mean_recall", "mean_f1")
        out = m if out is None else out.unionByName(m)
    return out


def rule_grid_search(candidates: DataFrame, n_baskets: int, supports: Sequence[float], confidences: Sequence[float],
                     users: DataFrame, history: DataFrame, actual: DataFrame, k: int = 1,
                     user: str = "userid", item: str = "fullurl") -> DataFrame:
    """Mean F1 of the top-k rule recommendations for every (support,
    confidence) cell, all cells in one plan keyed by cell; ``is_best`` marks
    the highest F1, ties to the smaller support, then the smaller confidence.
    ``candidates`` must be mined at the lowest support."""
    spark = candidates.sparkSession
    grid = [(i, float(s), float(c)) for i, (s, c) in enumerate((s, c) for s in supports for c in confidences)]
    cells = spark.createDataFrame(grid, "cell int, min_support double, min_confidence double")
    # The grid has a fixed, small number of cells; broadcasting it is bounded.
    tagged = candidates.join(F.broadcast(cells), (F.col("freq") >= F.greatest(F.lit(MIN_BASKETS), F.col("min_support") * F.lit(n_baskets)))
                             & (F.col("confidence") >= F.col("min_confidence")))
    recs = recommend_by_rules(history, tagged.select("cell", "antecedent", "consequent", "confidence"), k, user, item,
                              group_cols=["cell"])
    m = ranking_metrics(users, recs, actual, [k], user, item, group_cols=["cell"])
    scored = cells.join(m.select("cell", "mean_f1"), "cell", "left").select(
        "cell", "min_support", "min_confidence", F.coalesce("mean_f1", F.lit(0.0)).alias("mean_f1"))
    w = Window.orderBy(F.col("mean_f1").desc(), F.col("min_support"), F.col("min_confidence"))
    return scored.select("min_support", "min_confidence", "mean_f1", (F.row_number().over(w) == 1).alias("is_best"))
