"""Recommendation jobs: prepared interactions, matrix factorisation and the
association-rule recommender with its evaluation and publishing steps.

Shared stages (encoded interactions, their chronological split, mined rules
and the trained factor model) are written once per run and read back.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.operators import cleaning, factors, itemsets, relational, rules
from clickwise.plans.common import folder_key, stage
from clickwise.session import run_path
from clickwise.sources import catalog, files
from clickwise.sources.tables import VISIT_LOG, read_table

SPLIT_WEIGHTS = (0.8, 0.2)
MIN_SUPPORT = 0.003
MIN_CONFIDENCE = 0.2
SWEEP_SUPPORTS = (0.0003, 0.001, 0.003)
SWEEP_CONFIDENCES = (0.03, 0.06, 0.1, 0.2, 0.3)
GRID_SUPPORTS = (0.0003, 0.003)
GRID_CONFIDENCES = (0.03, 0.06, 0.1, 0.2, 0.3)
ALS_DEFAULTS = {"rank": 10, "iterations": 8, "reg": 0.09, "alpha": 1.0, "implicit": True}
GRID_PARALLELISM = 8
ALS_GRID = [dict(rank=r, iterations=8, reg=g, alpha=1.0, implicit=imp, k=10)
            for r in (10, 20) for g in (0.09, 0.01) for imp in (True, False)]


# --- prepared interactions ------------------------------------------------------


def interactions(spark: SparkSession, base: str) -> DataFrame:
    """Encoded question-page interactions (userid, fullurl, time, uid, pid);
    dictionaries and interactions are saved."""
    def build() -> DataFrame:
        prepared = stage(spark, base, "interactions_raw",
                         lambda: cleaning.prepare_interactions(read_table(spark, base, VISIT_LOG), 30, "101003"))
        users = stage(spark, base, "user_dictionary", lambda: relational.dense_ids(prepared, "userid", "uid", "userid"))
        items = stage(spark, base, "url_dictionary", lambda: relational.dense_ids(prepared, "fullurl", "pid", "fullurl"))
        return prepared.join(users, "userid").join(items, "fullurl").select(
            "userid", "fullurl", "timestamp_format", "uid", "pid")
    return stage(spark, base, "interactions", build)


def user_dictionary(spark: SparkSession, base: str) -> DataFrame:
    interactions(spark, base)
    return stage(spark, base, "user_dictionary", lambda: None)


def url_dictionary(spark: SparkSession, base: str) -> DataFrame:
    interactions(spark, base)
    return stage(spark, base, "url_dictionary", lambda: None)


def split_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Interactions with part 'train' or 'valid' (chronological 80/20)."""
    return stage(spark, base, "interactions_split", lambda: relational.time_split(
        interactions(spark, base), "timestamp_format", SPLIT_WEIGHTS, ("train", "valid")))


def part(spark: SparkSession, base: str, name: str) -> DataFrame:
    return split_interactions(spark, base).where(F.col("part") == name)


def interaction_ratings(spark: SparkSession, base: str) -> DataFrame:
    return factors.implicit_ratings(interactions(spark, base))


def split_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Banded ratings within each part; both rating sets are saved."""
    return stage(spark, base, "ratings", lambda: factors.pair_ratings(
        split_interactions(spark, base), group_cols=["part"]).select("part", "uid", "pid", "rating"))


# --- matrix factorisation -------------------------------------------------------

PARAM_SCHEMA = "rank int, iterations int, reg double, alpha double, implicit boolean, k int"


def als_grid(spark: SparkSession, base: str) -> DataFrame:
    """Grid search by mean F1 of top-k pids for users in both parts; the
    winner (first cell on ties) is appended to the parameter log."""
    ratings = split_ratings(spark, base)
    scored = factors.als_grid_search(ratings.where(F.col("part") == "train"), ratings.where(F.col("part") == "valid"),
                                     ALS_GRID, GRID_PARALLELISM)
    rows = scored.collect()
    best = max(range(len(rows)), key=lambda i: (rows[i]["mean_f1"], -i))
    winner = {c: rows[best][c] for c in ["rank", "iterations", "reg", "alpha", "implicit", "k"]}
    catalog.append_params(spark, _als_log(spark, base), winner, PARAM_SCHEMA)
    return scored


def _als_model_path(spark: SparkSession, base: str) -> str:
    return run_path(spark, "models", f"als-{folder_key(base)}")


def _als_log(spark: SparkSession, base: str) -> str:
    return run_path(spark, "logs", f"als_params-{folder_key(base)}")


def fitted_als(spark: SparkSession, base: str) -> ALSModel:
    """A factor model fitted with the newest logged settings."""
    p = catalog.newest_params(spark, _als_log(spark, base), ALS_DEFAULTS)
    train = split_ratings(spark, base).where(F.col("part") == "train")
    return factors.als_fit(train, int(p["rank"]), int(p["iterations"]), float(p["reg"]), float(p["alpha"]),
                           bool(p["implicit"]))


def trained_als(spark: SparkSession, base: str) -> ALSModel:
    """The saved factor model; it is fitted anew, replacing the saved one,
    when newer settings have been logged."""
    settings = catalog.newest_params(spark, _als_log(spark, base), ALS_DEFAULTS)
    key = (spark.sparkContext.applicationId, base)
    path = _als_model_path(spark, base)
    if _MODELS.get(key) != str(settings):
        fitted_als(spark, base).write().overwrite().save(path)
        _MODELS[key] = str(settings)
    return ALSModel.load(path)


# The settings that the saved model of each application and folder has.
_MODELS: dict[tuple[str, str], str] = {}


def als_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 pages for every training user, decoded; the table is written."""
    recs = factors.als_recommend(trained_als(spark, base), 10)
    out = relational.decode_ids(recs, user_dictionary(spark, base), url_dictionary(spark, base), "inner")
    out = out.select("userid", "fullurl", "score", "rank")
    path = run_path(spark, "tables", "als_recommendations")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


SETTINGS_SCHEMA = "rank int, iterations int, reg double, alpha double, implicit boolean"
REFRESH_SCHEMA = "settings string, model string, recommendations string, finished_at timestamp"


def refresh_factor_recommendations(train: DataFrame, users: DataFrame, items: DataFrame, store: str, k: int = 10) -> dict:
    """Replace the recommendation table in ``store`` and tell what the run did.

    The model is trained with the newest row of the parameter log
    ``store/settings``, unless an earlier run has saved one for that very row;
    then that one is loaded.  Every run writes new folders and names them in
    its last step, so a failed run leaves the old table in use.  All state is
    found by path, also from another application.
    """
    spark = train.sparkSession
    chosen = catalog.newest_params(spark, f"{store}/settings", ALS_DEFAULTS | {"logged_at": None})
    earlier = _refreshes(spark, store)
    saved = earlier.where(F.col("settings") == str(chosen)).orderBy(F.col("finished_at").desc()).first()
    old = current_recommendations(spark, store)

    version = uuid.uuid4().hex
    path = saved.model if saved else f"{store}/models/{version}"
    if not saved:
        factors.als_fit(train, *(chosen[name] for name in ALS_DEFAULTS)).save(path)
    recs = relational.decode_ids(factors.als_recommend(ALSModel.load(path), k), users, items, "inner")
    table = f"{store}/recommendations/{version}"
    recs.select("userid", "fullurl", "score", "rank").write.parquet(table)
    spark.createDataFrame([(str(chosen), path, table)], "settings string, model string, recommendations string").withColumn(
        "finished_at", F.current_timestamp()).write.mode("append").parquet(f"{store}/refreshes")

    new = spark.read.parquet(table)
    size = new.agg(F.count_distinct("userid").alias("users"), F.count(F.lit(1)).alias("recommendations")).first()
    unchanged = old is not None and new.exceptAll(old).isEmpty() and old.exceptAll(new).isEmpty()
    return {"rank": chosen["rank"], "reg": chosen["reg"], "trained": not saved, **size.asDict(), "unchanged": unchanged}


def _refreshes(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(REFRESH_SCHEMA).parquet(f"{store}/refreshes")
    except AnalysisException:  # no run has finished yet
        return spark.createDataFrame([], REFRESH_SCHEMA)


def current_recommendations(spark: SparkSession, store: str) -> DataFrame | None:
    """The table of the newest finished run."""
    newest = _refreshes(spark, store).orderBy(F.col("finished_at").desc()).first()
    return spark.read.parquet(newest.recommendations) if newest else None


def als_ranked_train_pairs(spark: SparkSession, base: str) -> DataFrame:
    pairs = split_ratings(spark, base).where(F.col("part") == "train").select("uid", "pid")
    return factors.als_rank_pairs(trained_als(spark, base), pairs, 10).select("uid", "pid", "score", "rank")


def als_model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Save a freshly fitted model over an older one, reload it, and score the
    train pairs with the model in memory and the reloaded one."""
    fitted = fitted_als(spark, base)
    train = split_ratings(spark, base).where(F.col("part") == "train")
    path = run_path(spark, "models", "als_roundtrip")
    factors.als_fit(train, rank=5, iterations=2, seed=1).write().overwrite().save(path)
    fitted.write().overwrite().save(path)
    loaded = ALSModel.load(path)
    pairs = train.select(F.col("uid").cast("int").alias("uid"), F.col("pid").cast("int").alias("pid"))
    a = fitted.transform(pairs).withColumnRenamed("prediction", "score_fitted")
    b = loaded.transform(pairs).withColumnRenamed("prediction", "score_loaded")
    return a.join(b, ["uid", "pid"]).select(
        F.col("uid").cast("bigint").alias("uid"), F.col("pid").cast("bigint").alias("pid"),
        F.col("score_fitted").cast("double").alias("score_fitted"), F.col("score_loaded").cast("double").alias("score_loaded"))


# --- association rules ------------------------------------------------------------


def rule_baskets(spark: SparkSession, base: str) -> DataFrame:
    return stage(spark, base, "baskets", lambda: rules.baskets(part(spark, base, "train"), "userid", "fullurl"))


def basket_count(spark: SparkSession, base: str) -> int:
    return rule_baskets(spark, base).count()


def mined_itemsets(spark: SparkSession, base: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent itemsets at ``min_support``; higher supports are filters over
    these, so each job mines once at the lowest support it needs."""
    return stage(spark, base, f"itemsets_{min_support}", lambda: rules.frequent_itemsets(
        rule_baskets(spark, base), min_support))


def candidate_rules(spark: SparkSession, base: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    return stage(spark, base, f"rules_{min_support}", lambda: rules.rules_from_itemsets(
        mined_itemsets(spark, base, min_support)))


def rules_at(spark: SparkSession, base: str, min_support: float = MIN_SUPPORT,
             min_confidence: float = MIN_CONFIDENCE, mined_at: float | None = None) -> DataFrame:
    cand = candidate_rules(spark, base, mined_at if mined_at is not None else min_support)
    return rules.filter_rules(cand, basket_count(spark, base), min_support, min_confidence)


def frequent_itemsets(spark: SparkSession, base: str) -> DataFrame:
    return mined_itemsets(spark, base, MIN_SUPPORT)


def shared_itemsets(spark: SparkSession, base: str) -> DataFrame:
    """Every set of pages that two visitors share, without the subsets that the same visitors share anyway."""
    return itemsets.closed_sets(rule_baskets(spark, base), 2)


def association_rules(spark: SparkSession, base: str) -> DataFrame:
    return rules_at(spark, base).select("antecedent", "consequent", "confidence")


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Itemsets per support, rules per confidence and rules per antecedent
    length, all from one mining run."""
    low = min(SWEEP_SUPPORTS)
    return rules.rule_threshold_sweep(mined_itemsets(spark, base, low), candidate_rules(spark, base, low),
                                      basket_count(spark, base), SWEEP_SUPPORTS, SWEEP_CONFIDENCES, MIN_CONFIDENCE)


def strongest_rules(spark: SparkSession, base: str) -> DataFrame:
    return rules.top_rules(association_rules(spark, base), 30)


def rules_json_export(spark: SparkSession, base: str) -> DataFrame:
    path = run_path(spark, "exports", "rules_json")
    files.write_rules_json(association_rules(spark, base), path, mode="overwrite")
    return spark.read.schema("antecedent array<string>, consequent array<string>, confidence double").json(path)


def train_history(spark: SparkSession, base: str) -> DataFrame:
    return part(spark, base, "train").select("userid", "fullurl")


def valid_visits(spark: SparkSession, base: str) -> DataFrame:
    return part(spark, base, "valid").select("userid", "fullurl", "timestamp_format")


def rule_recommendations(spark: SparkSession, base: str) -> DataFrame:
    return stage(spark, base, "rule_recs", lambda: rules.recommend_by_rules(
        train_history(spark, base), association_rules(spark, base), 10))


def matched_rules(spark: SparkSession, base: str) -> DataFrame:
    return rules.match_rules(valid_visits(spark, base).select("userid", "fullurl"), association_rules(spark, base))


def rule_rec_metrics(spark: SparkSession, base: str) -> DataFrame:
    return rules.rec_metrics(rule_recommendations(spark, base), valid_visits(spark, base))


def next_visit_pairs(spark: SparkSession, base: str) -> DataFrame:
    return rules.next_visit_holdout(valid_visits(spark, base), 6)


def window_pairs(spark: SparkSession, base: str) -> DataFrame:
    return rules.window_holdout(valid_visits(spark, base), 7)


def protocol_inputs(spark: SparkSession, base: str) -> list[tuple[str, DataFrame, DataFrame, DataFrame]]:
    """(protocol, users, history, actual) for the three holdout protocols."""
    train = train_history(spark, base)
    valid = valid_visits(spark, base).select("userid", "fullurl")
    both = train.select("userid").distinct().join(valid.select("userid").distinct(), "userid")
    nxt = next_visit_pairs(spark, base)
    win = window_pairs(spark, base)
    return [
        ("history", both, train.join(both, "userid", "left_semi"), valid.join(both, "userid", "left_semi")),
        ("next", nxt.select("userid"), nxt.select("userid", F.col("first_url").alias("fullurl")),
         nxt.where(F.col("next_url").isNotNull()).select("userid", F.col("next_url").alias("fullurl"))),
        ("window", win.select("userid"), rules.array_items(win, "userid", "urls_in"),
         rules.array_items(win, "userid", "urls_out")),
    ]


def rule_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """The rule recommender under three holdout protocols and k = 1, 5, 10."""
    return rules.evaluate_protocols(association_rules(spark, base), protocol_inputs(spark, base), [1, 5, 10])


def rule_grid(spark: SparkSession, base: str) -> DataFrame:
    """Mean F1 of the top recommendation on the window holdout for every
    (support, confidence) cell; the best cell is logged with a timestamp."""
    win = window_pairs(spark, base)
    scored = rules.rule_grid_search(
        candidate_rules(spark, base, min(GRID_SUPPORTS)), basket_count(spark, base), GRID_SUPPORTS, GRID_CONFIDENCES,
        win.select("userid"), rules.array_items(win, "userid", "urls_in"), rules.array_items(win, "userid", "urls_out"),
        k=1)
    path = run_path(spark, "tables", "rule_grid")
    scored.write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)
    best = result.where("is_best").first()
    catalog.append_params(spark, run_path(spark, "logs", "rule_params"),
                          {"min_support": best["min_support"], "min_confidence": best["min_confidence"]},
                          "min_support double, min_confidence double")
    return result


def rule_recommender_job(spark: SparkSession, base: str) -> DataFrame:
    """Tune thresholds, mine rules at the newest logged ones, export them and
    store the top 10 pages per user."""
    rule_grid(spark, base)
    p = catalog.newest_params(spark, run_path(spark, "logs", "rule_params"),
                              {"min_support": MIN_SUPPORT, "min_confidence": MIN_CONFIDENCE})
    chosen = rules_at(spark, base, float(p["min_support"]), float(p["min_confidence"]),
                      mined_at=min(GRID_SUPPORTS)).select(
        "antecedent", "consequent", "confidence")
    files.write_rules_json(chosen, run_path(spark, "exports", "rules_chosen_json"), mode="overwrite")
    recs = rules.recommend_by_rules(train_history(spark, base), chosen, 10)
    path = run_path(spark, "tables", "rule_recommendations")
    recs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rule_recs_wide(spark: SparkSession, base: str) -> DataFrame:
    return rules.recs_wide(rule_recommendations(spark, base), 10)


def rule_rec_lines(spark: SparkSession, base: str) -> DataFrame:
    path = run_path(spark, "exports", "rec_lines")
    files.write_rec_lines(rule_recommendations(spark, base), path, mode="overwrite")
    return files.read_rec_lines(spark, path)


def rule_rec_cells(spark: SparkSession, base: str) -> DataFrame:
    """Recommendations as wide-column cells; the cell table is replaced."""
    cells = rules.kv_cells(rule_recommendations(spark, base))
    path = run_path(spark, "tables", "rec_cells")
    cells.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored_rec_lookup(spark: SparkSession, base: str) -> DataFrame:
    users = valid_visits(spark, base).select("userid").distinct()
    return rules.lookup_recs(rule_recommendations(spark, base), users, 10)


def compared_recommenders(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Which recommender should be published: rules, factors or plain popularity?"""
    users = part(spark, base, "train").select("userid").intersect(part(spark, base, "valid").select("userid"))
    popular = (part(spark, base, "train").groupBy("fullurl").agg(F.count_distinct("userid").alias("n"))
               .orderBy(F.col("n").desc(), "fullurl").limit(k).collect())
    same_for_all = F.array(*(F.lit(row.fullurl) for row in popular)).cast("array<string>")
    recs = {
        "rules": rule_recommendations(spark, base),
        "factors": als_recommendations(spark, base),
        "popular": users.select("userid", F.explode(same_for_all).alias("fullurl")),
    }
    scores = [rules.rec_metrics(rows, valid_visits(spark, base).join(users, "userid", "left_semi"))
              .select(F.lit(i).alias("i"), F.lit(name).alias("recommender"), "users", "mean_precision", "mean_recall", "mean_f1")
              for i, (name, rows) in enumerate(recs.items())]
    # Three rows, so one task can rank them.
    best = Window.orderBy(F.col("mean_f1").desc(), "i")
    return reduce(DataFrame.unionByName, scores).withColumn("is_best", F.row_number().over(best) == 1).drop("i")
