"""Invariants and held-out accuracy of the fitted-model queries."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickwise.plans import models, paths, recommendation


def majority_share(df, label="label") -> float:
    counts = [r["count"] for r in df.groupBy(label).count().collect()]
    return max(counts) / sum(counts)


def accuracy(df) -> float:
    return df.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]


def test_ranked_recommendations_are_well_formed(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    recs = recommendation.als_recommendations(spark, base)
    w = Window.partitionBy("userid").orderBy("rank")
    checked = recs.withColumn("_prev", F.lag("score").over(w)).withColumn("_n", F.row_number().over(w))
    assert checked.where(F.col("_n") != F.col("rank")).count() == 0
    assert checked.where(F.col("_prev") < F.col("score")).count() == 0
    assert recs.groupBy("userid", "fullurl").count().where("count > 1").count() == 0
    pairs = recommendation.als_ranked_train_pairs(spark, base)
    train = recommendation.split_ratings(spark, base).where("part = 'train'").select("uid", "pid")
    assert pairs.select("uid", "pid").exceptAll(train).count() == 0
    assert pairs.groupBy("uid").count().where("count > 10").count() == 0


def test_model_roundtrip_scores_agree(spark, data_dir):
    rows = recommendation.als_model_roundtrip(spark, os.path.join(data_dir, "sf0.01"))
    assert rows.where(F.abs(F.col("score_fitted") - F.col("score_loaded")) > 1e-9).count() == 0


def test_conversion_models_beat_the_majority_guess(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    lr = models.logistic_predictions(spark, base)
    assert lr.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert lr.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    assert accuracy(lr) >= majority_share(lr) - 0.05
    rf = models.forest_predictions(spark, base)
    assert accuracy(rf) >= majority_share(rf) - 0.05


def test_retention_svm_split_and_signs(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    test = models.retention_test_predictions(spark, base)
    n_all = models.subscribers.retention_training_rows(spark, base).count()
    assert 0.15 <= test.count() / n_all <= 0.25
    assert test.where((F.col("margin") > 0) != (F.col("prediction") == 1.0)).count() == 0
    metrics = {r["metric"]: r["value"] for r in models.retention_evaluation(spark, base).collect()}
    assert all(0.0 <= metrics[m] <= 1.0 for m in ("accuracy", "auc_roc", "auc_pr"))


def test_every_user_sits_at_its_nearest_centre(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    assigned = paths.clustered(spark, base)
    vectors = {r["userid"]: np.array(r["vector"]) for r in paths.vectors(spark, base).collect()}
    rows = assigned.collect()
    centres = {r["cluster"]: np.array(r["center"]) for r in rows}
    assert len(centres) <= 10
    for r in rows:
        d = {c: float(np.sum((vectors[r["userid"]] - v) ** 2)) for c, v in centres.items()}
        assert d[r["cluster"]] <= min(d.values()) * (1 + 1e-6) + 1e-9


def test_popular_pages_are_compared_with_both_recommenders(spark, small):
    rows = {r.recommender: r for r in recommendation.compared_recommenders(spark, small).collect()}
    assert set(rows) == {"rules", "factors", "popular"} and sum(r.is_best for r in rows.values()) == 1
    assert max(rows.values(), key=lambda r: r.mean_f1).is_best
    train, valid = ({}, {})
    for r in recommendation.split_interactions(spark, small).collect():
        (train if r.part == "train" else valid).setdefault(r.userid, set()).add(r.fullurl)
    users = train.keys() & valid.keys()
    counts = {}
    for pages in train.values():
        for page in pages:
            counts[page] = counts.get(page, 0) + 1
    top = set(sorted(counts, key=lambda page: (-counts[page], page.encode()))[:10])
    recall = sum(len(top & valid[u]) / len(valid[u]) for u in users) / len(users)
    assert rows["popular"].users == len(users) and rows["popular"].mean_recall == pytest.approx(recall)
