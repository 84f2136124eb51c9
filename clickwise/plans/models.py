"""Model jobs: conversion features and classifiers on the visit log, and the
retention classifier on subscriber data."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import classify, profile
from clickwise.plans import subscribers
from clickwise.plans.common import folder_key, stage
from clickwise.session import run_path
from clickwise.sources.tables import VISIT_LOG, read_table

# Seeds of the repeatable splits and samples.
SPLIT_SEED = 7
BALANCE_SEED = 11
RETENTION_SEED = 5


def conversion_rows(spark: SparkSession, base: str) -> DataFrame:
    return stage(spark, base, "conversion_features",
                 lambda: classify.conversion_features(read_table(spark, base, VISIT_LOG)))


def capped_rows(spark: SparkSession, base: str) -> DataFrame:
    return classify.cap_features(conversion_rows(spark, base))


def feature_summary(spark: SparkSession, base: str) -> DataFrame:
    return classify.describe_features(conversion_rows(spark, base))


def visit_count_histogram(spark: SparkSession, base: str) -> DataFrame:
    return classify.bucket_histogram(conversion_rows(spark, base), "visit_count", 5)


def feature_correlations(spark: SparkSession, base: str) -> DataFrame:
    return classify.correlation_matrix(conversion_rows(spark, base))


def scaled_rows(spark: SparkSession, base: str) -> DataFrame:
    return classify.scale_features(capped_rows(spark, base), with_mean=False)


def split_rows(spark: SparkSession, base: str) -> DataFrame:
    return classify.random_split(scaled_rows(spark, base), (0.8, 0.2), SPLIT_SEED).select("userid", "part")


def balanced_rows(spark: SparkSession, base: str) -> DataFrame:
    return classify.balance_classes(conversion_rows(spark, base), 2, BALANCE_SEED)


def logistic_predictions(spark: SparkSession, base: str) -> DataFrame:
    pred, _ = classify.conversion_logistic(scaled_rows(spark, base), SPLIT_SEED)
    return pred


def forest_predictions(spark: SparkSession, base: str) -> DataFrame:
    balanced = stage(spark, base, "balanced", lambda: balanced_rows(spark, base))
    pred, _ = classify.conversion_forest(classify.scale_features(balanced), SPLIT_SEED)
    return pred


# --- retention ---------------------------------------------------------------------


def _retention_model_path(spark: SparkSession, base: str) -> str:
    return run_path(spark, "models", f"retention-{folder_key(base)}")


def retention_test_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Fit the retention SVM, save it (replacing an older model) and return
    its held-out predictions."""
    def build() -> DataFrame:
        pred, model = classify.retention_svm(subscribers.retention_training_rows(spark, base), RETENTION_SEED)
        model.write().overwrite().save(_retention_model_path(spark, base))
        return pred
    return stage(spark, base, "retention_test", build)


def retention_evaluation(spark: SparkSession, base: str) -> DataFrame:
    return classify.binary_metrics(retention_test_predictions(spark, base))


def retention_scored(spark: SparkSession, base: str) -> DataFrame:
    """Score every subscriber with features using the saved model; the
    scores table is written."""
    retention_test_predictions(spark, base)
    model = PipelineModel.load(_retention_model_path(spark, base))
    scores = classify.retention_scores(model, subscribers.retention_feature_rows(spark, base))
    path = run_path(spark, "tables", "retention_scores")
    scores.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def retention_labels(spark: SparkSession, base: str) -> DataFrame:
    return profile.label_retention(retention_scored(spark, base), subscribers.rules(spark, base))
