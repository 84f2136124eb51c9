"""Path-clustering jobs on marriage-topic article visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import cleaning, paths, relational
from clickwise.plans.common import folder_key, stage
from clickwise.session import run_path
from clickwise.sources.tables import VISIT_LOG, read_table

PATH_LENGTH = 28
MAX_PATH = 200
K = 10
KMEANS_SEED = 100
HOLDOUT_SEED = 3


def path_rows(spark: SparkSession, base: str, report: list | None = None) -> DataFrame:
    """Cleaned topic visits; with ``report`` the rows left after each step are
    appended to it as (step, rows)."""
    result, steps = cleaning.clean_paths(read_table(spark, base, VISIT_LOG))
    if report is not None:
        report.extend((name, df.count()) for name, df in steps)
    return result


def cleaned_path_rows(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned topic visits; the rows left after each step are written as a
    report table (step, position, rows)."""
    report: list = []
    out = path_rows(spark, base, report)
    rows = [(name, i, int(n)) for i, (name, n) in enumerate(report)]
    spark.createDataFrame(rows, "step string, position int, rows bigint").write.mode("overwrite").parquet(
        run_path(spark, "reports", "clean_paths"))
    return out


def page_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Page ids of the cleaned topic pages; saved."""
    return stage(spark, base, "path_pages", lambda: relational.dense_ids(path_rows(spark, base), "fullurl", "pid", "fullurl"))


def user_paths(spark: SparkSession, base: str) -> DataFrame:
    return stage(spark, base, "paths", lambda: paths.build_paths(path_rows(spark, base), page_dictionary(spark, base),
                                                                  MAX_PATH))


def vectors(spark: SparkSession, base: str) -> DataFrame:
    return paths.path_vectors(user_paths(spark, base), PATH_LENGTH)


def position_distribution(spark: SparkSession, base: str) -> DataFrame:
    return paths.path_position_dist(vectors(spark, base))


def clustered(spark: SparkSession, base: str) -> DataFrame:
    """K-means clusters of the path vectors; the model is saved, replacing
    the previous one."""
    def build() -> DataFrame:
        assigned, model = paths.path_kmeans(vectors(spark, base), K, KMEANS_SEED)
        model.write().overwrite().save(run_path(spark, "models", f"path_kmeans-{folder_key(base)}"))
        return assigned
    return stage(spark, base, "path_clusters", build)


def holdout(spark: SparkSession, base: str) -> DataFrame:
    return paths.path_holdout(user_paths(spark, base), 10, (0.05, 0.1), HOLDOUT_SEED)
