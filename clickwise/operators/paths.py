"""Navigation-path clustering: per-user page paths, fixed-length vectors,
k-means, each cluster's typical path and recommendation from it."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.classify import random_split
from clickwise.operators.relational import first_n_per_key

PAD = -1


def build_paths(rows: DataFrame, dictionary: DataFrame, max_len: int = 200, user: str = "userid",
                item: str = "fullurl", ts: str = "timestamp_format") -> DataFrame:
    """Each user's first ``max_len`` page ids ordered by time, then id.

    ``first_n_per_key`` bounds what one user can contribute before the
    shuffle; the path itself is at most ``max_len`` long."""
    coded = rows.join(dictionary, item).select(user, ts, "pid")
    first = first_n_per_key(coded, user, [F.col(ts), F.col("pid")], max_len)
    paths = first.groupBy(user).agg(F.sort_array(F.collect_list(F.struct(ts, "pid"))).alias("_p"))
    return paths.select(user, F.col("_p.pid").alias("path"), F.size("_p").cast("int").alias("length"))


def path_vectors(paths: DataFrame, m: int = 28, user: str = "userid") -> DataFrame:
    """Paths cut or padded with -1 to length ``m``, as doubles."""
    padded = F.slice(F.concat(F.col("path"), F.array_repeat(F.lit(PAD).cast("bigint"), m)), 1, m)
    return paths.select(user, F.transform(padded, lambda x: x.cast("double")).alias("vector"))


def path_position_dist(vectors: DataFrame) -> DataFrame:
    """How many vectors hold each page id at each position (padding too)."""
    ex = vectors.select(F.posexplode("vector").alias("_pos", "_v"))
    return ex.groupBy((F.col("_pos") + 1).cast("int").alias("position"), F.col("_v").cast("bigint").alias("pid")).agg(
        F.count(F.lit(1)).alias("users"))


def path_kmeans(vectors: DataFrame, k: int = 10, seed: int = 100, max_iter: int = 20,
                user: str = "userid") -> tuple[DataFrame, KMeansModel]:
    """K-means on the path vectors; every user with its cluster and centre.

    There may be fewer distinct paths than ``k``, and then there are fewer
    clusters.  Spark's block solver fails on that, its row solver does not.
    """
    data = vectors.select(user, array_to_vector("vector").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, distanceMeasure="euclidean", solver="row").fit(data)
    return assign_clusters(model, vectors, user), model


def assign_clusters(model: KMeansModel, vectors: DataFrame, user: str = "userid") -> DataFrame:
    spark = vectors.sparkSession
    centers = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, center array<double>")
    pred = model.transform(vectors.select(user, array_to_vector("vector").alias("features")))
    # One row per cluster: at most k rows, so the broadcast is bounded by k.
    return pred.select(user, F.col("prediction").cast("int").alias("cluster")).join(F.broadcast(centers), "cluster").select(
        user, "cluster", "center")


def cluster_modal_path(assigned: DataFrame, vectors: DataFrame, user: str = "userid") -> DataFrame:
    """Per cluster and position the most frequent value (padding included,
    ties to the lowest value), and the cluster's member count."""
    data = assigned.select(user, "cluster").join(vectors, user)
    ex = data.select("cluster", F.posexplode("vector").alias("_pos", "_v"))
    counts = ex.groupBy("cluster", "_pos", "_v").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("cluster", "_pos").agg(F.max(F.struct(F.col("_n"), (-F.col("_v")).alias("_neg"))).alias("_b"))
    modal = best.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("_pos", (-F.col("_b._neg")).alias("_v")))).alias("_m"))
    members = data.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    return modal.join(members, "cluster").select(
        F.col("cluster").cast("int").alias("cluster"),
        F.transform(F.col("_m._v"), lambda x: x.cast("bigint")).alias("modal"), "members")


def cluster_pages(modal: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct URLs on each cluster's typical path, sorted."""
    ex = modal.select("cluster", F.explode("modal").alias("pid")).where(F.col("pid") >= 0).distinct()
    named = ex.join(dictionary, "pid")
    return named.groupBy("cluster").agg(F.sort_array(F.collect_set("fullurl")).alias("urls"))


def path_holdout(paths: DataFrame, n: int = 10, weights=(0.05, 0.1), seed: int = 3, user: str = "userid") -> DataFrame:
    """Seeded sample of users with more than ``n`` pages: the first ``n`` are
    input, the rest truth."""
    eligible = paths.where(F.col("length") > n)
    kept = random_split(eligible, weights, seed, key=user, names=("keep", "drop")).where(F.col("part") == "keep")
    return kept.select(user, F.slice("path", 1, n).alias("urls_in"),
                       F.slice("path", n + 1, 1 << 30).alias("urls_out"))


def cluster_recommend(holdout: DataFrame, clusters: DataFrame, modal: DataFrame, user: str = "userid") -> DataFrame:
    """Recommend the cluster's typical pages minus the input pages; pooled
    hit rate = 100 x hits / recommended over all users."""
    pages = modal.select("cluster", F.array_distinct(F.filter("modal", lambda x: x >= 0)).alias("_path"))
    data = holdout.join(clusters.select(user, "cluster"), user).join(pages, "cluster")
    rec = F.array_except("_path", F.array_distinct("urls_in"))
    data = data.select(user, rec.alias("_rec"), F.array_distinct("urls_out").alias("_truth"))
    per = data.select(F.size(F.array_intersect("_truth", "_rec")).alias("_h"), F.size("_rec").alias("_r"))
    out = per.agg(F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("_h"), F.lit(0)).cast("bigint").alias("hits"),
                  F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("recommended"))
    return out.withColumn("hit_rate", F.when(F.col("recommended") > 0,
                                             F.lit(100.0) * F.col("hits") / F.col("recommended")))

