"""Conversion and retention models: features, scaling, seeded splits, class
balance, model fits and their evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.columns import ASK_PAGE, is_success, true_or_false
from clickwise.operators.relational import distinct_content

FEATURES = ("visit_duration", "visit_count", "visit_relevant_count")


def conversion_features(visits: DataFrame, relevant_marker: str = ASK_PAGE) -> DataFrame:
    """Per visitor: span in minutes (floor(ms/60)/1000), visits and relevant
    visits before the first consultation success (label 1), or over all
    visits (label 0).  Visitors whose first visit is a success drop out."""
    marked = visits.where(F.col("userid").isNotNull()).withColumn("_succ", is_success()).withColumn(
        "_rel", ~F.col("_succ") & true_or_false(F.col("fullurl").contains(relevant_marker)))
    rows = distinct_content(marked, keep=("userid", "timestamp_format", "_succ", "_rel"))
    # One row per converted visitor is kept in memory; the visits, of which a crawler has many, pass without being sorted.
    first = rows.where("_succ").groupBy("userid").agg(F.min("timestamp_format").alias("_ts")).hint("shuffle_hash")
    used = rows.join(first, "userid", "left").where(F.col("_ts").isNull() | (F.col("timestamp_format") < F.col("_ts")))
    span_ms = F.unix_millis(F.max("timestamp_format")) - F.unix_millis(F.min("timestamp_format"))
    out = used.groupBy("userid").agg(
        (F.floor(span_ms / 60) / 1000).alias("visit_duration"),
        F.count(F.lit(1)).cast("double").alias("visit_count"),
        F.count_if("_rel").cast("double").alias("visit_relevant_count"),
        F.when(F.max(F.col("_ts")).isNotNull(), 1.0).otherwise(0.0).alias("label"),
    )
    return out.select("userid", F.col("visit_duration").cast("double").alias("visit_duration"), "visit_count",
                      "visit_relevant_count", "label")


def cap_features(df: DataFrame) -> DataFrame:
    """Span capped at 100, relevant visits at 5, visit count compressed above
    20 (20 + (v - 20) / 6 below 50, then 25)."""
    v = F.col("visit_count")
    count = F.when(v <= 20, v).when(v < 50, 20 + (v - 20) / 6).otherwise(25.0)
    return df.select("userid", F.least(F.col("visit_duration"), F.lit(100.0)).alias("visit_duration"),
                     count.cast("double").alias("visit_count"),
                     F.least(F.col("visit_relevant_count"), F.lit(5.0)).alias("visit_relevant_count"), "label")


def describe_features(df: DataFrame, cols: Sequence[str] = (*FEATURES, "label")) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, typed."""
    stats = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in cols]))
    long = df.select(stats.alias("_s")).select("_s.*")
    return long.groupBy("feature").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"), F.max("v").alias("max"))


def bucket_histogram(df: DataFrame, col: str = "visit_count", width: float = 5) -> DataFrame:
    """Rows and share per fixed-width bucket (value / width toward zero)."""
    b = df.groupBy((F.col(col) / width).cast("bigint").alias("bucket")).agg(F.count(F.lit(1)).alias("users"))
    return b.withColumn("share", F.lit(100.0) * F.col("users") / F.sum("users").over(Window.partitionBy()))


def correlation_matrix(df: DataFrame, cols: Sequence[str] = (*FEATURES, "label")) -> DataFrame:
    """Pearson correlation of every ordered pair, from one aggregate; NULL
    when a column is constant and exactly 1 on a varying diagonal."""
    cols = list(cols)
    aggs = [F.stddev_samp(c).alias(f"_sd{i}") for i, c in enumerate(cols)]
    aggs += [F.corr(a, b).alias(f"_c{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j]
    one = df.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            varies = (F.col(f"_sd{i}") > 0) & (F.col(f"_sd{j}") > 0)
            if i == j:
                r = F.lit(1.0)
            else:
                lo, hi = min(i, j), max(i, j)
                r = F.col(f"_c{lo}_{hi}")
            entries.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.when(varies, r).alias("r")))
    return one.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def scale_features(df: DataFrame, cols: Sequence[str] = FEATURES, with_mean: bool = False, key: str = "userid",
                   out: str = "features") -> DataFrame:
    """Features as an array, each divided by its sample standard deviation
    (centred first when ``with_mean``); a constant column gives 0."""
    cols = list(cols)
    stats = df.agg(*[F.stddev_samp(c).alias(f"sd{i}") for i, c in enumerate(cols)],
                   *[F.avg(c).alias(f"mu{i}") for i, c in enumerate(cols)]).first()
    scaled = []
    for i, c in enumerate(cols):
        sd, mu = stats[f"sd{i}"], stats[f"mu{i}"]
        centred = F.col(c) - F.lit(mu) if with_mean else F.col(c)
        scaled.append(F.lit(0.0) if not sd else (centred / F.lit(sd)).cast("double"))
    return df.select(key, F.array(*scaled).alias(out), "label")


def seeded_uniform(key: str | Column, seed: int) -> Column:
    """A repeatable uniform draw in [0, 1) per key, independent of
    partitioning."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(k.cast("string"), F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 7, key: str = "userid",
                 names: Sequence[str] = ("train", "test"), part_col: str = "part") -> DataFrame:
    """Seeded split by a hash of the key: each row lands in part i with
    probability w_i / sum(w), whatever the partitioning."""
    total = float(sum(weights))
    u = seeded_uniform(key, seed)
    expr, acc = None, 0.0
    for w, name in zip(list(weights)[:-1], names):
        acc += w / total
        expr = F.when(u < acc, name) if expr is None else expr.when(u < acc, name)
    last = F.lit(list(names)[len(weights) - 1])
    return df.withColumn(part_col, last if expr is None else expr.otherwise(last))


def _value_at_position(df: DataFrame, col: str, position: int) -> int:
    """The value at a 0-based position of a non-negative long column in
    ascending order, narrowed 16 bits at a time (each collect is at most
    65,536 rows)."""
    prefix_filter = F.lit(True)
    pos = position
    value_prefix = 0
    for shift in (48, 32, 16, 0):
        sel = df.where(prefix_filter)
        rows = sel.groupBy(F.shiftright(col, shift).alias("_b")).count().orderBy("_b").collect()
        acc = 0
        for r in rows:
            if pos < acc + r["count"]:
                value_prefix = r["_b"]
                pos -= acc
                break
            acc += r["count"]
        prefix_filter = F.shiftright(col, shift) == F.lit(value_prefix)
    return value_prefix


def first_by_hash(df: DataFrame, count: int, seed: int, key: str) -> DataFrame:
    """Exactly ``count`` rows (or all) taken in a seeded hash order of the
    key, ties broken by the key; the cut is found with bounded aggregates,
    never by collecting rows."""
    h = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(seed)), F.lit(1 << 62))
    hashed = df.withColumn("_h", h)
    n = df.count()
    if count >= n:
        return df
    if count <= 0:
        return df.limit(0)
    cut = _value_at_position(hashed, "_h", count - 1)
    below = hashed.where(F.col("_h") < cut)
    tied = hashed.where(F.col("_h") == cut).orderBy(key).limit(count - below.count())
    return below.unionByName(tied).drop("_h")


def balance_classes(df: DataFrame, ratio: float = 2, seed: int = 11, key: str = "userid", label: str = "label") -> DataFrame:
    """All positive rows plus min(negatives, ratio x positives) negatives,
    chosen by a seeded hash order (exact count, no driver-side sampling)."""
    pos = df.where(F.col(label) == 1)
    neg = df.where(F.col(label) == 0).distinct()
    take = min(neg.count(), int(ratio * pos.count()))
    return pos.unionByName(first_by_hash(neg, take, seed, key))


def exact_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 5, key: str = "phone_no",
                part_col: str = "part") -> DataFrame:
    """Train/test parts with exactly round(n x test_fraction) test rows,
    chosen by a seeded hash of the key (repeatable, partition-free)."""
    n = df.count()
    test = first_by_hash(df.select(key).distinct(), round(n * test_fraction), seed, key).withColumn("_t", F.lit(True))
    return df.join(test, key, "left").select(
        *df.columns, F.when(F.col("_t"), "test").otherwise("train").alias(part_col))


def conversion_logistic(scaled: DataFrame, seed: int = 7) -> tuple[DataFrame, object]:
    """Logistic regression on scaled features; returns test predictions
    (userid, label, probability of 1, prediction at 0.5) and the model."""
    parts = random_split(scaled, (0.8, 0.2), seed)
    data = parts.withColumn("fv", array_to_vector("features"))
    lr = LogisticRegression(featuresCol="fv", labelCol="label", threshold=0.5, maxIter=100)
    model = lr.fit(data.where(F.col("part") == "train"))
    pred = model.transform(data.where(F.col("part") == "test"))
    prob = vector_to_array("probability")[1]
    return pred.select("userid", "label", prob.alias("probability"),
                       F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction")), model


def conversion_forest(scaled: DataFrame, seed: int = 7, trees: int = 10, max_categories: int = 4) -> tuple[DataFrame, PipelineModel]:
    """A ten-tree forest: label indexed for training and mapped back; features
    with at most four values are treated as categorical."""
    parts = random_split(scaled, (0.8, 0.2), seed)
    data = parts.withColumn("fv", array_to_vector("features")).withColumn("label_text", F.col("label").cast("string"))
    labels = StringIndexer(inputCol="label_text", outputCol="label_idx").fit(data)
    pipe = Pipeline(stages=[
        labels,
        VectorIndexer(inputCol="fv", outputCol="fx", maxCategories=max_categories, handleInvalid="keep"),
        RandomForestClassifier(featuresCol="fx", labelCol="label_idx", numTrees=trees, seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels.labels),
    ])
    model = pipe.fit(data.where(F.col("part") == "train"))
    pred = model.transform(data.where(F.col("part") == "test"))
    return pred.select("userid", "label", F.col("predicted_label").cast("double").alias("prediction")), model


def classification_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Confusion counts, accuracy, error rate and class-weighted precision,
    recall and F1 of binary predictions, as (metric, value) rows."""
    y, p = F.col(label), F.col(prediction)
    c = pred.agg(*[F.count_if((y == a) & (p == b)).cast("double").alias(f"n_{a}{b}") for a in (0, 1) for b in (0, 1)])
    n = F.col("n_00") + F.col("n_01") + F.col("n_10") + F.col("n_11")
    acc = (F.col("n_00") + F.col("n_11")) / n

    def prec(cls: int) -> Column:
        tp = F.col(f"n_{cls}{cls}")
        predicted = F.col(f"n_0{cls}") + F.col(f"n_1{cls}")
        return F.when(predicted > 0, tp / predicted).otherwise(0.0)

    def rec(cls: int) -> Column:
        tp = F.col(f"n_{cls}{cls}")
        actual = F.col(f"n_{cls}0") + F.col(f"n_{cls}1")
        return F.when(actual > 0, tp / actual).otherwise(0.0)

    def f1(cls: int) -> Column:
        return F.when(prec(cls) + rec(cls) > 0, 2 * prec(cls) * rec(cls) / (prec(cls) + rec(cls))).otherwise(0.0)

    w0 = (F.col("n_00") + F.col("n_01")) / n
    w1 = (F.col("n_10") + F.col("n_11")) / n
    metrics = [
        ("n_00", F.col("n_00")), ("n_01", F.col("n_01")), ("n_10", F.col("n_10")), ("n_11", F.col("n_11")),
        ("accuracy", acc), ("error_rate", 1 - acc),
        ("weighted_precision", w0 * prec(0) + w1 * prec(1)),
        ("weighted_recall", w0 * rec(0) + w1 * rec(1)),
        ("weighted_f1", w0 * f1(0) + w1 * f1(1)),
    ]
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value")) for m, v in metrics]))
    return c.select(rows.alias("_m")).select("_m.*")


RETENTION_FEATURES = ("consume", "join_time", "count_duration")


def retention_pipeline(iterations: int = 10, reg: float = 0.01) -> Pipeline:
    """Centre and scale by training statistics, then a linear SVM without
    intercept.  The features must not be NULL."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(RETENTION_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LinearSVC(featuresCol="features", labelCol="label", maxIter=iterations, regParam=reg, fitIntercept=False),
    ])


def retention_svm(training: DataFrame, seed: int = 5, iterations: int = 10, reg: float = 0.01
                  ) -> tuple[DataFrame, PipelineModel]:
    """Fit on about 80% of subscribers; test rows with margin and prediction.
    A NULL feature counts as 0."""
    parts = exact_split(training.fillna(0, list(RETENTION_FEATURES)), 0.2, seed, key="phone_no")
    model = retention_pipeline(iterations, reg).fit(parts.where(F.col("part") == "train"))
    pred = model.transform(parts.where(F.col("part") == "test"))
    margin = vector_to_array("rawPrediction")[1]
    return pred.select("phone_no", "label", margin.alias("margin"),
                       F.when(margin > 0, 1.0).otherwise(0.0).alias("prediction")), model


def binary_metrics(pred: DataFrame, label: str = "label", score: str = "margin", prediction: str = "prediction") -> DataFrame:
    """Accuracy, area under ROC and area under PR (tied scores form one step)."""
    spark = pred.sparkSession
    data = pred.select(F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("score"),
                       F.col(prediction).cast("double").alias("prediction"))
    acc = data.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    roc = ev.setMetricName("areaUnderROC").evaluate(data)
    pr = ev.setMetricName("areaUnderPR").evaluate(data)
    return spark.createDataFrame([("accuracy", float(acc)), ("auc_roc", float(roc)), ("auc_pr", float(pr))],
                                 "metric string, value double")


def retention_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every subscriber with features, labelled by the saved model.  A NULL
    feature counts as 0, as in training, and is returned as it was."""
    given = features.withColumn("given", F.struct(*RETENTION_FEATURES))
    pred = model.transform(given.fillna(0, list(RETENTION_FEATURES)))
    return pred.select("phone_no", "given.*", F.col("prediction").cast("double").alias("label"))
