"""Matrix-factorisation recommendation on implicit page-visit ratings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.relational import first_n_per_key
from clickwise.session import checkpoint_root


def band_rating(count: str = "count"):
    """1..8 visits keep their count, 9..23 become 9, more become 10."""
    c = F.col(count)
    return F.when(c <= 8, c).when(c <= 23, 9).otherwise(10).cast("double")


def pair_ratings(df: DataFrame, user: str = "uid", item: str = "pid", mode: str = "banded",
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """One rating per (user, item) from its visit count: ``banded``,
    ``count`` or ``binary``."""
    counts = df.groupBy(*group_cols, user, item).agg(F.count(F.lit(1)).alias("count"))
    rating = {"banded": band_rating("count"), "count": F.col("count").cast("double"),
              "binary": F.lit(1.0)}[mode]
    return counts.select(*group_cols, user, item, rating.alias("rating"))


def implicit_ratings(df: DataFrame, user: str = "uid", item: str = "pid", ts: str = "timestamp_format",
                     mode: str = "banded") -> DataFrame:
    """Ratings of users with more than one distinct (item, time) event."""
    events = df.select(user, item, ts).distinct()
    active = events.groupBy(user).count().where(F.col("count") > 1).select(user)
    return pair_ratings(df.join(active, user, "left_semi"), user, item, mode)


def als_fit(ratings: DataFrame, rank: int = 10, iterations: int = 8, reg: float = 0.09, alpha: float = 1.0,
            implicit: bool = True, seed: int = 42, user: str = "uid", item: str = "pid",
            num_blocks: int | None = None) -> ALSModel:
    """Explicit or implicit ALS; ``alpha`` only acts on implicit ratings.

    Ids must fit in an int; dense ids from ``dense_ids`` do up to 2**31 - 1.
    """
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, alpha=alpha, implicitPrefs=implicit, seed=seed,
              userCol=user, itemCol=item, ratingCol="rating", coldStartStrategy="drop", nonnegative=False)
    data = ratings.select(F.col(user).cast("int").alias(user), F.col(item).cast("int").alias(item), "rating")
    als = als.setNumBlocks(num_blocks or factor_blocks(data))
    return als.fit(data)


# Ratings per factor block: below this a block's solve is cheaper than the
# shuffle that feeds it.
RATINGS_PER_BLOCK = 1_000_000


def factor_blocks(ratings: DataFrame) -> int:
    """User and item blocks for ALS: one per million ratings, at least two,
    at most the cluster's default parallelism."""
    n = ratings.count()
    cap = max(2, ratings.sparkSession.sparkContext.defaultParallelism)
    return int(min(cap, max(2, -(-n // RATINGS_PER_BLOCK))))


def als_recommend(model: ALSModel, k: int = 10, users: DataFrame | None = None, user: str = "uid",
                  item: str = "pid") -> DataFrame:
    """Top ``k`` items for every user (or a subset), seen items included, with the model's own scores, ties by item id."""
    best = factor_top_k(model.userFactors.withColumnRenamed("id", user), model.itemFactors.withColumnRenamed("id", item),
                        users, k, user, item)
    return als_rank_pairs(model, best, k, user, item)


def als_rank_pairs(model: ALSModel, pairs: DataFrame, k: int = 10, user: str = "uid", item: str = "pid") -> DataFrame:
    """Score given pairs with the model and keep each user's best ``k``
    (ties by item ascending)."""
    scored = model.transform(pairs.select(F.col(user).cast("int").alias(user), F.col(item).cast("int").alias(item)))
    scored = scored.select(F.col(user).cast("bigint").alias(user), F.col(item).cast("bigint").alias(item),
                           F.col("prediction").cast("double").alias("score"))
    return first_n_per_key(scored, user, [F.col("score").desc(), F.col(item)], k, seq_col="rank").withColumn(
        "rank", F.col("rank").cast("int"))


# Users that a task looks at together, items of a block, users scored at a time (a matrix of a million scores), and the
# longest item vectors, which every task knows.
USER_BLOCK, ITEM_BLOCK, SCORED_USERS, LONGEST = 1024, 8192, 128, 1024
# Users that meet a block of items in one task, items of a cell within a block, and items that set where the blocks lie.
USER_GROUP, ITEM_CELL, PLACED_ITEMS = 8192, 128, 16384


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """The columns of each row's ``k`` highest scores, best first, ties by column."""
    k = min(k, scores.shape[1])
    low = -scores
    last = np.partition(low, k - 1, axis=1)[:, k - 1:k]
    row, column = np.nonzero(~(low > last))  # few more than k a row, unless many tie
    order = np.lexsort((column, low[row, column], row))
    first = np.searchsorted(row, np.arange(len(scores)))
    return column[order][first[:, None] + np.arange(k)]


def _top(wanted: np.ndarray, offered: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The columns and scores of each user's best ``k``.

    Products are added one dimension after the other.  A score so never depends
    on which others are computed with it, as it may in a matrix product: equal
    vectors tie, and a second run finds the same.
    """
    best, top = [], []
    for start in range(0, len(wanted), SCORED_USERS):
        some = wanted[start:start + SCORED_USERS]
        scores = np.zeros((len(some), offered.shape[1]))
        for u, i in zip(some.T, offered):
            scores += u[:, None] * i
        best.append(_best(scores, k))
        top.append(np.take_along_axis(scores, best[-1], axis=1))
    return np.concatenate(best), np.concatenate(top)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _scores(users: pd.DataFrame, items: pd.DataFrame, item: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The items and scores of each user's best ``k``, ties by item id."""
    items = items.sort_values(item)
    best, top = _top(_matrix(users["v"]), np.ascontiguousarray(_matrix(items["v"]).T), k)
    return items[item].to_numpy()[best], top


def _near(vectors: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers of near vectors, at most ``size`` together: halves along the widest dimension, halved again."""
    groups, todo = [], [np.arange(len(vectors))]
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            groups.append(np.sort(rows))
        else:
            widest = vectors[rows].var(axis=0).argmax()
            todo += np.array_split(rows[np.argsort(vectors[rows, widest])], 2)
    return groups


def _reach(wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The most that each user can score on vectors between ``low`` and ``high``, one row per group of items."""
    rounding = 1e-12 * np.abs(wanted) @ np.maximum(np.abs(low), np.abs(high)).T
    return np.maximum(wanted, 0) @ high.T + np.minimum(wanted, 0) @ low.T + rounding


def _item_cells(items: DataFrame, item: str) -> DataFrame:
    """Items in blocks ``_ib`` of near vectors, one row per cell of still nearer ones, with the least and greatest value
    of every dimension.  A bounded sample sets where the blocks lie; every item is in one."""
    n_items = items.count()
    sample = items.sample(min(1.0, PLACED_ITEMS / max(n_items, 1)), seed=1).limit(2 * PLACED_ITEMS).toPandas()
    if sample.empty:
        sample = items.limit(1).toPandas()
    vectors = _matrix(sample["v"])
    centres = np.stack([vectors[rows].mean(axis=0) for rows in _near(vectors, max(16, len(vectors) * ITEM_BLOCK // n_items))])

    def nearest(v: np.ndarray) -> np.ndarray:
        return ((centres ** 2).sum(axis=1) - 2 * v @ centres.T).argmin(axis=1)

    # Crowded places, such as many equal vectors, have several blocks.
    share = np.bincount(nearest(vectors), minlength=len(centres)) / len(vectors)
    parts = np.maximum(1, np.ceil(share * n_items / (2 * ITEM_BLOCK))).astype(int)
    first = np.cumsum(parts) - parts

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at = nearest(_matrix(batch["v"]))
                yield batch.assign(_ib=first[at] + batch[item].to_numpy() % parts[at])

    def cells(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(item)
        ids, v = block[item].to_numpy(), _matrix(block["v"])
        groups = _near(v, ITEM_CELL)
        return pd.DataFrame({"_ib": block["_ib"].iloc[0], "ids": [ids[g] for g in groups], "v": [v[g].ravel() for g in groups],
                             "low": [v[g].min(axis=0) for g in groups], "high": [v[g].max(axis=0) for g in groups]})

    placed = items.select(item, "v").mapInPandas(place, f"{item} bigint, v array<double>, _ib int")
    return placed.groupBy("_ib").applyInPandas(
        cells, "_ib int, ids array<bigint>, v array<double>, low array<double>, high array<double>")


def factor_top_k(user_factors: DataFrame, item_factors: DataFrame, users: DataFrame | None = None, k: int = 10,
                 user: str = "uid", item: str = "pid", features: str = "features") -> DataFrame:
    """Top ``k`` items by dot product for each listed user, ties by item id.

    Every user is first scored on the items with the longest vectors.  The
    others lie in blocks of near vectors.  The least and greatest values of a
    block's dimensions limit what a user can score there, so a user meets only
    the blocks, and in them the cells, that could still reach its k-th best
    score.  Users without factors are skipped.
    """
    checkpoint_root(user_factors.sparkSession)
    wanted = user_factors.select(F.col(user).cast("bigint").alias(user), F.col(features).cast("array<double>").alias("v"))
    if users is not None:
        wanted = wanted.join(users.select(F.col(user).cast("bigint").alias(user)).distinct(), user, "left_semi")
    squares = F.aggregate(features, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    offered = item_factors.select(F.col(item).cast("bigint").alias(item), F.col(features).cast("array<double>").alias("v"),
                                  F.sqrt(squares).alias("length"))
    n_known = max(LONGEST, k)
    longest = offered.orderBy(F.desc("length"), item).limit(n_known + 1).toPandas()
    if longest.empty:
        return wanted.limit(0).select(user, F.lit(0).cast("bigint").alias(item), F.lit(0.0).alias("score"), F.lit(0).alias("rank"))
    blocks, block_ids = None, np.array([], int)
    if len(longest) > n_known:
        # The last one and all after it are left to the blocks.
        last = longest.iloc[-1]
        length, number = float(last["length"]), int(last[item])
        longest = longest[(longest["length"] != length) | (longest[item] != number)]
        rest = offered.where((F.col("length") < length) | ((F.col("length") == length) & (F.col(item) >= number)))
        blocks = _item_cells(rest, item).checkpoint()
        sides = [F.array(*(side(F.col(name)[j]) for j in range(len(last["v"])))).alias(name)
                 for name, side in (("low", F.min), ("high", F.max))]
        boxes = blocks.groupBy("_ib").agg(*sides).toPandas()  # one row per block of items
        block_ids, low, high = boxes["_ib"].to_numpy(), _matrix(boxes["low"]), _matrix(boxes["high"])

    def first_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), USER_BLOCK):
                u = batch.iloc[start:start + USER_BLOCK]
                ids, scores = _scores(u, longest, item, k) if len(longest) else (np.zeros((len(u), 0), int), np.zeros((len(u), 0)))
                least = scores[:, k - 1] if scores.shape[1] >= k else np.full(len(u), -np.inf)
                to_ask = [[]] * len(u)
                if len(block_ids):
                    to_ask = [block_ids[row] for row in _reach(_matrix(u["v"]), low, high) >= least[:, None]]
                yield pd.DataFrame({user: u[user], "v": u["v"], "least": least, "blocks": to_ask,
                                    "items": list(ids), "scores": list(scores)})

    first = wanted.repartition(user).mapInPandas(
        first_scores, f"{user} bigint, v array<double>, least double, blocks array<int>, items array<bigint>, "
                      "scores array<double>")
    known = F.posexplode(F.arrays_zip("items", "scores")).alias("i", "best")
    columns = [user, F.col("best.items").alias(item), F.col("best.scores").alias("score"), (F.col("i") + 1).alias("rank")]
    if blocks is None:
        return first.select(user, known).select(*columns)
    first = first.checkpoint()
    finished = first.where(F.size("blocks") == 0).select(user, known).select(*columns)

    asking = first.select(user, "v", "least", F.explode("blocks").alias("_ib"))
    groups = asking.groupBy("_ib").agg(F.ceil(F.count("*") / USER_GROUP).cast("int").alias("n"))  # one row per block
    asking = asking.join(F.broadcast(groups), "_ib").withColumn("_ub", F.pmod(F.xxhash64(user), F.col("n")).cast("int")).drop("n")
    asked = blocks.join(F.broadcast(groups), "_ib").withColumn("_ub", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).drop("n")

    def score(u: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        found = [(np.array([], int), np.array([], int), np.array([]))]
        for start in range(0, len(u) if len(cells) else 0, USER_BLOCK):
            some = u.iloc[start:start + USER_BLOCK]
            names, v, least = some[user].to_numpy(), _matrix(some["v"]), some["least"].to_numpy()
            could = _reach(v, _matrix(cells["low"]), _matrix(cells["high"])) >= least[:, None]
            for ids, vectors, rows in zip(cells["ids"], cells["v"], could.T):
                if rows.any():
                    best, scores = _top(v[rows], vectors.reshape(len(ids), -1).T, k)
                    row, column = np.nonzero(scores >= least[rows][:, None])
                    found.append((names[rows][row], ids[best[row, column]], scores[row, column]))
        return pd.DataFrame(dict(zip((user, item, "score"), map(np.concatenate, zip(*found)))))

    candidates = asking.groupBy("_ib", "_ub").cogroup(asked.groupBy("_ib", "_ub")).applyInPandas(
        score, f"{user} bigint, {item} bigint, score double")
    candidates = candidates.union(first.where(F.size("blocks") > 0).select(user, known).select(*columns[:3]))
    w = Window.partitionBy(user).orderBy(F.col("score").desc(), F.col(item))
    return finished.union(candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))


def als_grid_search(train: DataFrame, valid: DataFrame, grid: Sequence[dict], parallelism: int = 4,
                    user: str = "uid", item: str = "pid") -> DataFrame:
    """Fit every grid cell on ``train`` and score its top-k items for the
    users present in both parts by mean F1 against their ``valid`` items.

    Cells are independent Spark jobs run a few at a time, so the cluster
    stays busy between the short iterations of each fit.  Returns one row
    per cell in grid order with ``mean_f1``.
    """
    from clickwise.operators.rules import ranking_metrics

    spark = train.sparkSession
    both = train.select(user).distinct().join(valid.select(user).distinct(), user)

    def score(cell: dict) -> tuple:
        model = als_fit(train, cell["rank"], cell["iterations"], cell["reg"], cell["alpha"], cell["implicit"],
                        user=user, item=item)
        recs = als_recommend(model, cell["k"], users=both, user=user, item=item)
        f1 = ranking_metrics(both, recs, valid.select(user, item), [cell["k"]], user, item).first()["mean_f1"]
        return (cell["rank"], cell["iterations"], cell["reg"], cell["alpha"], cell["implicit"], cell["k"],
                float(f1 or 0.0))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(score, grid))
    return spark.createDataFrame(rows, "rank int, iterations int, reg double, alpha double, implicit boolean, "
                                       "k int, mean_f1 double")
