"""Exact top-k search by inner product with a three-phase uniform threshold.

A score is the sum of two partial scores, one from each half of the
components.  First the best entries of every local list of partial scores are
gathered and scored; the k-th best score seen so far is a safe cutoff.  A
score can only reach it if one of its halves reaches half of it, so with the
cutoff at hand each list gives up all entries from there on, and only those
are scored in full.

Queries and candidates meet in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.common import saved

QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 4096
OWN = -(1 << 62)  # stands in for the score of a query with itself; below all others
FOUND = "query_id long, copy long, vec_id long, score long"


def _matrix(vectors: pd.Series, width: int, kind: type) -> np.ndarray:
    out = np.zeros((len(vectors), width), kind)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _partial_scores(queries: pd.DataFrame, candidates: pd.DataFrame, kind: type) -> list[np.ndarray]:
    """Both halves' scores of every query with every candidate, and ``OWN`` for a query's own row."""
    width = max(queries["v"].map(len).max(), candidates["v"].map(len).max())
    q, c = _matrix(queries["v"], width, kind), _matrix(candidates["v"], width, kind)
    half = width // 2
    scores = [q[:, :half] @ c[:, :half].T, q[:, half:] @ c[:, half:].T]
    own = queries["id"].to_numpy()[:, None] == candidates["id"].to_numpy()[None, :]
    for s in scores:
        s[own] = OWN
    return scores


def _best(queries: pd.DataFrame, candidates: pd.DataFrame, rows: np.ndarray, cols: np.ndarray, scores: np.ndarray,
          k: int) -> pd.DataFrame:
    """The k best of the given entries of each query, ties to the smaller id."""
    ids = candidates["id"].to_numpy()[cols]
    order = np.lexsort((ids, -scores, rows))
    order = order[scores[order] > OWN]
    rows, ids, scores = rows[order], ids[order], scores[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    rows, ids, scores = rows[place < k], ids[place < k], scores[place < k]
    return pd.DataFrame({"query_id": queries["id"].to_numpy()[rows], "copy": queries["copy"].to_numpy()[rows],
                         "vec_id": ids, "score": scores.astype(np.int64)})


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The k best candidates of every query: query_id, rank (from 1), vec_id, score.

    Components x count as floor(scale * x), and scores are exact; they must
    stay below 2^62.  Candidates are
    all rows but those with the query's id; a query with fewer than k gets all
    of them.  Vectors that are null or hold null or non-finite components take
    no part, and neither do rows without an id; a shorter vector counts as
    filled up with zeros.  A query row that is repeated is answered once.
    """
    x = F.col(vector_col)
    usable = x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    digits = F.transform(x, lambda c: F.floor(c.cast("double") * scale))
    rows = saved(vectors.where(usable & F.col(id_col).isNotNull())
                 .select(F.col(id_col).cast("long").alias("id"), digits.alias("v"), is_query.alias("asks")), "vectors")
    asking = rows.where("asks").select("id", "v", F.xxhash64("v").alias("copy")).distinct()
    n_q = max(1, math.ceil(asking.count() / QUERY_BLOCK))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width"),
                    F.max(F.greatest(F.array_max("v"), -F.array_min("v"))).alias("greatest")).first()
    n_c = max(1, math.ceil(size.n / CANDIDATE_BLOCK))
    # Sums of whole numbers are exact in floating point up to 2^53, and much faster.
    kind = np.float64 if (size.width or 0) * (size.greatest or 0) ** 2 < 1 << 53 else np.int64

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))).groupBy("qb", "cb"))

    candidates = dealt(rows.select("id", "v").toDF("id", "v"), "cb", n_c, "qb", n_q)

    def first_lists(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(others):
            return pd.DataFrame({"query_id": [], "copy": [], "vec_id": [], "score": []}, dtype=np.int64)
        halves = _partial_scores(queries, others, kind)
        top = min(k, len(others))
        cols = np.concatenate([np.argpartition(-s, top - 1, axis=1)[:, :top] for s in halves], axis=1)
        cols.sort(axis=1)
        once = np.concatenate([np.ones((len(cols), 1), bool), cols[:, 1:] != cols[:, :-1]], axis=1)
        at, cols = np.nonzero(once)[0], cols[once]
        return _best(queries, others, at, cols, halves[0][at, cols] + halves[1][at, cols], k)

    def remaining(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(others):
            return pd.DataFrame({"query_id": [], "copy": [], "vec_id": [], "score": []}, dtype=np.int64)
        halves = _partial_scores(queries, others, kind)
        cutoff = queries["cutoff"].to_numpy(dtype=kind)
        at, cols = np.nonzero((2 * halves[0] >= cutoff[:, None]) | (2 * halves[1] >= cutoff[:, None]))
        scores = halves[0][at, cols] + halves[1][at, cols]
        enough = scores >= cutoff[at]
        return _best(queries, others, at[enough], cols[enough], scores[enough], k)

    best_first = Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id")
    seen = dealt(asking, "qb", n_q, "cb", n_c).cogroup(candidates).applyInPandas(first_lists, FOUND)
    cutoffs = (seen.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") == k)
               .select(F.col("query_id").alias("id"), "copy", F.col("score").alias("cutoff")))
    informed = asking.join(saved(cutoffs, "cutoffs"), ["id", "copy"], "left").fillna(OWN, "cutoff")
    found = dealt(informed, "qb", n_q, "cb", n_c).cogroup(candidates).applyInPandas(remaining, FOUND)
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
