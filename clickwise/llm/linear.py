"""Small linear models, fitted on bounded samples of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 8) -> np.ndarray:
    """Weights of a logistic regression without intercept, by Newton's method with an L2 penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - y) + penalty * w
        curvature = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w -= step
        if np.abs(step).max(initial=0) < 1e-6:
            break
    return w


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int, id_col: str = "doc_id") -> DataFrame:
    """One document for each of at most ``size`` label rows, with the labels' columns.

    The rows are chosen by a hash of the id, so a sample does not depend on
    how the tables are stored.  They are at most ``size`` short rows, which is
    why they may be broadcast.  Of documents that share an id, the first in
    order of its columns is taken, and equal label rows count once.
    """
    chosen = labels.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), *labels.columns).limit(size)
    own = [c for c in docs.columns if c != id_col]
    found = docs.join(F.broadcast(chosen.distinct()), id_col)
    return found.groupBy(*chosen.columns).agg(F.min(F.struct(*own)).alias("document")).select(*chosen.columns, "document.*")
