"""Whitening embeddings: their leading principal components, scaled to unit variance.

Components are taken as whole numbers, so counts, sums and deviations are
exact.  Only the covariance of the distinct vectors, a matrix as wide as one
vector, reaches Spark's driver, where its leading eigenvectors are found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.common import saved
from clickwise.llm.eigen import leading_components

RESULT = ("struct<deviation: decimal(38,0), whitened: array<double>>")


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors say: their number, the sum per dimension, and the eigenvalues, eigenvectors (as
    columns) and trace of their covariance."""

    n: int
    sums: tuple[int, ...]
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def usable(vector: Column) -> Column:
    """Is there a vector, and are all its components numbers?"""
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _centred(digits: np.ndarray, n: int, sums: tuple[int, ...]) -> np.ndarray:
    """digits - sums / n; the whole part of the mean is taken off first, so that nothing is lost to rounding."""
    whole = np.array([s // n for s in sums])
    return (digits - whole) - np.array([s % n / n for s in sums])


def _products(fit: DataFrame, width: int, rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of r r' over what ``rows`` makes of the fit list; one partial sum per partition is shuffled, by row."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            made = rows(_matrix(batch.column(0), width))
            total = total + made.T @ made
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["i", "row"])

    summed = (fit.select("x").mapInArrow(partial, "i int, row array<double>").groupBy("i")
              .agg(vector_to_array(Summarizer.sum(array_to_vector("row"))).alias("row")).orderBy("i").collect())
    return np.array([r.row for r in summed])


def fit_whitening(fit: DataFrame, components: int) -> Whitening | None:
    """Learn from a table of distinct whole-number vectors ``x`` of one length; None if it is empty."""
    sums = (fit.select(F.posexplode("x").alias("i", "c")).groupBy("i")
            .agg(F.count("*").alias("n"), F.sum(F.col("c").cast("decimal(19,0)")).alias("s")).orderBy("i").collect())
    if not sums:
        return None
    n, totals = sums[0].n, tuple(int(r.s) for r in sums)
    covariance = _products(fit, len(totals), lambda x: _centred(x, n, totals)) / n
    values, vectors = leading_components(covariance, components)
    return Whitening(n, totals, values, vectors, float(np.trace(covariance)))


def _whitened(digits: np.ndarray, model: Whitening) -> np.ndarray:
    return _centred(digits, model.n, model.sums) @ (model.vectors / np.sqrt(model.values))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the whitened fit list's covariance is from the identity: the largest absolute difference."""
    k = len(model.values)
    if not k:
        return 0.0
    return float(np.abs(_products(fit, len(model.sums), lambda x: _whitened(x, model)) / model.n - np.eye(k)).max())


def apply_whitening(x: Column, model: Whitening) -> Column:
    """Per vector: deviation, the sum of (n x - sums)^2, exact, and its whitened components."""

    @F.arrow_udf(RESULT)
    def apply(vectors: pa.Array) -> pa.Array:
        digits = _matrix(vectors, len(model.sums))
        reach = model.n * max(abs(int(digits.min(initial=0))), abs(int(digits.max(initial=0)))) + max(map(abs, model.sums))
        exact = np.int64 if reach * reach * len(model.sums) < 1 << 63 else object
        far = digits.astype(exact) * model.n - np.array(model.sums, dtype=exact)
        deviation = pa.array([int(d) for d in (far * far).sum(axis=1)], pa.decimal128(38, 0))
        return pa.StructArray.from_arrays([deviation, pa.array(list(_whitened(digits, model)), pa.list_(pa.float64()))],
                                          ["deviation", "whitened"])

    return apply(x)


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: id, component (from 1, by falling variance), n (distinct vectors),
    deviation, whitened, explained (the component's share of the variance) and identity_error (see the function).

    A vector's entries c count as floor(scale * c); the covariance is that of
    the distinct vectors.  Vectors that are null or hold null or non-finite
    entries are left out, and so are those of another length than most
    (ties: the longer).  Ids may be null or repeat.  Components without
    variance can't be scaled and have no rows: one distinct vector, or no
    table rows, give an empty result.
    """
    spark = vectors.sparkSession
    c = F.col(vector_col)
    rows = saved(vectors.where(usable(c)).select(
        F.col(id_col).alias("id"), F.transform(c, lambda e: F.floor(e.cast("double") * scale)).alias("x")), "vectors")
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.where(F.size("x") == (width.width if width else 0))
    fit = saved(rows.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fit, components)
    schema = f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, component int, n long, deviation decimal(38,0), " \
             "whitened double, explained double, identity_error double"
    if model is None or not len(model.values):
        return spark.createDataFrame([], schema)
    shares = F.array(*(F.lit(float(e) / model.trace) for e in model.values))
    found = rows.select("id", apply_whitening(F.col("x"), model).alias("w"))
    return found.select("id", "w.deviation", F.posexplode("w.whitened").alias("i", "whitened")).select(
        F.col("id").alias(id_col), (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("i")].alias("explained"), F.lit(identity_error(fit, model)).alias("identity_error"))
