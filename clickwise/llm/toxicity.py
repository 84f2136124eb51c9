"""Toxicity categories by a chain of classifiers.

The categories are predicted one after another, and each linear model sees the
probabilities of the categories before it.  While learning, those are
predicted by models that have not seen the document (out of fold), as the
probabilities of new documents will be.

Texts are described by the beginnings of their words, which stay the same when
an abusive word is inflected or compounded.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.llm.common import saved
from clickwise.llm.linear import fit_logistic, labelled_sample, sigmoid

SAMPLE = 10_000     # labelled documents to learn from, at most
TERMS = 256         # word beginnings that the models know
BEGINNINGS = (4, 6)  # their lengths
FOLDS = 3
CATEGORIES = ("severe", "mild", "toxic")  # in chain order; the last one decides

_WORD = re.compile(r"[^\W\d_]+")


def beginnings(text: str | None) -> set[str]:
    words = set(_WORD.findall((text or "").lower()))
    return {w[:n] for w in words for n in BEGINNINGS}


@F.pandas_udf(T.ArrayType(T.StringType()))
def _beginnings(texts: pd.Series) -> pd.Series:
    return pd.Series([sorted(beginnings(t)) for t in texts], dtype=object)


@dataclass
class ToxicityModel:
    """``weights[c]`` has the intercept, the terms and the probabilities of the categories before c."""

    terms: list[str]
    weights: list[np.ndarray]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One column per category for rows of 0 and 1 per term."""
        x = np.column_stack([np.ones(len(x)), x])
        for w in self.weights:
            x = np.column_stack([x, sigmoid(x @ w)])
        return x[:, len(x[0]) - len(self.weights):]

    def rows(self, texts: pd.Series) -> np.ndarray:
        place = {t: i for i, t in enumerate(self.terms)}
        x = np.zeros((len(texts), len(place)), dtype=np.float32)
        for row, text in zip(x, texts):
            row[[place[t] for t in beginnings(text) & place.keys()]] = 1
        return x


def fit_chain(x: np.ndarray, y: np.ndarray, folds: int = FOLDS, penalty: float = 0.3) -> list[np.ndarray]:
    """Weights of the chain for labels ``y`` with one column per category."""
    x = np.column_stack([np.ones(len(x)), x])
    fold, weights = np.arange(len(x)) % folds, []
    for labels in y.T:
        weights.append(fit_logistic(x, labels, penalty))
        unseen = np.zeros(len(x))
        for k in range(folds):
            unseen[fold == k] = sigmoid(x[fold == k] @ fit_logistic(x[fold != k], labels[fold != k], penalty))
        x = np.column_stack([x, unseen])
    return weights


def categories(x: np.ndarray, toxic: np.ndarray, abusive: np.ndarray) -> np.ndarray:
    """Labels of the three categories from one flag: toxic documents with at least the median number of abusive
    terms are severe, the others mild."""
    count = x[:, abusive].sum(axis=1)
    many = count >= (np.median(count[toxic == 1]) if (toxic == 1).any() else 0)
    return np.column_stack([(toxic == 1) & many, (toxic == 1) & ~many, toxic == 1]).astype(float)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents.

    The terms known to the model are those whose share among toxic and other
    documents differs most, measured in standard errors.  Without labels of
    both kinds nothing is toxic.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("_toxic"))
    chosen = labelled_sample(docs.select(id_col, text_col), known, sample, id_col)
    chosen = saved(chosen.select(_beginnings(text_col).alias("terms"), "_toxic"), "toxicity-sample")
    total, toxic = chosen.agg(F.count("*"), F.coalesce(F.sum("_toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return ToxicityModel([], [np.array([-30.0])] + [np.array([-30.0] + [0.0] * i) for i in (1, 2)])
    counts = (chosen.select(F.explode("terms").alias("term"), "_toxic").groupBy("term")
              .agg(F.sum("_toxic").alias("t"), F.count("*").alias("n")).where("n > 1"))
    share = F.col("n") / total
    error = F.sqrt(share * (1 - share + 1 / total) * (1 / toxic + 1 / (total - toxic)))
    gap = (F.col("t") / toxic - (F.col("n") - F.col("t")) / (total - toxic)) / error
    best = counts.select("term", gap.alias("gap")).orderBy(F.desc(F.abs("gap")), "term").limit(TERMS).toPandas()
    terms = best["term"].tolist()
    wanted = F.array_intersect("terms", F.lit(terms) if terms else F.array().cast("array<string>"))
    rows = chosen.select(wanted.alias("terms"), "_toxic").toPandas()
    place = {t: i for i, t in enumerate(terms)}
    x = np.zeros((len(rows), len(terms)))
    for row, found in zip(x, rows["terms"]):
        row[[place[t] for t in found]] = 1
    abusive = (best["gap"] > 0).to_numpy() & (x[rows["_toxic"].to_numpy() == 0].mean(axis=0) < 0.01)
    return ToxicityModel(terms, fit_chain(x, categories(x, rows["_toxic"].to_numpy(), abusive)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """Add a struct of the probability of each category.

    Every row stays; null and empty texts are scored as texts without words.
    An existing column named ``into`` is replaced.
    """

    @F.pandas_udf(", ".join(f"{c} double" for c in CATEGORIES))
    def score(texts: pd.Series) -> pd.DataFrame:
        parts = [model.probabilities(model.rows(texts[i:i + 1000])) for i in range(0, len(texts), 1000)]
        return pd.DataFrame(np.concatenate([*parts, np.zeros((0, len(CATEGORIES)))]), columns=list(CATEGORIES))

    return docs.withColumn(into, score.asNondeterministic()(text_col))  # evaluated once for all categories
