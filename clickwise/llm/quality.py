"""Text quality by pairwise ranking.

A Bradley-Terry model gives every document a score so that, of a good and a
bad one, the good one likely scores higher: the chance is the logistic
function of the difference of their scores.  Scores are linear in a few
measures of the text, learned from all labelled documents: they are dealt into
small blocks at random, and in each block every good one is compared with every
bad one.  The threshold between good and bad is the score that tells the labels
of all these documents apart best.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.llm.common import saved
from clickwise.llm.linear import sigmoid

BLOCK = 1000      # labelled documents that are compared with one another
PENALTY = 1e-5    # on the weights' squares, against the mean loss of a comparison
STEPS = 8
LEVELS = 4096     # scores that may become the threshold
MEASURES = 12
THRESHOLD = 0.3   # the score from which a document counts as good

_SYMBOLS = re.compile(r"[^\w\s]{2,}")
_SIGNS = re.compile(r"[^\w\s]")
_DIGITS = re.compile(r"\d")


def measures(text: str | None) -> list[float]:
    """What the score is made of: length, word lengths, symbols, capitals, digits and several kinds of repetition."""
    words = (text or "").split()
    if not words:
        return [0.0] * MEASURES
    n, characters, counts = len(words), sum(map(len, words)), Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    shares = [
        len(_SYMBOLS.findall(text)) / n,                                                # runs of symbols
        sum(map(str.isupper, words)) / n,                                               # words in capitals
        sum(map(eq, words, words[1:])) / n,                                             # words said twice in a row
        sum(c for w, c in counts.items() if len(w) == 1 and not w.isalnum()) / n,       # separators between words
        len(_DIGITS.findall(text)) / characters,
        len(_SIGNS.findall(text)) / characters,
        1 - len(set(lines)) / len(lines),                                               # repeated lines
        max(counts.values()) / n,                                                       # the most frequent word
    ]
    return [math.log(n), characters / n / 10, math.log(1 + len(counts)) / math.log(1 + n), math.log(n / len(lines)),
            *(math.sqrt(min(s, 1.0)) for s in shares)]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _measures(texts: pd.Series) -> pd.Series:
    return pd.Series([measures(t) for t in texts], dtype=object)


@dataclass
class QualityModel:
    """Scores are weights times measures; ``cut`` is the score that counts as THRESHOLD."""

    weights: np.ndarray
    cut: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1."""
        return sigmoid(rows @ self.weights - self.cut + math.log(THRESHOLD / (1 - THRESHOLD)))


def _comparisons(rows: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The number of pairs of a good and a bad row, and the gradient and curvature of their loss, in one array."""
    better, worse = rows[good == 1], rows[good == 0]
    wins = sigmoid((better @ weights)[:, None] - worse @ weights)
    spread = wins * (1 - wins)
    gradient = worse.T @ (1 - wins).sum(axis=0) - better.T @ (1 - wins).sum(axis=1)
    mixed = better.T @ spread @ worse
    curvature = (better.T * spread.sum(axis=1)) @ better + (worse.T * spread.sum(axis=0)) @ worse - mixed - mixed.T
    return np.concatenate([[wins.size], gradient, curvature.ravel()])


def _learn(total: Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray], width: int) -> QualityModel:
    """Learn from blocks of labelled rows; ``total`` applies a function to every block and adds up the results.

    Without both labels there is nothing to learn from, and every document
    scores alike, just at the threshold.
    """
    weights = np.zeros(width)
    for _ in range(STEPS):
        pairs, *sums = total(lambda rows, good: _comparisons(rows, good, weights))
        if not pairs:
            return QualityModel(np.zeros(width), 0.0)
        gradient = np.array(sums[:width]) / pairs + PENALTY * weights
        curvature = np.reshape(sums[width:], (width, width)) / pairs + PENALTY * np.eye(width)
        step = np.linalg.solve(curvature, gradient)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    n, first, second = total(lambda rows, good: np.array([len(rows), (rows @ weights).sum(), ((rows @ weights) ** 2).sum()]))
    middle = first / n
    scale = math.sqrt(max(second / n - middle ** 2, 0.0)) or 1.0

    def by_level(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
        level = np.minimum(sigmoid((rows @ weights - middle) / scale) * LEVELS, LEVELS - 1).astype(int)
        return np.concatenate([np.bincount(level[good == label], minlength=LEVELS) for label in (0, 1)])

    bad, fine = total(by_level).reshape(2, LEVELS)
    right = np.cumsum(bad)[:-1] + fine.sum() - np.cumsum(fine)[:-1]  # if the threshold lies above a level
    best = np.flatnonzero(right == right.max())
    share = (best[len(best) // 2] + 1) / LEVELS
    return QualityModel(weights, float(middle + scale * math.log(share / (1 - share))))


def fit_ranking(rows: np.ndarray, good: np.ndarray) -> QualityModel:
    """Learn from the measures and labels (1 good, 0 bad) of a few documents, as one block."""
    return _learn(lambda of: of(rows, good), rows.shape[1])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Learn from all labelled documents; only sums over them reach Spark's driver.

    Of documents that share an id, one counts, and equal label rows count once.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("double").alias("_good")).distinct()
    measured = docs.select(id_col, _measures(text_col).alias("_m")).join(known, id_col).groupBy(id_col, "_good").agg(
        F.min("_m").alias("_m"))
    rows = saved(measured.select(F.xxhash64(id_col).alias("draw"), F.array_append("_m", F.col("_good")).alias("row")), "measures")
    block = F.pmod("draw", F.lit(max(1, math.ceil(rows.count() / BLOCK))))
    blocks = saved(rows.groupBy(block.alias("block")).agg(F.flatten(F.sort_array(F.collect_list("row"))).alias("rows"))
                   .select("rows"), "measure-blocks")

    def total(of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            tables = (np.reshape(rows, (-1, MEASURES + 1)) for batch in batches for rows in batch["rows"])
            sums = sum(of(table[:, :-1], table[:, -1]) for table in tables)
            if np.ndim(sums):
                yield pd.DataFrame({"sums": [sums.astype(float)]})

        parts = blocks.mapInPandas(added, "sums array<double>").toPandas()["sums"]
        return np.sum(np.stack(parts), axis=0) if len(parts) else of(np.zeros((0, MEASURES)), np.zeros(0))

    return _learn(total, MEASURES)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """The score of each text, from 0 to 1; null and empty texts are scored as texts without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([measures(t) for t in texts]).reshape(-1, MEASURES)))

    return score.asNondeterministic()(text)  # so that it runs once, however often the column is used
