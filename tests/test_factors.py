"""The best items by dot product equal a full comparison, and long vectors save most of it."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from clickwise.operators import factors


def frame(spark, name: str, vectors: np.ndarray):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], f"{name} bigint, features array<float>")


@pytest.mark.parametrize("spread", [0, 3])
def test_best_items_equal_a_full_comparison(spark, monkeypatch, spread):
    monkeypatch.setattr(factors, "USER_BLOCK", 8)
    monkeypatch.setattr(factors, "ITEM_BLOCK", 20)
    monkeypatch.setattr(factors, "LONGEST", 10)
    rng = np.random.default_rng(1)
    users = rng.integers(-3, 4, (40, 3)).astype(float)
    users[0] = 0
    items = np.concatenate([rng.integers(-3, 4, (150, 3)), [[0, 0, 0]]]) * np.exp2(-rng.integers(0, spread + 1, (151, 1)))
    got = {}
    for r in factors.factor_top_k(frame(spark, "uid", users), frame(spark, "pid", items), k=5).collect():
        got[r["uid"], r["rank"]] = (r["pid"], r["score"])
    scores = users @ items.T
    for u, row in enumerate(scores):
        for rank, pid in enumerate(np.lexsort((np.arange(len(row)), -row))[:5]):
            assert got.pop((u, rank + 1)) == (pid, row[pid])
    assert not got


def test_few_items_and_none(spark):
    users, items = np.ones((3, 2)), np.array([[1.0, 1.0], [2.0, 0.0]])
    found = factors.factor_top_k(frame(spark, "uid", users), frame(spark, "pid", items), k=5)
    assert sorted((r["uid"], r["rank"], r["pid"]) for r in found.collect()) == [(u, k + 1, k) for u in range(3) for k in range(2)]
    assert factors.factor_top_k(frame(spark, "uid", users), frame(spark, "pid", items).limit(0)).count() == 0


def test_scoring_a_block_holds_few_scores_at_a_time():
    rng = np.random.default_rng(2)
    users = pd.DataFrame({"v": list(rng.normal(size=(factors.USER_BLOCK, 4)))})
    items = pd.DataFrame({"pid": np.arange(factors.ITEM_BLOCK), "v": list(rng.normal(size=(factors.ITEM_BLOCK, 4)))})
    tracemalloc.start()
    try:
        factors._scores(users, items, "pid", 10)
        peak = tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
    assert peak < 60, peak  # MB; all scores of the block are 67


def test_equally_long_vectors_are_not_all_scored(spark, monkeypatch):
    """Pages that only one busy visitor opened have long vectors in one direction; other visitors needn't meet them."""
    rng = np.random.default_rng(3)
    items = rng.normal(size=(4000, 4))
    items[:3000] = [9, 0, 0, 0] + items[:3000] * 0.1
    items = (items / np.linalg.norm(items, axis=1, keepdims=True)).astype(np.float32).astype(float)
    users = rng.normal(size=(300, 4)).astype(np.float32).astype(float)
    scored = spark.sparkContext.accumulator(0)

    def counted(search, size):
        def run(wanted, offered, *more):
            scored.add(len(wanted) * size(offered))
            return search(wanted, offered, *more)
        return run

    monkeypatch.setattr(factors, "ITEM_BLOCK", 250)
    monkeypatch.setattr(factors, "LONGEST", 100)
    monkeypatch.setattr(factors, "_scores", counted(factors._scores, len))
    monkeypatch.setattr(factors, "_top", counted(getattr(factors, "_top", None), lambda offered: offered.shape[1]), raising=False)
    found = factors.factor_top_k(frame(spark, "uid", users), frame(spark, "pid", items), k=5).collect()
    assert 0 < scored.value < users.shape[0] * items.shape[0] / 3
    best = np.argsort(-(users @ items.T), axis=1)[:, :5]
    assert {(r["uid"], r["rank"]): r["pid"] for r in found} == {(u, n + 1): p for u, row in enumerate(best) for n, p in enumerate(row)}


def test_recommended_pages_tie_by_id(spark):
    ratings = spark.createDataFrame([(u, p, 1.0) for u in range(5) for p in range(30)], "uid long, pid long, rating double")
    model = factors.als_fit(ratings, rank=2, iterations=2)
    user = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    page = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    got = {(r["uid"], r["rank"]): r["pid"] for r in factors.als_recommend(model, 4).collect()}
    for u, v in user.items():
        scores = {p: sum(a * b for a, b in zip(v.tolist(), w.tolist())) for p, w in page.items()}
        assert [got.pop((u, n)) for n in range(1, 5)] == sorted(scores, key=lambda p: (-scores[p], p))[:4]
    assert not got
