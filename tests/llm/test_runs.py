"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random

import pytest

from clickwise.llm import runs


def all_runs(words: list, min_words: int) -> list[tuple[int, int, int]]:
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - p + 1):
            if i < len(words) - p and words[i] == words[i + p]:
                start = i if start is None else start
            elif start is not None:
                if i - start + p >= max(min_words, 2 * p):
                    found.setdefault((start, i - start + p), p)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words: list[str], found: list[tuple[int, int, int]]) -> str:
    dropped = {i for s, n, p in found for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(rng: random.Random, count: int) -> list[list[str]]:
    """Random words of small alphabets, with stretches copied from a few words before."""
    texts = []
    for _ in range(count):
        words = [f"w{rng.randrange(rng.choice([1, 2, 5, 60]))}" for _ in range(rng.randint(0, 240))]
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randint(0, len(words)), rng.randint(1, len(words) // 3 + 1)
            for i in range(start + period, min(len(words), start + rng.randint(2, 9) * period)):
                words[i] = words[i - period]
        texts.append(words)
    return texts


@pytest.mark.parametrize(("min_words", "tile"), [(12, 1 << 15), (12, 16), (3, 8), (40, 8)])
def test_runs_equal_brute_force(spark, monkeypatch, min_words, tile):
    monkeypatch.setattr(runs, "TILE", tile)  # small tiles, so that runs are joined over many of them
    texts = made_up_texts(random.Random(min_words + tile), 150)
    rows = [(i, " ".join(w)) for i, w in enumerate(texts)]
    got = runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string"), min_words).collect()
    assert len(got) == len(texts)
    for row in got:
        want = all_runs(texts[row.doc_id], min_words)
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == without_repeats(texts[row.doc_id], want)


def test_odd_rows_and_white_space(spark):
    loop = " \t".join(["a", "b"] * 8)  # the tab and the space stand between the same words
    rows = [(None, loop, 1), (None, loop, 1), (None, "x y", 1), (3, None, 1), (3, "", 1), (3, "\n  x", 1), (4, "é " * 40, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((str(r.doc_id), r.collapsed, [tuple(x) for x in r.runs]) for r in runs.periodic_runs(docs).collect())
    assert got == sorted([("None", "a b", [(0, 16, 2)]), ("None", "a b", [(0, 16, 2)]), ("None", "x y", []), ("3", "", []),
                          ("3", "", []), ("3", " x", []), ("4", "é", [(0, 40, 1)])])
    assert runs.periodic_runs(docs.limit(0)).count() == 0


def test_one_very_long_run(spark):
    docs = spark.createDataFrame([(1, "abc " * 200_000)], "doc_id long, text string")
    row = runs.periodic_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 200_000, 1)] and row.collapsed == "abc"
