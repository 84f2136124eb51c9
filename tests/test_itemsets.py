"""Frequent and closed itemsets against plain Python, on made-up baskets and on the real ones with their crawler."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from clickwise.operators import itemsets, rules
from clickwise.plans import recommendation


def frequent_by_lists(baskets: list[frozenset], least: int) -> dict[tuple, int]:
    where = defaultdict(set)
    for i, basket in enumerate(baskets):
        for item in basket:
            where[item].add(i)
    level = {(item,): users for item, users in where.items() if len(users) >= least}
    singles, found = dict(level), {}
    while level:
        found |= {items: len(users) for items, users in level.items()}
        level = {(*items, item): both for items, users in level.items() for (item,), others in singles.items()
                 if item > items[-1] and len(both := users & others) >= least}
    return found


def closed_by_intersections(baskets: list[frozenset], least: int) -> dict[tuple, int]:
    copies = Counter(baskets)
    sets, new = set(), set(copies)
    while new:
        sets |= new
        new = {common for a in new for b in copies if (common := a & b)} - sets
    freq = {s: sum(n for b, n in copies.items() if s <= b) for s in sets}
    return {tuple(sorted(s)): n for s, n in freq.items() if s and n >= least}


def rows(found) -> dict[tuple, int]:
    listed = found.collect()
    got = {tuple(r["items"]): r["freq"] for r in listed}
    assert len(got) == len(listed)
    return got


@pytest.mark.parametrize(("least", "seed"), [(1, 0), (2, 1), (2, 2), (3, 3), (5, 4)])
def test_made_up_baskets(spark, least, seed):
    rng = random.Random(seed)
    baskets = [frozenset(rng.sample("abcdefghijk", rng.randint(0, 5))) for _ in range(25)]
    baskets += [frozenset("abcdefgh")] * 2 + [frozenset("xyz")] * 3  # longer than the others, and repeated
    df = spark.createDataFrame([([*b, None, *list(b)[:1]],) for b in baskets], "items array<string>")
    assert rows(itemsets.closed_sets(df, least)) == closed_by_intersections(baskets, least)
    if least > 1:
        assert rows(itemsets.frequent_sets(df, least)) == frequent_by_lists(baskets, least)


def test_long_baskets_are_not_listed_item_by_item(spark, monkeypatch):
    frame, steps = type(spark.range(0)), []
    checkpoint = frame.checkpoint

    def counted(df, eager=True):
        steps.append((done := checkpoint(df, eager)).count())
        return done

    monkeypatch.setattr(frame, "checkpoint", counted)
    everything = list(range(60))
    baskets = [frozenset(map(str, b)) for b in ([everything] * 3 + [[i, (i + 1) % 60] for i in everything])]
    df = spark.createDataFrame([(list(b),) for b in baskets], "items array<string>")
    assert rows(itemsets.closed_sets(df, 2)) == closed_by_intersections(baskets, 2)
    assert max(steps) < 1000  # a long basket's pairs alone are 3,600


def test_no_baskets(spark):
    df = spark.createDataFrame([([],), (None,)], "items array<string>")
    for table in (df, df.limit(0)):
        assert itemsets.closed_sets(table, 2).count() == itemsets.frequent_sets(table, 2).count() == 0


@pytest.fixture(scope="module")
def visited(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    return base, [frozenset(r["items"]) for r in recommendation.rule_baskets(spark, base).collect()]


def test_visitor_baskets(spark, visited):
    base, baskets = visited
    low = min(recommendation.SWEEP_SUPPORTS)
    want = frequent_by_lists(baskets, rules.needed_baskets(len(baskets), low))
    assert rows(recommendation.mined_itemsets(spark, base, low)) == want
    assert rows(recommendation.shared_itemsets(spark, base)) == closed_by_intersections(baskets, 2)


def test_sweep_counts_itemsets_and_rules(spark, visited):
    base, baskets = visited
    sets = frequent_by_lists(baskets, rules.needed_baskets(len(baskets), min(recommendation.SWEEP_SUPPORTS)))
    made = [(len(rest), n / sets[rest]) for items, n in sets.items() if len(items) > 1
            for rest in combinations(items, len(items) - 1)]
    want = {("itemsets", s, None): sum(n >= rules.needed_baskets(len(baskets), s) for n in sets.values())
            for s in recommendation.SWEEP_SUPPORTS}
    want |= {("rules", c, None): sum(conf >= c for _, conf in made) for c in recommendation.SWEEP_CONFIDENCES}
    sure = Counter(length for length, conf in made if conf >= recommendation.MIN_CONFIDENCE)
    want |= {("length", None, length): n for length, n in sure.items()}
    got = {(r["kind"], r["threshold"], r["length"]): r["n"] for r in recommendation.threshold_sweep(spark, base).collect()}
    assert got == want
