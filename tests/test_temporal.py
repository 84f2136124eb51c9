"""Joins by time against brute force, with one key that holds most rows and spans several tasks."""

from __future__ import annotations

import random

import pytest

from clickwise.operators import temporal


@pytest.fixture
def split_tasks(spark):
    """Keep small stretches apart, as large ones would be."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, "true")


def made_up(seed: int):
    rng = random.Random(seed)

    def key():
        return rng.choice(["hot"] * 8 + ["a", "b", None])

    states = [(key(), rng.choice([None, *range(40)]), rng.choice("xyz")) for _ in range(60)]
    rows = [(key(), rng.choice([None, *range(-3, 45)]), rng.randrange(3)) for _ in range(120)]
    return states, rows


def newest(states, key, at):
    found = [(s, v) for k, s, v in states if k == key and key and at is not None and s is not None and s <= at]
    last = max((s for s, _ in found), default=None)
    return (min(v for s, v in found if s == last), last) if found else (None, None)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_newest_state_at_a_time(spark, split_tasks, seed):
    states, rows = made_up(seed)
    held = spark.createDataFrame([(k, s, v, s) for k, s, v in states], "k string, since int, status string, from_time int")
    asked = spark.createDataFrame(rows, "k string, at int, n int")
    got = temporal.as_of(asked, held, ["k"], "at", "since", ["status", "from_time"])
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str((*r, *newest(states, r[0], r[1]))) for r in rows)
    assert temporal.as_of(asked, held.limit(0), ["k"], "at", "since", ["status"]).where("status IS NULL").count() == len(rows)
    assert temporal.as_of(asked.limit(0), held, ["k"], "at", "since", ["status"]).count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_each_touched_period_once(spark, split_tasks, seed):
    states, rows = made_up(seed)
    distinct = {(k, s): v for k, s, v in states if k and s is not None}
    held = spark.createDataFrame([(*ks, v) for ks, v in distinct.items()], "k string, since long, status string")
    spans = [(k, at, at + 1 + 7 * n) for k, at, n in rows if at is not None]
    got = temporal.touched_periods(spark.createDataFrame(spans, "k string, start long, end long"), held, ["k"], "start", "end",
                                   "since", ["status"], bucket=5)
    want = []
    for k, start, end in spans:
        times = sorted(s for key, s in distinct if key == k)
        for s, until in zip(times, [*times[1:], None]):
            if s < end and (until is None or until > start):
                want.append((k, start, end, s, until, distinct[k, s]))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
