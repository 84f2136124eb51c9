"""The rule recommender, rule matching and the ranking metrics against a
brute-force Python version over the same mined rules (sf0.1, where the
listed support can be mined)."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from clickwise.plans import recommendation


@pytest.fixture(scope="module")
def mined(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    rules = [(tuple(r["antecedent"]), r["consequent"][0], r["confidence"])
             for r in recommendation.association_rules(spark, base).collect()]
    history = defaultdict(set)
    for r in recommendation.train_history(spark, base).collect():
        history[r["userid"]].add(r["fullurl"])
    valid = defaultdict(set)
    for r in recommendation.valid_visits(spark, base).collect():
        valid[r["userid"]].add(r["fullurl"])
    return base, rules, history, valid


def brute_recommend(rules, items: set, k: int = 10):
    best = {}
    for ante, cons, conf in rules:
        if cons in items or not set(ante) <= items:
            continue
        key = (len(ante), conf)
        if cons not in best or key > best[cons]:
            best[cons] = key
    ranked = sorted(best.items(), key=lambda kv: (-kv[1][0], -kv[1][1], kv[0]))[:k]
    return [(i + 1, url, conf, size) for i, (url, (size, conf)) in enumerate(ranked)]


def test_recommend_by_rules_matches_brute_force(spark, mined):
    base, rules, history, _ = mined
    got = defaultdict(list)
    for r in recommendation.rule_recommendations(spark, base).collect():
        got[r["userid"]].append((r["rank"], r["fullurl"], r["confidence"], r["antecedent_size"]))
    want = {u: brute_recommend(rules, items) for u, items in history.items()}
    want = {u: v for u, v in want.items() if v}
    assert {u: sorted(v) for u, v in got.items()} == want


def test_match_rules_matches_brute_force(spark, mined):
    base, rules, _, valid = mined
    got = defaultdict(list)
    for r in recommendation.matched_rules(spark, base).collect():
        got[r["userid"]].append((r["position"], r["fullurl"], r["confidence"]))
    for u, items in valid.items():
        fired = sorted(((conf, cons) for ante, cons, conf in rules if set(ante) <= items and cons not in items),
                       key=lambda x: (-x[0], x[1]))
        have = [(url, conf) for _, url, conf in sorted(got.get(u, []))]
        assert have == [(c, f) for f, c in fired]


def test_rec_metrics_matches_brute_force(spark, mined):
    base, rules, history, valid = mined
    row = recommendation.rule_rec_metrics(spark, base).first()
    p_sum = r_sum = f_sum = 0.0
    users = [u for u, items in valid.items() if items]
    for u in users:
        rec = {url for _, url, _, _ in brute_recommend(rules, history.get(u, set()))}
        hits = len(rec & valid[u])
        p = hits / len(rec) if hits else 0.0
        r = hits / len(valid[u]) if hits else 0.0
        f = 2 * p * r / (p + r) if hits else 0.0
        p_sum, r_sum, f_sum = p_sum + p, r_sum + r, f_sum + f
    assert row["users"] == len(users)
    assert abs(row["mean_precision"] - p_sum / len(users)) < 1e-9
    assert abs(row["mean_recall"] - r_sum / len(users)) < 1e-9
    assert abs(row["mean_f1"] - f_sum / len(users)) < 1e-9


def test_evaluate_rules_window_and_next_protocols(spark, mined):
    base, rules, history, valid = mined
    got = {(r["protocol"], r["k"]): r for r in recommendation.rule_evaluation(spark, base).collect()}
    window = [(r["urls_in"], set(r["urls_out"])) for r in recommendation.window_pairs(spark, base).collect()]
    nxt = [([r["first_url"]], {r["next_url"]} if r["next_url"] else set())
           for r in recommendation.next_visit_pairs(spark, base).collect()]
    both = [u for u in history if u in valid]
    hist = [(sorted(history[u]), valid[u]) for u in both]
    for name, cases in (("window", window), ("next", nxt), ("history", hist)):
        for k in (1, 5, 10):
            ps = rs = fs = 0.0
            for items, actual in cases:
                rec = {url for _, url, _, _ in brute_recommend(rules, set(items), k)}
                hits = len(rec & actual)
                p = hits / len(rec) if hits else 0.0
                r = hits / len(actual) if hits else 0.0
                ps, rs, fs = ps + p, rs + r, fs + (2 * p * r / (p + r) if hits else 0.0)
            row = got[(name, k)]
            assert row["users"] == len(cases)
            assert abs(row["mean_precision"] - ps / len(cases)) < 1e-9
            assert abs(row["mean_recall"] - rs / len(cases)) < 1e-9
            assert abs(row["mean_f1"] - fs / len(cases)) < 1e-9
