"""Profile reports, retention scores and the stored forms of recommendations follow from the rows they are made of."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from clickwise.operators import profile, rules
from clickwise.operators.paths import path_holdout
from clickwise.plans import io, models, recommendation, subscribers
from clickwise.session import run_path


@pytest.fixture(scope="module")
def recommended(spark, small) -> dict:
    """Each user's recommendations by rank."""
    found = defaultdict(dict)
    for r in recommendation.rule_recommendations(spark, small).collect():
        found[r.userid][r["rank"]] = r
    assert found
    return found


@pytest.fixture(scope="module")
def profile_rows(spark, small) -> list:
    return subscribers.profile_rows(spark, small).collect()


def test_profile_holds_all_rule_families(spark, small, profile_rows):
    jobs = (subscribers.fee_content_labels, subscribers.tv_spend_labels, subscribers.broadband_spend_labels,
            subscribers.bandwidth_labels, subscribers.offer_labels, subscribers.brand_labels, subscribers.tv_tenure_labels,
            subscribers.broadband_tenure_labels)
    families = Counter(r.parent_label for job in jobs for r in job(spark, small).select("parent_label").collect())
    rebuilt = io.rebuilt_profile(spark, small).collect()
    assert Counter(r.parent_label for r in rebuilt) == families == Counter(r.parent_label for r in profile_rows)
    assert io.rebuilt_profile(spark, small).count() == len(rebuilt)


def test_view_shows_six_families(spark, small, profile_rows):
    labels = defaultdict(lambda: defaultdict(list))
    for r in profile_rows:
        own = labels[r.phone_no]
        if r.label is not None:
            own[r.parent_label].append(r.label)
    shown = profile.FAMILY_ORDER[:6]
    view = subscribers.profile_view_rows(spark, small).collect()
    assert {r.phone_no: r.labels for r in view} == {p: {f: sorted(own[f]) for f in shown} for p, own in labels.items()}
    assert all(r.has_labels for r in view) and len(view) == len(labels)


def test_label_counts(spark, small, profile_rows):
    want = Counter((r.parent_label, r.label, False) for r in profile_rows) + Counter((r.parent_label, None, True) for r in profile_rows)
    got = subscribers.profile_label_stats(spark, small).collect()
    assert {(r.parent_label, r.label, r.is_total): r.rows for r in got} == want and len(got) == len(want)


def test_every_subscriber_with_features_is_scored_and_labelled(spark, small):
    features = ["phone_no", "consume", "join_time", "count_duration"]
    scores = models.retention_scored(spark, small).collect()
    known = subscribers.retention_feature_rows(spark, small).select(features).collect()
    assert Counter(tuple(r[c] for c in features) for r in scores) == Counter(map(tuple, known))
    name = {1.0: "挽留用户", 0.0: "非挽留用户"}
    labelled = {(r.phone_no, r.label, r.parent_label) for r in models.retention_labels(spark, small).collect()}
    assert labelled == {(r.phone_no, name[r.label], "用户是否挽留") for r in scores}


def test_evaluation_of_retention_counts_hits(spark, small):
    rows = models.retention_test_predictions(spark, small).collect()
    right = sum(r.prediction == r.label for r in rows) / len(rows)
    found = models.retention_evaluation(spark, small).collect()
    values = {r[0]: r[1] for r in found} if len(found) > 1 else found[0].asDict()
    assert values["accuracy"] == pytest.approx(right)


def test_strongest_rules_come_first(spark, small):
    every = sorted((r.confidence for r in recommendation.association_rules(spark, small).collect()), reverse=True)
    best = recommendation.strongest_rules(spark, small).orderBy("rank").collect()
    assert [r.confidence for r in best] == every[:30] and [r["rank"] for r in best] == list(range(1, len(best) + 1))


def test_rules_file_is_one_ordered_file(spark, small):
    got = recommendation.rules_json_export(spark, small).collect()
    mined = recommendation.association_rules(spark, small).collect()
    assert Counter((*map(tuple, r[:2]), r.confidence) for r in got) == Counter((tuple(r.antecedent), tuple(r.consequent), r.confidence) for r in mined)
    lines = [json.loads(r.value) for r in spark.read.text(run_path(spark, "exports", "rules_json")).collect()]
    order = [(-len(r["antecedent"]), -r["confidence"]) for r in lines]
    assert order == sorted(order) and len(lines) == len(mined)


def test_recommendations_side_by_side_and_as_cells(spark, small, recommended):
    wide = {r.userid: list(r)[1:] for r in recommendation.rule_recs_wide(spark, small).collect()}
    assert wide == {u: [own[k].fullurl if k in own else None for k in range(1, 11)] for u, own in recommended.items()}
    cells = {tuple(r)[:4]: r.value for r in recommendation.rule_rec_cells(spark, small).collect()}
    for u, own in recommended.items():
        for k, r in own.items():
            assert cells.pop((u, "rec", "url", k)) == r.fullurl and float(cells.pop((u, "rec", "rating", k))) == r.confidence
    assert not cells


def test_lookup_returns_only_listed_users(spark, small, recommended):
    listed = {r.userid for r in recommendation.valid_visits(spark, small).select("userid").distinct().collect()}
    got = {(r.userid, r["rank"]): r.fullurl for r in recommendation.stored_rec_lookup(spark, small).collect()}
    assert got == {(u, k): r.fullurl for u, own in recommended.items() if u in listed for k, r in own.items() if k <= 10}
    some = spark.createDataFrame([(u,) for u in [*list(recommended)[:2], "nobody"]], "userid string")
    found = rules.lookup_recs(recommendation.rule_recommendations(spark, small), some, 1).collect()
    assert {r.userid for r in found} == set(list(recommended)[:2]) and {r["rank"] for r in found} == {1}


def test_held_out_paths_are_cut_after_ten_pages(spark):
    whole = {f"u{i}": list(range(i % 13 + 1)) for i in range(13 * 300)}
    rows = spark.createDataFrame([(u, p, len(p)) for u, p in whole.items()], "userid string, path array<bigint>, length int")
    held = path_holdout(rows, 10).collect()
    assert all(r.urls_in + r.urls_out == whole[r.userid] and len(r.urls_in) == 10 and r.urls_out for r in held)
    assert abs(len(held) / 900 - 1 / 3) <= 3 * (2 / 9 / 900) ** 0.5
