"""Operator behaviour on small rows built here, including odd rows (NULLs,
ties, repeats).  All rows below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from clickwise.functions import columns as C
from clickwise.functions.orders import order_cost, order_is_valid
from clickwise.operators import classify, cleaning, paths, profile, relational, rules

T0 = dt.datetime(2025, 3, 1, 0, 0, 0)


def ts(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_paged_url_and_query_rules(spark):
    rows = [("a/b_12.html", "107001"), ("a/b_123.html", "107001"), ("a/b_2.html?x=1", "107001"),
            ("a/b_2.html?x_y=1", "107001"), ("a/b_2.html", "101003"), (None, "107001")]
    df = spark.createDataFrame(rows, "fullurl string, fullurlid string")
    got = [r[0] for r in df.select(C.restore_paged_url()).collect()]
    assert got == ["a/b.html", "a/b_123.html", "a/b.html", "a/b_2.html?x_y=1", "a/b_2.html", None]
    q = spark.createDataFrame([("a?x=1?y", "101003"), ("a?x=1?y", "1999001"), ("a?x=1?y", None), ("plain", None)],
                              "fullurl string, fullurlid string")
    assert [r[0] for r in q.select(C.strip_query()).collect()] == ["a", "a?x=1?y", "a", "plain"]


def test_order_cost_rules(spark):
    def line(cost):
        fields = [f"f{i}" for i in range(20)]
        fields[14] = cost
        return ";".join(fields)
    cases = [(line("12.5"), True, 12.5), (line(" 7 "), True, 7.0), (line("-3"), True, -3.0), (line("0"), True, 0.0),
             (line("NuLl"), False, None), (line("YH100"), False, None), (line("yh100"), False, None),
             (line(""), False, None), (line("abc"), False, None), ("a;b;c", False, None), ("", False, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "line string")
    got = [(r[0], r[1]) for r in df.select(order_is_valid("line"), order_cost("line")).collect()]
    assert got == [(c[1], c[2]) for c in cases]


def test_time_split_example_and_laws(spark):
    df = spark.createDataFrame([(i, ts(t)) for i, t in enumerate([1, 2, 3, 4, 4])], "id bigint, timestamp_format timestamp")
    out = {r["id"]: r["part"] for r in relational.time_split(df, weights=(0.8, 0.2), names=("train", "valid")).collect()}
    assert out == {0: "train", 1: "train", 2: "train", 3: "valid", 4: "valid"}
    many = spark.createDataFrame([(i, ts(i // 3)) for i in range(1000)] + [(5000, None)],
                                 "id bigint, timestamp_format timestamp")
    split = relational.time_split(many.repartition(7), weights=(0.8, 0.1, 0.1))
    bounds = split.groupBy("part").agg(F.min("timestamp_format").alias("lo"), F.max("timestamp_format").alias("hi"),
                                       F.count(F.lit(1)).alias("n")).collect()
    b = {r["part"]: r for r in bounds}
    assert sum(r["n"] for r in bounds) == 1000
    assert b["train"]["hi"] < b["valid"]["lo"] and b["valid"]["hi"] < b["test"]["lo"]


def test_dense_ids_are_binary_order_and_partition_free(spark):
    values = ["b", "a", "B", "é", "a", None, "aa", "Z", "中", "ab"]
    df = spark.createDataFrame([(v,) for v in values], "c string").repartition(5)
    got = {r["value"]: r["id"] for r in relational.dense_ids(df, "c", num_partitions=3).collect()}
    expected = {v: i for i, v in enumerate(sorted({v for v in values if v is not None}, key=lambda s: s.encode()))}
    assert got == expected


def test_latest_rows_keeps_ties_and_latest_one_keeps_one(spark):
    rows = [("p1", ts(1), "x"), ("p1", ts(5), "y"), ("p1", ts(5), "z"), ("p2", None, "w"), (None, ts(9), "v")]
    df = spark.createDataFrame(rows, "phone_no string, run_time timestamp, v string")
    assert sorted(r["v"] for r in relational.latest_rows(df, "phone_no", "run_time").collect()) == ["y", "z"]
    one = relational.latest_one(df, "phone_no", "run_time").collect()
    assert len(one) == 1 and one[0]["v"] in ("y", "z")


def test_keep_frequent_and_last_n_days(spark):
    rows = [("u1", 1), ("u1", 2), ("u2", 3), (None, 4), (None, 5), ("u1", 6)]
    df = spark.createDataFrame(rows, "userid string, ymd int")
    assert sorted(r["ymd"] for r in relational.keep_frequent(df, "userid", 1).collect()) == [1, 2, 6]
    assert sorted(r["ymd"] for r in relational.last_n_days(df, "ymd", 2).collect()) == [5, 6]


def test_account_cleaning_is_exact(spark):
    rows = [("1", "A级", "00", "数字电视"), ("1", "A级", "00", "数字电视"), ("2", "EA级", "00", "数字电视"),
            ("3", "A级", "02", "数字电视"), ("4", "A级", "2", "数字电视"), ("5", "A级", "00", "珠江宽频 "),
            ("6", None, "00", "数字电视"), ("7", "A级", "00", "其他")]
    df = spark.createDataFrame(rows, "phone_no string, owner_name string, owner_code string, sm_name string")
    assert sorted(r["phone_no"] for r in cleaning.clean_accounts(df).collect()) == ["1", "4"]


def test_label_bands_at_their_edges(spark):
    fees = spark.createDataFrame([(str(i), v) for i, v in enumerate([-26.5, 0.0, 26.5, 46.5, 66.5])],
                                 "phone_no string, fee_per_month double")
    got = [r["label"] for r in profile.apply_rules(fees, profile.TV_SPEND, profile.default_rules(spark))
           .orderBy("phone_no").collect()]
    assert got == [None, "电视超低消费", "电视低消费", "电视中等消费", "电视高消费"]
    days = spark.createDataFrame([(str(i), d / 365) for i, d in enumerate([1460, 1461, 2920, 2921])],
                                 "phone_no string, T double")
    got = [r["label"] for r in profile.apply_rules(days, profile.TV_TENURE, profile.default_rules(spark))
           .orderBy("phone_no").collect()]
    assert got == ["新用户", "中等用户", "中等用户", "老用户"]


def brute_force_itemsets(baskets: list[set], min_count: int) -> dict[tuple, int]:
    items = sorted(set().union(*baskets))
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            n = sum(1 for b in baskets if set(combo) <= b)
            if n >= min_count:
                out[combo] = n
                found = True
        if not found:
            break
    return out


def test_itemsets_and_rules_match_brute_force(spark):
    baskets = [{"a", "b", "c"}, {"a", "b"}, {"a", "c"}, {"b", "c", "d"}, {"a", "b", "c", "d"}, {"d", "e"}] * 2
    df = spark.createDataFrame([(f"u{i}", sorted(b)) for i, b in enumerate(baskets)], "userid string, items array<string>")
    its = {tuple(r["items"]): r["freq"] for r in rules.frequent_itemsets(df, 2 / 6).collect()}
    assert its == brute_force_itemsets(baskets, 4)
    got = {(tuple(r["antecedent"]), r["consequent"][0]): round(r["confidence"], 9)
           for r in rules.association_rules(df, 2 / 6, 0.5).collect()}
    want = {}
    for s, f in its.items():
        if len(s) < 2:
            continue
        for c in s:
            a = tuple(x for x in s if x != c)
            conf = f / its[a]
            if conf >= 0.5:
                want[(a, c)] = round(conf, 9)
    assert got == want


def test_itemsets_need_three_baskets_at_any_support(spark):
    large = [f"p{i:02d}" for i in range(40)]
    df = spark.createDataFrame([("u", large), ("v", ["a", "b"]), ("w", ["a", "b", "p00"]), ("x", ["a", "b"])],
                               "userid string, items array<string>")
    got = {tuple(r["items"]): r["freq"] for r in rules.frequent_itemsets(df, 0.001).collect()}
    assert got == {("a",): 3, ("b",): 3, ("a", "b"): 3}


RULES = [(["a", "b"], ["c"], 0.4), (["a"], ["d"], 0.9), (["b"], ["d"], 0.5)]


def test_recommend_and_match_examples(spark):
    r = spark.createDataFrame(RULES, "antecedent array<string>, consequent array<string>, confidence double")
    h = spark.createDataFrame([("u", "a"), ("u", "b"), ("w", "a"), ("w", "d")], "userid string, fullurl string")
    rec = [(x["userid"], x["rank"], x["fullurl"], x["confidence"]) for x in
           rules.recommend_by_rules(h, r, 10).orderBy("userid", "rank").collect()]
    assert rec == [("u", 1, "c", 0.4), ("u", 2, "d", 0.9)]
    m = [(x["position"], x["fullurl"], x["confidence"]) for x in
         rules.match_rules(h.where(F.col("userid") == "u"), r).orderBy("position").collect()]
    assert m == [(1, "d", 0.9), (2, "d", 0.5), (3, "c", 0.4)]


def test_rec_metrics_example(spark):
    recs = spark.createDataFrame([("1", "a"), ("1", "b")], "userid string, fullurl string")
    actual = spark.createDataFrame([("1", "a"), ("2", "c")], "userid string, fullurl string")
    row = rules.rec_metrics(recs, actual).first()
    assert row["users"] == 2
    assert abs(row["mean_precision"] - 0.25) < 1e-12 and abs(row["mean_recall"] - 0.5) < 1e-12
    assert abs(row["mean_f1"] - 1 / 3) < 1e-12


def test_holdout_examples(spark):
    v = spark.createDataFrame([("g0", "a", ts(0)), ("g0", "b", ts(0)), ("g359", "a", ts(0)), ("g359", "b", ts(359)),
                               ("g360", "a", ts(0)), ("g360", "b", ts(360)), ("one", "a", ts(0))],
                              "userid string, fullurl string, timestamp_format timestamp")
    got = {r["userid"]: (r["first_url"], r["next_url"]) for r in rules.next_visit_holdout(v, 6).collect()}
    assert got == {"g359": ("a", "b"), "g360": ("a", None), "one": ("a", None)}
    w = spark.createDataFrame([("u", "a", ts(0)), ("u", "b", ts(420)), ("u", "c", ts(421)), ("u", "a", ts(10))],
                              "userid string, fullurl string, timestamp_format timestamp")
    r = rules.window_holdout(w, 7).first()
    assert r["urls_in"] == ["a"] and r["urls_out"] == ["b"]


def test_conversion_features_example(spark):
    rows = [(0, "plain", 0, "http://x/a"), (1, "ask", 32, C.ASK_PAGE), (2, "succ", 60, "http://x/askSuccess"),
            (3, "plain2", 90, "http://x/b"), (4, "first", 5, "http://x/askSuccess")]
    users = ["u", "u", "u", "u", "v"]
    df = spark.createDataFrame([(i, users[i], ts(t), u, n) for i, n, t, u in rows],
                               "id bigint, userid string, timestamp_format timestamp, fullurl string, pagetitle string")
    out = classify.conversion_features(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["visit_duration"], r["visit_count"], r["visit_relevant_count"], r["label"]) == (0.533, 2.0, 1.0, 1.0)


def test_cap_features_examples(spark):
    df = spark.createDataFrame([("a", 150.0, 20.0, 9.0, 0.0), ("b", 1.0, 35.0, 1.0, 1.0), ("c", 1.0, 50.0, 1.0, 1.0)],
                               "userid string, visit_duration double, visit_count double, "
                               "visit_relevant_count double, label double")
    got = [(r["visit_duration"], r["visit_count"], r["visit_relevant_count"])
           for r in classify.cap_features(df).orderBy("userid").collect()]
    assert got == [(100.0, 20.0, 5.0), (1.0, 22.5, 1.0), (1.0, 25.0, 1.0)]


def test_balance_classes_exact_count(spark):
    df = spark.createDataFrame([(f"u{i}", 1.0 if i < 7 else 0.0) for i in range(100)], "userid string, label double")
    out = classify.balance_classes(df, 2, seed=3)
    assert out.where("label = 1").count() == 7 and out.where("label = 0").count() == 14
    again = classify.balance_classes(df.repartition(9), 2, seed=3)
    assert sorted(r[0] for r in out.collect()) == sorted(r[0] for r in again.collect())


def test_random_split_is_partition_free(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("userid"))
    a = {r["userid"]: r["part"] for r in classify.random_split(df, seed=5).collect()}
    b = {r["userid"]: r["part"] for r in classify.random_split(df.repartition(13), seed=5).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert abs(share - 0.8) <= 3 * (0.16 / len(a)) ** 0.5


def test_exact_split_sizes(spark):
    df = spark.createDataFrame([(f"p{i}", float(i)) for i in range(38)], "phone_no string, consume double")
    parts = classify.exact_split(df, 0.2, seed=5)
    assert parts.where("part = 'test'").count() == round(38 * 0.2)
    assert parts.count() == 38
    again = classify.exact_split(df.repartition(6), 0.2, seed=5)
    assert sorted(map(tuple, parts.select("phone_no", "part").collect())) == sorted(
        map(tuple, again.select("phone_no", "part").collect()))


def test_threshold_sweep_and_grid_on_small_baskets(spark):
    baskets = [{"a", "b", "c"}, {"a", "b"}, {"a", "c"}, {"b", "c", "d"}, {"a", "b", "c", "d"}, {"d", "e"}] * 2
    df = spark.createDataFrame([(f"u{i}", sorted(b)) for i, b in enumerate(baskets)], "userid string, items array<string>")
    low = 2 / 6
    its = rules.frequent_itemsets(df, low)
    cand = rules.rules_from_itemsets(its)
    sweep = {(r["kind"], r["threshold"], r["length"]): r["n"] for r in
             rules.rule_threshold_sweep(its, cand, 12, [low, 3 / 6], [0.5, 0.8], 0.5).collect()}
    assert sweep[("itemsets", low, None)] == len(brute_force_itemsets(baskets, 4))
    assert sweep[("itemsets", 3 / 6, None)] == len(brute_force_itemsets(baskets, 6))
    assert sweep[("rules", 0.5, None)] == rules.association_rules(df, low, 0.5).count()
    assert sum(n for (kind, _, _), n in sweep.items() if kind == "length") == sweep[("rules", 0.5, None)]
    hist = spark.createDataFrame([("x", "a"), ("y", "b"), ("y", "c")], "userid string, fullurl string")
    actual = spark.createDataFrame([("x", "b"), ("y", "a")], "userid string, fullurl string")
    grid = rules.rule_grid_search(cand, 12, [low, 3 / 6], [0.5, 0.8], hist.select("userid").distinct(), hist, actual)
    rows = grid.collect()
    assert len(rows) == 4 and sum(r["is_best"] for r in rows) == 1
    assert all(0.0 <= r["mean_f1"] <= 1.0 for r in rows)


def test_fewer_distinct_paths_than_clusters(spark):
    vectors = spark.createDataFrame([(f"u{i}", [float(i % 3), float(i % 3)]) for i in range(9)],
                                    "userid string, vector array<double>")
    assigned, _ = paths.path_kmeans(vectors, k=5)
    assert {(r["userid"], tuple(r["center"])) for r in assigned.collect()} == {(f"u{i}", (i % 3, i % 3)) for i in range(9)}


def test_distinct_content_carries_kept_columns_only(spark):
    rows = [(1, "u", "a", None), (2, "u", "a", None), (3, "u", None, "a"), (4, "u", "b", "a"), (5, "v", "b", "a")]
    df = spark.createDataFrame(rows, "id long, userid string, source string, useros string")
    kept = relational.distinct_content(df, keep=("userid",))
    assert sorted(r["userid"] for r in kept.collect()) == ["u", "u", "u", "v"]
    shuffled = kept._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    assert "source" not in shuffled
