"""Operators on tables against brute-force versions, with nulls, repeated rows, ties and empty tables."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.llm import decontaminate, quality, queries, simhash, top_k, warc
from clickwise.llm.components import connected_components

DOCS = "doc_id long, text string, component_id string"


def test_archive_round_trip_with_records_inside_payloads(spark, tmp_path):
    quoted = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up to look like a record
    htmls = [None, "", "é<p>", "é<p>", quoted, f"x{quoted}{quoted}y", "WARC/1.0\r\n", "plain", "plain", "a\r\n\r\nb"]
    pages = spark.createDataFrame([(i, f"http://e/{i}\r\n", h) for i, h in enumerate(htmls)] + [(9, None, htmls[9])],
                                  "page_id long, url string, html string").coalesce(2)
    path = os.path.join(tmp_path, "warc")
    warc.write_archive(pages, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")  # many splits for each file
    try:
        records = warc.read_archive(spark, path)
        got = sorted((int(r["id"]), r["payload_size"], r["digest"], r["type"], r["refers_to"])
                     for r in warc.resolve_revisits(records).collect())
        texts = warc.fetch_payloads(spark, path, records.where("type = 'response'")).select("id", "payload").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = []
    for i, h in [*enumerate(htmls), (9, htmls[9])]:
        body = (h or "").encode()
        best = max(j for j, o in enumerate(htmls) if (o or "") == (h or ""))
        want.append((i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                     "response" if best == i else "revisit", None if best == i else str(best)))
    assert got == sorted(want)
    assert all(bytes(r["payload"]).decode() == (htmls[int(r["id"])] or "") for r in texts)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (201, 200)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(df).collect()}
    want = {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}
    assert got == want
    assert connected_components(df.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [0, 3, 4, 7])
def test_close_pairs_once_each(spark, bits):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(30)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 9))) for p in prints for _ in range(4)]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    got = sorted(map(tuple, simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), bits)
                     .collect()))
    want = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits]
    assert got == sorted(want)


def test_index_of_fingerprints_is_never_broadcast(spark):
    plan = simhash.close_pairs(spark.range(100).toDF("fingerprint"), 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_copies_share_a_group(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text), (3, text), (9, "other words altogether here now"), (8, None), (7, ""), (None, text)]
    df = spark.createDataFrame([(*r, "x") for r in rows], DOCS)
    got = sorted(((r["doc_id"] or 0, r["component_id"]) for r in simhash.near_duplicates(df).collect()))
    assert got == [(0, 3), (3, 3), (3, 3), (5, 3), (7, 7), (8, 7), (9, 9)]
    assert simhash.near_duplicates(df.limit(0)).count() == 0
    kept = queries.without_near_duplicates(spark, df, "")
    assert kept.columns == df.columns and kept.count() == 3
    clashing = queries.without_near_duplicates(spark, df.toDF("doc_id", "text", "copy"), "")
    assert sorted((r["doc_id"], r["copy"]) for r in clashing.collect()) == [(3, "x"), (7, "x"), (9, "x")]


def test_unrelated_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (4, texts[3]), (4, texts[4]),
            (5, texts[4]), (6, texts[5])]
    kept = queries.without_near_duplicates(spark, spark.createDataFrame([(*r, "x") for r in rows], DOCS), "")
    assert sorted(r["text"] for r in kept.collect()) == texts


def test_passage_candidates_are_never_broadcast(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b c d e f g h i j k")], "item_id long, text string")
    found = decontaminate.contamination(docs, items)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.first()["n_hit"] == 10


def test_contamination_against_brute_force(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("a b c d e f g É é 7".split())
    items = [(1, " ".join(word() for _ in range(9))), (2, "A, b"), (3, None), (4, "..."), (2, "a b"), (5, "c c c c c c"), (6, "7")]
    docs = [(i % 25, rng.choice([" ", ", ", "\n"]).join(word() for _ in range(rng.randint(0, 60)))) for i in range(30)]
    docs += [(40, None), (41, items[0][1]), (41, items[0][1]), (None, items[0][1].upper()), (42, "c " * 50)]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def split(text):
        return "".join(c if c.isalnum() else " " for c in (text or "").translate(lower)).split()

    want = []
    for i, text in docs:
        words, hit, found = split(text), set(), set()
        for item, t in items:
            w = split(t)
            for run in [w[k:k + 4] for k in range(max(1, len(w) - 3))] if w else []:
                for s in range(len(words) - len(run) + 1):
                    if words[s:s + len(run)] == run:
                        hit.update(range(s, s + len(run)))
                        found.add(str(item))
        want.append((i or -1, len(words), len(hit), sorted(found)))
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, term string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = [(r["doc_id"] or -1, r["n_words"], r["n_hit"], r["items"]) for r in
           decontaminate.contamination(df, bench, size=4).collect()]
    assert sorted(got) == sorted(want)
    assert {r["n_hit"] for r in decontaminate.contamination(df, bench.limit(0)).collect()} == {0}


def test_terms_near_one_another(spark):
    docs = spark.createDataFrame([(1, "red x x blue"), (2, "blue red"), (3, "red x x x x blue"), (4, "red")],
                                 "doc_id long, text string")
    wanted = decontaminate.sections(spark.createDataFrame([(1, "red blue")], "item_id long, text string"), 2)
    found = decontaminate.passages(docs, wanted, distance=3, missing=0, full=2)
    assert {r["doc_id"] for r in found.where("size(found) > 0").collect()} == {1, 2}


def test_passages_with_changed_or_inserted_words(spark, tmp_path):
    passage = [f"w{i}" for i in range(40)]
    changed = ["other" if i % 8 == 3 else w for i, w in enumerate(passage)]
    inserted = [x for i, w in enumerate(passage) for x in ([w, "more"] if i % 8 == 3 else [w])]
    texts = [passage, changed, inserted, passage[::-1], passage[::2], ["w1", "w2"] * 30, ["x"]]
    docs = spark.createDataFrame([(i, " ".join(["x"] * i + t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(passage)), (8, "w2 w1 w5")], "item_id long, text string")
    got = {r["doc_id"]: (r["n_hit"], r["items"], r["near_items"]) for r in decontaminate.contamination(docs, items).collect()}
    assert got == {0: (40, ["7"], ["7"]), 1: (0, [], ["7"]), 2: (0, [], ["7"]), **{i: (0, [], []) for i in (3, 4, 5, 6)}}
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = queries.without_benchmark_passages(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6]


@pytest.mark.parametrize("block", [7, 4096])
def test_top_k_with_ties_and_unusable_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 2)
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", block)
    rng = random.Random(6)
    rows = [(i, [rng.randint(-3, 3) / 64 for _ in range(4)]) for i in range(60)]
    odd = [(60, None), (61, [1.0, None, 0.0, 0.0]), (62, [float("nan")] * 4), (63, [float("inf")] * 4), (None, [1.0] * 4)]
    df = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<float>")
    want = []
    for q, v in rows[::20]:
        scored = sorted((-round(sum(a * b for a, b in zip(v, w)) * 4096), i) for i, w in rows + rows[:1] if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scored)]
    got = top_k.top_k(df, F.col("vec_id") % 20 == 0, k=5)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert top_k.top_k(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert top_k.top_k(df.where("vec_id < 3"), F.col("vec_id") == 0, k=5).count() == 2


def test_scores_of_large_components_are_exact(spark):
    rows = [(0, [1.0, 1.0]), (1, [70_000.0, 1.0]), (2, [80_000.0, 0.0]), (3, [2.0**31, 0.0]), (4, [2.0**31, 1 / 64]), (5, [-1e7, 0.0])]
    got = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [r["vec_id"] for r in got.orderBy("rank").collect()] == [4, 3, 2, 1, 5]
    assert got.where("rank = 1").first()["score"] == 2**43 + 64


@pytest.mark.parametrize("stage", [queries.without_toxic, queries.without_near_duplicates,
                                   queries.without_benchmark_passages, queries.with_masked_secrets])
def test_stages_keep_the_columns_and_clean_documents(spark, data_dir, stage):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.schema.names == docs.schema.names and kept.count() > 0.7 * docs.count()
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_quality_is_learned_from_all_labelled_documents(spark, monkeypatch):
    learn, seen = quality._learn, []

    def counted(total, width):
        seen.append(total(lambda rows, good: np.array([len(rows), good.sum()])).tolist())
        return learn(total, width)

    monkeypatch.setattr(quality, "_learn", counted)
    docs = spark.range(21_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'a a a a', concat('a b ', id)) AS text")
    labels = docs.selectExpr("doc_id", "if(doc_id % 3 = 0, 0, 1) AS quality")
    model = quality.fit_quality(docs, labels)
    assert seen == [[21_000, 14_000]]
    good, bad = model.score(np.array([quality.measures("a b 7"), quality.measures("a a a a")]))
    assert good > quality.THRESHOLD > bad
    assert quality.fit_quality(docs, labels.limit(0)).cut == 0
