"""Round trips of the file sinks on the odd tables (NULLs, repeats, Unicode)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickwise.plans import io, recommendation
from clickwise.sources.tables import PRODUCT_ORDERS, TV_VIEWING, read_table


def same_multiset(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_documents_and_messages_round_trip(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    src = read_table(spark, odd, PRODUCT_ORDERS)
    assert same_multiset(io.order_documents(spark, odd), src)
    messages = io.order_messages(spark, odd)
    parsed = messages.select(F.from_json("value", src.schema, {"timestampFormat": "yyyy-MM-dd HH:mm:ss"}).alias("r"))
    assert same_multiset(parsed.select("r.*"), src)


def test_week_partitions_read_back_whole(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    counts = io.viewing_week_partitions(spark, odd)
    src = read_table(spark, odd, TV_VIEWING)
    assert counts.agg(F.sum("rows")).first()[0] == src.count()
    assert all(len(r["week"]) == 6 or r["week"] == "none" for r in counts.collect())


def test_import_in_ranges_is_the_whole_table(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    assert same_multiset(io.imported_visit_log(spark, odd, readers=7), read_table(spark, odd, "visit_log"))


def test_rec_lines_round_trip(spark, data_dir):
    small = os.path.join(data_dir, "sf0.1")
    recs = recommendation.rule_recommendations(spark, small)
    lines = recommendation.rule_rec_lines(spark, small)
    want = recs.groupBy("userid").agg(F.sort_array(F.collect_list(F.struct("rank", "fullurl"))).alias("r")).select(
        "userid", F.col("r.fullurl").alias("items"))
    assert same_multiset(lines, want)
