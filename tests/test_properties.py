"""Properties: URL rules agree with a plain-Python statement of them on many
generated strings, and results do not depend on how the input is split."""

from __future__ import annotations

import os
import random
import re

from clickwise.functions import columns as C
from clickwise.operators import explore, relational
from clickwise.sources.tables import read_table

PAGED = re.compile(r"_[0-9]{1,2}\.[^._]*$")


def python_restore(url, category):
    if url is None or category != "107001" or ".html" not in url or not PAGED.search(url):
        return url
    return PAGED.sub(".html", url)


def python_strip(url, category):
    if url is None or category == "1999001":
        return url
    return url.split("?", 1)[0]


def generated_urls(n: int, seed: int = 7):
    rng = random.Random(seed)
    parts = ["a", "b_", "_1", "_12", "_123", ".html", "?", "x=1", "_", ".", "/", "中", "?y_z", ".htm", "ask"]
    for _ in range(n):
        yield "".join(rng.choice(parts) for _ in range(rng.randint(0, 7)))


def test_url_rules_agree_with_python(spark):
    cats = ["107001", "1999001", "101003", None]
    rows = [(u, cats[i % 4]) for i, u in enumerate(generated_urls(4000))] + [(None, "107001"), (None, None)]
    df = spark.createDataFrame(rows, "fullurl string, fullurlid string")
    got = df.select("fullurl", "fullurlid", C.restore_paged_url().alias("r"), C.strip_query().alias("s")).collect()
    for row in got:
        assert row["r"] == python_restore(row["fullurl"], row["fullurlid"]), row
        assert row["s"] == python_strip(row["fullurl"], row["fullurlid"]), row


def rows_of(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    visits = read_table(spark, os.path.join(data_dir, "sf0.01"), "visit_log")
    shuffled = visits.repartition(13, "id")
    for op in (explore.clicks_per_user_dist, explore.first_gap_dist, relational.first_n_per_user,
               lambda df: relational.time_split(df.select("id", "timestamp_format")),
               lambda df: relational.dense_ids(df, "fullurl", num_partitions=5)):
        assert rows_of(op(visits)) == rows_of(op(shuffled))
