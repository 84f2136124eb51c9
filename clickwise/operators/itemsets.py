"""Frequent and closed itemsets from lists of baskets per itemset.

Every itemset keeps the list of baskets that contain it.  Level by level, the
lists are intersected with those of single items: the items of the listed
baskets are joined to them and counted per itemset, so no step depends on how
long a basket is, and a level costs a few joins and aggregates.

A crawler's basket would still meet itself once for every itemset it holds.
An itemset that ``least`` baskets contain is in at least one basket besides
any ``least - 1`` others, so the longest baskets are left out at first and only
looked up for the itemsets that the other baskets suggest.  Closed sets that
just the longest baskets share are found by comparing these with each other.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.operators.relational import dense_ids
from clickwise.session import checkpoint_root

LONG_BASKETS = 64  # how many of the longest baskets are set apart at most; results don't depend on it
MASKED_BASKETS = 16  # the same for closed sets, where every combination of them has an entry in an array


def _members(baskets: DataFrame, items: str, least: int) -> tuple[DataFrame, DataFrame]:
    """(basket, item) for the items in at least ``least`` baskets, and their names (item, value) in string order."""
    numbered = baskets.select(F.monotonically_increasing_id().alias("basket"), F.col(items).alias("items"))
    rows = numbered.select("basket", F.explode(F.array_distinct("items")).alias("value")).where("value is not null").checkpoint()
    frequent = rows.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    names = dense_ids(frequent, "value", id_col="item").checkpoint()
    return rows.join(names, "value").select("basket", "item").checkpoint(), names


def _longest(members: DataFrame, count: int) -> list[int]:
    sizes = members.groupBy("basket").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "basket")
    return [row.basket for row in sizes.limit(count).collect()]


def _grown(lists: DataFrame, members: DataFrame, long: list[int], least: int, allowed: Column) -> DataFrame:
    """(key, item, basket): the baskets of every list that contain another ``allowed`` item, for each item that may be
    in ``least`` of them."""
    if not long:
        return lists.join(members, "basket").where(allowed).select("key", "item", "basket").checkpoint()
    is_long = F.col("basket").isin(long)
    near = lists.where(~is_long).join(members.where(~is_long), "basket").where(allowed).select("key", "item", "basket")
    likely = (near.groupBy("key", "item").agg(F.count("*").alias("n")).where(F.col("n") >= least - len(long))
              .select("key", "item"))
    far = likely.join(lists.where(is_long), "key").join(members.where(is_long), ["basket", "item"])
    return near.unionByName(far.select("key", "item", "basket")).checkpoint()


def _named(found: DataFrame, names: DataFrame) -> DataFrame:
    """(key, items, freq) with the items' names, ascending."""
    return (found.select("key", "freq", F.explode("items").alias("item")).join(names, "item").groupBy("key", "freq")
            .agg(F.sort_array(F.collect_list("value")).alias("items")).select("items", "freq"))


def frequent_sets(baskets: DataFrame, least: int, items: str = "items") -> DataFrame:
    """(items, freq): every set of items that at least ``least`` baskets contain, with their number."""
    spark = baskets.sparkSession
    checkpoint_root(spark)
    members, names = _members(baskets, items, least)
    long, levels = _longest(members, min(least - 1, LONG_BASKETS)), []
    lists = members.select("basket", F.array().cast("array<bigint>").alias("key")).distinct()
    later = F.coalesce(F.col("item") > F.get("key", F.size("key") - 1), F.lit(True))
    while True:
        rows = _grown(lists, members, long, least, later)
        level = (rows.groupBy("key", "item").agg(F.count("*").alias("freq")).where(F.col("freq") >= least)
                 .withColumn("items", F.array_append("key", F.col("item"))).checkpoint())
        levels.append(level.select(F.col("items").alias("key"), "items", "freq"))
        if level.isEmpty():
            return _named(reduce(DataFrame.union, levels), names)
        lists = rows.join(level, ["key", "item"]).select("basket", F.col("items").alias("key"))


def _common_masks(masks: list[int], bits: int) -> list[int]:
    """Every mask that is the bitwise AND of some of the given ones."""
    common = np.full(1 << bits, -1)
    common[masks] = masks
    for bit in range(bits):  # afterwards, each entry is the AND of the given masks that contain its index
        pairs = common.reshape(-1, 2, 1 << bit)
        pairs[:, 0] &= pairs[:, 1]
    return np.flatnonzero(common == np.arange(1 << bits)).tolist()


def _shared_by_long(masked: DataFrame, bits: int, least: int) -> DataFrame:
    """(mask, items): the closed sets of the long baskets alone.  ``masked`` has the items and which long baskets hold them."""
    # At most one row per combination of long baskets.
    masks = masked.select("mask").distinct()
    common = [m for m in _common_masks([row.mask for row in masks.collect()], bits) if m.bit_count() >= least]
    sets = masked.sparkSession.createDataFrame([(m,) for m in common], "common int")
    within = masks.crossJoin(F.broadcast(sets)).where(F.col("mask").bitwiseAND(F.col("common")) == F.col("common"))
    return (masked.join(F.broadcast(within), "mask").groupBy(F.col("common").alias("mask"))
            .agg(F.collect_list("item").alias("items")))


def closed_sets(baskets: DataFrame, least: int, items: str = "items") -> DataFrame:
    """(items, freq): the sets that at least ``least`` baskets contain and that no further item can join without losing
    one of them.

    A closed set is what all baskets of some list have in common, so lists are
    told apart by a digest of their baskets and each is followed up once.  The
    longest baskets are bits of a mask in that digest, and their items are
    never listed against each other.
    """
    spark = baskets.sparkSession
    checkpoint_root(spark)
    members, names = _members(baskets, items, least)
    long, closed = _longest(members, MASKED_BASKETS), []
    bit = F.coalesce(*[F.when(F.col("basket") == b, F.lit(1 << i)) for i, b in enumerate(long)], F.lit(0))
    masked = members.groupBy("item").agg(F.bit_or(bit).alias("mask")).checkpoint()
    others = members.where(~F.col("basket").isin(long)).join(masked, "item").checkpoint()

    def digest(mask: Column) -> Column:
        return F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("basket")).alias("a"),
                        F.bit_xor(F.xxhash64(F.lit(1), "basket")).alias("b"), mask.alias("mask"))

    def freq(key: str) -> Column:
        return F.col(f"{key}.n") + F.bit_count(f"{key}.mask")

    everyone = others.select("basket").distinct()
    seen = everyone.agg(digest(F.lit((1 << len(long)) - 1)).alias("key"))
    lists = everyone.crossJoin(F.broadcast(seen))  # one row
    while True:
        rows = lists.join(others, "basket").withColumn("mask", F.col("key.mask").bitwiseAND(F.col("mask")))
        level = (rows.groupBy("key", "item", "mask").agg(digest(F.col("mask")).alias("with")).where(freq("with") >= least)
                 .select("key", "item", "with").checkpoint())
        closed.append(level.where(F.col("with") == F.col("key")).groupBy("key")
                      .agg(F.collect_list("item").alias("items")).select("key", "items", freq("key").alias("freq")))
        fresh = (level.groupBy("with").agg(F.min(F.struct("key", "item")).alias("by")).select("with", "by.*")
                 .join(seen.withColumnRenamed("key", "with"), "with", "left_anti").checkpoint())
        if fresh.isEmpty():
            break
        seen = seen.union(fresh.select("with")).checkpoint()
        lists = rows.join(fresh, ["key", "item"]).select("basket", F.col("with").alias("key")).checkpoint()
    found = reduce(DataFrame.union, closed).checkpoint()
    # A set that other baskets contain as well has been found with them: the same long baskets, and equally many items.
    known = found.select("key.mask", F.size("items").alias("size")).distinct()
    rest = _shared_by_long(masked, len(long), least).withColumn("size", F.size("items")).join(known, ["mask", "size"], "left_anti")
    key = F.struct(*(F.lit(0).cast("bigint").alias(name) for name in ("n", "a", "b")), "mask")
    return _named(found.union(rest.select(key.alias("key"), "items", F.bit_count("mask").cast("bigint").alias("freq"))), names)
