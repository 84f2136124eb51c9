"""Relational building blocks: dedupe, semi-join filters, newest rows, per-key
top-n, distributed dense numbering and chronological splits.

None of these pulls data-sized input through one task or the driver: the
global numbering and the split cut times are computed from partition-level
counts and from time buckets whose number is bounded by the time span.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import checkpoint_root

# Columns of the visit log that only describe the load, not the visit.
LOAD_COLUMNS = ("id", "timestampsnow", "timestamp_format_now")


def content_columns(df: DataFrame, excluded: Sequence[str] = LOAD_COLUMNS) -> list[str]:
    return [c for c in df.columns if c not in excluded]


def dedupe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove repeated rows over all columns or over a key subset."""
    return df.dropDuplicates(list(cols)) if cols else df.distinct()


def distinct_content(df: DataFrame, excluded: Sequence[str] = LOAD_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct rows over the content columns; the load columns are dropped.

    With ``keep``, every distinct row has these columns only.  The others then
    count by a digest of 128 bits, so that no shuffle carries them.
    """
    columns = content_columns(df, excluded)
    if not keep:
        return df.select(*columns).distinct()
    others = [c for c in columns if c not in keep]
    missing = F.array(*[F.col(c).isNull() for c in others])  # hashes pass over nulls
    digest = [F.xxhash64(F.lit(i), *others, missing).alias(f"_digest{i}") for i in (1, 2)]
    return df.select(*keep, *digest).distinct().select(*keep)


def keep_frequent(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows whose key occurs more than ``n`` times; NULL keys drop.

    Written as aggregate + semi-join: the count is combined map-side and AQE
    can split a hot key on the big side of the semi-join.  Tasks hold the keys
    in memory and let the rows pass, which are much wider, without sorting them.
    """
    frequent = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > n).select(key)
    return df.join(frequent.hint("shuffle_hash"), key, "left_semi").select(*df.columns)


def last_n_days(df: DataFrame, day_col: str = "ymd", n: int = 7) -> DataFrame:
    """Rows of the ``n`` latest distinct days present (not necessarily
    consecutive).  The ``n`` day values become an IN filter that reaches the
    scan, so only those days are read."""
    days = [r[0] for r in df.select(day_col).where(F.col(day_col).isNotNull()).distinct()
            .orderBy(F.col(day_col).desc()).limit(n).collect()]
    return df.where(F.col(day_col).isin(days)) if days else df.limit(0)


def latest_rows(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Each key's rows at its greatest time; ties all survive, NULL keys and
    times never do.  Aggregate + semi-join on (key, time), so a hot key is
    combined map-side instead of landing whole in one window task."""
    newest = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(ts).alias(ts))
    return df.join(newest, [key, ts], "left_semi").select(*df.columns)


def latest_one(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Exactly one newest row per key (greatest time, then the greatest row
    as a tiebreak), as a map-side-combined ``max(struct)`` aggregate."""
    rest = [c for c in df.columns if c not in (key, ts)]
    best = (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
            .groupBy(key).agg(F.max(F.struct(ts, *rest)).alias("_best")))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in [ts, *rest]]).select(*df.columns)


def first_n_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column], n: int,
                    seq_col: str | None = None) -> DataFrame:
    """Each key's first ``n`` rows in the given order (NULL keys form a group).

    ``row_number() <= n`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so a hot key ships at most ``n`` rows per map partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return out.withColumnRenamed("_rn", seq_col) if seq_col else out.drop("_rn")


def first_n_per_user(df: DataFrame, n: int = 5, user: str = "userid", ts: str = "timestamp_format",
                     tiebreak: str = "id") -> DataFrame:
    """Each user's earliest ``n`` visits with their position ``seq``."""
    out = first_n_per_key(df, user, [F.col(ts), F.col(tiebreak)], n, seq_col="seq")
    return out.withColumn("seq", F.col("seq").cast("int"))


def first_visit_per_item(df: DataFrame, user: str = "userid", item: str = "fullurl",
                         ts: str = "timestamp_format", tiebreak: str | None = "id") -> DataFrame:
    """Each (user, item)'s earliest row, ties by the tiebreak column."""
    order = [F.col(ts)] + ([F.col(tiebreak)] if tiebreak else [F.col(c) for c in df.columns if c not in (user, item, ts)])
    return first_n_per_key(df, [user, item], order, 1)


def dense_ids(df: DataFrame, col: str, id_col: str = "id", value_col: str = "value",
              num_partitions: int | None = None) -> DataFrame:
    """Number the distinct non-NULL values of ``col`` 0..n-1 in binary string
    order, without a global single-partition window.

    The distinct values are range-partitioned and sorted inside each
    partition; ``monotonically_increasing_id`` then holds (partition, position)
    and a checkpoint fixes the sampled boundaries.  Per-partition counts (one
    row per partition, a proven bound) give the offsets.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(F.col(col).alias(value_col)).where(F.col(value_col).isNotNull()).distinct()
    ordered = (values.repartitionByRange(n, value_col).sortWithinPartitions(value_col)
               .select(value_col, F.monotonically_increasing_id().alias("_mid"))
               .withColumn("_part", F.shiftright("_mid", 33))
               .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
               .checkpoint(eager=True))
    counts = ordered.groupBy("_part").count()
    offsets = counts.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .select(value_col, (F.col("_offset") + F.col("_pos")).cast("bigint").alias(id_col)))


def encode_ids(df: DataFrame, user: str = "userid", item: str = "fullurl", uid: str = "uid", pid: str = "pid"
               ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add dense user and item ids; returns (encoded, user_dict, item_dict)."""
    users = dense_ids(df, user, id_col=uid, value_col=user)
    items = dense_ids(df, item, id_col=pid, value_col=item)
    return df.join(users, user, "left").join(items, item, "left"), users, items


def decode_ids(df: DataFrame, users: DataFrame, items: DataFrame, how: str = "left",
               uid: str = "uid", pid: str = "pid", user: str = "userid", item: str = "fullurl") -> DataFrame:
    """Map encoded ids back to the original values."""
    return df.join(users.select(uid, user), uid, how).join(items.select(pid, item), pid, how)


def _bucket_walk(df: DataFrame, ts: str, unit: str | None, targets: list[tuple[int, object]]) -> list[tuple[int, object]]:
    """For each (position, bucket) find the sub-bucket holding the position.

    Positions are relative to the start of their bucket.  One grouped pass
    over the selected buckets; the collected rows are bounded by the number of
    sub-buckets per bucket (60 per minute, 3600 per hour, distinct times per
    second at the finest level).
    """
    parent_units = {"hour": None, "second": "hour", None: "second"}
    parent = parent_units[unit]
    key = F.unix_micros(F.date_trunc(unit, F.col(ts)) if unit else F.col(ts))
    sel = df
    if parent is not None:
        buckets = sorted({b for _, b in targets})
        parent_key = F.unix_micros(F.date_trunc(parent, F.col(ts)))
        sel = df.where(parent_key.isin(buckets))
        grouped = sel.groupBy(parent_key.alias("_b"), key.alias("_k")).count()
    else:
        grouped = sel.groupBy(F.lit(0).alias("_b"), key.alias("_k")).count()
    rows = grouped.orderBy("_b", "_k").collect()
    by_bucket: dict[object, list[tuple[object, int]]] = {}
    for r in rows:
        by_bucket.setdefault(r["_b"] if parent is not None else None, []).append((r["_k"], r["count"]))
    out = []
    for pos, b in targets:
        acc = 0
        for k, c in by_bucket[b if parent is not None else None]:
            if pos < acc + c:
                out.append((pos - acc, k))
                break
            acc += c
    return out


def time_at_positions(df: DataFrame, ts: str, positions: Sequence[int]) -> list:
    """The time (as epoch microseconds) at each 0-based position of the rows
    ordered by ``ts``.

    Narrowed from hours to seconds to exact times; each level is one
    aggregate whose collected size does not grow with the row count.
    """
    if not positions:
        return []
    level = _bucket_walk(df, ts, "hour", [(p, None) for p in positions])
    level = _bucket_walk(df, ts, "second", level)
    level = _bucket_walk(df, ts, None, level)
    return [k for _, k in level]


def split_cut_times(df: DataFrame, ts: str, weights: Sequence[float]) -> list:
    """Cut times of an n-way chronological split.

    Part i has floor(n * w_i / sum(w)) rows; cut i is the time at position
    s_1 + ... + s_i.  Positions at or past n give no cut.
    """
    n = df.count()
    total = float(sum(weights))
    sizes = [math.floor(n * w / total) for w in weights]
    positions, acc = [], 0
    for s in sizes[:-1]:
        acc += s
        if acc >= n:
            break
        positions.append(acc)
    return time_at_positions(df, ts, positions)


def assign_parts(df: DataFrame, ts: str, cuts: Sequence, names: Sequence[str], part_col: str = "part") -> DataFrame:
    """Label rows by the first part whose cut exceeds their time."""
    expr = None
    for cut, name in zip(cuts, names):
        cond = F.col(ts) < F.timestamp_micros(F.lit(cut))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    last = F.lit(names[len(cuts)])
    return df.withColumn(part_col, last if expr is None else expr.otherwise(last))


def time_split(df: DataFrame, ts: str = "timestamp_format", weights: Sequence[float] = (0.8, 0.1, 0.1),
               names: Sequence[str] = ("train", "valid", "test"), part_col: str = "part") -> DataFrame:
    """Chronological split: ties go to the later part, every part's times lie
    after the previous part's, and rows with NULL time are left out."""
    timed = df.where(F.col(ts).isNotNull())
    cuts = split_cut_times(timed, ts, weights)
    return assign_parts(timed, ts, cuts, names, part_col)


def cohort_rows(df: DataFrame, predicate: Column, user: str = "userid") -> DataFrame:
    """The full history of users with at least one row matching ``predicate``."""
    users = df.where(F.col(user).isNotNull() & F.coalesce(predicate, F.lit(False))).select(user).distinct()
    return df.join(users, user, "left_semi").select(*df.columns)
