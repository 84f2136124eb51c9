"""Joins by time: what held at a moment, and which periods a stretch of time touches.

One key may hold a large part of all rows.  So rows are sorted by key and time
across tasks, each task looks only at its own stretch, and what a stretch needs
to know of the ones beside it is a row per key and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import checkpoint_root


def _in_stretches(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows with ``_part``, the number of their stretch in the order of keys and time."""
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint()


def as_of(rows: DataFrame, states: DataFrame, keys: Sequence[str], at: str, since: str, values: Sequence[str]) -> DataFrame:
    """Add the ``values`` of each row's newest state with ``since`` at or before ``at``; NULL without such a state.

    Every row is returned.  Keys are compared exactly, and a NULL key or time
    has no state.  Of states with equal keys and time, the one with the
    smallest values counts.
    """
    state = F.min(F.struct(*values)).alias("_state")
    known = states.where(F.col(since).isNotNull()).dropna(subset=list(keys)).groupBy(*keys, F.col(since).alias("_at")).agg(state)
    asked = rows.select(*keys, F.col(at).alias("_at"), F.struct("*").alias("_row"))
    both = _in_stretches(known.withColumn("_asks", F.lit(False)).unionByName(asked.withColumn("_asks", F.lit(True)), True),
                         keys, ["_at", "_asks"])

    before = Window.partitionBy("_part", *keys).orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    newest = F.max_by("_state", F.when(~F.col("_asks"), F.col("_at"))).alias("_last")
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(*keys, "_part").agg(newest)
               .withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier)).drop("_last").where("_carried IS NOT NULL"))
    found = (both.withColumn("_state", F.last("_state", ignorenulls=True).over(before)).where("_asks AND _row IS NOT NULL")
             .join(carried, [*keys, "_part"], "left"))
    held = F.when(F.col("_at").isNotNull(), F.coalesce("_state", "_carried"))
    return found.select("_row.*", held.alias("_held")).select(*rows.columns, *(F.col(f"_held.{v}").alias(v) for v in values))


def with_end(states: DataFrame, keys: Sequence[str], since: str, until: str = "until") -> DataFrame:
    """Add the time of each key's next later state, NULL for its last one; keys and times must be distinct."""
    parts = _in_stretches(states, keys, [since])
    beside = Window.partitionBy(*keys).orderBy("_part")
    following = parts.groupBy(*keys, "_part").agg(F.min(since).alias("_first")).withColumn("_next", F.lead("_first").over(beside))
    within = F.lead(since).over(Window.partitionBy("_part", *keys).orderBy(since))
    return (parts.withColumn("_within", within).join(following, [*keys, "_part"])
            .select(*states.columns, F.coalesce("_within", "_next").alias(until)))


def touched_periods(spans: DataFrame, states: DataFrame, keys: Sequence[str], start: str, end: str, since: str,
                    values: Sequence[str], bucket: int, wanted: Column | None = None) -> DataFrame:
    """Each span (``start`` to ``end``, whole numbers, end excluded) with every state's period that it touches, once.

    A period lasts from ``since`` to the key's next state.  The one that a
    span begins in is found as of its start; those that begin later share a
    ``bucket`` of time with the span, so both are equality joins.  Choose a
    bucket about as long as a span.  ``wanted`` picks the periods to return.
    """
    periods = with_end(states, keys, since)
    columns = [since, "until", *values]
    wanted = F.lit(True) if wanted is None else wanted
    first = as_of(spans, periods.withColumn("_since", F.col(since)), keys, start, "_since", columns).where(F.col(since).isNotNull())
    slots = F.sequence(F.floor(F.col(start) / bucket), F.floor((F.col(end) - 1) / bucket))
    later = (spans.where(F.col(end) > F.col(start)).withColumn("_slot", F.explode(slots))
             .join(periods.where(wanted).withColumn("_slot", F.floor(F.col(since) / bucket)), [*keys, "_slot"])
             .where((F.col(since) > F.col(start)) & (F.col(since) < F.col(end))))
    return first.where(wanted).select(*spans.columns, *columns).union(later.select(*spans.columns, *columns))
