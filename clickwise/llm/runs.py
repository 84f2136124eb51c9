"""Periodic runs of words: stretches that repeat what stood q words before, and texts without the repeats.

Periods are searched by octave.  Where a text may repeat itself at such a
distance, it is cut into overlapping tiles, which are solved apart from each
other, so one long text keeps many tasks busy.  In a tile, boundaries stand so
close that every run crosses one, and two Z-functions tell how far each period
holds on either side of it.  The pieces are then shuffled by text and period
and joined where they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.common import saved, text_or_empty

TILE = 1 << 15  # the boundaries of a tile lie within this many words, or within 8 times the longest period if that is more
FIRST = 8       # the first octave holds the periods below this one
KEY = ["id", "copy"]  # a text: its id and a hash, as ids may repeat
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def words(text: str | None) -> list[bytes]:
    """What stands between spaces and the control characters 9 to 13; null has no words."""
    return (text or "").encode().split()


def needed(period: int, min_words: int) -> int:
    """How many words of a run equal the one a period later, at least."""
    return max(period, min_words - period)


def octaves(n: int, min_words: int) -> Iterator[tuple[int, int, int]]:
    """(low, high, gap) for periods from low to high - 1, up to half of n words; every run of such a period crosses a
    boundary if there is one every ``gap`` words."""
    low, high = 1, FIRST
    while 2 * low <= n:
        yield low, high, min(needed(p, min_words) for p in range(low, min(high, low + min_words + 1)))
        low, high = high, 2 * high


def _repeats(numbers: np.ndarray, size: int, reach: int) -> tuple[np.ndarray, bool]:
    """Where ``size`` words come again less than ``reach`` words later, and whether any come again at all."""
    mixed, done = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1), 1
    while done < size:  # of the words i to i + done - 1; equal words give equal numbers, others hardly ever
        step = min(done, size - done)
        mixed = (mixed[:len(mixed) - step] ^ (mixed[:len(mixed) - step] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) \
            + mixed[step:]
        done += step
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    near = same & (order[1:] - order[:-1] < reach)
    return np.sort(order[:-1][near]), bool(same.any())


def tiles(numbers: np.ndarray, min_words: int) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """(low, high, offset, words, boundaries) of the tiles in which a run may lie."""
    unique = len(numbers)  # pieces of this many words or more stand only once in the text
    for low, high, gap in octaves(len(numbers), min_words):
        if gap >= unique:
            continue
        starts, any_repeat = _repeats(numbers, gap, high)
        if not any_repeat:
            unique = gap
        boundaries = np.unique(-(-starts // gap) * gap)
        around, span = 2 * max(high, min_words), max(TILE, 8 * high)
        for tile in np.unique(boundaries // span):
            inside = boundaries[boundaries // span == tile]
            offset = max(0, int(inside[0]) - around)
            yield low, high, offset, numbers[offset:int(inside[-1]) + around], inside - offset


def z_function(s: list[int], size: int) -> list[int]:
    """For each i below ``size``, how many values from i on equal those from the beginning on."""
    n, left, right = len(s), 0, 0
    z = [n]
    for i in range(1, min(size, n)):
        k = 0
        if i < right:
            k = z[i - left]
            if k < right - i:
                z.append(k)
                continue
            k = right - i
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z.append(k)
        left, right = i, i + k
    return z


def _primitive(ahead: list[int], periods: list[int]) -> list[int]:
    """The periods without those that are a multiple of a shorter one that also holds from the boundary on."""
    multiples = set()
    for p in range(1, periods[-1] // 2 + 1):
        if ahead[p] >= p and p not in multiples:
            multiples.update(range(2 * p, p + ahead[p] + 1, p))
    return [p for p in periods if p not in multiples]


def solve_tile(low: int, high: int, numbers: np.ndarray, boundaries: np.ndarray, min_words: int) -> list[list[int]]:
    """[period, start, end] of the stretches whose words equal those a period later, if they are long enough for a run.

    Only periods that are no multiple of a shorter one are returned.
    """
    reach = max(high, min_words)  # how far a boundary looks; longer stretches are joined from one to the next
    s, found, latest = numbers.tolist(), [], {}
    enough = [needed(p, min_words) for p in range(low, high)]
    for b in boundaries.tolist():
        known = min(high, len(s) - b)  # periods from here on lead out of the text
        ahead = z_function(s[b:b + 2 * reach], known)
        # How far a period holds before the boundary: compare what precedes b with what precedes b + period.
        behind = s[max(0, b - reach):b][::-1]
        joined = z_function([*behind, -1, *s[max(0, b - reach):b + known - 1][::-1]], len(behind) + 1 + known - low)
        before = joined[:len(behind):-1]
        long = [p for p, x, y, n in zip(range(low, known), before, ahead[low:], enough) if x + y >= n]
        for p in _primitive(ahead, long) if long else ():
            start, end = b - before[p - low], b + ahead[p]
            piece = latest.get(p)
            if piece and piece[2] >= start:
                piece[2] = max(piece[2], end)
            else:
                latest[p] = piece = [p, start, end]
                found.append(piece)
    return found


def _numbered(text: str | None) -> np.ndarray:
    """The words of a text as numbers, equal ones with equal numbers."""
    found = words(text)
    number = {word: i for i, word in enumerate(found)}
    return np.fromiter(map(number.__getitem__, found), np.int32, len(found))


def _with_tiles(docs: DataFrame, min_words: int) -> DataFrame:
    """A row for every text (id, copy, text, repeats) and, behind it, one for each of its tiles."""
    schema = f"id {docs.schema['id'].dataType.simpleString()}, copy long, text string, repeats boolean, " \
             "low int, high int, offset long, words array<int>, boundaries array<int>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies, texts = batch.columns
            plain = []
            for i, text in enumerate(texts):
                found = tiles(_numbered(text.as_py()), min_words)
                first = next(found, None)
                plain.append(first is not None)
                while first is not None:
                    low, high, offset, numbers, boundaries = first
                    yield pa.RecordBatch.from_arrays(
                        [ids.slice(i, 1), copies.slice(i, 1), pa.nulls(1, pa.string()), pa.nulls(1, pa.bool_()),
                         pa.array([low], pa.int32()), pa.array([high], pa.int32()), pa.array([offset], pa.int64()),
                         pa.array([numbers], pa.list_(pa.int32())), pa.array([boundaries], pa.list_(pa.int32()))], names)
                    first = next(found, None)
            n = len(plain)
            yield pa.RecordBatch.from_arrays(
                [ids, copies, texts, pa.array(plain, pa.bool_()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()),
                 pa.nulls(n, pa.int64()), pa.nulls(n, pa.list_(pa.int32())), pa.nulls(n, pa.list_(pa.int32()))], names)

    names = ["id", "copy", "text", "repeats", "low", "high", "offset", "words", "boundaries"]
    return docs.mapInArrow(cut, schema)


def _stretches(cut: DataFrame, min_words: int) -> DataFrame:
    """(id, copy, period, start, end) of the repeating stretches in every tile."""
    schema = f"id {cut.schema['id'].dataType.simpleString()}, copy long, period long, start long, end long"

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies, *tile = batch.columns
            for i, (low, high, offset, numbers, boundaries) in enumerate(zip(*tile)):
                found = np.array(solve_tile(low.as_py(), high.as_py(), numbers.values.to_numpy(), boundaries.values.to_numpy(),
                                            min_words), dtype=np.int64).reshape(-1, 3)
                found[:, 1:] += offset.as_py()
                same = pa.array(np.full(len(found), i))
                yield pa.RecordBatch.from_arrays([ids.take(same), copies.take(same), *map(pa.array, found.T)],
                                                 ["id", "copy", "period", "start", "end"])

    # A given number, as Spark would merge these partitions by their size, though their work is what counts.
    spread = cut.repartition(int(cut.sparkSession.conf.get("spark.sql.shuffle.partitions")), *KEY, "low", "offset")
    return spread.select(*KEY, "low", "high", "offset", "words", "boundaries").mapInArrow(solve, schema)


def stitched(stretches: DataFrame) -> DataFrame:
    """(id, copy, runs) from stretches that overlap where they belong together."""
    order = Window.partitionBy(*KEY, "period").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > before, F.lit(True)).cast("int")
    whole = (stretches.distinct().withColumn("opens", opens).withColumn("part", F.sum("opens").over(order))
             .groupBy(*KEY, "period", "part").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    run = F.struct("start", "period", (F.col("end") - F.col("start") + F.col("period")).alias("length"))
    runs = F.transform(F.sort_array(F.collect_list(run)), lambda r: F.struct(r.start, r.length, r.period))
    return whole.groupBy(*KEY).agg(runs.cast(RUNS).alias("runs"))


def collapsed(text: Column | str, runs: Column | str) -> Column:
    """The text with single spaces between its words, without the words that a run repeats after its first period."""

    @F.pandas_udf("string")
    def collapse(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_kept(text, runs) for text, runs in zip(texts, found)], dtype=object)

    return collapse(text, runs)


def _kept(text: str | None, runs: list | None) -> str:
    kept = words(text)
    for run in runs if runs is not None else ():
        start = run["start"] + run["period"]
        kept[start:run["start"] + run["length"]] = [None] * (run["length"] - run["period"])
    return b" ".join(word for word in kept if word is not None).decode()


def periodic_runs(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, text, runs (start, length, period; by start, then period) and collapsed, the text
    without the repeats.

    A run is a stretch of at least ``min_words`` words and two periods that
    can't be extended; its period is the smallest one.  Words are compared
    exactly.  Null and empty texts have no words and no runs; ids may be null
    or repeat, and every row is returned.
    """
    named = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text"))
    cut = saved(_with_tiles(named, min_words), "texts-and-tiles")
    runs = saved(stitched(_stretches(cut.where("low is not null"), min_words)), "runs").toDF("_id", "_copy", "runs")
    texts = cut.where("low is null").select(*KEY, "text", "repeats")
    repeating = texts.where("repeats").join(runs, F.col("id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")), "left")
    none = F.array().cast(RUNS)
    both = repeating.select("id", "text", F.coalesce("runs", none).alias("runs")).union(
        texts.where("not repeats").select("id", "text", none))
    return both.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "runs",
                       collapsed("text", "runs").alias("collapsed"))
