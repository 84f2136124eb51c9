"""Near-duplicate groups by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most d bits, cut into
``d // 2 + 1`` segments, have a segment with at most one differing bit.  So
each segment is indexed once per bit with that bit left out: fingerprints that
are close share one of these keys.  An equality join finds them and counts the
differing bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.common import saved
from clickwise.llm.components import connected_components

SEED = 42
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)  # the bits of each byte
_PART = 1 << 18  # shingles that are hashed at once


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text: bit i is set if it is set in over half the hashes of its shingles.

    A text with fewer words has one shingle, all its words; one without words
    has fingerprint zero.
    """
    words = _WORD.findall((text or "").encode().translate(_LOWER))
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros((8, 8), dtype=np.int64)
    for i in range(0, n, _PART):
        shifted = [words[i + k:min(i + _PART, n) + k] for k in range(min(shingle_words, len(words)))]
        hashes = b"".join(map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED)))
        columns = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)
        counts += np.stack([np.bincount(columns[:, k], minlength=256) for k in range(8)]) @ _BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > n).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in part], dtype=np.uint64).view(np.int64))

    return of(text)


def _mask(start: int, end: int) -> int:
    mask = (1 << end) - (1 << start)
    return mask - (1 << 64) if mask >> 63 else mask


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs a < b of distinct fingerprints (column ``fingerprint``) that differ in at most ``max_bits`` bits.

    A pair may share many keys but is returned for one only: that of the first
    segment with at most one differing bit, and there for the bit that differs
    (the lowest one if none does).
    """
    n = max_bits // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    keys = []
    for start, end in zip(cuts, cuts[1:]):
        for bit in range(start, end):
            kept = F.col("fingerprint").bitwiseAND(F.lit(_mask(start, end) ^ _mask(bit, bit + 1)))
            keys.append(F.struct(F.lit(bit).cast("byte").alias("bit"), kept.alias("kept")))
    # Spark takes the index to be as small as the fingerprints, though it has 64 rows for each: never broadcast it.
    index = prints.select("fingerprint", F.inline(F.array(*keys))).hint("merge")
    a, b = index.alias("a"), index.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    bit = F.col("a.bit")
    first = F.lit(False)
    for segment, (start, end) in enumerate(zip(cuts, cuts[1:])):
        here = differ.bitwiseAND(F.lit(_mask(start, end)))
        chosen = (bit >= start) & (bit < end) & ((here != 0) | (bit == start))
        for s, e in zip(cuts[:segment], cuts[1:]):
            chosen = chosen & (F.bit_count(differ.bitwiseAND(F.lit(_mask(s, e)))) > 1)
        first = first | chosen
    return (a.join(b, (F.col("a.bit") == F.col("b.bit")) & (F.col("a.kept") == F.col("b.kept"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.bit_count(differ) <= max_bits) & first)
            .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4, keep: tuple[str, ...] = ()) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document: its id, the ``keep`` columns, fingerprint
    (signed 64-bit), component_id, the smallest id of its group, and group,
    the smallest fingerprint of the group.  Ids may be null or repeat, so only
    group tells groups apart.  Texts
    with equal fingerprints are one node of the search, so thousands of copies
    cost no more than one.  Null and empty texts have fingerprint zero; null
    ids never name a group unless it has no other id.
    """
    prints = saved(docs.select(F.col(id_col).alias("id"), *keep, fingerprints(F.col(text_col), shingle_words)
                               .alias("fingerprint")), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    linked = connected_components(close_pairs(nodes, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = saved(linked.join(nodes, "fingerprint"), "linked-fingerprints")
    roots = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    joined = linked.join(roots, "root").select("fingerprint", "component_id", "root")
    groups = (nodes.join(joined, "fingerprint", "left")
              .select("fingerprint", F.coalesce("component_id", "least").alias("component_id"),
                      F.coalesce("root", "fingerprint").alias("group")))
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), *keep, "fingerprint", "component_id",
                                                     "group")


def hex_fingerprint(column: Column | str) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))
