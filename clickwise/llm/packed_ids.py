"""Token ids in binary files that give any token without decoding its neighbours.

An id is split into bytes, lowest first, and byte i goes to level i.  A bitmap
per level marks the ids that continue on the next level, and a rank directory
counts the marks before every 512th entry, so the place of an id on the next
level is found by counting a few bytes.  Small ids take one byte and a bit.

The files hold segments of whole documents in ascending order of document id.
A segment's bytes are: the magic, the numbers of ids, documents and levels,
the first id of every document and the end; then per level the number of
entries, the bytes, the bitmap and the rank directory.  Numbers are unsigned
32-bit little-endian.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.tokens import WordEncoder, byte_letters, kept

MAGIC = b"DAC1"
BLOCK = 512  # entries per count of the rank directory
SEGMENT_IDS = 1 << 20  # a segment is closed once it has this many ids


def pack(documents: list[np.ndarray]) -> bytes:
    """The segment of some documents' ids."""
    ids = np.concatenate([*documents, np.empty(0, np.uint32)]).astype(np.uint32)
    starts = np.cumsum([0, *map(len, documents)])
    levels = []
    while len(ids) or not levels:
        more = ids > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint32) if len(more) else []
        ranks = np.cumsum([0, *counts])[:-1] if len(more) else np.empty(0)
        levels += [np.uint32(len(ids)).tobytes(), (ids & 0xFF).astype(np.uint8).tobytes(), bitmap.tobytes(),
                   ranks.astype("<u4").tobytes()]
        ids = ids[more] >> 8
    head = np.array([starts[-1], len(documents), len(levels) // 4], dtype="<u4")
    return b"".join([MAGIC, head.tobytes(), starts.astype("<u4").tobytes(), *levels])


class PackedIds:
    """A segment, read in place."""

    def __init__(self, data: bytes) -> None:
        if data[:4] != MAGIC:
            raise ValueError("not a segment of token ids")
        self.n_ids, self.n_docs, levels = map(int, np.frombuffer(data, "<u4", 3, 4))
        self.starts = np.frombuffer(data, "<u4", self.n_docs + 1, 16)
        self.levels, at = [], 16 + 4 * (self.n_docs + 1)
        for _ in range(levels):
            n, at = int(np.frombuffer(data, "<u4", 1, at)[0]), at + 4
            chunks, at = np.frombuffer(data, np.uint8, n, at), at + n
            bitmap, at = np.frombuffer(data, np.uint8, -(-n // 8), at), at - (-n // 8)
            ranks, at = np.frombuffer(data, "<u4", -(-n // BLOCK), at), at + 4 * -(-n // BLOCK)
            self.levels.append((chunks, bitmap, ranks))

    def _rank(self, level: int, i: int) -> int:
        """How many of the first i entries of a level continue."""
        chunks, bitmap, ranks = self.levels[level]
        block = min(i, len(chunks) - 1) // BLOCK
        whole = bitmap[block * BLOCK // 8:i // 8]
        rest = int(bitmap[i // 8]) & ((1 << i % 8) - 1) if i % 8 else 0
        return int(ranks[block]) + int(np.bitwise_count(whole).sum()) + rest.bit_count()

    def __getitem__(self, i: int) -> int:
        """Token i of the segment."""
        if not 0 <= i < self.n_ids:
            raise IndexError(i)
        value = 0
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not bitmap[i // 8] >> i % 8 & 1:
                break
            i = self._rank(level, i)
        return value

    def slice(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """Tokens start to end: what they have on the next level lies together as well."""
        if start >= end:
            return np.empty(0, np.uint32)
        chunks, bitmap, _ = self.levels[level]
        values = chunks[start:end].astype(np.uint32)
        more = np.unpackbits(bitmap[start // 8:-(-end // 8)], bitorder="little")[start % 8:start % 8 + end - start]
        if more.any():
            begin = self._rank(level, start)
            values[more.view(bool)] |= self.slice(begin, begin + int(more.sum()), level + 1) << 8
        return values

    def document(self, k: int) -> np.ndarray:
        """The ids of the k-th document."""
        return self.slice(int(self.starts[k]), int(self.starts[k + 1]))


def library_encoder(definition: str) -> WordEncoder:
    """An encoder whose merges the tokenizers library does."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    model, letters = tokenizer.model, byte_letters()

    def piece_ids(piece: str) -> list[int]:
        return [token.id for token in model.tokenize(piece.encode().decode("latin-1").translate(letters))]

    return WordEncoder(piece_ids, {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()})


def write_token_ids(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id",
                    text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids below ``path`` in ascending order of document id.

    ``definition`` is the JSON text of a byte-level tokenizer.  Rows are dealt
    by ranges of the id, so the order holds across files.  A null or empty
    text is the end id alone; null ids come first, and rows that repeat an id
    follow in order of their text.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"part int, segment int, ids_before long, n_ids long, doc_ids array<{id_type}>, data binary"

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept("library", definition, library_encoder)
        names, ids, size, before, number = [], [], 0, 0, 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "segment": pa.array([number], pa.int32()), "ids_before": [before],
                "n_ids": [size], "doc_ids": pa.array([names], pa.list_(id_column.type)), "data": [pack(ids)]})

        for batch in batches:
            id_column, texts, parts = batch.columns
            encoded = encoder.encode(text or "" for text in texts.to_pylist())
            for name, part, own in zip(id_column.to_pylist(), parts.to_pylist(), encoded):
                own = np.append(own.view(np.uint32), np.uint32(end_id))
                names.append(name)
                ids.append(own)
                size += len(own)
                if size >= SEGMENT_IDS:
                    yield segment()
                    names, ids, size, before, number = [], [], 0, before + size, number + 1
        if names:
            yield segment()

    # Of rows with one id, those with different beginnings can go to different tasks.
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id", F.substring("text", 1, 32)).sortWithinPartitions("id", "text")
     .withColumn("part", F.spark_partition_id()).mapInArrow(segments, schema)
     .write.option("compression", "zstd").parquet(path))


def read_token_ids(spark: SparkSession, path: str, id_col: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """One row per document of the files: its id, start (the ids of all documents before it), n_tokens, ids_crc32
    (of its ids as 32-bit little-endian numbers) and, if asked for, the ids."""
    stored = spark.read.parquet(path)
    # One row per writing task, so this table is small at any size of the files.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    id_type = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, names, data in zip(*batch.columns):
                packed = PackedIds(data.as_py())
                ids = [packed.document(k) for k in range(packed.n_docs)]
                columns = [names.values, pa.array(first.as_py() + packed.starts[:-1].astype(np.int64)),
                           pa.array([len(x) for x in ids], pa.int64()),
                           pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())]
                if with_ids:
                    columns.append(pa.array([x.view(np.int32) for x in ids], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, [id_col, "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    schema = f"`{id_col}` {id_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return (stored.join(F.broadcast(base), "part")
            .select((F.col("base") + F.col("ids_before")).alias("first"), "doc_ids", "data")
            .mapInArrow(documents, schema))
