"""Byte-pair encoding and decoding with a published byte-level vocabulary.

A piece of text starts as a doubly linked list of its bytes' symbols.  A
priority queue holds the merge rank of every neighbouring pair; the lowest
rank is merged first, leftmost first among equals.  Entries whose symbols have
changed since are stale and skipped.  Decoding concatenates the vocabulary's
strings.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwise.llm.tokens import WordEncoder, byte_letters, kept


class BytePairs:
    """A vocabulary with its merges and special tokens, read from a tokenizer's JSON definition."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        letters, vocab = {c: b for b, c in byte_letters().items()}, spec["model"]["vocab"]
        strings = {i: bytes(letters[c] for c in word) for word, i in vocab.items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings |= {i: word.encode() for word, i in special.items()}
        self.strings = pa.array([strings.get(i, b"") for i in range(max(strings) + 1)], pa.binary())
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left], vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.words = WordEncoder(lambda piece: self.merge(piece.encode()), special)

    def merge(self, data: bytes) -> list[int]:
        """The ids of one piece."""
        ids, n, ranks = [self.byte_ids[b] for b in data], len(data), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(rank, i) for i, pair in enumerate(zip(ids, ids[1:])) if (rank := ranks.get(pair)) is not None]
        heapify(queue)
        while queue:
            rank, i = heappop(queue)
            j = after[i]
            if ids[i] < 0 or j >= n or ranks.get((ids[i], ids[j])) != rank:
                continue  # stale
            ids[i], ids[j] = self.merged[rank], -1
            j = after[i] = after[j]
            if j < n:
                before[j] = i
                if (rank := ranks.get((ids[i], ids[j]))) is not None:
                    heappush(queue, (rank, i))
            h = before[i]
            if h >= 0 and (rank := ranks.get((ids[h], ids[i]))) is not None:
                heappush(queue, (rank, h))
        return [i for i in ids if i >= 0]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null has none."""
        ids = list(self.words.encode(t or "" for t in texts.to_pylist()))
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are not UTF-8 become U+FFFD, null stays null."""
        strings = self.strings.take(ids.flatten())
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        _, offsets, joined = strings.buffers()
        at = np.frombuffer(offsets, np.int32)[ends] if len(strings) else np.zeros(len(ends), np.int32)
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(at), joined])
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([t.as_py().decode("utf-8", "replace") for t in texts], pa.string())
        return pc.if_else(ids.is_valid(), texts, None) if ids.null_count else texts


def encoded(text: Column | str, definition: str) -> Column:
    """The token ids of each text as array<int>; a null or empty text has none.

    ``definition`` is the JSON text of a byte-level tokenizer.  The strings of
    its special tokens become those tokens.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return kept("byte-pairs", definition, BytePairs).encode(texts)

    # Spark may evaluate a deterministic function again for every use of its column.
    return encode.asNondeterministic()(text)


def decoded(ids: Column | str, definition: str) -> Column:
    """The text of each array of token ids; bytes that are not UTF-8 become U+FFFD, and null stays null."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return kept("byte-pairs", definition, BytePairs).decode(lists)

    return decode(ids)


def recoded(text: Column | str, definition: str) -> Column:
    """The token ids of each text, and the text that they decode to, as struct<ids, decoded>; null counts as empty.

    Both steps share one Python worker, so the vocabulary is in memory once.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def recode(texts: pa.Array) -> pa.Array:
        pairs = kept("byte-pairs", definition, BytePairs)
        ids = pairs.encode(texts)
        return pa.StructArray.from_arrays([ids, pairs.decode(ids)], ["ids", "decoded"])

    return recode.asNondeterministic()(text)
