"""Encoding and token files against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickwise.llm import bpe, packed_ids, tokens
from clickwise.llm.queries import vocabulary
from clickwise.llm.tokens import WordEncoder

TEXTS = [None, "", " ", "a", " a", "a ", "a  b", "a \n b", "a\n\n  b \t c", "It's we'll DON'T 'sa", "été ça, naïve! 2½ ²",
         "x<|endoftext|> y \n<|endoftext|>", "日本語 テキスト 🙂🙂", " a  b\x1c c", "!!?? ..., 12,345.67", "long " * 3000,
         "a" * 2000]


@pytest.fixture(scope="module")
def definition() -> str:
    return vocabulary()


def test_same_ids_as_the_library_and_back(spark, definition):
    library = Tokenizer.from_str(definition)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    got = df.select("doc_id", "text", bpe.encoded("text", definition).alias("ids"))
    for row in got.select("*", bpe.decoded("ids", definition).alias("back")).collect():
        assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids, row["text"]
        assert row["back"] == (row["text"] or "")
    both = df.select("text", bpe.recoded("text", definition).alias("both")).collect()
    assert all(row["both"]["decoded"] == (row["text"] or "") for row in both)
    assert df.limit(0).select(bpe.recoded("text", definition)).count() == 0


def test_ids_that_are_no_text(spark, definition):
    library = Tokenizer.from_str(definition)
    lists = [[], [160], [220, 160, 50256, 64], library.encode("é🙂").ids[:-1]]
    df = spark.createDataFrame([(i,) for i in [*lists, None]], "ids array<int>")
    got = [row[0] for row in df.coalesce(1).select(bpe.decoded("ids", definition)).collect()]
    assert got == [library.decode(i, skip_special_tokens=False) for i in lists] + [None]


def test_words_are_remembered_within_their_limit(definition):
    pairs = bpe.BytePairs(definition)
    small = WordEncoder(lambda piece: pairs.merge(piece.encode()), {}, limit=3)
    text = "one two three four five six one two, seven. one"
    assert next(small.encode([text])).tolist() == next(pairs.words.encode([text])).tolist()
    assert len(small.pieces) <= 3 and len(small.pieces.older) <= 3


@pytest.mark.parametrize("group", [1, 7, 1 << 22])
def test_mixed_white_space_and_special_tokens_at_any_group_size(definition, monkeypatch, group):
    monkeypatch.setattr(tokens, "_GROUP", group)
    library = Tokenizer.from_str(definition)
    parts = ["a", "Bc", "été", "12", "'s", "'", ".", " ", "  ", "\n", "\t", "\u00a0", "\x1c", "\x85", "\u3000", "<|endoftext|>", "🙂"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(3000)]
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    for encoder in (packed_ids.library_encoder(definition), bpe.BytePairs(definition).words):
        for text, ids, own in zip(texts, want, encoder.encode(texts), strict=True):
            assert own.tolist() == ids, text


def test_any_token_is_read_in_place():
    rng = np.random.default_rng(3)
    docs = [rng.integers(0, top, n).astype(np.uint32) for top, n in
            ((256, 700), (70_000, 1500), (2**32, 40), (1, 0), (300, 513), (50_000, 1))]
    packed = packed_ids.PackedIds(packed_ids.pack(docs))
    flat = np.concatenate(docs)
    assert [packed[i] for i in range(len(flat))] == flat.tolist()
    assert all((packed.document(k) == d).all() for k, d in enumerate(docs))
    assert packed_ids.PackedIds(packed_ids.pack([])).n_ids == 0


def test_token_files_in_id_order(spark, definition, tmp_path):
    library = Tokenizer.from_str(definition)
    rows = [(i * 7 % len(TEXTS), t) for i, t in enumerate(TEXTS)] + [(3, "again"), (None, "no id"), (2**60 + 1, "a"), (2**60 + 3, "b")]
    path = os.path.join(tmp_path, "ids")
    packed_ids.write_token_ids(spark.createDataFrame(rows, "doc_id long, text string"), path, definition, 2)
    got = sorted(packed_ids.read_token_ids(spark, path).collect(), key=lambda r: r["start"])
    start = 0
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["ids"], row["n_tokens"]) == (doc_id, start, ids, len(ids))
        start += len(ids)
