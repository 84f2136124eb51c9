"""Byte-level BPE over whole texts, word by word.

A space before a visible character always opens a new token, so texts can be
cut there.  Most words repeat: the words of a group of texts are numbered, each
distinct one is encoded once, and the texts' ids are gathered by number.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# How byte-level vocabularies cut text before merging: contractions, words, numbers, symbols, white space.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

_WORD_START = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")
_GROUP = 1 << 24  # characters whose words are numbered together


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a vocabulary: itself, or else the next one from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Remembered(dict):
    """What ``find`` returns for each key, for at least the ``limit`` keys used last and at most twice as many."""

    def __init__(self, find: Callable[[str], bytes], limit: int) -> None:
        super().__init__()
        self.find, self.limit, self.older = find, limit, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.find(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def _slices(text: str) -> Iterator[str]:
    """A long text in parts that start where tokens do."""
    at = 0
    while cut := _WORD_START.search(text, at + _GROUP):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


class WordEncoder:
    """Encodes texts, given the ids of single pieces and of special tokens; the ids of the last ``limit`` pieces at
    least are remembered."""

    def __init__(self, piece_ids: Callable[[str], list[int]], special: dict[str, int], limit: int = 250_000) -> None:
        self.pieces = Remembered(lambda piece: array("i", piece_ids(piece)).tobytes(), limit)
        self.special = {token: array("i", [i]).tobytes() for token, i in special.items()}
        self.around_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of every text, in order, as 32-bit numbers."""
        group, size = [], 0
        for text in texts:
            if size + len(text) > _GROUP:
                yield from self._encode_group(group)
                group, size = [], 0
            if len(text) > _GROUP:
                yield np.concatenate([ids for part in self._parts(text) for s in _slices(part)
                                      for ids in self._encode_group([s])])
            else:
                group.append(text)
                size += len(text)
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[np.ndarray]:
        """Words are cut at spaces and numbered as Arrow arrays.  Each lacks the space that opens it; the first word of
        a text has none, which a space marks."""
        odd = {i: self._cut(text) for i, text in enumerate(texts) if _OTHER_SPACE.search(text) or self._has_special(text)}
        cut = pc.split_pattern(pa.array(["" if i in odd else text for i, text in enumerate(texts)], pa.string()), " ")
        words, ends = cut.flatten(), cut.offsets.to_numpy()
        first = np.zeros(len(words), bool)
        first[ends[:-1]] = True
        marked = pc.binary_join_element_wise(" ", words.filter(pa.array(first)), "")
        ids = self._look_up(pc.replace_with_mask(words, pa.array(first), marked), ends)
        for i, own in odd.items():
            ids[i], = self._look_up(pa.array(own, pa.string()), np.array([0, len(own)]))
        return ids

    def _look_up(self, words: pa.Array, ends: np.ndarray) -> list[np.ndarray]:
        """The ids of each stretch of words; every distinct word is encoded once."""
        numbered = words.dictionary_encode()
        found = [self._encode_word(word) for word in numbered.dictionary.to_pylist()]
        starts = np.cumsum([0, *map(len, found)]) // 4
        lists = pa.LargeListArray.from_arrays(starts, pa.array(np.frombuffer(b"".join(found), np.int32)))
        chosen = lists.take(numbered.indices)
        ids, at = chosen.values.to_numpy(), chosen.offsets.to_numpy()[ends]
        return [ids[start:end] for start, end in zip(at, at[1:])]

    def _has_special(self, text: str) -> bool:
        return any(token in text for token in self.special)

    def _parts(self, text: str) -> list[str]:
        """The text with its special tokens as parts of their own."""
        return self.around_special.split(text) if self._has_special(text) else [text]

    def _cut(self, text: str) -> list[str]:
        """The words of a text with special tokens or with spaces that open no word."""
        found = []
        for part in self._parts(text):
            first, *others = [part] if part in self.special else _WORD_START.split(part)
            found += [f" {first}", *others]
        return found

    def _encode_word(self, word: str) -> bytes:
        """The ids of a word; letters with at most one sign behind them need no pattern to be cut."""
        if word[0] == " ":
            return self.special.get(word[1:]) or self._encode_plain(word[1:])
        if word.isalpha():
            return self.pieces[f" {word}"]
        if word[:-1].isalpha() and word[-1] in ",.;:!?":
            return self.pieces[f" {word[:-1]}"] + self.pieces[word[-1]]
        return self._encode_plain(f" {word}")

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))


_ENCODERS: dict[tuple[str, str], object] = {}


def kept(kind: str, definition: str, build: Callable[[str], object]) -> object:
    """What ``build`` makes of a tokenizer's definition, built once per Python worker."""
    key = (kind, hashlib.sha1(definition.encode()).hexdigest())
    if key not in _ENCODERS:
        _ENCODERS[key] = build(definition)
    return _ENCODERS[key]
