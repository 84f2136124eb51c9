"""Secrets in texts: patterns, and encoded keys and signed tokens confirmed by their structure.

Patterns find assignments, cloud access keys and long hexadecimal strings.
Beyond those, base64 and hexadecimal candidates are decoded and parsed: a
private key must have correctly nested lengths throughout, a signed token a
header that names its algorithm.  What does not parse is not reported.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "key", "jwt")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_JWT = re.compile(r"(?<![A-Za-z0-9_-])e[wy][A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++")
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}+={0,2}")
_ARMOURED = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]|\\[nr])++)-----END [A-Z ]*PRIVATE KEY-----")
_ANY_HEX = re.compile(r"[0-9A-Fa-f]{24,}")
# Where an encoded key may begin, and the parts of it that line breaks, also escaped ones, leave.
_KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))(?:M[A-P]|b3Blbn)[A-Za-z0-9+/_-]{14}")
_KEY_PART = re.compile(r"([A-Za-z0-9+/_-]++)(?:[ \t]*+(?:[\r\n]|\\[nr])(?:\s|\\[nr])*+(?=[A-Za-z0-9+/_-]))?")
_OPENSSH = b"openssh-key-v1\0"

# Runs of characters are looked for in a copy of the text in which all characters of a set are one letter.
_HEX_RUN, _BASE64_RUN = "x" * 24, "x" * 40
_AS_HEX = {c: "x" if chr(c) in "0123456789abcdefABCDEF" else " " for c in range(128)}
_AS_BASE64 = {c: "x" if re.match(r"[A-Za-z0-9+/_.-]", chr(c)) else " " for c in range(128)}

_STANDARD = str.maketrans("-_", "+/")

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) elements of DER data, or None if their lengths don't fill it exactly."""
    found, i = [], 0
    while i < len(data):
        if i + 2 > len(data):
            return None
        tag, length, i = data[i], data[i + 1], i + 2
        if length & 0x80:
            n = length & 0x7F
            if not 1 <= n <= 4 or i + n > len(data):
                return None
            length, i = int.from_bytes(data[i:i + n], "big"), i + n
        if i + length > len(data):
            return None
        found.append((tag, data[i:i + length]))
        i += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key: a sequence of a version number and at least two more elements, one of
    them an octet string or at least eight of them integers; or the OpenSSH format."""
    if data.startswith(_OPENSSH):
        n = int.from_bytes(data[len(_OPENSSH):len(_OPENSSH) + 4], "big")
        return 0 < n <= 64 and len(data) > len(_OPENSSH) + 4 + n
    outer = _elements(data) if data[:1] == b"\x30" else None
    inner = _elements(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 3 or inner[0][0] != 2 or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    return 4 in tags or tags.count(2) >= 9


def is_signed_token(token: str) -> bool:
    """Whether the first two of a token's three parts are JSON objects and the first names an algorithm."""
    def part(text: str) -> object:
        return json.loads(base64.urlsafe_b64decode(text + "=" * (-len(text) % 4)))

    head, body, _ = token.split(".")
    try:
        header = part(head)
        return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(part(body), dict)
    except (ValueError, RecursionError):
        return False


def _decoded(text: str) -> bytes:
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (ValueError, binascii.Error):
        return b""


def _key_size(data: bytes) -> int:
    """How many bytes a private key has that begins like this; 0 if none does, and more than there are if the
    beginning doesn't say yet."""
    if data.startswith(_OPENSSH):
        i = len(_OPENSSH)
        for _ in range(3):
            i += 4 + int.from_bytes(data[i:i + 4], "big")
        keys, i = int.from_bytes(data[i:i + 4], "big"), i + 4
        for _ in range(keys + 1):
            if i + 4 > len(data):
                return i + 4
            i += 4 + int.from_bytes(data[i:i + 4], "big")
        return i
    n = data[1] & 0x7F if data[1] & 0x80 else 0
    size = int.from_bytes(data[2:2 + n], "big") if n else data[1]
    return 2 + n + size if data[:1] == b"\x30" and data[2 + n:4 + n] == b"\x02\x01" else 0


def _broken_key(text: str, start: int) -> int:
    """The end of the private key in base64, of either alphabet and over any number of lines, that begins at
    ``start``; 0 if none does."""
    parts, chars, at = [], 0, start
    need = 24  # enough for the marks at the beginning of every format
    while part := _KEY_PART.match(text, at):
        parts.append(part[1])
        chars, at = chars + len(part[1]), part.end()
        while chars >= need:
            joined = "".join(parts).translate(_STANDARD)
            data = _decoded(joined[:need])
            size = _key_size(data)
            if size <= len(data):
                end = part.end(1) - (chars - need)
                return end + len(re.match("={0,2}", text[end:end + 2])[0]) if size and is_private_key(data[:size]) else 0
            need = -(-size * 4 // 3)
    return 0


def _spans(text: str) -> list[Span]:
    found: list[Span] = []
    low = text.lower()
    if any(word in low for word in ("pass", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if _HEX_RUN in text.translate(_AS_HEX):
        for m in _HEX.finditer(text):
            found.append((m.start(), 2, m.end()))
            if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
                found.append((m.start(), 3, m.end()))
        found += [(m.start(), 3, m.end()) for m in _ANY_HEX.finditer(text)
                  if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
    has_base64 = _BASE64_RUN in text.translate(_AS_BASE64)
    if has_base64:
        found += [(m.start(), 4, m.end()) for m in _JWT.finditer(text) if is_signed_token(m[0])]
        found += [(m.start(), 3, m.end()) for m in _ENCODED.finditer(text) if is_private_key(_decoded(m[0]))]
    if "PRIVATE KEY-----" in text:
        found += [(m.start(), 3, m.end()) for m in _ARMOURED.finditer(text)
                  if is_private_key(_decoded(re.sub(r"\s|\\[nr]", "", m[1])))]
    if has_base64:
        keys = [(start, end) for start, kind, end in found if kind == 3]
        found += [(m.start(), 3, end) for m in _KEY_START.finditer(text) if (end := _broken_key(text, m.start()))
                  and not any(a <= m.start() and end <= b for a, b in keys)]
    return sorted(set(found))


def find_secrets(text: str | None) -> list[dict]:
    """The secrets of a text, by start and then kind: kind, start and end in code points, the end exclusive.

    Kinds overlap where a string is a secret in several ways.  Null and empty
    texts have none.
    """
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in _spans(text or "")]


def mask_secrets(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with every secret replaced; overlapping ones are replaced together."""
    if not text:
        return text
    parts, at, end = [], 0, 0
    for start, _, stop in _spans(text):
        if start >= end:
            parts += [text[at:start], mask]
        end = at = max(end, stop)
    return "".join(parts) + text[at:]


@F.pandas_udf(T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")))
def _find(texts: pd.Series) -> pd.Series:
    return pd.Series([find_secrets(t) for t in texts], dtype=object)


@F.pandas_udf(T.StringType())
def _mask(texts: pd.Series) -> pd.Series:
    return pd.Series([mask_secrets(t) for t in texts], dtype=object)


def secrets(text: Column | str) -> Column:
    """:func:`find_secrets` as a column."""
    return _find.asNondeterministic()(text)


def masked(text: Column | str) -> Column:
    """:func:`mask_secrets` as a column."""
    return _mask(text)
