"""Operators on single texts: extraction, secrets, classifiers, fingerprints.  All texts are made up for the tests."""

from __future__ import annotations

import base64
import json

import numpy as np
import pytest
import xxhash

from clickwise.llm import quality, secrets, simhash, toxicity
from clickwise.llm.html_text import main_text

RUNNING = "This is the story of a house that was built on the hill and of the people who lived in it for years."


def test_article_without_its_surroundings():
    page = f"""<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header>
      <nav><ul><li><a href=/a>Home</a></li></ul></nav><div class="cookie-notice">We use the best cookies.</div>
      <article><h1>A  house</h1><p>{RUNNING}<br><p>It&nbsp;fell &amp; rose.</p><div class=ad>Buy it now</div>
      <ul><li><a href=/x>Ten other houses of the year</a></li></ul></article><aside>Side</aside>
      <section id="comments"><p>{RUNNING}</p></section><form>Mail</form><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == f"A house\n{RUNNING}\nIt fell & rose."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just words", "just words"), ("<p>Short.</p><p>Too.</p>", "Short.\nToo."),
    ("<article><p>cut off in a tag<a hre", "cut off in a tag"), ("<p>&#65;&lt;b&gt;</p>", "A<b>"),
    ("<nav>menu never closed", ""), ("<p>" + "x " * 300_000, " ".join(["x"] * 300_000))])
def test_odd_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("text", ["Старый дом стоял на холме, и люди жили в нём много лет. " * 3, "老房子建在山上，人们在那里住了很多年。" * 9])
def test_articles_in_languages_without_stop_words(text):
    page = f"<article><p><a href=/a>Anna</a></p><h1>1</h1><p>{text}</p><p>{text}</p><ul><a href=/b>B</a></ul></article>"
    assert main_text(page).count(text.strip()) == 2


@pytest.mark.parametrize("page, text", [
    (f'<div class="content has-sidebar"><p>{RUNNING}</p><p>End.</p></div><div class=sidebar>Side</div>', f"{RUNNING}\nEnd."),
    (f'<div class="long-form"><div class="ad">Buy</div><p>{RUNNING}</p></div>', RUNNING),
    (f'<article><h2 id="legal-notice">Legal notice</h2><p>{RUNNING}</p></article>', f"Legal notice\n{RUNNING}"),
    (f'<article><p class="ad">Buy<p>{RUNNING}<ul><li class=promo>Buy<li>Keep</ul></article>', f"{RUNNING}\nKeep"),
    (f'<article><p><a name="x">One<p>{RUNNING}<p>Two</article>', f"One\n{RUNNING}\nTwo"),
    (f'<article><p><a href=/x>{RUNNING}<p>{RUNNING}<p>Two</article>', f"{RUNNING}\nTwo"),
    ('<article><h1><a href="/a">A linked title</a></h1><p>Short.</p></article>', "A linked title\nShort."),
    ("<p>If <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> holds.</p>", "If x=1 holds."),
    (f"<p>{RUNNING}</p><section class=comments><p>{RUNNING}</p><p>{RUNNING}</p></section>", RUNNING),
    ("<table><tr><td class=ad>Buy<tr><td>A<td>B</table>", "A B")])
def test_nothing_of_an_article_is_lost(page, text):
    assert main_text(page) == text


def _der(tag: int, content: bytes) -> bytes:
    n = len(content)
    return bytes([tag]) + (bytes([n]) if n < 128 else bytes([0x82]) + n.to_bytes(2, "big")) + content


def test_secrets_are_confirmed_by_structure():
    # Made-up key and tokens.
    key = _der(0x30, _der(2, b"\0") + _der(0x30, _der(6, b"\x2a\x03")) + _der(4, bytes(range(200))))
    token = ".".join(base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
                     for x in ({"alg": "HS256"}, {"sub": "me"})) + ".c2lnbmF0dXJl"
    encoded = base64.b64encode(key).decode()
    text = f"é {encoded} and {key.hex()} and {token} Password: 'abcdef' token=abc AKIA{'A' * 16} {'ab' * 12}"
    found = [(s["kind"], text[s["start"]:s["end"]]) for s in secrets.find_secrets(text)]
    assert found == [("key", encoded), ("hex", key.hex()), ("key", key.hex()), ("jwt", token),
                     ("assign", "Password: 'abcdef"), ("access", "AKIA" + "A" * 16), ("hex", "ab" * 12)]
    broken = base64.b64encode(key[:-1]).decode()
    assert secrets.find_secrets(f"{broken} {token.replace('eyJ', 'eyK')}") == []
    assert secrets.find_secrets(None) == secrets.find_secrets("") == []
    assert secrets.mask_secrets(f"a token={'ab' * 12} b") == "a [secret] b"
    assert secrets.mask_secrets(None) is None


def test_keys_in_other_encodings():
    # Made-up keys.
    key = _der(0x30, _der(2, b"\0") + _der(0x30, _der(6, b"\x2a\x03")) + _der(4, bytes(range(256))))
    parts = [b"none", b"none", b""], [b"public" * 9, b"private" * 30]
    sized = [b"".join(len(x).to_bytes(4, "big") + x for x in p) for p in parts]
    openssh = b"openssh-key-v1\0" + sized[0] + b"\0\0\0\1" + sized[1]
    for data in (key, openssh):
        plain = base64.b64encode(data).decode()
        lines = [plain[i:i + 64] for i in range(0, len(plain), 64)]
        for encoded in (base64.urlsafe_b64encode(data).decode(), "\n".join(lines), "\r\n  ".join(lines), "\\n".join(lines)):
            assert secrets.mask_secrets(f"see\n{encoded}\nend of it") == "see\n[secret]\nend of it"
    assert secrets.mask_secrets(f"see {key.hex().upper()} end") == "see [secret] end"


def test_fingerprint_matches_its_definition():
    def plain(text: str) -> int:
        words = text.lower().split(" ")
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    for text in ("one", "A b c", "a b c d", "the cat sat on the mat and the dog sat on the cat", "x " * 50 + "y"):
        assert simhash.fingerprint(text, 4) == plain(text)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \t\n", 4) == 0


def test_ranking_learns_what_repeats_and_shouts():
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(500)]
    good = [" ".join(rng.choice(words, 60)) for _ in range(200)]
    bad = [" ".join(np.repeat(rng.choice(words, 6), 10)) for _ in range(100)] + [t.upper() for t in good[:100]]
    rows = np.array([quality.measures(t) for t in good + bad])
    label = np.array([1] * 200 + [0] * 200)
    model = quality.fit_ranking(rows[::2], label[::2])
    right = (model.score(rows[1::2]) >= quality.THRESHOLD) == label[1::2]
    assert right.mean() > 0.95
    assert 0 <= model.score(np.array([quality.measures(None)]))[0] <= 1
    alike = quality.fit_ranking(rows[:10], label[:10])  # one label only
    assert np.allclose(alike.score(rows), quality.THRESHOLD)


def test_chain_feeds_earlier_categories_to_later_ones():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 2, (600, 5)).astype(float)
    first = x[:, 0] * x[:, 1]
    y = np.column_stack([first, first])
    weights = toxicity.fit_chain(x[:400], y[:400])
    assert [len(w) for w in weights] == [6, 7] and weights[1][-1] > 0
    p = toxicity.ToxicityModel(list("abcde"), weights).probabilities(x[400:])
    assert ((p[:, 1] >= 0.5) == (y[400:, 1] == 1)).mean() > 0.95
