"""Main-text extraction from web pages.

A page is cut into blocks at its block-level tags.  A first pass decides the
clear cases from stop-word density, length and link density; a second pass
gives every undecided block (headings, short paragraphs) the label of its
nearest decided neighbour.  If the long blocks together have few stop words,
the page is in a language without a list here, and they count as text.
Regions that a page marks as menu, footer, form, advert or the like never take
part, so they cannot lend their label either.  A mark that is only a word in a
class or id doesn't count where it would cover most of the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """the of and to in is it that for on with as was be by are this from at or an not have but which
    der die das und ist in den von zu mit sich des auf für im dem nicht ein eine als auch es an werden aus er hat
    le la les de des du et en un une est que qui dans pour pas sur par avec plus ne se ce il au aux ou son
    el los las y del una por con para su al lo como más pero sus esta entre cuando muy sin sobre también""".split())

MAIN_TAGS = {"article", "main"}
BLOCK_TAGS = MAIN_TAGS | set(
    """html body p div section header footer aside nav form h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr caption
    blockquote pre figure figcaption hr address fieldset details summary center menu dialog""".split())
UNREAD_TAGS = set("head script style noscript template svg annotation iframe object select option textarea button".split())
REGION_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that mark a region as something other than the article.
REGION_WORDS = set(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies
    consent gdpr notice notices newsletter subscribe signup login popup modal overlay sidebar menu nav navbar
    navigation breadcrumb breadcrumbs pagination pager footer comment comments reply replies disqus discussion
    related recommended share sharing social widget toolbar contentinfo complementary search form dialog
    alert copyright""".split())
READER_WORDS = {"comment", "comments", "reply", "replies", "disqus", "discussion"}  # however much text they hold
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that HTML closes without an end tag: which ones a start tag closes, and what holds them back.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "a": ({"a"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
             "tr": ({"tr"}, {"table"})}

LONG_BLOCK = 70           # characters from which a block's stop words are telling
STOP_WORD_DENSITY = 0.2   # share of stop words in running text
LINK_DENSITY = 0.5        # share of characters inside links from which a block is a list of links

_WORD = re.compile(r"\w+")
_CUT_TAG = re.compile(r"<[A-Za-z/!?][^<>]*\Z")


class _State(NamedTuple):
    """What the open elements say about the text inside them."""

    unread: bool = False
    region: bool = False             # menu, form, footer and the like
    worded: tuple[int, ...] = ()     # elements that only a word in their class or id calls so
    main: bool = False
    link: bool = False
    heading: bool = False


class _Block(NamedTuple):
    text: str
    linked: int  # characters in links
    state: _State

    def length(self) -> int:
        return len("".join(self.text.split()))


class _BlockReader(HTMLParser):
    """Collects the blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.open: list[tuple[str, _State]] = []
        self.state = _State()
        self.parts: list[str] = []
        self.linked = self.elements = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(_Block(text, self.linked, self.state))
        self.parts, self.linked = [], 0

    def close_last(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """Close the innermost open element of the given kinds, unless one of ``within`` is open inside it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                self.state = self.open[i][1]
                del self.open[i:]
                break
            if self.open[i][0] in within:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self.close_last({"p"}, {"table", "button", "object"})
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in CLOSED_BY:
            self.close_last(*CLOSED_BY[tag])
        if tag == "body":
            self.open, self.state = [], _State()
        if tag in VOID_TAGS:
            return
        self.elements += 1
        now, words = self.state, self.region_words(tag, attrs)
        self.open.append((tag, now))
        self.state = _State(
            now.unread or tag in UNREAD_TAGS, now.region or self.is_region(tag, attrs) or bool(words & READER_WORDS),
            (*now.worded, self.elements) if words else now.worded, now.main or tag in MAIN_TAGS,
            now.link or tag == "a" and any(name == "href" for name, _ in attrs), now.heading or tag in HEADINGS)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self.close_last({tag})

    def handle_data(self, data: str) -> None:
        if not self.state.unread:
            self.parts.append(data)
            if self.state.link:
                self.linked += len("".join(data.split()))

    def is_region(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        return (tag in REGION_TAGS or tag == "header" and not self.state.main
                or any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs))

    def region_words(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """The words in class, id and role by which an element calls itself a region; headings name what follows."""
        if tag in HEADINGS or tag in ("html", "body", "main"):
            return set()
        words = {w for name, value in attrs if name in ("class", "id", "role") for w in re.split(r"[\s_-]+", (value or "").lower())}
        if tag == "article":
            return words & (READER_WORDS | {"ad", "advert"})
        return words & (REGION_WORDS if self.state.main else REGION_WORDS | {"header"})

    def kept_blocks(self) -> list[_Block]:
        """The blocks outside of all regions, and if the page has a main part, those inside it."""
        blocks = [b for b in self.blocks if not b.state.region]
        running = [(b.state.worded, b.length() - b.linked) for b in blocks if len(b.text) >= LONG_BLOCK]
        held = Counter()
        for worded, n in running:
            held.update(dict.fromkeys(worded, n))
        most = {e for e, n in held.items() if 2 * n > sum(n for _, n in running)}
        blocks = [b for b in blocks if most.issuperset(b.state.worded)]
        return [b for b in blocks if b.state.main] or blocks


def _first_pass(blocks: list[_Block]) -> list[bool | None]:
    """True for running text, False for lists of links, None when undecided, as headings that are links are."""
    labels: list[bool | None] = []
    long: list[tuple[int, int, int]] = []  # place of the block, stop words, words
    for i, block in enumerate(blocks):
        links = block.linked >= LINK_DENSITY * block.length()
        labels.append(False if links and not block.state.heading else None)
        if not links and len(block.text) >= LONG_BLOCK and (words := _WORD.findall(block.text.lower())):
            long.append((i, sum(w in STOP_WORDS for w in words), len(words)))
    unlisted = sum(x[1] for x in long) < STOP_WORD_DENSITY * sum(x[2] for x in long)
    for i, stops, n in long:
        if unlisted or stops >= STOP_WORD_DENSITY * n:
            labels[i] = True
    return labels


def _second_pass(labels: list[bool | None]) -> list[bool]:
    """Undecided blocks take the nearest decided label; of two equally near ones, a text label wins, and a page
    without any decided block is all text."""
    before: list[tuple[int, bool] | None] = []
    last = None
    for i, label in enumerate(labels):
        last = last if label is None else (i, label)
        before.append(last)
    out: list[bool] = [True] * len(labels)
    last = None
    for i in range(len(labels) - 1, -1, -1):
        last = last if labels[i] is None else (i, labels[i])
        near = [(abs(i - x[0]), not x[1]) for x in (before[i], last) if x]
        out[i] = not min(near)[1] if near else True
    return out


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in page order, joined by line feeds.

    White space inside a block becomes one space.  A null or empty page gives
    an empty text; a page cut off inside a tag loses only that tag.
    """
    if not html:
        return ""
    reader = _BlockReader()
    reader.feed(_CUT_TAG.sub("", html))
    reader.close()
    reader.end_block()
    blocks = reader.kept_blocks()
    return "\n".join(b.text for b, keep in zip(blocks, _second_pass(_first_pass(blocks))) if keep)


@F.pandas_udf(T.StringType())
def _main_text(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None)


def extract_text(pages: DataFrame, html: str | Column = "html", into: str = "text") -> DataFrame:
    """Add the main text of each page as column ``into``.

    Every row stays, repeated ones too; a null page has an empty text.  An
    existing column named ``into`` is replaced.
    """
    return pages.withColumn(into, _main_text.asNondeterministic()(html))
