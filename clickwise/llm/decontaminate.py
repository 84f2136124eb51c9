"""Finding benchmark passages in training documents with a positional inverted index.

A passage is found like a phrase in a search engine: every occurrence of one of
its terms, moved back by the term's place, says where the passage would start,
and the lists of its terms must agree on that.  The documents' terms are
counted first, and the index stores postings for the rarest terms of every
phrase only.  Their lists are intersected; where two of them agree, the
document's words are compared with the passage.

Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.common import lower_ascii, saved, text_or_empty

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KEY = ["doc_id", "copy"]  # a document: its id and a hash of its text, as ids may repeat
SECTION = 63  # words of an item that are looked up together: which of them match fits the bits of a number


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; null has none."""
    text = text_or_empty(text)
    plain = F.length(text) == F.octet_length(text)
    return F.array_remove(F.split(F.when(plain, F.lower(text)).otherwise(lower_ascii(text)), NO_WORD), "")


def sections(items: DataFrame, size: int, item_id: str = "item_id", text_col: str = "text") -> DataFrame:
    """(section, terms, size, items): the items cut into stretches of up to 63 words that share no phrase of ``size``
    words (62 at most) but cover all; equal stretches once.

    A shorter item is one phrase; an item without words has none.
    """
    taken = items.select(F.col(item_id).cast("string").alias("item"), words(F.col(text_col)).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)), F.lit(SECTION - size + 1))
    cut = taken.select("item", "w", F.explode(starts).alias("start")).select(
        "item", F.slice("w", F.col("start"), F.lit(SECTION)).alias("terms"))
    return saved(cut.groupBy("terms").agg(F.sort_array(F.collect_set("item")).alias("items"))
                 .select(F.monotonically_increasing_id().alias("section"), "terms",
                         F.least(F.size("terms"), F.lit(size)).alias("size"), "items"), "sections")


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The postings (doc_id, copy, pos, term) of the given distinct terms in all documents (doc_id, text)."""
    tokens = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.posexplode(words(F.col("text"))).alias("pos", "term"))
    return saved(tokens.join(terms, "term"), "postings")


def rarest_terms(docs: DataFrame, cut: DataFrame, missing: Column) -> DataFrame:
    """(section, place, term) of the terms to look for: in each phrase the ``missing + 2`` that are rarest in the documents.

    If no more than ``missing`` terms of a phrase are absent, two of these must
    be there.  Terms that occur nowhere count as absent.
    """
    terms = saved(cut.select(F.explode("terms").alias("term")).distinct(), "terms")
    tokens = docs.select(F.explode(words(F.col("text"))).alias("term"))
    counts = saved(tokens.join(terms, "term").groupBy("term").agg(F.count("*").alias("n")), "term-counts")
    parts = (cut.select("section", "size", missing.alias("missing"), F.posexplode("terms").alias("place", "term"))
             .join(counts, "term", "left").groupBy("section", "size", "missing")
             .agg(F.sort_array(F.collect_list(F.struct("place", "n", "term"))).alias("parts")))

    def rarest(start: Column) -> Column:
        there = F.filter(F.slice("parts", start, F.col("size")), lambda p: p.n.isNotNull())
        ranked = F.array_sort(F.transform(there, lambda p: F.struct(p.n, p.place, p.term)))
        wanted = F.size(there) - F.col("size") + F.col("missing") + 2
        return F.slice(ranked, F.lit(1), F.when(wanted >= 2, wanted).otherwise(0))

    starts = F.sequence(F.lit(1), F.size("parts") - F.col("size") + 1)
    chosen = F.array_distinct(F.flatten(F.transform(starts, rarest)))
    return saved(parts.select("section", F.explode(chosen).alias("p")).select("section", "p.place", "p.term"), "rarest-terms")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def passages(docs: DataFrame, cut: DataFrame, distance: int, missing: int, full: int) -> DataFrame:
    """One row per document (doc_id, text) with n_words and found, its matches with the sections: items, size, starts
    (where phrases occur word for word) and near.

    ``near`` tells whether a phrase occurs with all but ``missing`` of its
    words, none of them moved by more than ``distance`` words against another.
    Phrases of fewer than ``full`` words must occur word for word.
    """
    may_miss = F.when(F.col("size") >= full, missing).otherwise(0)
    anchors = rarest_terms(docs, cut, may_miss)
    index = positional_index(docs, anchors.select("term").distinct())

    # Starts at most ``distance`` apart share an area; areas are twice as wide as their steps.
    step = distance + 1
    alone = cut.select("section", (F.col("size") - may_miss == 1).alias("alone"))
    area = F.floor((F.col("pos") - F.col("place")) / step)
    agreed = (index.join(anchors.join(alone, "section"), "term")
              .select(*KEY, "section", "alone", "place", F.explode(F.array(area, area + 1)).alias("area"))
              .groupBy(*KEY, "section", "area", "alone").agg(F.min("place").alias("low"), F.max("place").alias("high"))
              .where("low < high or alone"))
    there = (agreed.join(cut, "section").groupBy(*KEY)
             .agg(F.collect_list(F.struct("terms", "size", "items", ((F.col("area") - 1) * step).cast("int").alias("first")))
                  .alias("candidates")).withColumnsRenamed({"doc_id": "_id", "copy": "_copy"}))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_copy"))
    # The candidates repeat words, so their files are far smaller than their rows: never broadcast them.
    rows = docs.select("doc_id", "text").join(saved(there, "candidates").hint("merge"), same, "left")
    rows = rows.select("doc_id", F.xxhash64("text").alias("copy"), words(F.col("text")).alias("w"), "candidates")

    def compared(c: Column) -> Column:
        """The section against the words from its first possible start on; those before the document are empty."""
        before, last = F.greatest(-c.first, F.lit(0)), F.size(c.terms) - 1
        here = F.concat(F.array_repeat(F.lit(""), before),
                        F.slice("w", F.greatest(c.first, F.lit(0)) + 1, last + 3 * step - before))
        shifts, places = F.sequence(F.lit(0), F.lit(2 * step - 1)), F.sequence(F.lit(0), last + 1 - c.size)
        phrase = F.call_function("shiftleft", F.lit(1).cast("long"), c.size) - 1

        def matches(words_here: Column, shift: Column) -> Column:
            """Bit j tells whether word j of the section stands at its place, moved by ``shift``."""
            return F.aggregate(F.sequence(F.lit(0), last), F.lit(0).cast("long"), lambda bits, j: F.when(
                F.get(words_here, shift + j) == c.terms[j],
                bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), j))).otherwise(bits))

        def at(bits: Column, place: Column) -> Column:
            return F.call_function("shiftright", bits, place).bitwiseAND(phrase)

        def judged(bits: Column) -> Column:
            starts = F.flatten(F.transform(shifts, lambda r: F.transform(
                F.filter(places, lambda p: at(bits[r], p) == phrase), lambda p: c.first + r + p)))
            close = F.exists(shifts, lambda r: _with(
                reduce(Column.bitwiseOR, [bits[r + d] for d in range(step)]),
                lambda moved: F.exists(places, lambda p: F.bit_count(at(moved, p)) >= c.size - missing)))
            return F.struct(c["items"].alias("items"), c.size.alias("size"), starts.alias("starts"),
                            F.when(c.size >= full, close).otherwise(F.size(starts) > 0).alias("near"))

        by_shift = _with(here, lambda h: F.transform(F.sequence(F.lit(0), F.lit(3 * step - 2)), lambda r: matches(h, r)))
        return _with(by_shift, judged)

    found = F.filter(F.transform("candidates", compared), lambda f: f.near)
    return rows.select(*KEY, F.size("w").cast("long").alias("n_words"), found.alias("found"))


def contamination(docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: doc_id, copy (a hash of its text), n_words, n_hit (words inside any phrase of an item),
    items (the ids of those items as sorted strings), near_items (the same with the items of which a phrase occurs
    with one word changed or up to two inserted; items shorter than ``size`` words must occur exactly) and passage
    (is any of these of ``size`` words or more?).

    Every row is returned, repeated ones too.  A null or empty text has no
    words; without items nothing is hit.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = passages(named, sections(items, size, item_id, item_text), distance=2, missing=1, full=size)
    spans = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda f: F.transform(
        f.starts, lambda s: F.struct(s.alias("start"), (s + f.size).alias("end")))))))
    hit = F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a.n + F.greatest(s.end - F.greatest(s.start, a.end), F.lit(0))).alias("n"),
                              F.greatest(s.end, a.end).alias("end")), lambda a: a.n)

    def ids(matches: Column) -> Column:
        return F.coalesce(F.sort_array(F.array_distinct(F.flatten(F.transform(matches, lambda f: f["items"])))),
                          F.array().cast("array<string>"))

    return found.select(
        *KEY, "n_words", F.coalesce(hit, F.lit(0)).cast("long").alias("n_hit"),
        ids(F.filter("found", lambda f: F.size(f.starts) > 0)).alias("items"), ids(F.col("found")).alias("near_items"),
        F.coalesce(F.exists("found", lambda f: f.size >= size), F.lit(False)).alias("passage"))
