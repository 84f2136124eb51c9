"""Column expressions shared by the operators.

Everything here builds a JVM-side ``Column``; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Page categories of the visit log (fullurlid values).
QUESTION_CATEGORY = "101003"
ARTICLE_CATEGORY = "107001"
CATCH_ALL_CATEGORY = "1999001"

# Marks of a posted consultation: the success page title and its URL marker.
SUCCESS_TITLE = "咨询发布成功"
SUCCESS_MARKER = "askSuccess"

# The page that starts a consultation; visits to it are "relevant".
ASK_PAGE = "http://www.lawhelp.example/ask/ask.php"

# Paged article URL: '_', one or two digits, '.', then no '.' or '_' to the end.
PAGED_SUFFIX = r"_[0-9]{1,2}\.[^._]*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def true_or_false(cond: Column) -> Column:
    """Three-valued test folded to two values: NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


def is_success(title: str | Column = "pagetitle", url: str | Column = "fullurl") -> Column:
    """A visit that posted a consultation, by title or URL marker."""
    return true_or_false(col_of(title).contains(SUCCESS_TITLE)) | true_or_false(col_of(url).contains(SUCCESS_MARKER))


def paged_guard(url: str | Column = "fullurl", category: str | Column = "fullurlid") -> Column:
    """True when the paging rule rewrites the URL (NULL-safe, never NULL)."""
    u = col_of(url)
    return true_or_false((col_of(category) == ARTICLE_CATEGORY) & u.contains(".html") & u.rlike(PAGED_SUFFIX))


def restore_paged_url(url: str | Column = "fullurl", category: str | Column = "fullurlid") -> Column:
    """Page N of an article URL mapped back to its first page."""
    u = col_of(url)
    return F.when(paged_guard(u, category), F.regexp_replace(u, PAGED_SUFFIX, ".html")).otherwise(u)


def strip_query(url: str | Column = "fullurl", category: str | Column | None = "fullurlid",
                exempt: str | None = CATCH_ALL_CATEGORY) -> Column:
    """The URL cut before its first '?', except on the exempt category.

    A NULL category is cut; pass ``category=None`` for the variant without
    an exemption.
    """
    u = col_of(url)
    cut = F.substring_index(u, "?", 1)
    if category is None or exempt is None:
        return cut
    return F.when(col_of(category).eqNullSafe(exempt), u).otherwise(cut)


def ip_prefix(ip: str | Column = "realip", parts: int = 2) -> Column:
    """The first ``parts`` dotted parts of an address (whole when shorter)."""
    return F.substring_index(col_of(ip), ".", parts)


# Element type of the viewing tag field: a JSON array of named tag lists.
TAG_SCHEMA = "array<struct<name:string,tags:array<string>>>"


def parse_json_tags(col: str | Column = "vod_cat_tags", schema: str = TAG_SCHEMA) -> Column:
    """The field parsed as a JSON array when it contains '['; otherwise (or
    when it does not parse) NULL."""
    c = col_of(col)
    return F.when(c.contains("["), F.from_json(c, schema, {"mode": "PERMISSIVE"}))
