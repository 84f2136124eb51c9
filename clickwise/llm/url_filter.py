"""URL filtering with allow and block rules that also reach a page's other addresses.

A page is often found under several addresses: servers redirect, pages name
their canonical address, and the same address is written in several ways.
Such addresses are linked, and the connected components of these links share
their decisions: a blocked address blocks its aliases, unless one of them is
allowed by a rule.  Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.common import lower_ascii, saved, text_or_empty
from clickwise.llm.components import connected_components

_HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_TAGS = r"(?is)<(?:link|meta)\b[^>]*>"
_CANONICAL = r"""(?is)\srel\s*=\s*["']?\s*canonical\b"""
_HREF = r"""(?is)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
_REFRESH = r"""(?is)\shttp-equiv\s*=\s*["']?\s*refresh\b"""
_REFRESH_URL = r"""(?is)\scontent\s*=\s*(?:"|')?\s*[\d.]*\s*[;,]\s*url\s*=\s*["']?([^"'>]*)"""


def host(url: Column) -> Column:
    """From behind the first ``://`` up to the path, A-Z in lower case; empty for null or without ``://``."""
    return lower_ascii(F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1))


def path(url: Column) -> Column:
    """From behind the host up to the query or fragment; empty like the host."""
    return F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def standard_form(url: Column) -> Column:
    """The address that a server would redirect the other ways of writing it to: https, no ``www.``, no fragment, no
    campaign parameters."""
    tail = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), r"(?<=[?&])utm_[^&]*(&|$)", "")
    plain = F.regexp_replace(host(url), r"^www\.(?=[^.]+\.)", "")
    return F.when(lower_ascii(url).rlike(r"^https?://"),
                  F.concat(F.lit("https://"), plain, path(url), F.regexp_replace(tail, r"[?&]$", ""))).otherwise(url)


def _absolute(target: Column, url: Column) -> Column:
    """A link's target as seen from the page at ``url``."""
    target = F.replace(F.trim(target), F.lit("&amp;"), F.lit("&"))
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(path(url), r"(?s)^(.*/)", 1)
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.startswith("?"), F.concat(site, path(url), target))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target)))


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links (a, b) between addresses of the same page: its canonical address, where it sends its readers by a refresh,
    and the standard form of each of these."""
    url = F.col("url")
    tags = F.regexp_extract_all(text_or_empty("html"), F.lit(_TAGS), F.lit(0))
    canonical = F.transform(F.filter(tags, lambda t: t.rlike(_CANONICAL)), lambda t: F.concat(
        F.regexp_extract(t, _HREF, 1), F.regexp_extract(t, _HREF, 2), F.regexp_extract(t, _HREF, 3)))
    refresh = F.transform(F.filter(tags, lambda t: t.rlike(_REFRESH)), lambda t: F.regexp_extract(t, _REFRESH_URL, 1))
    named = (pages.select(F.col(url_col).alias("url"), F.col(html_col).alias("html")).where("url is not null")
             .select("url", F.concat(canonical, refresh).alias("targets")).distinct())
    found = (named.select("url", F.explode_outer(F.filter("targets", lambda t: F.trim(t) != "")).alias("target"))
             .select("url", _absolute(F.col("target"), url).alias("target")))
    ends = F.array(F.struct(url.alias("a"), F.col("target").alias("b")),
                   F.struct(url.alias("a"), standard_form(url).alias("b")),
                   F.struct(F.col("target").alias("a"), standard_form(F.col("target")).alias("b")))
    return found.select(F.inline(ends)).where("a <> b").distinct()


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict): the longest rule that fits each of the distinct ``urls``; others have no row.

    Hosts are looked up by their endings and paths by their beginnings, of the
    lengths that the rules of a host have, so that both are equality joins.
    """
    rules = saved(rules.select(lower_ascii(F.col("host")).alias("site"), F.col("path").alias("start"), "verdict"), "url-rules")
    lengths = rules.groupBy("site").agg(F.collect_set(F.length("start")).alias("lengths"))
    labels = F.split(host(F.col("url")), r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    sites = urls.select("url", path(F.col("url")).alias("path"), F.explode(endings).alias("site"))
    starts = (sites.join(lengths, "site").select("url", "site", "path", F.explode("lengths").alias("n"))
              .where(F.length("path") >= F.col("n")).select("url", "site", F.substring("path", F.lit(1), F.col("n")).alias("start")))
    rule = F.concat("site", "start")
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allows"), rule.alias("rule"),
                          "verdict"))
    return starts.join(rules, ["site", "start"]).groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge_urls(urls: DataFrame, rules: DataFrame, links: DataFrame, url_col: str = "url") -> DataFrame:
    """Every row of ``urls`` with host, path, rule and verdict (allow or block) behind its own columns.

    ``rules`` (host, path, verdict) fit their host and its subdomains where the
    path starts with theirs; the longest one decides, allow among equals.  An
    address without a rule is judged by its aliases (``links`` a, b): allowed
    if a rule allows one of them, else blocked if a rule blocks one, else
    allowed.  Null addresses have no rule and no aliases; repeated rows stay.
    Columns of ``urls`` with the new names give way to the new ones.
    """
    members = saved(connected_components(links).withColumnRenamed("node", "url"), "aliases")
    known = urls.select(F.col(url_col).alias("url")).where("url is not null").union(members.select("url")).distinct()
    fitting = saved(fitting_rules(known, rules), "fitting-rules")
    shared = (members.join(fitting, "url").groupBy("root")
              .agg(F.when(F.bool_or(F.col("verdict") == "allow"), "allow").otherwise("block").alias("inherited")))
    decided = (members.join(shared, "root").select("url", "inherited").join(fitting, "url", "full")
               .select(F.col("url").alias("_address"), F.struct("rule", F.coalesce("verdict", "inherited").alias("verdict"))
                       .alias("_decision")))
    own = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    address = urls[url_col]
    return urls.join(decided, address == F.col("_address"), "left").select(
        *(urls[c] for c in own), host(address).alias("host"), path(address).alias("path"), F.col("_decision.rule").alias("rule"),
        F.coalesce("_decision.verdict", F.lit("allow")).alias("verdict"))
