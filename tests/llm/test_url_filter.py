"""URL rules and aliases against plain Python."""

from __future__ import annotations

from urllib.parse import urljoin

from clickwise.llm import queries, url_filter

LINKS = "a string, b string"


def split(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    return rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]


def own_rule(url: str | None) -> tuple[str | None, str | None]:
    host, path = split(url)
    fits = [(len(h + p), v == "allow", h + p, v) for h, p, v in queries.URL_RULES
            if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
    return max(fits)[2:] if fits else (None, None)


def test_registered_job_equals_plain_python(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
    want = [(r.page_id, *split(r.url), own_rule(r.url)[0]) for r in rows]
    got = queries.page_verdicts(spark, folder).collect()
    assert sorted((tuple(r)[:4] for r in got), key=str) == sorted(want, key=str)
    assert all(r.verdict == dict((f"{h}{p}", v) for h, p, v in queries.URL_RULES)[r.rule] for r in got if r.rule)


def test_decisions_reach_aliases(spark):
    links = [("http://a.net/1", "http://b.com/de/x"), ("http://b.com/de/x", "http://c.net/2"),  # blocked through b.com
             ("http://d.net/", "http://e.com/de/"), ("http://d.net/", "http://e.com/fr/"),      # allowed through /fr/
             ("http://f.net/", "http://g.net/")]                                                # no rule at all
    urls = [u for pair in links for u in pair] + [None, "no address", "http://b.com/de/x"]
    table = spark.createDataFrame([(u, "own") for u in urls], "url string, rule string")
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    got = url_filter.judge_urls(table, rules, spark.createDataFrame(links, LINKS)).collect()
    assert len(got) == len(urls)
    verdicts = {r.url: r.verdict for r in got}
    blocked = {"http://a.net/1", "http://b.com/de/x", "http://c.net/2", "http://e.com/de/"}
    assert verdicts == {u: "block" if u in blocked else "allow" for u in urls}
    none = spark.createDataFrame([], LINKS)
    assert {r.url for r in url_filter.judge_urls(table, rules, none).where("verdict = 'block'").collect()} == {
        "http://b.com/de/x", "http://e.com/de/"}
    assert url_filter.judge_urls(table.limit(0), rules, none).count() == 0


def test_links_found_in_pages(spark):
    base = "http://www.site.net/a/b?utm_source=feed&z=1#top"
    heads = {'<link rel="canonical" href="/x?p=1&amp;q=2">': "/x?p=1&q=2", "<LINK href=//other.net/q rel='canonical'>": "//other.net/q",
             '<link rel=canonical href=c.html>': "c.html", '<meta http-equiv="refresh" content="0; URL=https://far.com/z">': "https://far.com/z",
             '<link rel="stylesheet" href="style.css"><link rel="canonical">': None}
    for head, target in heads.items():
        found = url_filter.alias_links(spark.createDataFrame([(base, head), (base, None), (None, head)], "url string, html string"))
        got = {r.b for r in found.collect() if r.a == base}
        assert got == {"https://site.net/a/b?z=1"} | ({urljoin(base, target)} if target else set())
