"""Canonical and refresh links that are relative to the page's folder; the pages are made up."""

from __future__ import annotations

from shoplytics.llm import url_filter


def test_relative_links_are_read_against_the_folder(spark):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    cases = {
        "home.html": "http://a.com/x/home.html", "../b?q=1": "http://a.com/b?q=1", "./": "http://a.com/x/", "..": "http://a.com/",
        "?p=2": "http://a.com/x/1?p=2", "/top": "http://a.com/top", "mailto:me": None, "#part": None,
    }
    pages = [(i, "http://a.com/x/1", refresh.format(link)) for i, link in enumerate(cases)]
    pages.append((99, "http://a.com/de", refresh.format("home.html")))
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    want = [t for t in cases.values() if t] + ["http://a.com/home.html"]
    assert sorted(r.target for r in url_filter.alias_links(table).collect()) == sorted(want)
    alias = [(1, "http://example.com/de", refresh.format("de/home.html"))]
    assert url_filter.judge(spark.createDataFrame(alias, table.schema)).first().verdict == "block"
