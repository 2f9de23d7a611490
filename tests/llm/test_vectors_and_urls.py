"""Top-k search and URL verdicts against plain versions, on small made-up rows."""

import math
import random
import re
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from snaplake.llm import bit_sliced
from snaplake.llm.common import Scratch
from snaplake.llm.components import connected_components
from snaplake.llm.url_filter import Rule, judge_urls, page_links


def test_nearest_vectors_are_exact_and_ties_go_to_small_ids(spark):
    vectors = {i: [math.sin(i * 7 % 40 + d) for d in range(6)] for i in range(130)}
    odd = {500: None, 501: [1.0, None, 0.0, 0.0, 0.0, 0.0], 502: [float("nan")] * 6, 503: [float("inf")] * 6, 504: [0.0] * 6}
    table = spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<float>")
    found = bit_sliced.nearest(table, F.col("vec_id") % 50 == 0, k=5).orderBy("query_id", "rank").collect()
    whole = {i: [math.floor(256 * float(x)) for x in row[1]] for i, row in
             ((r.vec_id, (None, r.embedding)) for r in table.collect() if r.vec_id < 500 or r.vec_id == 504)}
    expected = []
    for q in (0, 50, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    assert [tuple(row) for row in found] == expected
    assert bit_sliced.nearest(table.limit(0), F.col("vec_id") % 50 == 0).isEmpty()


def test_every_block_of_rows_meets_every_block_of_queries(spark, monkeypatch):
    monkeypatch.setattr(bit_sliced, "BLOCK_ROWS", 20)
    monkeypatch.setattr(bit_sliced, "BLOCK_QUERIES", 7)
    vectors = {i: [i * 37 % 101 - 50, i * 53 % 89 - 40, i % 3] for i in range(300)}
    rows = [(i, [x / 256 for x in v], "kept out") for i, v in vectors.items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, block string")
    found = bit_sliced.nearest(table, F.col("vec_id") % 9 == 0, k=4).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 9):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:4], 1)]
    assert [tuple(row) for row in found] == expected


def test_large_components_are_scored_exactly_or_raise(spark):
    vectors = {0: [1.0, 0.5], 1: [2.0**21, 1.0], 2: [-(2.0**24), 3.0], 3: [0.0, 1.0], 4: [2.0**23, -(2.0**23)]}
    table = spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<double>")
    score = lambda a, b: sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(vectors[a], vectors[b]))
    for query in (0, 1):
        found = bit_sliced.nearest(table, F.col("vec_id") == query, k=5).orderBy("rank").collect()
        assert [(row.score, row.vec_id) for row in found] == sorted(((score(query, i), i) for i in vectors if i != query), reverse=True)
    for large in ([2.0**70, 0.0], [2.0**40, 0.0]):
        more = table.union(spark.createDataFrame([(5, large), (6, large)], table.schema))
        with pytest.raises(Exception, match="too large"):
            bit_sliced.nearest(more, F.col("vec_id") == 5).collect()


def test_blocks_reach_aliases_but_not_allowed_urls(spark):
    urls = [
        "https://Bad.com/de/1", "http://mirror.net/a", "http://mirror.net/b#x", "https://fine.org/x", "http://alone.net/", "no url", None,
        "https://www.example.org/en/12", "https://example.org/en", "http://page.net/", "http://mirror.net/a",
    ]
    html = {9: "<head><link href='/c' rel=canonical></head>"}
    pages = spark.createDataFrame([(i, url, html.get(i)) for i, url in enumerate(urls)], "page_id long, url string, html string")
    redirects = spark.createDataFrame(
        [(urls[1], urls[0]), ("http://mirror.net/b", urls[1]), (urls[3], urls[0]), ("http://page.net/c", urls[0]), (None, urls[4])], "a string, b string"
    )
    rules = [Rule("allow", "org"), Rule("block", "example.org", "/en/1"), Rule("block", "com", "/de/")]
    found = {row.page_id: row for row in judge_urls(pages, rules, redirects).collect()}
    assert [found[i].rule for i in range(11)] == ["com/de/", None, None, "org/", None, None, None, "example.org/en/1", "org/", None, None]
    blocked = {i for i, row in found.items() if row.verdict == "block"}
    assert blocked == {0, 1, 2, 7, 9, 10}
    assert (found[0].host, found[0].path, found[5].host, found[6].path) == ("bad.com", "/de/1", "", "")
    assert judge_urls(pages.limit(0), rules, redirects).isEmpty()


def test_verdicts_equal_those_of_a_plain_search_through_all_links(spark):
    rng = random.Random(8)
    hosts = ["a.net", "www.a.net", "m.a.net", "b.com", "www.b.com", "c.org", "www.net"]
    tails = ["", "/", "/x", "/x/", "/de/", "/de", "/x?utm_source=n", "/x?q=1&gclid=7", "/x?q=1", "/x#top"]
    urls = [f"http://{host}{tail}" for host in hosts for tail in tails]
    redirects = [tuple(rng.sample(urls, 2)) for _ in range(12)]
    rules = [Rule("allow", "org"), Rule("block", "com", "/de/"), Rule("block", "c.org", "/x")]

    def parts(url):
        found = re.match(r"http://([^/?#]*)([^?#]*)(\??[^#]*)", url)
        return found.groups()

    def rule_for(url):
        host, path, _ = parts(url)
        fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        return max(fitting, key=lambda r: len(r.host + r.path), default=None)

    def plain(url):
        host, path, query = parts(url)
        if host.count(".") > 1:
            host = re.sub(r"^(www|m)\.", "", host)
        kept = [p for p in query[1:].split("&") if p and not p.startswith(("utm_", "gclid"))]
        return f"http://{host}{path.removesuffix('/')}" + ("?" + "&".join(kept) if kept else "")

    links = {}
    for a, b in [*redirects, *((url, plain(url)) for url in urls)]:
        a, b = (u.split("#")[0] for u in (a, b))
        links.setdefault(a, set()).add(b)
        links.setdefault(b, set()).add(a)

    def verdict(url):
        if rule_for(url):
            return rule_for(url).verdict
        seen, open_urls = set(), [url.split("#")[0]]
        while open_urls:
            seen.add(at := open_urls.pop())
            open_urls += links.get(at, set()) - seen
        return "block" if any(r and r.verdict == "block" for r in map(rule_for, seen)) else "allow"

    pages = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(urls)], "page_id long, url string, host string, alias string")
    log = spark.createDataFrame(redirects, "a string, b string")
    found = {row.page_id: row.verdict for row in judge_urls(pages, rules, log, html_col=None).collect()}
    assert found == {i: verdict(url) for i, url in enumerate(urls)}
    assert {"allow", "block"} == {found[i] for i, url in enumerate(urls) if not rule_for(url)}


def test_relative_links_lead_where_a_browser_goes(spark):
    base = "http://a.net/b/c/d?q=1"
    targets = [
        "page.html", "../x", "../../../x?y=../z", "./", "..", "?id=1", "/r/../s", "//o.net/p", "https://o.net/../p", "#top", "mailto:x", "e/./f/",
    ]
    pages = spark.createDataFrame([(base, f'<link rel="canonical" href="{t}">') for t in targets] + [("http://a.net", "<link rel=canonical href=x>")], "url string, html string")
    expected = {t: urljoin(base, t) for t in targets} | {"#top": base, "https://o.net/../p": "https://o.net/../p", "x": "http://a.net/x"}
    assert sorted(row.to_url for row in page_links(pages).collect()) == sorted(expected.values())


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(1000, 1400)] + [(1399, 3)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (None, 1), (120, 119)], "a long, b long")
    scratch = Scratch(spark, "test-components")
    found = {row.node: row.component for row in connected_components(links, scratch).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 3 for i in [3, 7, *range(1000, 1400)]}
