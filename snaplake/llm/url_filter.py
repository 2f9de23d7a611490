"""URL verdicts by allow and block rules, carried over to aliases of blocked URLs.

A rule names a host and the beginning of a path, and fits the host's subdomains too. The longest
fitting rule decides. URLs that no rule fits are judged by their aliases: redirects and canonical
links tie URLs together, and if any URL among those tied together is blocked by a rule, the others
are blocked as well. A URL that a rule allows stays allowed whatever its aliases are.

Sites also answer under URLs that differ only in form: with ``www.`` or ``m.`` before the host, a
slash at the end, or parameters that tell where a visitor came from. Each URL is tied to its plain form.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.llm.common import Scratch
from snaplake.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


# Parameters that tell where a visitor came from, not what the page shows.
TRACKING = r"^(utm_[a-z]+|fbclid|gclid|msclkid|mc_cid|mc_eid)(=|$)"


@dataclass(frozen=True)
class Rule:
    """``verdict`` ("allow" or "block") for a host, its subdomains and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        """Whether the rule fits a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z as a-z; empty if there is no ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path after the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def resource_of(url: Column) -> Column:
    """Host, path and query: equal for URLs that differ only in scheme, fragment or the host's case."""
    return F.concat(host_of(url), path_of(url), F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 3))


def plain_url(url: Column) -> Column:
    """The form of a URL that others differing only in form lead to, without its scheme's name."""
    query = F.regexp_extract(url, PARTS, 3)
    kept = F.filter(F.split(F.substring(query, 2, 2**31 - 1), "&"), lambda pair: (pair != "") & ~pair.rlike(TRACKING))
    return F.concat(
        F.lit("://"), F.regexp_replace(host_of(url), r"^(www|m)\.(?=.*\.)", ""), F.regexp_replace(path_of(url), "/$", ""),
        F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""),
    )


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str | None = "html",
) -> DataFrame:
    """One row per page: page_id, host, path, rule (the one that decided, or NULL), verdict.

    ``redirects`` has two columns, the URL that was asked for and the one it led to. With
    ``html_col``, canonical links and refreshes in the pages count as well, and each URL's plain form
    always does. Pages whose URL is NULL
    or has no ``://`` have empty host and path, fit no rule, have no aliases and are allowed. Pages
    with the same URL get the same verdict. An empty table gives an empty result.
    """
    scratch = Scratch(pages.sparkSession, "url-filter")
    rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    url = F.col(url_col)
    links = [pages.where(host_of(url) != "").select(url.alias("from_url"), plain_url(url).alias("to_url")).where(
        resource_of(F.col("from_url")) != resource_of(F.col("to_url"))
    )]
    if redirects is not None:
        links.append(redirects)
    if html_col:
        links.append(page_links(pages, url_col, html_col))
    judged = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")).select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        resource_of(F.col("url")).alias("resource"),
    ).withColumn("decided", _decision(rules, F.col("host"), F.col("path")))
    verdict = F.col("decided.verdict")
    blocked = blocked_aliases(links, rules, scratch)
    judged = judged.join(blocked, (judged["resource"] == blocked["alias"]) & F.isnull("decided"), "left")
    verdict = F.coalesce(verdict, F.when(F.isnotnull("alias"), "block"))
    return scratch.finish(judged.select(
        "page_id", "host", "path", F.col("decided.rule").alias("rule"), F.coalesce(verdict, F.lit("allow")).alias("verdict")
    ))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(from_url, to_url) for each page that names a canonical URL or refreshes to another one."""
    url, html = F.col(url_col), F.col(html_col)
    named = F.array(*(F.regexp_extract(html, pattern, 1) for pattern in (CANONICAL, REFRESH)))
    found = pages.where(html.rlike(f"{CANONICAL}|{REFRESH}")).select(url.alias("from_url"), F.explode(named).alias("to"))
    target = F.replace("to", F.lit("&amp;"), F.lit("&"))
    scheme = F.regexp_extract("from_url", r"(?s)^(.*?://)", 1)
    absolute = (
        F.when(target.startswith("//"), F.concat(scheme, F.substring(target, 3, 2**31 - 1)))
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("#"), F.col("from_url"))
        .otherwise(F.concat(scheme, host_of(F.col("from_url")), _path_from(path_of(F.col("from_url")), target)))
    )
    return found.where("to != ''").select("from_url", absolute.alias("to_url"))


def _path_from(path: Column, target: Column) -> Column:
    """Path and query that a link without host leads to from a page at ``path``."""
    own = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    folder = F.when(path == "", "/").otherwise(F.regexp_replace(path, r"[^/]*$", ""))
    whole = F.when(own.startswith("/"), own).otherwise(F.concat(folder, own))
    steps = F.split(F.substring(F.regexp_replace(whole, r"/(\.\.?)$", "/$1/"), 2, 2**31 - 1), "/")
    walked = F.aggregate(steps, F.array(F.lit("")), lambda at, step: (
        F.when(step == "..", F.slice(at, 1, F.greatest(F.size(at) - 1, F.lit(1))))
        .when(step == ".", at).otherwise(F.concat(at, F.array(step)))
    ))
    return F.concat(F.when(own == "", path).otherwise(F.array_join(walked, "/")), F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1))


def blocked_aliases(links: list[DataFrame], rules: list[Rule], scratch: Scratch) -> DataFrame:
    """The resources (column ``alias``) that are tied to a URL which a rule blocks."""
    ties = [df.select(*(F.nullif(resource_of(df[c]), F.lit("")).alias(name) for c, name in zip(df.columns, "ab"))) for df in links]
    all_ties = ties[0]
    for more in ties[1:]:
        all_ties = all_ties.union(more)
    tied = connected_components(all_ties, scratch)
    url = F.concat(F.lit("://"), F.col("node"))
    blocks = _decision(rules, host_of(url), path_of(url))["verdict"] == "block"
    blocked = scratch.save(tied.where(blocks).select(F.col("component").alias("of")).distinct())
    return scratch.save(tied.join(blocked, tied["component"] == blocked["of"], "left_semi").select(F.col("node").alias("alias")))


def _decision(rules: list[Rule], host: Column, path: Column) -> Column:
    """The (rule, verdict) of the first rule that fits, or NULL."""
    first = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in reversed(rules):
        own = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        first = F.when(rule.fits(host, path), own).otherwise(first)
    return first
