"""URL rules for web pages, with block decisions that follow redirects and canonical links.

A page's own rule is the longest one that fits its address. A page without a rule shares the fate of
its aliases: addresses joined by redirects, by canonical links, or by a common canonical form are one
group, found as connected components. A group with a blocked address is blocked, unless an address in
it is explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelog.llm.components import connected_components
from drivelog.llm.rows import stage_rows
from drivelog.plans.staging import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host, path and verdict of each rule.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
AFTER_SCHEME = r"^(?s).*?://([^/?#]*)([^?#]*)"
#: A first label that only names another front of the same site.
MIRROR = r"^(www|m)\.(?=[^.]+\.[^.])(?!(com?|org?|net?|edu|gov|ac)\.[a-z]{2}$)"
#: The value of an attribute, which ends at its own quote, or without quotes at a space.
VALUE = r"""\s*=\s*("[^"]*"|'[^']*'|[^"'\s>][^\s>]*)"""
REFERENCES = {"&quot;": '"', "&#39;": "'", "&apos;": "'", "&lt;": "<", "&gt;": ">", "&#38;": "&", "&#x26;": "&", "&amp;": "&"}
TRACKING = r"(?i)(?<=[?&])(utm_[a-z]+|ref|fbclid|gclid)=[^&#]*&?"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def canonical_form(url: Column) -> Column:
    """The address without scheme, fragment, tracking parameters, ``www.`` or ``m.``, ``.html`` and last slash.

    A site may be called ``www`` or ``m`` itself, as in ``m.com`` and ``m.co.uk``; then the name stays.
    """
    query = F.regexp_replace(F.regexp_extract(url, r"(\?[^#]*)", 1), TRACKING, "")
    return F.concat(F.lit("https://"), F.regexp_replace(host_of(url), MIRROR, ""),
                    F.regexp_replace(path_of(url), r"(\.html?|/)$", ""), F.regexp_replace(query, r"[?&]$", ""))


def _without_dots(path: Column) -> Column:
    """A path that begins with a slash, with its ``.`` and ``..`` segments applied."""
    start = F.array().cast("array<string>")
    parts = F.aggregate(F.split(path, "/"), start, lambda done, x: (
        F.when(x == ".", done).when(x == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(x)))))
    return F.concat(F.array_join(parts, "/"), F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""))


def resolve(target: Column, base: Column) -> Column:
    """The full address that a link ``target`` names in a document at ``base``.

    Empty where the target is empty or has a scheme without ``://``, such as ``mailto:``.
    """
    site = F.regexp_extract(base, r"^(?s)(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(path_of(base), r"^(?s).*/", 0)
    full = (F.when((target == "") | target.rlike(r"^(?i)[a-z][a-z0-9+.-]*:(?!//)"), "")
            .when(target.rlike(r"^(?i)[a-z][a-z0-9+.-]*://"), target)
            .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(base, r"^(?s)(.*?:)//", 1), target))
            .when(F.startswith(target, F.lit("/")), F.concat(site, target))
            .when(F.startswith(target, F.lit("?")), F.concat(site, path_of(base), target))
            .when(F.startswith(target, F.lit("#")), F.concat(F.regexp_extract(base, r"^(?s)([^#]*)", 1), target))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target)))
    before, after = (F.regexp_extract(full, r"^(?s)(.*?://[^/?#]*)[^?#]*(.*)", i) for i in (1, 2))
    return F.when(path_of(full).rlike(r"/\.\.?(/|$)"), F.concat(before, _without_dots(path_of(full)), after)).otherwise(full)


def attribute(tag: Column, name: str) -> Column:
    """The value of a tag's attribute with its character references resolved; empty if there is none."""
    # One reference to the tag, since each would search the whole page again.
    value = F.regexp_replace(F.regexp_extract(tag, rf"(?i)\b{name}{VALUE}", 1), r"""(?s)^(["'])(.*)\1$""", "$2")
    for written, meant in REFERENCES.items():
        value = F.replace(value, F.lit(written), F.lit(meant))
    return F.trim(value)


def page_links(pages: DataFrame) -> DataFrame:
    """Edges ``a, b`` from each page's address to its canonical form, canonical link and redirect target.

    Relative links start from the page's address, or from the one that its ``base`` tag gives.
    """
    tag = lambda pattern: F.regexp_extract("html", pattern, 0)
    canonical = attribute(tag(r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""), "href")
    refresh = attribute(tag(r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""), "content")
    redirect = F.regexp_extract(refresh, r"""(?i)\burl\s*=\s*(["']?)(.*?)\1\s*$""", 2)
    base = attribute(tag(r"(?i)<base\b[^>]*>"), "href")
    tags = pages.filter(F.col("url").contains("://")).select("url", base.alias("base"), F.array(canonical, redirect).alias("targets"))
    own = tags.select(F.col("url").alias("a"), canonical_form(F.col("url")).alias("b"))
    given = resolve(F.col("base"), F.col("url"))
    start = F.when(given.contains("://"), given).otherwise(F.col("url"))
    linked = (tags.select("url", start.alias("start"), F.explode("targets").alias("target")).filter("target != ''")
              .select(F.col("url").alias("a"), resolve(F.col("target"), F.col("start")).alias("b")))
    links = own.unionByName(linked).filter(F.col("b").contains("://"))
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), canonical_form(F.col("b")).alias("b")))
    return links.select(F.explode(ends).alias("link")).select("link.*").filter("a != b")


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``row`` and the longest fitting ``rule`` with its ``verdict``, for rows of ``addresses`` that have one.

    A rule fits its host and all subdomains where the path starts with the rule's. Addresses meet rules
    by an equality join on each parent domain. Of equally long rules an allowing one wins.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    r = rules.select(F.col("host").alias("parent"), F.col("path").alias("rule_path"), "verdict")
    fit = (addresses.select("row", "path", F.explode(parents).alias("parent")).join(r, "parent")
           .filter(F.startswith("path", "rule_path")))
    text = F.concat("parent", "rule_path")
    best = F.max(F.struct(F.length(text).alias("size"), (F.col("verdict") == "allow").alias("allow"), text.alias("rule")))
    return fit.groupBy("row").agg(best.alias("best")).select(
        "row", "best.rule", F.when(F.col("best.allow"), "allow").otherwise("block").alias("verdict"))


def judge_pages(pages: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row of ``pages``.

    ``links`` has edges ``a, b`` between addresses, which need not be pages; ``rules`` has ``host``, ``path`` and
    ``verdict``. A page without a rule takes its group's decision, and is allowed where nothing in the group
    is blocked. A null address, or one without ``://``, has no host, path, rule or aliases. Repeated rows
    are judged alike. An empty table gives an empty result.
    """
    links = stage(links.select("a", "b"), "page-links")
    groups = connected_components(links)
    nodes = pages.select("page_id", "url", F.lit(True).alias("page")).unionByName(
        links.select(F.explode(F.array("a", "b")).alias("url")).distinct()
        .select(F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"), "url", F.lit(False).alias("page")))
    nodes = stage_rows(nodes.select("*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")), "addresses")
    judged = (nodes.join(fitting_rules(nodes, rules), "row", "left").join(groups, F.col("url") == F.col("node"), "left")
              .select("page_id", "page", "host", "path", "rule", "verdict", F.coalesce("component", "url").alias("group")))
    decided = judged.filter(F.col("verdict").isNotNull()).groupBy("group").agg(
        F.when(F.bool_or(F.col("verdict") == "allow"), "allow").otherwise("block").alias("shared"))
    return judged.filter("page").join(decided, "group", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict"))
