"""URL filter whose decisions follow redirects and canonical links.

Rules name a host and the start of a path and allow or block the pages below. A page without a
rule of its own is judged by its aliases: the pages connected to it by redirects and canonical
links, found as connected components. If a rule allows one of them it is allowed, whatever
else blocks the others; otherwise it is blocked if a rule blocks one of them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.components import connected_components
from shoplytics.session import materialize

ALLOW, BLOCK = "allow", "block"
# (host and start of path, verdict)
RULES = (("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW))

# Tags with a link to another address of the same page, and the link within the tag.
_CANONICAL_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH_URL = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def _after_scheme(url: Column) -> Column:
    start = F.locate("://", url)
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    name = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(name, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as ``{rule, verdict}``; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        on_host = (host == name) | F.endswith(host, F.lit(f".{name}"))
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(on_host & F.startswith(path, F.lit(slash + start)), found).otherwise(fits)
    return fits


def _address(url: Column) -> Column:
    """Names a page in the link graph: host, path and query, without scheme and fragment."""
    rest = F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^#]*)", 1)
    return F.concat(host(url), F.when(rest == "", "/").otherwise(rest))


def _beside(url: Column, target: Column) -> Column:
    """The address that a relative link without a leading slash names on the page ``url``."""
    name, query = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"^[^?#]*(.*)", 1)
    folder = F.regexp_extract(path(url), r"^/(.*/)?", 1)
    # A last "." or ".." names a folder, so a slash follows it.
    steps = F.split(F.regexp_replace(F.concat(folder, name), r"(^|/)(\.\.?)$", "$1$2/"), "/")
    walked = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    place = F.when(name == "", path(url)).otherwise(F.concat(F.lit("/"), F.array_join(walked, "/")))
    return F.concat(F.lit("http://"), host(url), place, query)


def alias_links(pages: DataFrame) -> DataFrame:
    """Links ``(source, target)`` from ``pages(url, html)`` to their canonical and refresh addresses.

    Relative links are read against the page's host, or its folder if they have no leading slash.
    Links of other kinds, such as ``mailto:``, are left out.
    """
    tagged = pages.where(F.contains(F.lower("html"), F.lit("canonical")) | F.contains(F.lower("html"), F.lit("http-equiv")))
    targets = F.array(
        F.regexp_extract(F.regexp_extract("html", _CANONICAL_TAG, 0), _HREF, 1),
        F.regexp_extract(F.regexp_extract("html", _REFRESH_TAG, 0), _REFRESH_URL, 1),
    )
    found = tagged.select("url", F.explode(targets).alias("target"))
    absolute = (
        F.when(F.contains("target", F.lit("://")), F.col("target"))
        .when(F.startswith("target", F.lit("//")), F.concat(F.lit("http:"), "target"))
        .when(F.startswith("target", F.lit("/")), F.concat(F.lit("http://"), host(F.col("url")), "target"))
        .when(~F.rlike("target", F.lit(r"^(#|$|[A-Za-z][A-Za-z0-9+.-]*:)")), _beside(F.col("url"), F.col("target")))
    )
    return found.select(F.col("url").alias("source"), absolute.alias("target")).where("source is not null and target is not null")


def judge(pages: DataFrame, rules=RULES, redirects: DataFrame | None = None, default: str = ALLOW) -> DataFrame:
    """Allow or block each of ``pages(page_id, url, html)``.

    ``redirects(source, target)`` adds known redirects to the links in the pages. Returns one row
    per input row: ``page_id, host, path, rule, verdict`` and ``decided_by`` (``rule``,
    ``alias`` or ``default``). Null addresses and those without ``://`` have an empty host and
    path, no rule and no aliases. Rules on linked addresses count even if no page has them.
    """
    url = F.col("url")
    links = alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    ends = links.select(_address(F.col("source")).alias("u"), _address(F.col("target")).alias("v"))
    aliases = materialize(connected_components(ends.where("u <> '/' and v <> '/'")))

    node = F.concat(F.lit("http://"), "node")
    ruled = aliases.select("component", matching_rule(host(node), path(node), rules).alias("r")).where("r is not null")
    # "allow" sorts before "block", so the smallest verdict gives it precedence.
    decided = ruled.groupBy("component").agg(F.min("r.verdict").alias("alias_verdict"))
    known = aliases.join(decided, "component").select(F.col("node").alias("address"), "alias_verdict")

    own = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), _address(url).alias("address"))
    own = own.withColumn("r", matching_rule(F.col("host"), F.col("path"), rules))
    return own.join(known, "address", "left").select(
        "page_id",
        "host",
        "path",
        F.col("r.rule").alias("rule"),
        F.coalesce("r.verdict", "alias_verdict", F.lit(default)).alias("verdict"),
        F.when(F.col("r").isNotNull(), "rule").when(F.col("alias_verdict").isNotNull(), "alias").otherwise("default").alias("decided_by"),
    )
