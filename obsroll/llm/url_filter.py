"""Allow and block rules for URLs that also hold for a page's other addresses.

Rules name a host (with all its subdomains) and the start of a path. Addresses
that redirect to each other, or that name each other as canonical, are one page:
connected components over those links carry a decision to the aliases that no
rule names itself. If a page's addresses disagree, an explicit allow wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsroll.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*http-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?\s*[\d.]*\s*[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""
# Parts of a query that only record where a visitor came from.
_TRACKING = r"(?i)(^|&)(utm_[a-z]+|ref|fbclid|gclid)=[^&]*"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/ ? #``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def html_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Redirects and canonical links that pages state themselves: ``url``, ``target``."""
    said = F.array(*(F.regexp_extract(html, pattern, 1) for pattern in (_CANONICAL, _REFRESH)))
    links = pages.select(F.col(url).alias("url"), F.explode(said).alias("target")).where("target <> '' AND url IS NOT NULL")
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    scheme, site = F.regexp_extract("url", r"(?s)^(.*?:)//", 1), F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*(?:[^?#]*/)?)", 1)
    full = (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(folder.endswith("/"), F.concat(folder, target))
        .otherwise(F.concat(site, F.lit("/"), target))
    )
    return links.select("url", full.alias("target"))


def same_address_links(urls: DataFrame) -> DataFrame:
    """Links between spellings of one address: ``url``, ``target``.

    Sites redirect between http and https, with and without ``www.`` or ``m.``,
    and with or without a closing slash; fragments and tracking parameters never
    lead elsewhere.
    """
    url = F.col("url")
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), _TRACKING, "")
    plain = F.concat_ws(
        "", F.regexp_replace(host_of(url), r"^(www|m)\.", ""), F.regexp_replace(path_of(url), "/+$", ""), F.lit("?"), query
    )
    spelled = urls.where(url.contains("://")).select("url", plain.alias("plain"))
    least = spelled.groupBy("plain").agg(F.min("url").alias("target"), F.count("*").alias("n")).where("n > 1")
    return spelled.join(least, "plain").where("url <> target").select("url", "target")


def fitting_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``url``: ``url``, ``rule``, ``decision``. Others are left out."""
    labels = F.split("host", r"\.")
    tails = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).where("host <> ''")
    named = rules.select(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), "decision").distinct()
    fits = parts.select("url", "path", F.explode(tails).alias("rule_host")).join(named, "rule_host")
    fits = fits.where(F.col("path").startswith(F.col("rule_path"))).withColumn("rule", F.concat("rule_host", "rule_path"))
    # Of equally long rules an allow wins.
    longest = F.max(F.struct(F.length("rule").alias("length"), (F.col("decision") == "allow").alias("allow"), "rule", "decision"))
    return fits.groupBy("url").agg(longest.alias("best")).select("url", "best.rule", "best.decision")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rules`` has ``host``, ``path`` and ``decision``; ``links`` has ``url`` and
    ``target`` for redirects and canonical links that are known. A page's own
    rule decides. Without one, an alias with an allow rule allows it, else an
    alias with a block rule blocks it, else it is allowed. A null url, or one
    without ``://``, has an empty host and path and is allowed. Repeated rows
    stay; same-named columns of ``pages`` are replaced.
    """
    urls = pages.select(F.col(url).alias("url")).where("url IS NOT NULL").distinct()
    known = same_address_links(urls)
    if links is not None:
        known = known.union(links.select("url", "target"))
    alias = connected_components(known, "url", "target").withColumnRenamed("node", "url")
    own = fitting_rule(urls.union(alias.select("url")).distinct(), rules)
    decided = alias.join(own, "url").groupBy("component").agg(F.bool_or(F.col("decision") == "allow").alias("allowed"))
    inherited = alias.join(decided, "component").select("url", "allowed")
    judged = urls.join(own, "url", "left").join(inherited, "url", "left").select(
        F.col("url").alias("__url"),
        F.col("rule").alias("__rule"),
        F.coalesce("decision", F.when(F.col("allowed"), "allow").when(~F.col("allowed"), "block")).alias("__verdict"),
    )
    return (
        pages.join(judged, pages[url] == F.col("__url"), "left")
        .withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url)), "rule": F.col("__rule"), "verdict": F.coalesce("__verdict", F.lit("allow"))})
        .drop("__url", "__rule", "__verdict")
    )
