"""Remove boilerplate lines: lines that a large share of one site's pages carry.

Frequencies are relative to the site, so a line that every page of a small site
repeats goes, while the same line as a rare quotation elsewhere stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsroll.llm.saved import saved

# A line is boilerplate on a site when more than this share of its pages have it ...
# Headers and footers change with a site's sections and years, so each is on a small part of its pages.
MAX_SHARE = 0.02
# ... and at least so many pages, so that small sites keep what few pages share.
MIN_PAGES = 5


def _line_hash(line: Column) -> Column:
    """The hash of a line without its outer white space; null for a blank line."""
    bare = F.trim(F.regexp_replace(line, r"\s+", " "))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate(
    docs: DataFrame, site: str = "source", text: str = "text", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Per site (``site``, null included) the hashes of its boilerplate lines.

    Exact copies of a page count as one page, so a text that was copied often is
    no boilerplate by itself. A site's list cannot grow with its pages: at most
    (lines per page) / ``max_share`` lines can exceed the share.
    """
    pages = docs.select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), F.col(text).alias("text")).where("text IS NOT NULL")
    lines = F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    carried = pages.select("site", "page", F.explode(lines).alias("line")).where("line IS NOT NULL").distinct()
    carriers = carried.groupBy("site", "line").agg(F.count("*").alias("carriers")).where(F.col("carriers") >= min_pages)
    total = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    frequent = carriers.join(total, carriers.site.eqNullSafe(total.site)).where(F.col("carriers") > max_share * F.col("pages"))
    return frequent.groupBy(carriers.site).agg(F.collect_set("line").alias("lines"))


def drop_boilerplate(
    docs: DataFrame, site: str = "source", text: str = "text", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``; all rows and columns stay.

    Null texts stay null, and a text of boilerplate alone becomes empty. Blank
    lines are never boilerplate. Rows without a site form a site of their own.
    """
    found = saved(boilerplate(docs, site, text, max_share, min_pages), "boilerplate")
    known = found.select(F.col("site").alias("__site"), F.col("lines").alias("__lines"))
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.coalesce(F.array_contains("__lines", _line_hash(line)), F.lit(False)))
    clean = F.when(F.col("__lines").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return docs.join(known, docs[site].eqNullSafe(F.col("__site")), "left").withColumn(text, clean).select(*docs.columns)
