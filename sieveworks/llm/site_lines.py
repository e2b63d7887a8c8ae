"""Removal of boilerplate lines: lines that a large share of one site's pages repeat.

Pages with the same text count once, so that a page copied many times does not
make boilerplate of its own lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveworks.llm.storage import free_name, stored

# A line goes when more than this share of its site's pages has it, and so many pages at least.
# The share is small, as a site's headers and footers differ by language and section.
BOILERPLATE_RATIO = 0.01
LEAST_PAGES = 3

# On small sites a few pages are a large share, so a line on fewer pages than these must have the larger share.
MANY_PAGES = 10
FEW_PAGES_RATIO = 0.07


def _digest(text: Column) -> Column:
    """128 bits that stand for a text in counting; the first 64 tell a site's few boilerplate lines from others."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def boilerplate_lines(docs: DataFrame, site: str, ratio: float = BOILERPLATE_RATIO,
                      least_pages: int = LEAST_PAGES) -> DataFrame:
    """Per site, the hashes of its boilerplate lines (``site``, ``boilerplate``).

    A site can have no more of them than the mean number of lines of its pages
    divided by ``ratio``, so each array is small.  Blank lines never count.
    """
    pages = docs.select(F.col(site).alias("site"), _digest(F.col("text")).alias("page"), "text")
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    lines = pages.select("site", "page", F.explode(F.array_distinct(_lines(F.col("text")))).alias("line"))
    shared = (lines.where(F.trim("line") != "").select("site", "page", _digest(F.col("line")).alias("line"))
              .distinct().groupBy("site", "line").agg(F.count("*").alias("with_line"))
              .where(F.col("with_line") >= least_pages))
    return (shared.join(totals, shared["site"].eqNullSafe(totals["site"]))
            .where(F.col("with_line") > ratio * F.col("pages"))
            .where((F.col("with_line") >= MANY_PAGES) | (F.col("with_line") > FEW_PAGES_RATIO * F.col("pages")))
            .groupBy(shared["site"]).agg(F.collect_set("line.a").alias("boilerplate")))


def drop_boilerplate(docs: DataFrame, site: str = "source", ratio: float = BOILERPLATE_RATIO,
                     least_pages: int = LEAST_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``n_chars``, where present, counted anew.

    Every row stays, one of nothing but boilerplate with an empty text.  Rows
    without a site form one site; a null text stays null.
    """
    found = stored(boilerplate_lines(docs, site, ratio, least_pages), "boilerplate")
    name = free_name(docs, "_site")
    found = found.select(F.struct("site", "boilerplate").alias(name))
    joined = docs.join(found, F.col(site).eqNullSafe(F.col(name)["site"]), "left")
    # A site may have thousands of such lines, a page has few: the page's own are found by hashing, once.
    own = joined.withColumn(name, F.array_intersect(F.col(name)["boilerplate"], F.transform(_lines(F.col("text")), lambda line: F.xxhash64(line))))
    kept = F.filter(_lines(F.col("text")), lambda line: ~F.array_contains(name, F.xxhash64(line)))
    cleaned = own.withColumn("text", F.when(F.size(name) > 0, F.array_join(kept, "\n")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)
