"""Removing boilerplate lines: lines that stand on a large share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.copies import sketched, terms, texts_in, weights
from tallyspark.operators.materialize import temporary_tables, written

_END_CHARS = 16


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n")


def _visible(line: Column) -> Column:
    return F.trim(line) != ""


def _ends(line: Column) -> Column:
    """The first and the last characters of a line: one of them outlives an edit."""
    return F.array(F.left(line, F.lit(_END_CHARS)), F.right(line, F.lit(_END_CHARS)))


def _frequent_lines(known: DataFrame, max_ratio: float, min_pages: int, min_holders: int) -> DataFrame:
    """(host, frequent, ends): lines on more than ``max_ratio`` of a host's different pages, and their ends."""
    totals = written(known.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
                     .where(F.col("pages") >= min_pages), "host-pages")
    # Lines are counted by a 64-bit hash first; only the frequent ones are then read as text.
    hashes = F.array_distinct(F.transform(_lines("text"), lambda line: F.xxhash64(line)))
    counted = (known.select("host", "page", F.explode(hashes).alias("line_hash")).distinct()
               .groupBy("host", "line_hash").agg(F.count(F.lit(1)).alias("n")))
    frequent = written(counted.join(totals, "host").where((F.col("n") > F.col("pages") * max_ratio) & (F.col("n") >= min_holders))
                       .select("host", "line_hash"), "frequent-lines")
    lines = known.select("host", F.explode(F.array_distinct(_lines("text"))).alias("line")).where(_visible(F.col("line")))
    return (lines.withColumn("line_hash", F.xxhash64("line")).join(frequent, ["host", "line_hash"])
            .groupBy("host").agg(F.collect_set("line").alias("frequent"))
            .withColumn("ends", F.array_distinct(F.flatten(F.transform("frequent", _ends)))))


def boilerplate_lines(pages: DataFrame, max_ratio: float, min_pages: int, min_holders: int, host: str = "source",
                      text: str = "text") -> DataFrame:
    """(host, boilerplate array<string>): lines on more than ``max_ratio`` of a host's pages.

    Such a line must also stand on at least ``min_holders`` pages, as two pages of a small
    host can share a line by chance. Copies and near copies of a page count as one page, so
    a page served many times does not make its own lines look like boilerplate. Pages are
    compared by the lines that only they have; a line that shares its first or last 16
    characters with a frequent one is that line edited. A page without lines of its own is compared as
    a whole. Hosts with fewer than ``min_pages`` different pages have no boilerplate. The
    array is short: a line needs ``max_ratio`` of the pages, so a host has at most (lines per
    page / max_ratio) of them.
    """
    known = (pages.where(F.col(host).isNotNull() & F.col(text).isNotNull())
             .select(F.col(host).alias("host"), F.xxhash64(text).alias("page"), F.col(text).alias("text")))
    lists = written(_frequent_lines(known, max_ratio, min_pages, min_holders), "frequent-line-lists")

    # Copies can only lower a count, so no other line can be boilerplate.
    held = known.join(lists, "host")
    own = F.array_join(F.filter(F.array_except(_lines("text"), "frequent"), lambda line: ~F.arrays_overlap(_ends(line), F.col("ends"))), "\n")
    # Inside an array of one, the lines are worked out once, though they are used twice.
    compared = F.transform(F.array(own), lambda lines: F.when(_visible(lines), lines).otherwise(F.col("text")))[0]
    different = sketched(held.select("host", "page", terms(compared).alias("terms")))
    different = written(different.select("host", "page", "low", "high").distinct(), "different-pages")
    weighed = weights(different, ["host"])
    totals = (weighed.groupBy("host").agg(texts_in(F.col("n") * F.col("weight")).alias("pages"))
              .where(F.col("pages") >= min_pages))
    page_weights = written(different.join(weighed, ["host", "low", "high"]).select("host", "page", "weight"), "page-weights")
    counted = (held.select("host", "page", F.explode(F.array_intersect(_lines("text"), "frequent")).alias("line")).distinct()
               .join(page_weights, ["host", "page"]).groupBy("host", "line").agg(texts_in(F.col("weight")).alias("n")))
    return (counted.join(totals, "host").where((F.col("n") > F.col("pages") * max_ratio) & (F.col("n") >= min_holders))
            .groupBy("host").agg(F.sort_array(F.collect_set("line")).alias("boilerplate")))


def drop_boilerplate(pages: DataFrame, max_ratio: float = 0.1, min_pages: int = 10, min_holders: int = 5,
                     host: str = "source", text: str = "text") -> DataFrame:
    """Every page with its boilerplate lines removed from ``text``; other columns as they were.

    Lines are compared exactly. Blank lines always stay, and so does every line of a page
    without a host or text. A page made of boilerplate alone keeps an empty text.
    """
    with temporary_tables(pages.sparkSession):
        lists = written(boilerplate_lines(pages, max_ratio, min_pages, min_holders, host, text), "boilerplate", outlives=True)
    lists = lists.select(F.col("host").alias("_host"), F.col("boilerplate").alias("_boilerplate"))
    kept = F.array_join(F.filter(_lines(text), lambda line: ~F.array_contains("_boilerplate", line)), "\n")
    return (pages.join(lists, F.col(host) == F.col("_host"), "left")
            .withColumn(text, F.when(F.col("_boilerplate").isNull(), F.col(text)).otherwise(kept))
            .select(*[f"`{c}`" for c in pages.columns]))
