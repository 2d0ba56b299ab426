"""How often lines recur across the documents of a host, and removing lines by that.

A line of boilerplate stands in documents that otherwise differ. The lines of a text that was
copied a thousand times recur as often, but in documents that are the same; removing them
would empty every copy. So copies and near copies of a page count as one page. Pages are near
copies when they share 80 % of their five-word shingles, estimated from the smallest shingle hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.saved import saved
from murmur.llm.text import BLANKS, bind, line_hash, row_key, without, words

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Shingle hashes kept of a page. Shorter pages are compared exactly, others with a standard error under 0.04.
SKETCH = 128
#: Pages meet in this many buckets. One of their own shingles, not of a shared menu, must lead them to one.
BUCKETS = 16


def text_lines(text: Column, min_chars: int) -> Column:
    """``array<struct<h, n>>``: hash and length of every line with a word and ``min_chars`` characters or more."""
    lines = F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: (F.length(line) >= min_chars) & line.rlike(f"[^{BLANKS}]"),
    )
    return F.transform(lines, lambda line: F.struct(line_hash(line).alias("h"), F.length(line).alias("n")))


def page_sketch(text: Column) -> Column:
    """The smallest hashes of a text's five-word shingles; a shorter text is one shingle."""

    def shingles(found: Column) -> Column:
        runs = F.transform(found, lambda h, i: F.hash(*[F.get(found, i + k) for k in range(SHINGLE_WORDS)]))
        return F.slice(runs, 1, F.greatest(F.size(found) - (SHINGLE_WORDS - 1), F.lit(1)))

    hashed = bind(F.transform(words(text), lambda w: F.xxhash64(w)), shingles)
    return F.slice(F.sort_array(F.array_distinct(hashed)), 1, SKETCH)


def alike(a: Column, b: Column) -> Column:
    """Whether two sketches are those of near copies."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(a, b), least)) >= MIN_SIMILARITY * F.size(least)


def near_copies(pages: DataFrame) -> DataFrame:
    """``page, original`` for the near copies among ``pages`` (``page, host, sketch``) of a host.

    In every bucket each page is compared with one other, the page with the smallest number, so
    a page copied a million times makes a million comparisons and not their square.
    """
    starts = [
        F.xxhash64("host", F.lit(k), F.slice(F.filter("sketch", lambda h: F.pmod(h, F.lit(BUCKETS)) == k), 1, 2))
        for k in range(BUCKETS)
    ]
    met = pages.select("page", F.explode(F.array(*starts)).alias("bucket"))
    first = met.groupBy("bucket").agg(F.min("page").alias("original"), F.count("*").alias("n")).where("n > 1")
    pairs = saved(met.join(first, "bucket").where("page <> original").select("page", "original").distinct())
    others = pages.select(F.col("page").alias("original"), F.col("sketch").alias("other"))
    compared = pairs.join(pages.select("page", "sketch"), "page").join(others, "original")
    return compared.where(alike(F.col("sketch"), F.col("other"))).groupBy("page").agg(F.min("original").alias("original"))


def recurring_lines(docs: DataFrame, min_chars: int, min_pages: int, min_ratio: float = 0.0) -> DataFrame:
    """``host, h``: the lines that ``min_pages`` or more different pages of their host hold, and over ``min_ratio`` of all.

    Pages of the same lines are one page, on both sides of the ratio; near copies of a page count
    once among those that hold a line. Lines are counted first, with map-side sums, and near copies
    are looked for only among pages with a line that could be over the limits.
    """
    hashes = F.sort_array(F.array_distinct(text_lines(F.col("text"), min_chars)["h"]))
    held = docs.select("text", F.col("source").alias("host"), hashes.alias("hs"))
    held = held.withColumn("page", F.xxhash64("host", F.isnull("host"), "hs"))
    pages = saved(held.select("page", "host", "hs").distinct())
    sites = pages.groupBy(F.col("host").alias("site")).agg((F.count("*") * min_ratio).alias("ratio_pages"))
    lines = pages.select("page", "host", F.explode("hs").alias("h"))
    counted = lines.groupBy("host", "h").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    common = saved(
        counted.join(sites, F.col("host").eqNullSafe(F.col("site")))
        .where(F.col("n") > F.col("ratio_pages"))
        .select(F.col("host").alias("common_host"), F.col("h").alias("common_h"), "ratio_pages")
    )
    on_page = saved(
        lines.join(common, F.col("host").eqNullSafe(F.col("common_host")) & (F.col("h") == F.col("common_h")))
        .select("page", "host", "h", "ratio_pages")
    )
    sketches = held.select("page", "host", page_sketch(F.col("text")).alias("sketch"))
    # A broadcast here would only move the point from which on the sketches are shuffled.
    wanted = on_page.select("page").distinct().hint("merge")
    sketched = saved(sketches.join(wanted, "page", "left_semi").dropDuplicates(["page"]))
    return (
        on_page.join(near_copies(sketched), "page", "left")
        .groupBy("host", "h", "ratio_pages")
        .agg(F.countDistinct(F.coalesce("original", "page")).alias("pages"))
        .where((F.col("pages") >= min_pages) & (F.col("pages") > F.col("ratio_pages")))
        .select("host", "h")
    )


def without_lines(docs: DataFrame, listed: DataFrame, min_chars: int) -> DataFrame:
    """``docs`` with the lines of ``listed`` (``host, h``) taken out of their host's texts.

    Adds ``kept_text`` and ``removed_chars``. The lines of each document meet
    the listed ones in a join on host and line, which adaptive execution splits where one line
    is very common; the matches return to their document by its key.
    """
    held = docs.select(
        row_key(docs).alias("key"),
        F.col("source").alias("host"),
        F.explode(F.array_distinct(text_lines(F.col("text"), min_chars)["h"])).alias("h"),
    )
    # Written first: a join can split a line that very many texts hold if it deals out both sides anew.
    listed = saved(listed.select(F.col("host").alias("listed_host"), F.col("h").alias("listed_h")))
    matches = (
        held.join(listed, F.col("host").eqNullSafe(F.col("listed_host")) & (F.col("h") == F.col("listed_h")))
        .groupBy("key")
        .agg(F.collect_set("h").alias("_listed"))
    )
    # Texts and lines stand in columns of their own, so that a caller who uses neither moves neither.
    docs = without(docs, "kept_text", "removed_chars", "_row", "_lines", "_listed")
    keyed = docs.select("*", row_key(docs).alias("_row"), text_lines(docs["text"], min_chars).alias("_lines"))
    joined = keyed.join(matches, keyed["_row"] == matches["key"], "left").drop("key")
    removed = F.aggregate(
        F.filter("_lines", lambda x: F.array_contains("_listed", x["h"])), F.lit(0), lambda total, x: total + x["n"]
    )
    kept = F.array_join(
        F.filter(
            F.split("text", "\n"),
            lambda line: ~((F.length(line) >= min_chars) & F.array_contains("_listed", line_hash(line))),
        ),
        "\n",
    )
    untouched = F.isnull("_listed")
    return joined.select(
        "*",
        F.when(untouched, F.col("text")).otherwise(kept).alias("kept_text"),
        F.when(untouched, F.lit(0)).otherwise(removed).cast("long").alias("removed_chars"),
    ).drop("_row", "_lines", "_listed")
