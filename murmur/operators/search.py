"""Rank posts by relevance to many queries at once (BM25, as search indexes do)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import written

#: How soon more occurrences of a word stop to count, and how much long texts are held back.
K1, B = 1.2, 0.75


def search_words(text: Column | str) -> Column:
    """Maximal runs of letters and digits, lower-cased."""
    text = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0), lambda w: F.lower(w))


def best_posts(posts: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query, rank, id, score``: the ``k`` posts (``id, text``) that best answer each of ``queries`` (``query``).

    Posts of equal id and text are one. Only the words that queries ask for leave a post, each with how
    often it occurs; the texts stay where they are. Queries that match nothing have no rows.
    """
    asked = queries.where("query IS NOT NULL").distinct().select("query", F.explode(F.array_distinct(search_words("query"))).alias("asked"))
    asked = written(asked, "search_queries")
    texts = posts.select("id", F.xxhash64("text").alias("text_hash"), search_words("text").alias("words")).where(F.size("words") > 0)
    sized = texts.select("id", "text_hash", "words", F.size("words").alias("length"))
    whole = sized.select("id", "text_hash", "length").distinct().agg(F.count("*"), F.avg("length")).first()
    count, mean = float(whole[0]), float(whole[1] or 1)

    each = sized.select("*", F.explode(F.array_distinct("words")).alias("word"))
    held = each.join(asked.select(F.col("asked").alias("word")).distinct(), "word", "left_semi")
    times = F.size(F.filter("words", lambda w: w == F.col("word")))
    found = written(held.select("id", "text_hash", "length", "word", times.alias("f")).distinct(), "search_hits")
    rarity = found.groupBy("word").agg(F.count("*").alias("n")).select(
        F.col("word").alias("rated"), F.log(1 + (count - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight")
    )
    share = F.col("f") * (K1 + 1) / (F.col("f") + K1 * (1 - B + B * F.col("length") / mean))
    hits = found.join(rarity, F.col("word") == F.col("rated")).join(asked, F.col("word") == F.col("asked"))
    scored = hits.groupBy("query", "id", "text_hash").agg(F.round(F.sum(F.col("weight") * share), 6).alias("score"))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "id", "score")
