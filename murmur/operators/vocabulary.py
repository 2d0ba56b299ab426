"""Words that posts use and a lexicon lacks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import strip_edge_punctuation, tokenize


def plain_words(text: Column | str) -> Column:
    """Distinct lower-cased words of letters alone, edge punctuation removed; pieces with ``@`` or ``#`` do not count."""
    pieces = F.filter(tokenize(text), lambda t: ~t.rlike("[@#]"))
    words = F.transform(pieces, lambda t: F.lower(strip_edge_punctuation(t)))
    return F.array_distinct(F.filter(words, lambda w: w.rlike(r"^\p{L}+\z")))


def unlisted_words(labelled: DataFrame, *listed: DataFrame) -> DataFrame:
    """``lang, word, posts, positive, negative, leaning`` of every word that no ``listed`` table holds.

    ``labelled`` has ``lang, text, label``; each row that holds a word counts once, and a null ``lang`` is a
    group of its own. ``leaning`` runs from -1 (all posts with the word negative) to 1. Words are
    counted before the listed ones go, so very common ones shrink to a row per task first.
    """
    words = labelled.select("lang", "label", F.explode(plain_words("text")).alias("word"))
    counted = words.groupBy("lang", "word").agg(
        F.count("*").alias("posts"),
        F.count_if(F.col("label") == "positive").alias("positive"),
        F.count_if(F.col("label") == "negative").alias("negative"),
    )
    known = reduce(DataFrame.union, (table.select("word") for table in listed))
    leaning = (F.col("positive") - F.col("negative")) / F.col("posts")
    return counted.join(known, "word", "left_anti").select(
        "lang", "word", "posts", "positive", "negative", leaning.alias("leaning")
    )
