"""Match posts with any number of terms.

``trends.track_filter`` writes its few terms into the query. For long lists, this module indexes every
term under its rarest word: a post is compared only with terms whose rarest word it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import tokenize
from murmur.operators.trends import track_tokens
from murmur.session import written

#: Terms up to this number are sent to every task (about 100 MB) and joined by a shuffle beyond it.
MAX_BROADCAST_TERMS = 500_000


def term_words(term: Column | str) -> Column:
    """The lower-cased words of a term, each less one leading ``#`` or ``@``."""
    return F.transform(tokenize(term), lambda w: F.lower(F.regexp_replace(w, "^[#@]", "")))


def distinct_terms(names: DataFrame) -> DataFrame:
    """``term`` for the distinct names (``term``) as their words joined by spaces; names without words or with an empty one are left out."""
    words = names.select(term_words("term").alias("words"))
    usable = words.where((F.size("words") > 0) & ~F.array_contains("words", ""))
    return usable.select(F.array_join("words", " ").alias("term")).distinct()


def indexed_terms(terms: DataFrame, posts: DataFrame) -> DataFrame:
    """``term, words, rarest``: each term with its words and the one that the fewest posts (``tokens``) hold."""
    words = terms.select("term", F.array_distinct(F.split("term", " ")).alias("words"))
    each = words.select("term", "words", F.explode("words").alias("word"))
    listed = each.select("word").distinct()
    used = posts.select(F.explode("tokens").alias("word")).join(listed, "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    counted = each.join(used, "word", "left").groupBy("term", "words")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))
    return counted.agg(rarest.alias("r")).select("term", "words", F.col("r.word").alias("rarest"))


def match_terms(posts: DataFrame, terms: DataFrame, text: str = "text", keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """``keep`` and ``term`` for every row of ``posts`` and each of ``terms`` (``term``, see ``distinct_terms``) it matches.

    All words of the term must be among the tokens of the text, as in ``trends.track_filter``.
    """
    held = posts.select(*keep, track_tokens(text).alias("tokens"))
    index = written(indexed_terms(terms, held), "term_index")
    if index.count() <= MAX_BROADCAST_TERMS:
        index = F.broadcast(index)
    met = held.select("*", F.explode("tokens").alias("token")).join(index, F.col("token") == F.col("rarest"))
    return met.where(F.size(F.array_except("words", "tokens")) == 0).select(*keep, "term")


def term_coverage(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, posts, only_posts, authors`` for each of ``terms``, also where nothing matches.

    ``posts`` has ``id, user_id, text``; rows with the same id are one post. ``only_posts`` counts the posts
    that no other term matches, ``authors`` the distinct known ones.
    """
    matched = written(match_terms(posts, terms, keep=("id", "user_id")).distinct(), "term_matches")
    single = matched.select("id", "term").distinct().groupBy("id").agg(F.count("*").alias("n"), F.min("term").alias("only"))
    alone = single.where("n = 1").groupBy("only").agg(F.count("*").alias("only_posts"))
    caught = matched.groupBy(F.col("term").alias("caught")).agg(
        F.countDistinct("id").alias("posts"), F.countDistinct("user_id").alias("authors")
    )
    joined = terms.join(caught, F.col("term") == F.col("caught"), "left").join(alone, F.col("term") == F.col("only"), "left")
    return joined.select("term", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("posts", "only_posts", "authors")])
