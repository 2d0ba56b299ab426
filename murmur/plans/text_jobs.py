"""Cleaning jobs over the posts table: one output row per posts row, ``id`` and the
cleaned value. Each is a single projection; the stop-word list is the only model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import text as T
from murmur.operators.cleaning import StopWords, with_clean_text, with_dropped_stopwords
from murmur.session import use_utc
from murmur.sources import tables


def _per_post(spark: SparkSession, tables_dir: str, expr: Column, name: str = "out") -> DataFrame:
    use_utc(spark)
    return tables.posts(spark, tables_dir).select("id", expr.alias(name))


def mask_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text with links, www. addresses and dotted domain-like tokens replaced by 'website'."""
    return _per_post(spark, tables_dir, T.mask_urls("text"))


def mask_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text with every token holding an '@' (addresses, mentions) replaced by 'email'."""
    return _per_post(spark, tables_dir, T.mask_emails("text"))


def strip_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text without markup tags; entities are kept."""
    return _per_post(spark, tables_dir, T.strip_html("text"))


def strip_parentheses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text without bracketed asides, from each '(' to the first ')'."""
    return _per_post(spark, tables_dir, T.strip_parentheses("text"))


def drop_numeric_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text without the words that contain a digit, rejoined by single spaces."""
    return _per_post(spark, tables_dir, T.drop_numeric_tokens("text"))


def strip_special(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text without ASCII punctuation and the right single quote."""
    return _per_post(spark, tables_dir, T.strip_special("text"))


def collapse_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text with runs of adjacent identical words kept once."""
    return _per_post(spark, tables_dir, T.collapse_repeats("text"))


def collapse_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text with each run of white space turned into one space."""
    return _per_post(spark, tables_dir, T.collapse_spaces("text"))


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text without the 32 ASCII punctuation marks."""
    return _per_post(spark, tables_dir, T.strip_punctuation("text"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of each post text, split on white space."""
    return _per_post(spark, tables_dir, T.tokenize("text"), "tokens")


def mask_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text with 3-3-4 digit phone numbers replaced by 'phone number'."""
    return _per_post(spark, tables_dir, T.mask_phones("text"))


def letters_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text with every character but a-z and '_' replaced by a space."""
    return _per_post(spark, tables_dir, T.letters_only("text"))


def text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of characters (code points) of each post's raw text."""
    return _per_post(spark, tables_dir, T.text_length("text"), "nb_characters")


def drop_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text without the stop words of any language (case-sensitive)."""
    use_utc(spark)
    posts = tables.posts(spark, tables_dir).select("id", "text")
    listed = StopWords.from_table(tables.stop_words(spark, tables_dir))
    return with_dropped_stopwords(posts, "text", listed, "out").select("id", "out")


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text through the whole cleaning chain: links, addresses, markup, asides,
    numbers, punctuation, repeated words and stop words."""
    use_utc(spark)
    posts = tables.posts(spark, tables_dir).select("id", "text")
    listed = StopWords.from_table(tables.stop_words(spark, tables_dir))
    return with_clean_text(posts, "text", listed, "out").select("id", "out")


def cleaned_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies of cleaned text per platform language.

    Each row is reduced to its distinct words with their in-row counts before the
    shuffle, so the aggregation sends at most one row per (post, word) and partial
    aggregation merges hot words map-side.
    """
    use_utc(spark)
    posts = tables.posts(spark, tables_dir).select("lang", "text").where(F.col("text").isNotNull())
    cleaned = with_clean_text(posts, "text", StopWords.from_table(tables.stop_words(spark, tables_dir)), "__clean")
    words = cleaned.select(
        "lang", F.filter(F.split(F.col("__clean"), " "), lambda w: w != "").alias("__words")
    )
    per_row = words.select(
        "lang",
        F.explode(
            F.transform(
                F.array_distinct(F.col("__words")),
                lambda w: F.struct(
                    w.alias("word"), F.size(F.filter(F.col("__words"), lambda x: x == w)).alias("n")
                ),
            )
        ).alias("e"),
    )
    return per_row.groupBy("lang", F.col("e.word").alias("word")).agg(
        F.sum("e.n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("posts")
    )
