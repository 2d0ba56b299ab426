"""The corpus-cleaning job: apply cleaning steps to a text column of a table or stream.

The stop-word list comes from a table ``(word, lang)``; all languages are used. A list
under the literal bound is embedded in the projection as a hashed set; a larger one is
applied with a join on the exploded tokens (broadcast while small enough for it).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions import text as T
from murmur.operators.models import MAX_LITERAL_ROWS, collect_if_small


@dataclass(frozen=True)
class StopWords:
    """Distinct stop words of every language; a list over the literal bound stays a ``table``."""

    words: tuple[str, ...]
    table: DataFrame | None = None

    @classmethod
    def from_table(cls, stop_words: DataFrame, limit: int = MAX_LITERAL_ROWS) -> "StopWords":
        distinct = stop_words.select("word").where(F.col("word").isNotNull()).distinct()
        rows = collect_if_small(distinct, limit)
        return cls((), distinct) if rows is None else cls(tuple(sorted(r.word for r in rows)))


def with_clean_text(df: DataFrame, text: str, stop_words: StopWords, out: str = "cleaned_text") -> DataFrame:
    """Add ``out`` = the cleaned ``text`` (see ``functions.text.clean_text``)."""
    if stop_words.table is None:
        return df.withColumn(out, T.clean_text(text, stop_words.words))
    return _clean_with_join(df, text, stop_words.table, out)


def with_dropped_stopwords(df: DataFrame, text: str, stop_words: StopWords, out: str = "out") -> DataFrame:
    """Add ``out`` = ``text`` without stop words (case-sensitive, all languages)."""
    if stop_words.table is None:
        return df.withColumn(out, T.drop_stopwords(text, stop_words.words))
    staged = df.withColumn("__sw_tokens", T.tokenize(text))
    return _drop_tokens_by_join(staged, "__sw_tokens", stop_words.table, out)


def _clean_with_join(df: DataFrame, text: str, stop_words: DataFrame, out: str) -> DataFrame:
    masked = T.strip_parentheses(T.strip_html(T.mask_emails(T.mask_urls(text))))
    tokens = F.filter(T.tokenize(masked), lambda t: ~t.rlike(T.DIGIT_PATTERN))
    tokens = F.filter(
        F.transform(tokens, lambda t: F.translate(t, T.ASCII_PUNCTUATION + T.RIGHT_SINGLE_QUOTE, "")),
        lambda t: t != "",
    )
    collapsed = F.split(T.collapse_joined(F.array_join(tokens, " ")), " ")
    staged = df.withColumn("__sw_tokens", collapsed)
    return _drop_tokens_by_join(staged, "__sw_tokens", stop_words, out)


def _drop_tokens_by_join(staged: DataFrame, tokens: str, stop_words: DataFrame, out: str) -> DataFrame:
    """Remove listed tokens with an anti join on exploded tokens and rejoin them in order.

    Used only when the stop list is too large to embed. The result depends only on the
    token array, so each distinct array is processed once and joined back on the array
    itself: a deterministic key, and repeated texts cost nothing extra.
    """
    key = "__sw_key"
    words = stop_words.select(F.col("word").alias("__sw_word"))
    arrays = staged.select(F.col(tokens).alias(key)).where(F.col(key).isNotNull()).distinct()
    exploded = arrays.select(key, F.posexplode(key).alias("__sw_pos", "__sw_tok"))
    kept = exploded.join(words, F.col("__sw_tok") == F.col("__sw_word"), "left_anti")
    regrouped = kept.groupBy(key).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("__sw_pos", "__sw_tok"))), lambda s: s["__sw_tok"]),
            " ",
        ).alias("__sw_out")
    )
    joined = staged.join(regrouped, F.col(tokens) == regrouped[key], "left")
    value = F.when(F.col(tokens).isNull(), F.lit(None)).otherwise(F.coalesce(F.col("__sw_out"), F.lit("")))
    return joined.withColumn(out, value).drop(key, tokens, "__sw_out")
