"""Post enrichment: the wide record written to the index, and its serialisations.

``enrich_posts`` keeps every input field and adds the derived ones in a single pass:

=====================  =====================================================
``created_at``         creation time rewritten as UTC text (NULL if unreadable)
``@timestamp``         creation time as an instant
``cleaned_text``       the cleaning chain applied to ``text``
``sentiment``          valence scores (pos, neu, neg, compound)
``polarity``           lexicon polarity in [-1, 1]
``sentiment_function`` positive / negative / neutral from the polarity
``source``             device class of the client (overwrites the client string)
``user_age``           account age in whole days up to ``as_of``
``nb_characters``      code points of ``text``
``topic``              tracked topic found in ``text`` (NULL when none)
=====================  =====================================================

Sentiment, length and topic read the raw ``text``. Everything is a projection over the
posts with the small model tables embedded, so the enrichment runs map-side, batch or
streaming, and keeps the row count. Model tables over the bound for that are joined.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions import posts as P
from murmur.functions import text as T
from murmur.functions import times as D
from murmur.operators.cleaning import StopWords, with_clean_text
from murmur.operators.language import LanguageModel
from murmur.operators.sentiment import SentimentModel, sentiment_label, with_polarity, with_valence
from murmur.operators.trends import TrackTerms, tag_topic

ENRICHED_COLUMNS = [
    "id",
    "created_at",
    "text",
    "source",
    "truncated",
    "lang",
    "user",
    "extended_tweet",
    "@timestamp",
    "cleaned_text",
    "sentiment",
    "polarity",
    "sentiment_function",
    "user_age",
    "nb_characters",
    "topic",
]

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class EnrichContext:
    """Parameters of the enrichment: tracked terms, models, stop words and ``as_of``."""

    terms: TrackTerms
    sentiment: SentimentModel
    stop_words: StopWords
    as_of: dt.datetime = D.DEFAULT_AS_OF


def enrich_posts(posts: DataFrame, ctx: EnrichContext) -> DataFrame:
    """The wide enriched record (``ENRICHED_COLUMNS``), one row per input row."""
    base = posts.select(
        "id",
        "created_at",
        "text",
        "source",
        "truncated",
        "lang",
        "user",
        "extended_tweet",
    )
    base = with_valence(base, "text", ctx.sentiment, "sentiment", keep_tokens="__tokens")
    base = with_polarity(base, "text", ctx.sentiment, "polarity", tokens="__tokens")
    base = with_clean_text(base, "text", ctx.stop_words, "cleaned_text")
    ts = D.event_time("created_at")
    return base.select(
        "id",
        D.utc_text(ts).alias("created_at"),
        "text",
        P.device_class("source").alias("source"),
        "truncated",
        "lang",
        "user",
        "extended_tweet",
        ts.alias("@timestamp"),
        "cleaned_text",
        "sentiment",
        "polarity",
        sentiment_label("polarity").alias("sentiment_function"),
        D.age_days(D.event_time("user.created_at"), ctx.as_of).alias("user_age"),
        T.text_length("text").alias("nb_characters"),
        tag_topic("text", ctx.terms).alias("topic"),
    )


def json_documents(enriched: DataFrame) -> F.Column:
    """One JSON object per row with every non-NULL column (timestamps in ISO-8601 UTC)."""
    return F.to_json(
        F.struct(*[F.col(f"`{c}`") for c in enriched.columns]),
        {"timestampFormat": ISO_TIMESTAMP, "ignoreNullFields": "true"},
    )


def compact_posts(posts: DataFrame, zone: str = "UTC") -> DataFrame:
    """The compact record ``id, user, date, text``: screen name, local feed time in
    ``zone`` and the whole text."""
    return posts.select(
        "id",
        F.col("user.screen_name").alias("user"),
        D.local_time_text("created_at", zone).alias("date"),
        P.full_text("extended_tweet.full_text", "text").alias("text"),
    )


FLAT_COLUMNS = [
    "id",
    "author",
    "author_followers",
    "author_statues",
    "author_verified",
    "author_account_age",
    "created_at",
    "@timestamp",
    "message",
    "cleaned_text",
    "sentiment_function",
    "polarity",
    "lang",
    "source",
]


def flat_posts(posts: DataFrame, ctx: EnrichContext, languages: LanguageModel) -> DataFrame:
    """The flat per-post document of the record-at-a-time consumer (``FLAT_COLUMNS``):
    author fields, account age, the creation time as received and as an instant, the raw
    and cleaned message, polarity and its label, device, and the detected language.

    Everything but the language is a projection. The language is joined first, so the
    posts are shuffled as they came, before cleaned text and other columns add to them.
    """
    raw = ["id", "created_at", "text", "source", "user"]
    named = languages.detect(posts.select(*raw), "text", raw, "__language")
    scored = with_polarity(named, "text", ctx.sentiment)
    scored = with_clean_text(scored, "text", ctx.stop_words, "cleaned_text")
    flat = scored.select(
        "id",
        F.col("user.screen_name").alias("author"),
        F.col("user.followers_count").alias("author_followers"),
        F.col("user.statuses_count").alias("author_statues"),
        F.col("user.verified").alias("author_verified"),
        D.age_days(D.event_time("user.created_at"), ctx.as_of).alias("author_account_age"),
        "created_at",
        D.event_time("created_at").alias("@timestamp"),
        F.col("text").alias("message"),
        "cleaned_text",
        sentiment_label("polarity").alias("sentiment_function"),
        "polarity",
        P.device_class("source").alias("source"),
        F.col("__language").alias("lang"),
    )
    return flat.select(*[F.col(f"`{c}`") for c in FLAT_COLUMNS])
