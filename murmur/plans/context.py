"""Parameters shared by the named jobs, read from the tables folder.

The keyword is the content of keyword file 1; the tracked trends are the top three of the
default (worldwide, latest) snapshot; the models are the lexicon, modifier and stop-word
tables. Each is small and bounded, and each is read once per job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from murmur.functions.times import DEFAULT_AS_OF
from murmur.operators.cleaning import StopWords
from murmur.operators.enrich import EnrichContext
from murmur.operators.sentiment import SentimentModel
from murmur.operators.trends import DEFAULT_TOP_N, TrackTerms, current_terms, read_keyword
from murmur.session import use_utc
from murmur.sources import tables

DEFAULT_KEYWORD_ID = 1


def keyword(spark: SparkSession, tables_dir: str, keyword_id: int = DEFAULT_KEYWORD_ID) -> str:
    return read_keyword(tables.track_keywords(spark, tables_dir), keyword_id)


def terms(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N, keyword_text: str | None = None) -> TrackTerms:
    kw = keyword_text if keyword_text is not None else keyword(spark, tables_dir)
    return current_terms(tables.trend_snapshots(spark, tables_dir), kw, n)


def sentiment_model(spark: SparkSession, tables_dir: str) -> SentimentModel:
    return SentimentModel.from_tables(tables.lexicon(spark, tables_dir), tables.modifiers(spark, tables_dir))


def enrich_context(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> EnrichContext:
    use_utc(spark)
    return EnrichContext(
        terms=terms(spark, tables_dir),
        sentiment=sentiment_model(spark, tables_dir),
        stop_words=StopWords.from_table(tables.stop_words(spark, tables_dir)),
        as_of=as_of,
    )
