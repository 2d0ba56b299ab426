"""Per-post selections, projections, enrichment and index writes over the posts table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import posts as P
from murmur.operators import enrich as E
from murmur.operators.language import LanguageModel, training_split
from murmur.operators.scorer import apply_scorer as run_scorer
from murmur.operators.scorer import TEXT_STATS_SCHEMA, text_stats_scorer
from murmur.plans import context
from murmur.session import run_folder, use_utc, written
from murmur.sinks.index import append_counted, bulk_action, write_bulk_lines
from murmur.sources import tables

MAIN_INDEX = "main_index"


def device_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device class of each post's client: Android, iPhone, iPad, Web App or Unknown."""
    use_utc(spark)
    return tables.posts(spark, tables_dir).select("id", P.device_class("source").alias("device"))


def drop_retweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original posts and replies: text present and not starting with ``RT @``."""
    use_utc(spark)
    posts = tables.posts(spark, tables_dir)
    return posts.where(F.col("text").isNotNull() & ~P.is_retweet("text")).select("id", "text")


def language_filter(spark: SparkSession, tables_dir: str, languages: Sequence[str] = ("en",)) -> DataFrame:
    """Posts whose platform language is exactly one of ``languages``."""
    use_utc(spark)
    posts = tables.posts(spark, tables_dir)
    return posts.where(F.col("lang").isin(*languages)).select("id", "lang")


def full_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's whole text: the extended text when present, else the text."""
    use_utc(spark)
    return tables.posts(spark, tables_dir).select(
        "id", P.full_text("extended_tweet.full_text", "text").alias("full_text")
    )


def compact_posts(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Each post as the compact record of author, local feed time and whole text."""
    use_utc(spark)
    return E.compact_posts(tables.posts(spark, tables_dir), zone)


def author_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per author screen name (exact names); partial aggregation absorbs hot authors."""
    use_utc(spark)
    posts = tables.posts(spark, tables_dir)
    return (
        posts.select(F.col("user.screen_name").alias("screen_name"))
        .where(F.col("screen_name").isNotNull())
        .groupBy("screen_name")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def enrich_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide enriched record of every post."""
    ctx = context.enrich_context(spark, tables_dir)
    return E.enrich_posts(tables.posts(spark, tables_dir), ctx)


def flat_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat per-post document with detected language (model fitted on the labelled
    samples with ``sample_id % 5 <> 0``)."""
    ctx = context.enrich_context(spark, tables_dir)
    train, _ = training_split(tables.lang_samples(spark, tables_dir))
    return E.flat_posts(tables.posts(spark, tables_dir), ctx, LanguageModel.fit(train))


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enriched post as one JSON document, NULL fields left out."""
    enriched = enrich_posts(spark, tables_dir)
    return enriched.select("id", E.json_documents(enriched).alias("json"))


def bulk_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched posts as bulk-format pairs of lines, written as text files."""
    enriched = enrich_posts(spark, tables_dir)
    pairs = enriched.select(
        "id", bulk_action(MAIN_INDEX).alias("action"), E.json_documents(enriched).alias("document")
    )
    pairs = written(pairs, "bulk_pairs")
    write_bulk_lines(pairs, f"{run_folder(spark, 'bulk_export')}/{MAIN_INDEX}")
    return pairs


def sink_write_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched posts to an index and report the rows stored (0 on failure)."""
    enriched = enrich_posts(spark, tables_dir)
    index = f"{run_folder(spark, 'index')}/{MAIN_INDEX}"
    stored = append_counted(enriched, index)
    return spark.createDataFrame([(stored,)], "written bigint")


def apply_scorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach the result of a Python scoring function (here: text statistics) to each post."""
    use_utc(spark)
    posts = tables.posts(spark, tables_dir).select("id", "text")
    return run_scorer(posts, "text", text_stats_scorer, TEXT_STATS_SCHEMA, "scores")
