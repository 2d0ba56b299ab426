"""Sentiment scores per post and the dashboard summaries built on them.

The summaries group by low-cardinality keys (topic, device, label, hour, language);
partial aggregation collapses each partition to one row per key before the shuffle, so
a hot author or topic never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions import posts as P
from murmur.functions import times as D
from murmur.operators.sentiment import sentiment_label as label_of
from murmur.operators.sentiment import with_polarity, with_valence
from murmur.operators.trending import hour_number, hour_start, tag_listed_topic, with_list_in_force
from murmur.operators.trends import tag_topic
from murmur.operators.vocabulary import unlisted_words
from murmur.plans import context
from murmur.session import use_utc
from murmur.sources import tables

# Relative standard deviation of the distinct-author estimate.
AUTHORS_RSD = 0.01
# Accuracy parameter of the quantile sketch (rank error about 1/accuracy).
QUANTILE_ACCURACY = 10_000


def polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon polarity of each post's text in [-1, 1]."""
    use_utc(spark)
    model = context.sentiment_model(spark, tables_dir)
    posts = tables.posts(spark, tables_dir).select("id", "text")
    return with_polarity(posts, "text", model).select("id", "polarity")


def sentiment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarity of each post and its label: positive, negative or neutral."""
    use_utc(spark)
    model = context.sentiment_model(spark, tables_dir)
    posts = tables.posts(spark, tables_dir).select("id", "text")
    return with_polarity(posts, "text", model).select(
        "id", "polarity", label_of("polarity").alias("sentiment_function")
    )


def valence_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based valence scores of each post's text: pos, neu, neg and compound."""
    use_utc(spark)
    model = context.sentiment_model(spark, tables_dir)
    posts = tables.posts(spark, tables_dir).select("id", "text")
    scored = with_valence(posts, "text", model, "s")
    return scored.select("id", "s.pos", "s.neu", "s.neg", "s.compound")


def _scored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with text, tagged with topic, device, polarity and label."""
    terms = context.terms(spark, tables_dir)
    model = context.sentiment_model(spark, tables_dir)
    posts = tables.posts(spark, tables_dir).where(F.col("text").isNotNull())
    staged = posts.select(
        "text",
        "created_at",
        F.col("user.screen_name").alias("screen_name"),
        tag_topic("text", terms).alias("topic"),
        P.device_class("source").alias("device"),
    )
    scored = with_polarity(staged, "text", model)
    return scored.withColumn("sentiment_function", label_of("polarity"))


def topic_device_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and distinct authors per (topic, device, sentiment label)."""
    use_utc(spark)
    return _scored_posts(spark, tables_dir).groupBy("topic", "device", "sentiment_function").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("screen_name").alias("authors")
    )


def topic_hourly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and mean polarity per (topic, UTC hour, sentiment label)."""
    use_utc(spark)
    scored = _scored_posts(spark, tables_dir).withColumn(
        "hour", F.date_trunc("hour", D.event_time("created_at"))
    )
    return scored.groupBy("topic", "hour", "sentiment_function").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("avg_polarity")
    )


def approx_polarity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of polarity per topic, from a mergeable quantile sketch."""
    use_utc(spark)
    q = F.percentile_approx("polarity", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _scored_posts(spark, tables_dir)
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
        .select("topic", "posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def language_mix_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (topic, platform language) and their share of the topic."""
    use_utc(spark)
    terms = context.terms(spark, tables_dir)
    posts = tables.posts(spark, tables_dir)
    counts = posts.groupBy(tag_topic("text", terms).alias("topic"), "lang").agg(F.count(F.lit(1)).alias("posts"))
    per_topic = Window.partitionBy("topic")
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(per_topic))


def approx_authors_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and estimated distinct authors (HyperLogLog++) per (topic, UTC day)."""
    use_utc(spark)
    terms = context.terms(spark, tables_dir)
    posts = tables.posts(spark, tables_dir)
    grouped = posts.groupBy(
        tag_topic("text", terms).alias("topic"),
        F.to_date(D.event_time("created_at")).alias("day"),
    ).agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("user.id", AUTHORS_RSD).alias("authors_est"),
    )
    return grouped.withColumn("authors_est", F.least("authors_est", "posts"))


def author_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per author account (user id): activity, names used, mean polarity and the
    most used device, in a single aggregation."""
    use_utc(spark)
    model = context.sentiment_model(spark, tables_dir)
    posts = tables.posts(spark, tables_dir).where(F.col("user.id").isNotNull())
    staged = posts.select(
        F.col("user.id").alias("user_id"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.verified").alias("verified"),
        D.event_time("created_at").alias("ts"),
        P.device_class("source").alias("device"),
        "text",
    )
    scored = with_polarity(staged, "text", model)
    return scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("screen_name").alias("names"),
        F.min("ts").alias("first_post"),
        F.max("ts").alias("last_post"),
        F.avg("polarity").alias("avg_polarity"),
        F.mode("device", deterministic=True).alias("top_device"),
        F.max("verified").alias("verified"),
    )


def sentiment_while_trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment of each top trend while it was trending: posts are tagged with the list in force when written."""
    use_utc(spark)
    keyword = context.keyword(spark, tables_dir)
    posts = tables.posts(spark, tables_dir).where(F.col("text").isNotNull())
    timed = with_list_in_force(
        posts.select("text", D.event_time("created_at").alias("time")), tables.trend_snapshots(spark, tables_dir)
    )
    tagged = timed.select(
        "text", "trend_list.snapshot_id", "trend_list.as_of", tag_listed_topic("text", keyword, F.col("trend_list.names")).alias("topic")
    )
    scored = with_polarity(tagged, "text", context.sentiment_model(spark, tables_dir))
    label = label_of("polarity")
    return scored.groupBy("snapshot_id", "as_of", "topic").agg(
        F.count("*").alias("posts"), *[F.count_if(label == name).alias(name) for name in ("positive", "neutral", "negative")]
    )


def lexicon_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the lexicon lacks, with how often and in how positive company they occur, to extend it."""
    use_utc(spark)
    posts = tables.posts(spark, tables_dir).where(F.col("text").isNotNull()).select("lang", "text")
    scored = with_polarity(posts, "text", context.sentiment_model(spark, tables_dir))
    return unlisted_words(
        scored.withColumn("label", label_of("polarity")),
        tables.lexicon(spark, tables_dir).where("polarity IS NOT NULL"),
        tables.modifiers(spark, tables_dir),
        tables.stop_words(spark, tables_dir),
    )


def sentiment_shifts(spark: SparkSession, tables_dir: str, base_hours: int = 168) -> DataFrame:
    """Each topic's sentiment and volume per hour beside those of the week before, to notice when the mood turns.

    Posts are counted by hour first, so the sliding base reads one row per topic and hour.
    """
    use_utc(spark)
    timed = _scored_posts(spark, tables_dir).withColumn("at", hour_number(D.event_time("created_at")))
    counts = {"posts": F.count("*")} | {x: F.count_if(F.col("sentiment_function") == x) for x in ("positive", "negative")}
    hourly = timed.where("at IS NOT NULL").groupBy("topic", "at").agg(*[n.alias(name) for name, n in counts.items()])
    before = Window.partitionBy("topic").orderBy("at").rangeBetween(-base_hours, -1)
    base = [F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"base_{name}") for name in counts]
    compared = hourly.select("topic", hour_start(F.col("at")).alias("hour"), *counts, *base)
    now = (F.col("positive") - F.col("negative")) / F.col("posts")
    then = (F.col("base_positive") - F.col("base_negative")) / F.nullif("base_posts", F.lit(0))
    return compared.withColumn("shift", now - then)
