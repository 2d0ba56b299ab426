"""Trend ranking, track lists, tagging and tracking of posts, and hashtag volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions import posts as P
from murmur.functions import times as D
from murmur.operators import trends as TR
from murmur.operators.hashtag_summaries import daily_summaries, reach
from murmur.operators.related import related_hashtags as find_related
from murmur.operators.search import best_posts
from murmur.operators.term_index import distinct_terms
from murmur.operators.term_index import term_coverage as count_coverage
from murmur.operators.trending import trend_lists
from murmur.schemas import POST_COLUMNS
from murmur.plans import context
from murmur.session import checkpoint_root, run_folder, use_utc, written
from murmur.sinks.index import append_rows, create_index, replace_table
from murmur.sources import tables
from murmur.sources.messages import keyword_topic

HEAVY_HASHTAGS = 20


def top_topics(spark: SparkSession, tables_dir: str, n: int = TR.DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` highest-volume trends of every snapshot, highest first."""
    use_utc(spark)
    return TR.top_topics(tables.trend_snapshots(spark, tables_dir), n)


def build_track_list(
    spark: SparkSession, tables_dir: str, n: int = TR.DEFAULT_TOP_N, snapshots_out: str | None = None
) -> DataFrame:
    """Track list per snapshot; also writes the snapshots back with NULL volumes set to 0.

    The copy at ``snapshots_out`` (default: in this run's folder) takes the place of an earlier
    one there: ``sinks.index.read_latest`` reads it from then on."""
    use_utc(spark)
    snapshots = tables.trend_snapshots(spark, tables_dir)
    replace_table(TR.with_filled_volumes(snapshots), snapshots_out or run_folder(spark, "filled_snapshots"))
    return TR.build_track_list(snapshots, context.keyword(spark, tables_dir), n)


def track_terms(spark: SparkSession, tables_dir: str, n: int = TR.DEFAULT_TOP_N) -> DataFrame:
    """The track list for every keyword file: the current top trends, then the keyword."""
    use_utc(spark)
    top = context.terms(spark, tables_dir, n).trends
    return TR.track_terms(tables.track_keywords(spark, tables_dir), top)


def tag_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracked topic found in each post's text: the keyword first, else the lowest-ranked matching trend."""
    use_utc(spark)
    terms = context.terms(spark, tables_dir)
    return tables.posts(spark, tables_dir).select("id", TR.tag_topic("text", terms).alias("topic"))


def _tracked(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, TR.TrackTerms]:
    terms = context.terms(spark, tables_dir)
    return TR.track_filter(tables.posts(spark, tables_dir), terms.ordered), terms


def track_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts matching any tracked term (whole words, any case), with the terms matched."""
    use_utc(spark)
    tracked, _ = _tracked(spark, tables_dir)
    return tracked.select("id", "terms")


def untagged_tracked_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts the tracker keeps but the tagger leaves without a topic."""
    use_utc(spark)
    tracked, terms = _tracked(spark, tables_dir)
    return tracked.where(TR.tag_topic("text", terms).isNull()).select("id", "terms", "text")


def publish_tracked_posts(spark: SparkSession, tables_dir: str, topics_root: str | None = None) -> DataFrame:
    """Publish tracked posts as JSON messages on the keyword's topic.

    The messages are appended to the topic's folder under ``topics_root`` (default: the
    ``topics`` folder below the shared checkpoint folder; a Kafka topic in production),
    and each publish appends its message count to the topic's counter table, so the
    running total is the sum of that table (see ``published_total``).
    """
    use_utc(spark)
    tracked, terms = _tracked(spark, tables_dir)
    messages = written(tracked.select("id", F.to_json(F.struct(*POST_COLUMNS)).alias("value")), "published")
    root = topics_root or f"{checkpoint_root(spark)}/murmur/topics"
    topic = keyword_topic(terms.keyword)
    published = append_rows(messages.select("value"), f"{root}/{topic}", fmt="text")
    counter = spark.createDataFrame(
        [(topic, published)], "topic string, messages bigint"
    ).withColumn("published_at", F.current_timestamp())
    counter.write.mode("append").parquet(f"{root}/_published_counts")
    return messages


def published_total(spark: SparkSession, topics_root: str, topic: str) -> int:
    """Running total of messages published on ``topic``."""
    counts = spark.read.parquet(f"{topics_root}/_published_counts").where(F.col("topic") == topic)
    return int(counts.agg(F.coalesce(F.sum("messages"), F.lit(0))).first()[0])


def trend_top_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every trend name: how often, when and where it reached a snapshot's top three."""
    use_utc(spark)
    snaps = TR.distinct_snapshots(tables.trend_snapshots(spark, tables_dir))
    top = snaps.select(
        "snapshot_id", "as_of", F.col("location.woeid").alias("woeid"),
        F.posexplode(TR.ranked_trends(F.col("trends"), TR.DEFAULT_TOP_N)).alias("i", "t"),
    )
    return top.groupBy(F.col("t.name").alias("name")).agg(
        F.countDistinct("snapshot_id").alias("snapshots"),
        F.min(F.col("i") + 1).cast("int").alias("best_rank"),
        F.min("as_of").alias("first_seen"),
        F.max("as_of").alias("last_seen"),
        F.countDistinct("woeid").alias("places"),
    )


def trends_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per listed trend, appended to the trends index (created if missing)."""
    use_utc(spark)
    snaps = TR.distinct_snapshots(tables.trend_snapshots(spark, tables_dir))
    rows = snaps.select(
        "snapshot_id", "as_of",
        F.col("location.name").alias("location_name"),
        F.col("location.woeid").alias("woeid"),
        F.posexplode("trends").alias("pos", "t"),
    ).select(
        "snapshot_id", "as_of", "location_name", "woeid",
        F.col("pos").cast("int").alias("pos"),
        F.col("t.name").alias("name"), F.col("t.url").alias("url"),
        F.col("t.query").alias("query"), F.col("t.tweet_volume").alias("tweet_volume"),
    )
    index = f"{run_folder(spark, 'trends_index')}/tweet_trends_index"
    create_index(spark, index, rows)
    append_rows(rows, index)
    return spark.read.parquet(index)


def _day_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = tables.posts(spark, tables_dir)
    return (
        posts.select(
            F.to_date(D.event_time("created_at")).alias("day"),
            F.col("user.id").alias("user_id"),
            P.hashtags("text").alias("tags"),
        )
        .where(F.col("day").isNotNull() & F.col("tags").isNotNull())
    )


def hashtag_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and distinct authors per (UTC day, hashtag); a post counts once per tag."""
    use_utc(spark)
    tags = _day_hashtags(spark, tables_dir).select("day", "user_id", F.explode("tags").alias("hashtag"))
    return tags.groupBy("day", "hashtag").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("authors")
    )


def approx_heavy_hashtags(spark: SparkSession, tables_dir: str, k: int = HEAVY_HASHTAGS) -> DataFrame:
    """Each day's ``k`` most used hashtags.

    Counts are exact (partial aggregation makes them cheap) and the per-day top-k uses a
    ranking window that Spark limits per partition before the shuffle, so no day's full
    tag list is gathered in one task.
    """
    use_utc(spark)
    tags = _day_hashtags(spark, tables_dir).select("day", F.explode("tags").alias("hashtag"))
    counts = tags.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts_est"))
    w = Window.partitionBy("day").orderBy(F.col("posts_est").desc(), F.col("hashtag"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "hashtag", "posts_est", F.col("rank").cast("int").alias("rank"))
    )


def trends_from_posts(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """Hourly trend lists of the collected posts themselves, to choose terms without a trend service."""
    use_utc(spark)
    text = P.full_text("extended_tweet.full_text", "text").alias("text")
    return trend_lists(tables.posts(spark, tables_dir).select("id", text, D.event_time("created_at").alias("time")), n)


def term_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many posts every term that ever trended or was configured catches, and how many only it does."""
    listed = tables.trend_snapshots(spark, tables_dir).select(F.explode("trends.name").alias("term"))
    terms = distinct_terms(tables.track_keywords(spark, tables_dir).select(F.col("content").alias("term")).union(listed))
    return count_coverage(tables.posts(spark, tables_dir).select("id", F.col("user.id").alias("user_id"), "text"), terms)


def weekly_hashtag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day, the most used hashtags of the past week and how many authors used them.

    Writes one small summary per day and answers from those alone.
    """
    use_utc(spark)
    summaries = f"{run_folder(spark, 'hashtag_summaries')}/days"
    daily_summaries(_day_hashtags(spark, tables_dir)).write.partitionBy("day").parquet(summaries)
    schema = "hashtag string, posts bigint, authors binary, day date"
    return reach(spark.read.schema(schema).parquet(summaries))


def related_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags used together more often than by chance, to discover further terms worth tracking."""
    text = P.full_text("extended_tweet.full_text", "text").alias("text")
    return find_related(tables.posts(spark, tables_dir).select("id", text))


def search_posts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The posts that best answer each trend name and keyword."""
    names = tables.trend_snapshots(spark, tables_dir).select(F.explode("trends.name").alias("query"))
    queries = names.union(tables.track_keywords(spark, tables_dir).select("content"))
    text = P.full_text("extended_tweet.full_text", "text").alias("text")
    return best_posts(tables.posts(spark, tables_dir).select("id", text), queries, k)
