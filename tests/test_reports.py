"""Approximate reports within their stated error, and stream jobs equal to batch decoding."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from murmur.functions import posts as P
from murmur.functions import times as D
from murmur.operators.sentiment import with_polarity
from murmur.operators.trends import tag_topic
from murmur.plans import context, sentiment_jobs, stream_jobs, trend_jobs
from murmur.sources import messages as M
from murmur.sources import tables


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables"])
def test_authors_estimate_within_error(spark, request, which):
    folder = request.getfixturevalue(which)
    terms = context.terms(spark, folder)
    exact = (
        tables.posts(spark, folder)
        .groupBy(tag_topic("text", terms).alias("topic"), F.to_date(D.event_time("created_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user.id").alias("exact"))
    )
    est = sentiment_jobs.approx_authors_per_topic(spark, folder)
    joined = est.join(exact, [est.topic.eqNullSafe(exact.topic), est.day.eqNullSafe(exact.day)], "full")
    rows = joined.collect()
    assert rows and all(r.n is not None and r.posts is not None for r in rows)
    for r in rows:
        assert r.posts == r.n
        assert r.authors_est <= r.posts
        allowed = 2 if r.exact < 40 else 0.05 * r.exact
        assert abs(r.authors_est - r.exact) <= allowed


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables"])
def test_polarity_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    terms = context.terms(spark, folder)
    model = context.sentiment_model(spark, folder)
    posts = tables.posts(spark, folder).where(F.col("text").isNotNull())
    scored = with_polarity(posts.select("text", tag_topic("text", terms).alias("topic")), "text", model)
    values = {}
    for r in scored.select("topic", "polarity").collect():
        values.setdefault(r.topic, []).append(r.polarity)
    for r in sentiment_jobs.approx_polarity_quantiles(spark, folder).collect():
        got = sorted(values[r.topic])
        assert r.posts == len(got)
        slack = max(1, 0.01 * len(got))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, x in enumerate(got) if x == v]
            assert ranks, (r.topic, q, v)
            target = q * len(got)
            assert min(abs(i - target) for i in ranks) <= slack + 1


def test_heavy_hashtags_agree_with_exact_volumes(spark, tables_dir):
    heavy = trend_jobs.approx_heavy_hashtags(spark, tables_dir)
    exact = trend_jobs.hashtag_volumes(spark, tables_dir)
    per_day = exact.groupBy("day").agg(F.count(F.lit(1)).alias("tags"))
    assert heavy.groupBy("day").count().where("count > 20").count() == 0
    w = Window.partitionBy("day").orderBy(F.col("posts").desc())
    twentieth = exact.withColumn("r", F.row_number().over(w)).where("r = 20").select("day", F.col("posts").alias("c20"))
    listed = heavy.join(exact, ["day", "hashtag"]).join(twentieth, "day", "left")
    assert listed.where(F.col("posts_est") != F.col("posts")).count() == 0
    assert listed.where(F.col("c20").isNotNull() & (F.col("posts") < F.col("c20"))).count() == 0
    full = per_day.where("tags <= 20").join(heavy.groupBy("day").count(), "day")
    assert full.where(F.col("tags") != F.col("count")).count() == 0


def test_enrichment_stream_covers_every_valid_message(spark, small_tables):
    index = stream_jobs.micro_batch(spark, small_tables)
    topic = M.keyword_topic(context.keyword(spark, small_tables))
    messages = tables.post_messages(spark, small_tables).where(F.col("topic") == topic)
    assert index.count() == M.valid_posts(messages).count()


def test_original_posts_stream_equals_batch(spark, small_tables):
    scored = stream_jobs.score_original_posts(spark, small_tables)
    compact = tables.post_messages(spark, small_tables).where(F.col("topic") == M.COMPACT_TOPIC)
    decoded = M.unwrap_compact(compact)
    kept = decoded.where(
        F.col("is_object") & F.col("text").isNotNull() & F.col("date").isNotNull() & ~P.is_retweet("text")
    )
    assert scored.count() == kept.count()
    assert scored.where(F.col("text").startswith("RT @")).count() == 0
