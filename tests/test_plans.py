"""Physical plans: pruned scans, no Python in the hot path, broadcast and limited shuffles."""

from __future__ import annotations

from murmur.plans import language_jobs, post_jobs, sentiment_jobs, text_jobs, trend_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_jobs_read_only_needed_columns(spark, tables_dir):
    p = plan(text_jobs.mask_urls(spark, tables_dir))
    assert "ReadSchema: struct<id:bigint,text:string>" in p


def test_enrichment_runs_without_python(spark, tables_dir):
    for df in (post_jobs.enrich_posts(spark, tables_dir), sentiment_jobs.topic_device_sentiment(spark, tables_dir)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scorer_uses_arrow_batches(spark, tables_dir):
    p = plan(post_jobs.apply_scorer(spark, tables_dir))
    assert "ArrowEvalPython" in p and "BatchEvalPython" not in p


def test_no_cartesian_products(spark, tables_dir):
    for df in (
        trend_jobs.track_filter(spark, tables_dir),
        trend_jobs.untagged_tracked_posts(spark, tables_dir),
        sentiment_jobs.topic_hourly_sentiment(spark, tables_dir),
        language_jobs.detect_language(spark, tables_dir),
    ):
        p = plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_language_detection_broadcasts_the_profile(spark, tables_dir):
    assert "BroadcastHashJoin" in plan(language_jobs.detect_language(spark, tables_dir))


def test_heavy_hashtags_limits_before_shuffle(spark, tables_dir):
    df = trend_jobs.approx_heavy_hashtags(spark, tables_dir)
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString() or "WindowGroupLimit" in plan(df)


def test_aggregations_combine_map_side(spark, tables_dir):
    p = plan(post_jobs.author_post_counts(spark, tables_dir))
    assert p.count("HashAggregate") >= 2


def test_topic_filter_reaches_the_scan(spark, tables_dir):
    from murmur.plans import message_jobs

    p = plan(message_jobs.dedupe_messages(spark, tables_dir))
    scan = [line for line in p.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,feed_stream_Lumora)" in scan
    assert "ReadSchema: struct<topic:string,topic_partition:int,msg_offset:bigint,received_at:timestamp,value:binary>" in scan
