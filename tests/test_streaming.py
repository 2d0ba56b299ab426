"""Streaming jobs: stream equals batch, restarts and replays neither lose nor add rows."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from murmur.operators.enrich import enrich_posts
from murmur.plans import context, stream_jobs
from murmur.session import run_folder
from murmur.sources import messages as M
from murmur.sources import tables
from murmur.streaming import jobs as S

TOPIC = "feed_stream_Lumora"


@pytest.fixture(scope="module")
def log_folder(spark, tables_dir):
    """The topic log split into several files, so that a stream sees several batches."""
    folder = run_folder(spark, "test_log")
    tables.post_messages(spark, tables_dir).repartition(4, "topic_partition").write.parquet(folder)
    return folder


def _stream(spark, folder, files_per_batch=1):
    return M.stream_topic_files(spark, folder, TOPIC, max_files_per_trigger=files_per_batch)


def _batch(spark, folder):
    return M.read_topic_files(spark, folder, TOPIC)


def test_author_counts_per_batch_sum_to_batch_counts(spark, log_folder):
    root = run_folder(spark, "t_authors")
    S.count_authors_per_batch(_stream(spark, log_folder), f"{root}/out", f"{root}/cp")
    per_batch = spark.read.parquet(f"{root}/out")
    assert per_batch.select("batch_id").distinct().count() > 1
    assert per_batch.where("posts = 0").count() == 0
    summed = per_batch.groupBy("screen_name").agg(F.sum("posts").alias("posts"))
    expected = S._screen_names(_batch(spark, log_folder)).groupBy("screen_name").agg(F.count(F.lit(1)).alias("posts"))
    assert sorted(summed.collect()) == sorted(expected.collect())


def test_running_counts_survive_restart(spark, tables_dir):
    """The second run sees only the messages added since the first, and goes on from its counts."""
    root = run_folder(spark, "t_running")
    log = tables.post_messages(spark, tables_dir)
    seen = []
    for half in (0, 1):
        log.where(F.pmod("msg_offset", F.lit(2)) == half).write.mode("append").parquet(f"{root}/log")
        S.count_authors_running(_stream(spark, f"{root}/log", 100), f"{root}/out", f"{root}/cp")
        final = S.latest_counts(spark.read.parquet(f"{root}/out"), ["screen_name"], "posts")
        expected = S._screen_names(_batch(spark, f"{root}/log")).groupBy("screen_name").agg(F.count(F.lit(1)).alias("posts"))
        assert sorted(final.collect()) == sorted(expected.collect())
        seen.append(final.agg(F.sum("posts")).first()[0])
    assert 0 < seen[0] < seen[1]


def test_streamed_enrichment_and_scores_equal_batch_results(spark, small_tables):
    ctx = context.enrich_context(spark, small_tables)
    log = tables.post_messages(spark, small_tables)
    posts = M.valid_posts(log.where(F.col("topic") == TOPIC))
    compact = S.scored_originals(log.where(F.col("topic") == M.COMPACT_TOPIC), ctx.sentiment)
    for streamed, batch in (
        (stream_jobs.micro_batch(spark, small_tables).drop("batch_id"), enrich_posts(posts, ctx)),
        (stream_jobs.score_original_posts(spark, small_tables), compact),
    ):
        assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect())) != []


def test_landing_equals_batch_decode_and_replay_is_idempotent(spark, log_folder):
    root = run_folder(spark, "t_land")
    S.land_posts(_stream(spark, log_folder), f"{root}/landing", f"{root}/q", f"{root}/cp")
    # Running again on the same checkpoint adds nothing.
    S.land_posts(_stream(spark, log_folder), f"{root}/landing", f"{root}/q", f"{root}/cp")
    landed = spark.read.parquet(f"{root}/landing")
    quarantined = spark.read.parquet(f"{root}/q")
    batch = _batch(spark, log_folder)
    assert landed.count() == M.valid_posts(batch).count()
    assert quarantined.count() == M.rejected_messages(batch).count()
    assert landed.count() + quarantined.count() == batch.count()
    keys = landed.select("topic_partition", "msg_offset")
    assert keys.distinct().count() == keys.count()
    assert "event_date" in landed.columns


def test_batch_sizes_and_ingest_count(spark, log_folder):
    root = run_folder(spark, "t_sizes")
    S.count_batch_sizes(_stream(spark, log_folder), f"{root}/sizes", f"{root}/cp1")
    S.count_messages_running(_stream(spark, log_folder), f"{root}/total", f"{root}/cp2")
    sizes = spark.read.parquet(f"{root}/sizes")
    n = _batch(spark, log_folder).count()
    assert sizes.agg(F.sum("messages")).first()[0] == n
    assert sizes.where("messages = 0").count() == 0
    totals = spark.read.parquet(f"{root}/total").orderBy("batch_id").collect()
    assert [r.messages for r in totals] == sorted(r.messages for r in totals)
    assert totals[-1].messages == n


def test_preview_shows_at_most_ten_per_batch(spark, log_folder):
    root = run_folder(spark, "t_preview")
    S.preview_batches(_stream(spark, log_folder), f"{root}/out", f"{root}/cp")
    out = spark.read.parquet(f"{root}/out")
    assert out.groupBy("batch_id").count().agg(F.max("count")).first()[0] <= 10
    keys = out.select("topic_partition", "msg_offset")
    assert keys.distinct().count() == keys.count()


def test_replayed_batch_overwrites_its_partition(spark):
    root = run_folder(spark, "t_replay")
    df = spark.createDataFrame([("a", 1)], "screen_name string, posts bigint")
    S.write_batch_partition(df, root, 3)
    S.write_batch_partition(df, root, 3)
    S.write_batch_partition(df, root, 4)
    assert spark.read.parquet(root).count() == 2


def test_text_scan_equals_batch_decode(spark, log_folder):
    root = run_folder(spark, "t_scan")
    S.land_text(_stream(spark, log_folder), f"{root}/out", f"{root}/cp")
    streamed = spark.read.parquet(f"{root}/out")
    batch = S.scan_text(_batch(spark, log_folder))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_publish_stream_equals_batch_tracking(spark, tables_dir):
    terms = context.terms(spark, tables_dir).ordered
    folder = run_folder(spark, "t_posts")
    tables.posts(spark, tables_dir).repartition(3).write.parquet(folder)
    posts_stream = spark.readStream.schema(spark.read.parquet(folder).schema).option("maxFilesPerTrigger", 1).parquet(folder)
    root = run_folder(spark, "t_publish")
    S.publish_stream(posts_stream, terms, f"{root}/topic", f"{root}/cp")
    S.publish_stream(posts_stream, terms, f"{root}/topic", f"{root}/cp")
    published = sorted(r.value for r in spark.read.text(f"{root}/topic").collect())
    batch = sorted(r.value for r in S.tracked_messages(tables.posts(spark, tables_dir), terms).collect())
    assert published == batch and len(batch) > 0


def test_each_post_passes_once_across_restarts(spark, tables_dir):
    """Redeliveries in the same batch, in a later one and after a restart are dropped; unreadable messages all stay."""
    root = run_folder(spark, "t_once")
    log = tables.post_messages(spark, tables_dir).where(F.col("topic") == TOPIC).orderBy("received_at").limit(300).cache()
    for _ in range(3):
        log.coalesce(1).write.mode("append").parquet(f"{root}/log")
        once = S.first_deliveries(_stream(spark, f"{root}/log"), "60 days")
        S.land_text(once, f"{root}/out", f"{root}/cp")
    posts = M.decode_posts(log)
    ids = posts.where("id IS NOT NULL").select("id").distinct().count()
    unreadable = posts.where("id IS NULL").select("topic_partition", "msg_offset").distinct().count()
    assert spark.read.parquet(f"{root}/out").count() == ids + unreadable and ids < log.count() and unreadable > 0


def test_enriching_once_keeps_every_post(spark, small_tables):
    every, once = stream_jobs.micro_batch(spark, small_tables), stream_jobs.enrich_posts_once(spark, small_tables)
    assert once.count() == once.select("id").distinct().count() + max(once.where("id IS NULL").count() - 1, 0)
    assert once.select("id").distinct().count() == every.select("id").distinct().count() <= every.count()
