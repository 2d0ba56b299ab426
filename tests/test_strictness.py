"""Cases that a lenient parser or a single-file layout would hide."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from murmur.functions import times
from murmur.plans import stream_jobs
from murmur.sinks.index import append_counted, append_rows
from murmur.sources import messages
from murmur.sources.files import read_trend_files
from murmur.streaming import jobs

# Made-up messages, each damaged in one way.
DAMAGED = ['{"a":1}{"b":2}', '{"a":1}}', 'junk}', '{"a":1} junk}', "{'a':1}", '{"a":1}]', '{"a":"x\ny"}', "[1]", '"{}"', "", '{"a":1},{"b":2}']


def test_only_one_complete_object_is_a_message(spark):
    texts = [*DAMAGED, '{"a":1}', ' {"a":{"b":[1,"}"]}} \n', "{}"]
    rows = spark.createDataFrame([(k, bytearray(x.encode())) for k, x in enumerate(texts)], "k int, value binary")
    bad = {r.k for r in rows.where(messages.malformed("value")).collect()}
    assert bad == set(range(len(DAMAGED)))


def test_content_after_a_wrapped_post_is_refused(spark):
    inner = r'"{\"text\":\"hi\"}"'
    texts = [inner, inner + " more", r'"{\"text\":\"hi\"} more"', '{"text":"hi"}', '{"text":"hi"}}']
    rows = spark.createDataFrame([(0, k, bytearray(x.encode())) for k, x in enumerate(texts)], "topic_partition int, msg_offset long, value binary")
    assert {r.msg_offset for r in messages.unwrap_compact(rows).where("text = 'hi'").collect()} == {0, 3}


@pytest.mark.parametrize("text", ["2026-03-02T14:05:44Z", "2026-03-02 14:05:44"])
def test_a_line_feed_after_a_time_is_not_part_of_it(spark, text):
    rows = spark.createDataFrame([(text,), (text + "\n",)], "x string")
    assert [r[0] is None for r in rows.select(times.event_time("x")).collect()] == [False, True]


def test_streams_read_part_files_and_missing_topics(spark, small_tables, tmp_path):
    for name in ("track_keywords", "trend_snapshots", "lexicon", "modifiers", "stop_words"):
        for folder in ("parts", "none"):
            spark.read.parquet(f"{small_tables}/{name}.parquet").write.parquet(f"{tmp_path}/{folder}/{name}.parquet")
    log = spark.read.parquet(f"{small_tables}/post_messages.parquet")
    log.repartition(3).write.parquet(f"{tmp_path}/parts/post_messages.parquet")
    log.where(F.col("topic") == "another").write.parquet(f"{tmp_path}/none/post_messages.parquet")
    for job in (stream_jobs.stream_scan, stream_jobs.land_post_messages):
        assert job(spark, f"{tmp_path}/parts").count() == job(spark, small_tables).count()
    for job in (stream_jobs.batch_sizes, stream_jobs.author_counts_per_batch, stream_jobs.batch_preview, stream_jobs.land_post_messages, stream_jobs.micro_batch, stream_jobs.score_original_posts):
        assert job(spark, f"{tmp_path}/none").count() == 0


def test_a_failed_write_is_raised_or_counted_as_none(spark, tmp_path):
    (tmp_path / "file").write_text("in the way")
    rows = spark.range(3)
    with pytest.raises(Exception):
        append_rows(rows, f"{tmp_path}/file/index", retries=0)
    assert append_counted(rows, f"{tmp_path}/file/index", retries=0) == 0


def test_trend_files_may_be_named_by_snapshot(spark, tmp_path):
    (tmp_path / "42.json").write_text('[{"trends": [{"name": "#A", "tweet_volume": 5}]}]')
    assert [tuple(r) for r in read_trend_files(spark, str(tmp_path)).collect()] == [(42, 0, "#A", 5)]


def test_a_running_job_takes_new_files_and_a_restart_goes_on(spark, small_tables, tmp_path):
    log = spark.read.parquet(f"{small_tables}/post_messages.parquet").where("topic <> 'compact_posts'")
    topic = log.first().topic
    folder, out = f"{tmp_path}/log", f"{tmp_path}/out"

    def add(part):
        log.where(F.pmod("msg_offset", F.lit(3)) == part).coalesce(1).write.mode("append").parquet(folder)

    def start():
        stream = messages.stream_topic_files(spark, folder, topic)
        return jobs.land_posts(stream, f"{out}/landed", f"{out}/refused", f"{out}/checkpoint", run=jobs.keep_running)

    add(0)
    query = start()
    query.processAllAvailable()
    assert query.isActive
    add(1)
    query.processAllAvailable()
    query.stop()
    add(2)
    query = start()
    query.processAllAvailable()
    query.stop()
    stored = [spark.read.parquet(f"{out}/{x}").select("topic_partition", "msg_offset") for x in ("landed", "refused")]
    assert sorted(map(tuple, stored[0].union(stored[1]).collect())) == sorted(
        map(tuple, log.select("topic_partition", "msg_offset").collect())
    )
    assert stored[1].count() == messages.rejected_messages(log).count() > 0


def test_numbers_that_json_lacks_are_refused_and_repeated_names_accepted(spark):
    # Made-up messages; JSON has no NaN or Infinity, but an object may name a field twice.
    texts = ['{"a":NaN}', '{"a":[-Infinity]}', '{"a":+INF}', '{"text":"x","text":"y"}', '{"a":{"b":1,"b":2}}']
    rows = spark.createDataFrame([(0, k, bytearray(x.encode())) for k, x in enumerate(texts)], "topic_partition int, msg_offset long, value binary")
    decoded = messages.decode_posts(rows).orderBy("msg_offset").collect()
    assert [r.reason for r in decoded] == [messages.MALFORMED] * 3 + [messages.MISSING_FIELDS] * 2
    assert decoded[3].text == "y"
    unwrapped = messages.unwrap_compact(rows).orderBy("msg_offset").collect()
    assert [r.is_object for r in unwrapped] == [False] * 3 + [True] * 2


def test_a_log_of_one_empty_file_has_no_messages(spark, small_tables, tmp_path):
    for name in ("track_keywords", "trend_snapshots", "lexicon", "modifiers", "stop_words"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    pq.write_table(pq.read_table(f"{small_tables}/post_messages.parquet").slice(0, 0), f"{tmp_path}/post_messages.parquet")
    for job in (stream_jobs.stream_scan, stream_jobs.batch_sizes, stream_jobs.author_counts_running, stream_jobs.land_post_messages, stream_jobs.stream_quarantine, stream_jobs.micro_batch, stream_jobs.author_sessions):
        assert job(spark, str(tmp_path)).count() == 0
    assert [r.messages for r in stream_jobs.ingest_count(spark, str(tmp_path)).collect()] == [0]
