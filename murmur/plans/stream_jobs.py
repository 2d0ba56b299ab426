"""Streaming jobs over the keyword topic of the landed topic log.

Each job reads ``post_messages`` as a file stream, runs until the available messages are
consumed (with the trigger interval of the original feed where one matters), and returns
the output it wrote, read back as a table. Every run uses a fresh output and checkpoint
folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from murmur.operators.enrich import enrich_posts
from murmur.plans import context
from murmur.schemas import MESSAGE
from murmur.session import run_folder, use_utc
from murmur.sources import messages as M
from murmur.streaming import jobs as S
from murmur.streaming.sessions import UPDATES, current_sessions, follow_sessions

MESSAGES_FILE = "post_messages.parquet"
ENRICH_INTERVAL_SECONDS = 5
COMPACT_INTERVAL_SECONDS = 3


def _stream(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    topic = topic or M.keyword_topic(context.keyword(spark, tables_dir))
    # The log is one file in the tables folder, or a folder of part files under the same name.
    path = f"{tables_dir.rstrip('/')}/{MESSAGES_FILE}"
    files = spark.read.schema(MESSAGE).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{MESSAGES_FILE}"):
        return M.stream_topic_files(spark, tables_dir, topic, file_glob=MESSAGES_FILE)
    return M.stream_topic_files(spark, path, topic)


def _written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A stream's output read back; no rows if it had none to write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _batches(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Per-batch output read back: ``columns`` and the ``batch_id``."""
    return _written(spark, path, f"{columns}, batch_id bigint")


def stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyword-topic message with its value as text, read as a stream."""
    use_utc(spark)
    root = run_folder(spark, "stream_scan")
    S.land_text(_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def author_counts_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per author screen name in each micro-batch of the keyword topic."""
    use_utc(spark)
    root = run_folder(spark, "author_counts_per_batch")
    S.count_authors_per_batch(_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint")
    return _batches(spark, f"{root}/out", "screen_name string, posts bigint").select("batch_id", "screen_name", "posts")


def author_counts_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running posts per author screen name over the keyword topic, across restarts."""
    use_utc(spark)
    root = run_folder(spark, "author_counts_running")
    S.count_authors_running(_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint")
    return S.latest_counts(_batches(spark, f"{root}/out", "screen_name string, posts bigint"), ["screen_name"], "posts")


def ingest_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of the messages on the keyword topic."""
    use_utc(spark)
    root = run_folder(spark, "ingest_count")
    S.count_messages_running(_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint")
    updates = _batches(spark, f"{root}/out", "messages bigint")
    return updates.agg(F.coalesce(F.max_by("messages", "batch_id"), F.lit(0)).alias("messages"))


def batch_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per non-empty micro-batch of the keyword topic."""
    use_utc(spark)
    root = run_folder(spark, "batch_sizes")
    S.count_batch_sizes(_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint")
    return _batches(spark, f"{root}/out", "messages bigint").select("batch_id", "messages")


def batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten records of each micro-batch of the keyword topic."""
    use_utc(spark)
    root = run_folder(spark, "batch_preview")
    S.preview_batches(_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint")
    columns = "topic_partition int, msg_offset bigint, value string"
    return _batches(spark, f"{root}/out", columns).select("batch_id", "topic_partition", "msg_offset", "value")


def _landed(spark: SparkSession, tables_dir: str) -> str:
    root = run_folder(spark, "land_post_messages")
    S.land_posts(_stream(spark, tables_dir), f"{root}/landing", f"{root}/quarantine", f"{root}/checkpoint")
    return root


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword-topic messages set aside as malformed or missing fields."""
    use_utc(spark)
    root = _landed(spark, tables_dir)
    columns = "topic_partition int, msg_offset bigint, reason string, value binary"
    refused = _written(spark, f"{root}/quarantine", columns)
    return refused.select("topic_partition", "msg_offset", "reason", "value")


def land_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing table of valid keyword-topic messages, partitioned by event date."""
    use_utc(spark)
    root = _landed(spark, tables_dir)
    landed = _written(spark, f"{root}/landing", S.landing_rows(_stream(spark, tables_dir)).schema)
    return landed.select(
        "topic_partition", "msg_offset", "received_at", *M.POST_COLUMNS, "event_date"
    )


def _enriched(spark: SparkSession, tables_dir: str, name: str, redelivered_within: str | None = None) -> DataFrame:
    ctx = context.enrich_context(spark, tables_dir)
    root = run_folder(spark, name)
    stream = _stream(spark, tables_dir)
    S.enrich_stream(
        stream,
        ctx,
        f"{root}/main_index",
        f"{root}/quarantine",
        f"{root}/checkpoint",
        ENRICH_INTERVAL_SECONDS,
        author_counts=f"{root}/author_counts",
        redelivered_within=redelivered_within,
    )
    schema = enrich_posts(M.valid_posts(stream), ctx).schema.add("batch_id", "long")
    return _written(spark, f"{root}/main_index", schema)


def micro_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the keyword stream every 5 seconds into the index; returns the index rows
    with the batch that wrote them."""
    return _enriched(spark, tables_dir, "micro_batch")


def enrich_posts_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like ``micro_batch``, but a post delivered again within a day is not enriched again."""
    return _enriched(spark, tables_dir, "enrich_posts_once", redelivered_within="1 day")


def score_original_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original compact posts scored for valence every 3 seconds, read back from the index."""
    use_utc(spark)
    model = context.sentiment_model(spark, tables_dir)
    root = run_folder(spark, "score_original_posts")
    stream = _stream(spark, tables_dir, M.COMPACT_TOPIC)
    S.score_originals(
        stream,
        model,
        f"{root}/index",
        f"{root}/quarantine",
        f"{root}/checkpoint",
        COMPACT_INTERVAL_SECONDS,
    )
    return _written(spark, f"{root}/index", S.scored_originals(stream, model).schema).select(
        "topic_partition", "msg_offset", "user", "text", "date_local", "sentiment"
    )


def author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's posting on the keyword topic as sessions, to spot floods and automated accounts."""
    use_utc(spark)
    root = run_folder(spark, "author_sessions")
    follow_sessions(_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint")
    return current_sessions(_batches(spark, f"{root}/out", UPDATES))
