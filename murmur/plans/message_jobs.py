"""Batch jobs over the landed topic log: decoding, de-duplication, arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import times as D
from murmur.plans import context
from murmur.session import use_utc
from murmur.sources import messages as M
from murmur.sources import tables

LATE_SECONDS = 600


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic = M.keyword_topic(context.keyword(spark, tables_dir))
    return tables.post_messages(spark, tables_dir).where(F.col("topic") == topic)


def _compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.post_messages(spark, tables_dir).where(F.col("topic") == M.COMPACT_TOPIC)


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyword-topic message decoded to post columns, with the raw text of those
    that are not valid JSON objects."""
    use_utc(spark)
    decoded = M.decode_posts(_topic(spark, tables_dir))
    return decoded.select("topic_partition", "msg_offset", *M.POST_COLUMNS, "corrupt_record")


def json_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact posts decoded from twice-encoded (or plain) JSON messages."""
    use_utc(spark)
    return M.unwrap_compact(_compact(spark, tables_dir)).drop("is_object")


def parse_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compact posts' date text read as a zone-less timestamp."""
    use_utc(spark)
    decoded = M.unwrap_compact(_compact(spark, tables_dir))
    return decoded.select("topic_partition", "msg_offset", D.parse_local_text("date").alias("date_local"))


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: where it first arrived and how many valid deliveries it had."""
    use_utc(spark)
    valid = M.valid_posts(_topic(spark, tables_dir), ["topic_partition", "msg_offset", "received_at"])
    first = F.min(F.struct("received_at", "topic_partition", "msg_offset"))
    return (
        valid.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(first.alias("f"), F.count(F.lit(1)).alias("deliveries"))
        .select(
            "id",
            F.col("f.topic_partition").alias("topic_partition"),
            F.col("f.msg_offset").alias("msg_offset"),
            F.col("f.received_at").alias("first_received"),
            "deliveries",
        )
    )


def arrival_delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival hour: valid messages, how many arrived over 10 minutes after their
    creation time, and the largest delay in seconds."""
    use_utc(spark)
    valid = M.valid_posts(_topic(spark, tables_dir), ["received_at"])
    delay = F.floor(
        (F.unix_micros(F.col("received_at")) - F.unix_micros(D.event_time("created_at"))) / F.lit(1_000_000)
    ).cast("bigint")
    staged = valid.select(F.date_trunc("hour", "received_at").alias("hour"), delay.alias("delay"))
    return staged.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("delay") > LATE_SECONDS, 1).otherwise(0)).cast("bigint").alias("late"),
        F.max("delay").alias("max_delay"),
    )
