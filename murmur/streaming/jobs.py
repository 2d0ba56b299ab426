"""Structured Streaming jobs over a topic log.

Every job takes a streaming DataFrame in the topic-log shape (see
``sources.messages``), an output folder and a checkpoint folder, and leaves its result as
files the caller reads back. It runs until the available input is consumed, or with
``run=keep_running`` until it is stopped.

Replay safety: per-batch outputs are written with ``foreachBatch`` into a
``batch_id=<n>`` partition using dynamic partition overwrite, so a batch replayed after a
failure replaces its own output instead of adding to it. Appending jobs use the file sink,
whose commit log makes each batch visible exactly once. Aggregates that must survive a
restart keep their state in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from murmur.operators.enrich import EnrichContext, enrich_posts
from murmur.operators.trends import track_filter
from murmur.operators.sentiment import SentimentModel, with_valence
from murmur.functions import posts as P
from murmur.functions import times as D
from murmur.schemas import POST_COLUMNS
from murmur.sources import messages as M

PREVIEW_ROWS = 10


def run_until_idle(writer: DataStreamWriter, interval_seconds: float | None = None) -> None:
    """Start ``writer`` and return once all available input is processed.

    With ``interval_seconds`` the query uses a processing-time trigger (a micro-batch
    every interval); otherwise it drains the input with ``availableNow``.
    """
    if interval_seconds:
        query = writer.trigger(processingTime=f"{interval_seconds} seconds").start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        if query.exception() is not None:
            raise query.exception()
    else:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()


def keep_running(writer: DataStreamWriter, interval_seconds: float | None = None) -> StreamingQuery:
    """Start ``writer`` and return its query, which goes on until it is stopped.

    Pass this as ``run`` to a job to feed it from a live source. Without ``interval_seconds``
    a micro-batch begins as soon as the one before it is done.
    """
    if interval_seconds:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.start()


#: How a job runs its query: ``run_until_idle`` or ``keep_running``.
Runner = Callable[..., StreamingQuery | None]


def write_batch_partition(df: DataFrame, path: str, batch_id: int, within: tuple[str, ...] = ()) -> None:
    """Write ``df`` as partition ``batch_id=<batch_id>`` of ``path``, replacing that
    partition if the batch is replayed; ``within`` names columns that divide it further."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *within)
        .parquet(path)
    )


def _foreach(stream: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn)


def scan_text(stream: DataFrame) -> DataFrame:
    """Messages with their value as text (invalid UTF-8 as U+FFFD), key dropped."""
    return stream.select("topic_partition", "msg_offset", "received_at", M.value_text("value").alias("value"))


def land_text(stream: DataFrame, out: str, checkpoint: str, run: Runner = run_until_idle) -> StreamingQuery | None:
    """Append the text form of every message to ``out`` (exactly once per message)."""
    return run(
        scan_text(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    )


def _screen_names(batch: DataFrame) -> DataFrame:
    M.accept_repeated_names(batch)
    names = F.from_json(
        F.when(~M.malformed("value"), F.col("value").cast("string")),
        "user struct<screen_name:variant>",
    )
    return batch.select(M.json_string(names["user"]["screen_name"]).alias("screen_name")).where(
        F.col("screen_name").isNotNull()
    )


def count_authors_per_batch(stream: DataFrame, out: str, checkpoint: str, run: Runner = run_until_idle) -> StreamingQuery | None:
    """Posts per author screen name in each micro-batch, one partition per batch."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = _screen_names(batch).groupBy("screen_name").agg(F.count(F.lit(1)).alias("posts"))
        write_batch_partition(counts, out, batch_id)

    return run(_foreach(stream, checkpoint, per_batch))


def count_authors_running(stream: DataFrame, out: str, checkpoint: str, run: Runner = run_until_idle) -> StreamingQuery | None:
    """Running posts per screen name; each batch writes the counts it updated.

    The counts live in the checkpointed state store, so a restart resumes them. The state
    holds one entry per author ever seen.
    """
    counts = (
        stream.select("value")
        .transform(_screen_names)
        .groupBy("screen_name")
        .agg(F.count(F.lit(1)).alias("posts"))
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, out, batch_id)

    return run(_foreach(counts, checkpoint, per_batch).outputMode("update"))


def latest_counts(updates: DataFrame, key: list[str], value: str) -> DataFrame:
    """The value of each key from the latest batch that updated it."""
    return updates.groupBy(*key).agg(F.max_by(value, "batch_id").alias(value))


def count_messages_running(stream: DataFrame, out: str, checkpoint: str, run: Runner = run_until_idle) -> StreamingQuery | None:
    """Running total of messages; each batch writes the new total."""
    total = stream.groupBy().agg(F.count(F.lit(1)).alias("messages"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, out, batch_id)

    return run(_foreach(total, checkpoint, per_batch).outputMode("update"))


def count_batch_sizes(stream: DataFrame, out: str, checkpoint: str, run: Runner = run_until_idle) -> StreamingQuery | None:
    """Messages per micro-batch; an empty batch is skipped before any other work."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_batch_partition(batch.agg(F.count(F.lit(1)).alias("messages")), out, batch_id)

    return run(_foreach(stream, checkpoint, per_batch))


def preview_batches(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    rows: int = PREVIEW_ROWS,
    show: bool = False,
    run: Runner = run_until_idle,
) -> StreamingQuery | None:
    """The first ``rows`` records of each micro-batch, kept per batch (and printed when
    ``show`` is set)."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        head = batch.select("topic_partition", "msg_offset", M.value_text("value").alias("value")).limit(rows)
        if show:
            head.show(rows, truncate=80)
        write_batch_partition(head, out, batch_id)

    return run(_foreach(stream, checkpoint, per_batch))


def tracked_messages(posts: DataFrame, terms: list[str]) -> DataFrame:
    """Posts matching the tracked terms as JSON message values (NULL fields left out)."""
    return track_filter(posts, terms).select(F.to_json(F.struct(*POST_COLUMNS)).alias("value"))


def publish_stream(
    posts: DataFrame,
    terms: list[str],
    topic_folder: str,
    checkpoint: str,
    fmt: str = "text",
    run: Runner = run_until_idle,
) -> StreamingQuery | None:
    """Publish a stream of decoded posts that match the tracked terms to a topic.

    Tracking is a projection, so it runs inside each micro-batch without state. With the
    file sink each message is published exactly once across restarts; with
    ``fmt="kafka"`` (and the connector's options on the writer) the same values go to a
    Kafka topic.
    """
    return run(
        tracked_messages(posts, terms)
        .writeStream.format(fmt)
        .option("checkpointLocation", checkpoint)
        .option("path", topic_folder)
    )


def landing_rows(stream: DataFrame) -> DataFrame:
    """Valid messages decoded to posts, with ``event_date`` (UTC date of creation)."""
    keep = ["topic_partition", "msg_offset", "received_at"]
    return M.valid_posts(stream, keep).withColumn("event_date", F.to_date(D.event_time("created_at")))


def land_posts(
    stream: DataFrame, landing: str, quarantine: str, checkpoint: str, run: Runner = run_until_idle
) -> StreamingQuery | None:
    """Land valid messages by batch and ``event_date`` and quarantine invalid ones.

    Each micro-batch is decoded once for both. A batch that is replayed replaces its own
    partitions, so each message is stored exactly once across restarts.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = M.decode_posts(batch, ["topic_partition", "msg_offset", "received_at"]).persist()
        try:
            valid = decoded.where(F.col("reason").isNull()).drop("corrupt_record", "reason", "value")
            dated = valid.withColumn("event_date", F.to_date(D.event_time("created_at")))
            write_batch_partition(dated, landing, batch_id, within=("event_date",))
            bad = decoded.where(F.col("reason").isNotNull()).select("topic_partition", "msg_offset", "reason", "value")
            write_batch_partition(bad, quarantine, batch_id)
        finally:
            decoded.unpersist()

    return run(_foreach(stream, checkpoint, per_batch))


def first_deliveries(stream: DataFrame, within: str) -> DataFrame:
    """The messages of ``stream`` less those that deliver a post again ``within`` that time of arrival.

    Ids are remembered in the checkpointed state and forgotten when the time has passed, so the
    state does not grow with the age of the stream. Messages without a readable post id all pass.
    """
    M.accept_repeated_names(stream)
    post = F.when(~M.malformed("value"), F.get_json_object(F.col("value").cast("string"), "$.id"))
    delivery = F.coalesce(post, F.concat_ws(":", "topic", "topic_partition", "msg_offset"))
    known = stream.withColumn("__delivery", delivery).withWatermark("received_at", within)
    return known.dropDuplicatesWithinWatermark(["__delivery"]).drop("__delivery")


def enrich_stream(
    stream: DataFrame,
    ctx: EnrichContext,
    index: str,
    quarantine: str,
    checkpoint: str,
    interval_seconds: float | None = 5,
    author_counts: str | None = None,
    redelivered_within: str | None = None,
    run: Runner = run_until_idle,
) -> StreamingQuery | None:
    """Enrich every micro-batch and write it to the index; invalid messages go to the
    quarantine. With ``author_counts`` the same batch also feeds the per-author counts.
    With ``redelivered_within`` (such as ``"1 day"``) a post delivered again in that time is dropped.

    Each batch is decoded once and persisted while it fans out to its outputs.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        decoded = M.decode_posts(batch, ["topic_partition", "msg_offset", "received_at"]).persist()
        try:
            valid = decoded.where(F.col("reason").isNull())
            write_batch_partition(enrich_posts(valid, ctx), index, batch_id)
            bad = decoded.where(F.col("reason").isNotNull()).select("topic_partition", "msg_offset", "reason", "value")
            write_batch_partition(bad, quarantine, batch_id)
            if author_counts:
                counts = (
                    decoded.where(F.col("user.screen_name").isNotNull())
                    .groupBy(F.col("user.screen_name").alias("screen_name"))
                    .agg(F.count(F.lit(1)).alias("posts"))
                )
                write_batch_partition(counts, author_counts, batch_id)
        finally:
            decoded.unpersist()

    if redelivered_within:
        stream = first_deliveries(stream, redelivered_within)
    return run(_foreach(stream, checkpoint, per_batch), interval_seconds)


def scored_originals(stream: DataFrame, model: SentimentModel) -> DataFrame:
    """Compact posts that decode, carry text and date, and are not retweets; with
    ``date_local`` and valence ``sentiment``."""
    decoded = M.unwrap_compact(stream)
    kept = decoded.where(
        F.col("is_object") & F.col("text").isNotNull() & F.col("date").isNotNull() & ~P.is_retweet("text")
    )
    scored = with_valence(kept, "text", model, "sentiment")
    return scored.select(
        "topic_partition",
        "msg_offset",
        "user",
        "text",
        D.parse_local_text("date").alias("date_local"),
        "sentiment",
    )


def rejected_compact(stream: DataFrame) -> DataFrame:
    """Compact messages that do not decode or lack text or date, with a reason."""
    decoded = M.unwrap_compact(stream, ["topic_partition", "msg_offset", "value"])
    reason = F.when(~F.col("is_object"), F.lit(M.MALFORMED)).when(
        F.col("text").isNull() | F.col("date").isNull(), F.lit(M.MISSING_FIELDS)
    )
    return decoded.select("topic_partition", "msg_offset", reason.alias("reason"), "value").where(
        F.col("reason").isNotNull()
    )


def score_originals(
    stream: DataFrame,
    model: SentimentModel,
    index: str,
    quarantine: str,
    checkpoint: str,
    interval_seconds: float | None = 3,
    run: Runner = run_until_idle,
) -> StreamingQuery | None:
    """Score original compact posts into the index and quarantine undecodable ones.

    Both are written from one read of each micro-batch, in which a lexicon of any size can be
    joined; a replayed batch replaces what it wrote.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_partition(scored_originals(batch, model), index, batch_id)
            write_batch_partition(rejected_compact(batch), quarantine, batch_id)
        finally:
            batch.unpersist()

    return run(_foreach(stream, checkpoint, per_batch), interval_seconds)
