"""Posting sessions of accounts, kept up to date while a stream runs.

The state of an account is the posts of its sessions that may still change. A session can be given
out for good once its gap has passed for every message that may yet arrive; a timer then
hands it out and, with the account's last session, forgets the account.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from murmur.functions import times as D
from murmur.sources import messages as M
from murmur.streaming.jobs import Runner, run_until_idle, write_batch_partition

UPDATES = "user_id bigint, started timestamp, ended timestamp, posts bigint, final boolean"
#: ``UPDATES`` as they leave Python: times in microseconds, 1 for true.
NUMBERS = "user_id bigint, started bigint, ended bigint, posts bigint, final bigint"


def split_sessions(posts: list[tuple[int, int]], gap: int) -> list[list[tuple[int, int]]]:
    """Posts (``time, id``) in order of time, cut wherever ``gap`` or more lies between two."""
    sessions: list[list[tuple[int, int]]] = []
    for post in sorted(posts):
        if not sessions or post[0] - sessions[-1][-1][0] >= gap:
            sessions.append([])
        sessions[-1].append(post)
    return sessions


def follow_sessions(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    gap_seconds: int = 1800,
    lateness_seconds: int = 86_400,
    disorder: str = "1 hour",
    run: Runner = run_until_idle,
) -> StreamingQuery | None:
    """Write the sessions of every account that posts on ``stream`` (a topic log) to ``out``, batch by batch.

    A gap of ``gap_seconds`` ends a session. Messages that arrived over ``lateness_seconds`` after their post was
    written do not count, nor do invalid ones and those without post id, user id or time. A batch
    writes the sessions that became final and the present state of the others of the accounts it
    touched; ``current_sessions`` puts both together. ``disorder`` bounds how far out of order of arrival the stream is read.
    """
    gap, lateness = gap_seconds * 1_000_000, lateness_seconds * 1_000_000

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        posts = set(zip(*state.get)) if state.exists else set()
        for batch in batches:
            posts.update(zip(batch["time"].tolist(), batch["id"].tolist()))
        sessions = split_sessions(list(posts), gap)
        settled = state.getCurrentWatermarkMs() * 1000 - lateness
        final = [s[-1][0] + gap <= settled for s in sessions]
        left = [post for s, done in zip(sessions, final) if not done for post in s]
        if left:
            state.update(([time for time, _ in left], [post for _, post in left]))
            state.setTimeoutTimestamp((sessions[sum(final)][-1][0] + gap + lateness) // 1000 + 1)
        else:
            state.remove()
        rows = [(key[0], s[0][0], s[-1][0], len({post for _, post in s}), done) for s, done in zip(sessions, final)]
        # One table of whole numbers: with timestamps, most of an account's time would go into building it.
        yield pd.DataFrame(np.array(rows, np.int64), columns=["user_id", "started", "ended", "posts", "final"])

    posts = M.valid_posts(stream, ["received_at"]).select(
        "received_at", "id", F.col("user.id").alias("user_id"), F.unix_micros(D.event_time("created_at")).alias("time")
    )
    counted = posts.where("id IS NOT NULL AND user_id IS NOT NULL AND time IS NOT NULL").where(
        F.unix_micros("received_at") - F.col("time") <= lateness
    )
    updates = (
        counted.withWatermark("received_at", disorder)
        .groupBy("user_id")
        .applyInPandasWithState(
            follow, NUMBERS, "times array<bigint>, ids array<bigint>", "update", GroupStateTimeout.EventTimeTimeout
        )
    ).select(
        "user_id",
        F.timestamp_micros("started").alias("started"),
        F.timestamp_micros("ended").alias("ended"),
        "posts",
        F.col("final").cast("boolean").alias("final"),
    )
    writer = updates.writeStream.option("checkpointLocation", checkpoint).outputMode("update")
    return run(writer.foreachBatch(lambda batch, batch_id: write_batch_partition(batch, out, batch_id)))


def current_sessions(updates: DataFrame) -> DataFrame:
    """``user_id, started, ended, posts``: all final sessions, and the others as the latest batch left them."""
    latest = F.max("batch_id").over(Window.partitionBy("user_id"))
    known = updates.withColumn("latest", latest).where(F.col("final") | (F.col("batch_id") == F.col("latest")))
    return known.select("user_id", "started", "ended", "posts")
