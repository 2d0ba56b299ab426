"""Posting sessions in a stream against the same rule over the whole log at once."""

from __future__ import annotations

import datetime as dt
import json
import random

from murmur.plans.stream_jobs import author_sessions
from murmur.schemas import MESSAGE
from murmur.session import run_folder
from murmur.sources import messages as M
from murmur.streaming.sessions import current_sessions, follow_sessions, split_sessions

START = dt.datetime(2026, 3, 2)


def message(k, user, post, minute, delay=0):
    """A made-up message about a made-up post."""
    made = START + dt.timedelta(minutes=minute)
    body = {
        "id": post, "text": "hi", "source": "web", "created_at": made.strftime("%a %b %d %H:%M:%S +0000 %Y"),
        "user": {"id": user, "screen_name": f"n{k}", "created_at": "Mon Jul 01 00:00:00 +0000 2019"},
    }
    return ("t", 0, k, made + dt.timedelta(minutes=delay), bytearray(json.dumps(body).encode()))


def plain(rows):
    """Sessions of all messages that were not over a day late."""
    posts = {}
    for _, _, _, received, value in rows:
        body = json.loads(bytes(value))
        made = dt.datetime.strptime(body["created_at"], "%a %b %d %H:%M:%S +0000 %Y")
        if received - made <= dt.timedelta(days=1) and body["user"]["id"] is not None and body["id"] is not None:
            posts.setdefault(body["user"]["id"], set()).add((int((made - START).total_seconds()), body["id"]))
    return {
        (user, START + dt.timedelta(seconds=s[0][0]), START + dt.timedelta(seconds=s[-1][0]), len({i for _, i in s}))
        for user, own in posts.items()
        for s in split_sessions(list(own), 1800)
    }


def test_sessions_end_at_the_gap():
    assert split_sessions([(10, 1), (0, 2), (19, 3), (29, 4), (29, 4)], 10) == [[(0, 2)], [(10, 1), (19, 3)], [(29, 4), (29, 4)]]
    assert split_sessions([], 10) == []


def test_stream_in_batches_with_restarts_equals_the_whole_log(spark):
    draw = random.Random(3)
    minutes = sorted(draw.randint(0, 6 * 1440) for _ in range(400))
    rows = [message(k, draw.randint(1, 12), k, m, draw.choice([0, 0, 0, 5, 300, 1440, 1441])) for k, m in enumerate(minutes)]
    rows += [message(900, 77, 900, 10), message(901, 77, 901, 60), message(902, 77, 902, 35, 200), message(903, None, 1, 5), message(904, 5, None, 5)]
    rows += draw.sample(rows, 40)  # redelivered
    rows.sort(key=lambda r: r[3])
    folder, root = run_folder(spark, "t_sessions_log"), run_folder(spark, "t_sessions")
    for at in range(0, len(rows), 150):
        part = spark.createDataFrame([(*r[:2], r[2], *r[3:]) for r in rows[at : at + 150]], MESSAGE)
        part.coalesce(1).write.mode("append").parquet(folder)
        follow_sessions(M.stream_topic_files(spark, folder, "t"), f"{root}/out", f"{root}/checkpoint")
    updates = spark.read.parquet(f"{root}/out")
    got = [tuple(r) for r in current_sessions(updates).collect()]
    assert set(got) == plain(rows) and len(set(got)) == len(got)
    assert updates.where("final").count() > len(got) / 2


def test_times_and_ids_of_any_size_in_any_zone(spark):
    far = 500 * 365 * 1440
    rows = [message(0, 2**62 + 1, 1, 0), message(1, -7, 2**62 + 3, far), message(2, -7, 2**62 + 4, far + 29)]
    folder, root = run_folder(spark, "t_far_log"), run_folder(spark, "t_far")
    spark.createDataFrame([(*r[:3], START, r[4]) for r in rows], MESSAGE).write.parquet(folder)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        follow_sessions(M.stream_topic_files(spark, folder, "t"), f"{root}/out", f"{root}/checkpoint")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    found = current_sessions(spark.read.parquet(f"{root}/out")).selectExpr("user_id", "unix_micros(started)", "unix_micros(ended)", "posts")
    first = int(START.replace(tzinfo=dt.timezone.utc).timestamp()) * 10**6
    later = first + far * 60 * 10**6
    assert sorted(tuple(r) for r in found.collect()) == [(-7, later, later + 29 * 60 * 10**6, 2), (2**62 + 1, first, first, 1)]


def test_collected_log(spark, tables_dir, odd_tables):
    for folder in (tables_dir, odd_tables):
        sessions = author_sessions(spark, folder)
        assert sessions.count() == sessions.select("user_id", "started").distinct().count() > 0
        assert sessions.where("ended < started OR posts < 1").count() == 0
