"""Trend lists over time, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from murmur.functions.times import event_time
from murmur.operators import trending


def moment(hours):
    return dt.datetime(2026, 3, 2) + dt.timedelta(hours=hours)


def test_windows_start_and_end_where_they_should(spark):
    posts = [(1, "#Tag #tag", moment(0)), (1, "#Tag", moment(30)), (2, "#TAG", moment(0.5)), (3, "#b", moment(1)), (4, None, moment(1)), (5, "#c", None)]
    made = trending.trend_lists(spark.createDataFrame(posts * 2, "id long, text string, time timestamp"))
    got = {(r.as_of, r.pos): (r.name, r.tweet_volume) for r in made.collect()}
    want = {(moment(h), 0): ("#Tag" if h > 24 else "#TAG", 1 if h > 24 else 2) for h in [*range(1, 25), *range(31, 55)]}
    want |= {(moment(h), 1): ("#b", 1) for h in range(2, 25)} | {(moment(25), 0): ("#b", 1)}
    assert got == want
    assert trending.trend_lists(spark.createDataFrame([], "id long, text string, time timestamp")).count() == 0


def test_short_lists_keep_the_most_used(spark):
    posts = [(k, " ".join(f"#t{j}" for j in range(k)), moment(0)) for k in range(9)]
    made = trending.trend_lists(spark.createDataFrame(posts, "id long, text string, time timestamp"), n=3)
    assert {(r.pos, r.name, r.tweet_volume) for r in made.collect()} == {(0, "#t0", 8), (1, "#t1", 7), (2, "#t2", 6)}


SNAPSHOTS = "snapshot_id long, as_of timestamp, location struct<woeid: long>, trends array<struct<name: string, tweet_volume: long>>"


def test_posts_get_the_list_in_force(spark, monkeypatch):
    starts = [(1, 5.2), (2, 5.2), (3, 5.9), (4, 9.0), (5, 60.0)]
    lists = [(i, moment(h), (1,), [(f"n{i}", 1)]) for i, h in starts]
    lists += [lists[3], (9, moment(6), (2,), [("elsewhere", 1)]), (10, moment(200), (1,), None)]
    snapshots = spark.createDataFrame(lists, SNAPSHOTS)
    hours = [0, 5.1, 5.2, 5.89, 5.9, 6, 8.99, 9, 33, 59.9, 60, 61, 199, 200, 900]
    posts = spark.createDataFrame([(float(h), moment(h)) for h in hours] + [(-1.0, None)], "h double, time timestamp")

    def found():
        return {r.h: r.i for r in trending.with_list_in_force(posts, snapshots).select("h", F.col("trend_list.snapshot_id").alias("i")).collect()}

    want = {h: max((s, i) for i, s in [*starts, (10, 200)] if s <= h)[1] for h in hours if h >= 5.2}
    assert found() == want
    monkeypatch.setattr(trending, "MAX_BROADCAST_LISTS", 0)
    assert found() == want
    assert trending.with_list_in_force(posts, snapshots.limit(0)).count() == 0


def test_posts_are_not_shuffled_by_list(spark, tables_dir):
    posts = spark.read.parquet(f"{tables_dir}/posts.parquet").select("text", event_time("created_at").alias("time"))
    plan = trending.with_list_in_force(posts, spark.read.parquet(f"{tables_dir}/trend_snapshots.parquet"))._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
