"""Trend lists over time: made from posts, and matched to posts by when they were written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.posts import spelled_hashtags
from murmur.operators.trends import DEFAULT_TOP_N, WORLDWIDE_WOEID, ranked_trends
from murmur.session import written

#: Trend lists by hour are sent to every task up to this number of lists (about 50 MB; 23 years
#: with one an hour) and joined by a shuffle beyond it.
MAX_BROADCAST_LISTS = 200_000


def hour_number(time: Column | str) -> Column:
    """Whole hours since 1970."""
    return F.floor(F.unix_seconds(time) / 3600).cast("long")


def hour_start(number: Column) -> Column:
    return F.timestamp_seconds(number * 3600)


def sliding_volumes(uses: DataFrame, keys: list[str], hours: int) -> DataFrame:
    """``keys, hour, volume``: distinct ids that used a key in the ``hours`` before each hour.

    ``uses`` has ``keys``, ``id`` and ``hour`` (of the use). An id counts from the hour after a use on,
    for ``hours``; where its uses are closer, these stretches become one. Only their ends are
    summed up, so neither posts nor ids are multiplied by the length of the window.
    """
    used = uses.groupBy(*keys, "id").agg(F.sort_array(F.collect_set("hour")).alias("at"))
    at = F.col("at")

    def apart(earlier: Column, later: Column) -> Column:
        return F.coalesce(later - earlier > hours, F.lit(True))

    first = F.filter(at, lambda h, i: apart(F.get(at, i - 1), h))
    last = F.filter(at, lambda h, i: apart(h, F.get(at, i + 1)))
    ends = F.concat(
        F.transform(first, lambda h: F.struct((h + 1).alias("hour"), F.lit(1).alias("change"))),
        F.transform(last, lambda h: F.struct((h + 1 + hours).alias("hour"), F.lit(-1).alias("change"))),
    )
    changes = used.select(*keys, F.explode(ends).alias("e")).groupBy(*keys, "e.hour").agg(F.sum("e.change").alias("change"))
    in_order = Window.partitionBy(*keys).orderBy("hour")
    levels = changes.select(
        *keys, "hour", F.lead("hour").over(in_order).alias("until"), F.sum("change").over(in_order).alias("volume")
    ).where("volume > 0")
    return levels.select(*keys, F.explode(F.sequence("hour", F.col("until") - 1)).alias("hour"), "volume")


def trend_lists(posts: DataFrame, n: int = 50, hours: int = 24) -> DataFrame:
    """``as_of, pos, name, tweet_volume``: the ``n`` most used hashtags of the ``hours`` before every full hour.

    ``posts`` has ``id, text, time``; rows without text or time count nowhere. Spellings that differ
    in case are one trend, named by the spelling that most ids used. Repeated posts count once;
    ties go to the smaller hashtag and spelling.
    """
    spelled = posts.where("time IS NOT NULL").select(
        "id", hour_number("time").alias("hour"), F.explode(F.array_distinct(spelled_hashtags("text"))).alias("spelling")
    )
    uses = written(spelled.distinct().withColumn("tag", F.lower("spelling")), "trend_uses")
    by_volume = Window.partitionBy("hour").orderBy(F.col("volume").desc(), "tag")
    ranked = sliding_volumes(uses, ["tag"], hours).withColumn("pos", F.row_number().over(by_volume) - 1)
    listed = written(ranked.where(F.col("pos") < n), "trend_lists")
    wanted = uses.join(listed.select("tag").distinct(), "tag", "left_semi")
    spellings = sliding_volumes(wanted, ["tag", "spelling"], hours).withColumnRenamed("volume", "ids")
    best = F.min(F.struct(-F.col("ids"), F.col("spelling").alias("spelling")))["spelling"]
    named = listed.join(spellings, ["hour", "tag"]).groupBy("hour", "pos", "volume").agg(best.alias("spelling"))
    return named.select(
        hour_start(F.col("hour")).alias("as_of"),
        F.col("pos").cast("int"),
        F.concat(F.lit("#"), "spelling").alias("name"),
        F.col("volume").alias("tweet_volume"),
    )


def lists_by_hour(snapshots: DataFrame, n: int, woeid: int) -> DataFrame:
    """``hour, lists``: for every hour from the first list to the last, the lists in force at some time in it.

    ``lists`` is ``array<struct<as_of, snapshot_id, names>>`` by ``as_of``, with the top ``n`` names of each
    list. Of lists with equal ``as_of`` the one with the largest id counts. The window that carries a list
    on into later hours has one row per hour, however many lists there are.
    """
    place = snapshots.where((F.col("location.woeid") == woeid) & F.col("as_of").isNotNull())
    names = F.transform(ranked_trends(F.col("trends"), n), lambda t: t["name"])
    one = place.groupBy("as_of").agg(F.max(F.struct("snapshot_id", names.alias("names"))).alias("x"))
    begun = one.groupBy(hour_number("as_of").alias("hour")).agg(
        F.sort_array(F.collect_list(F.struct("as_of", "x.snapshot_id", "x.names"))).alias("lists")
    )
    in_order = Window.orderBy("hour")
    last = F.element_at("lists", -1)
    carried = begun.select(
        "hour", "lists", F.lag(last).over(in_order).alias("before"), F.lead("hour").over(in_order).alias("next")
    )
    own = F.when(F.col("before").isNull(), F.col("lists")).otherwise(F.concat(F.array("before"), "lists"))
    between = carried.where("next > hour + 1").select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), F.array(last).alias("lists")
    )
    return carried.select("hour", own.alias("lists")).union(between)


def with_list_in_force(
    posts: DataFrame, snapshots: DataFrame, n: int = DEFAULT_TOP_N, woeid: int = WORLDWIDE_WOEID
) -> DataFrame:
    """``posts`` with ``trend_list``, the struct ``as_of, snapshot_id, names`` of the list in force at their ``time``.

    A list is in force from its ``as_of`` until the next one's; the last has no end. Posts older
    than the first list, or without a time, are left out. Posts meet the lists of their hour:
    they stay where they are while the lists are few enough to be sent to every task.
    """
    lists = written(lists_by_hour(snapshots, n, woeid), "lists_by_hour")
    found = lists.agg(F.coalesce(F.sum(F.size("lists")), F.lit(0)), F.max("hour")).first()
    hour = F.least(hour_number("time"), F.lit(found[1]).cast("long"))
    index = lists.withColumnRenamed("hour", "list_hour")
    if found[0] <= MAX_BROADCAST_LISTS:
        index = F.broadcast(index)
    matched = posts.join(index, hour == F.col("list_hour"))
    current = F.try_element_at(F.filter("lists", lambda x: x["as_of"] <= F.col("time")), F.lit(-1))
    return matched.withColumn("trend_list", current).where("trend_list IS NOT NULL").drop("lists", "list_hour")


def tag_listed_topic(text: Column | str, keyword: str, names: Column) -> Column:
    """The keyword when it occurs in the text; else the last of ``names`` that does; else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    found = F.try_element_at(F.filter(names, lambda name: text.contains(name)), F.lit(-1))
    return F.when(text.contains(keyword), F.lit(keyword)).otherwise(found)
