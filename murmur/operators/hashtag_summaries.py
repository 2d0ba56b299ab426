"""Hashtag reach over long periods from small daily summaries.

A day's summary holds the hashtags that a given share of its posts use, each with its count
and a sketch of its authors. It stays small however many posts and hashtags the day had, and
summaries of several days add up: a hashtag that is missing from some was rare on those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hashtags of a smaller share of a day's posts are left out of its summary, so counts fall short by less.
MIN_SHARE = 0.005
#: 2 ** 13 registers: authors are estimated with a standard error of about 1 %.
SKETCH_BITS = 13


def daily_summaries(uses: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``day, hashtag, posts, authors`` from posts given as ``day, user_id, tags``; ``authors`` is a sketch.

    Posts are counted first, with map-side sums, and authors only of the hashtags that stay.
    """
    tagged = uses.where(F.size("tags") > 0)
    totals = tagged.groupBy("day").agg((F.count("*") * min_share).alias("least"))
    each = tagged.select("day", "user_id", F.explode("tags").alias("hashtag"))
    counts = each.groupBy("day", "hashtag").agg(F.count("*").alias("posts"))
    common = counts.join(totals, "day").where(F.col("posts") >= F.col("least")).select("day", "hashtag", "posts")
    authors = each.where("user_id IS NOT NULL").join(common.select("day", "hashtag"), ["day", "hashtag"], "left_semi")
    sketches = authors.groupBy("day", "hashtag").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("authors"))
    return common.join(sketches, ["day", "hashtag"], "left")


def reach(summaries: DataFrame, days: int = 7, k: int = 20) -> DataFrame:
    """``day, rank, hashtag, posts_est, authors_est``: the ``k`` most used hashtags of the ``days`` up to each summarised day."""
    ends = summaries.select(F.col("day").alias("end")).distinct()
    spread = summaries.withColumn("end", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    merged = spread.join(ends, "end", "left_semi").groupBy(F.col("end").alias("day"), "hashtag").agg(
        F.sum("posts").alias("posts_est"), F.hll_union_agg("authors").alias("authors")
    )
    order = Window.partitionBy("day").orderBy(F.col("posts_est").desc(), "hashtag")
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    authors = F.coalesce(F.hll_sketch_estimate("authors"), F.lit(0)).cast("long")
    return ranked.select("day", F.col("rank").cast("int"), "hashtag", "posts_est", authors.alias("authors_est"))
