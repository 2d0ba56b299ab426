"""Influence of accounts in the network of who mentions whom (PageRank).

A reader who follows links at random, and with probability ``1 - damping`` jumps to any
account, is with an account as often as its score says. Accounts that mention nobody send
the reader anywhere. Leaving those jumps out only scales all scores by one factor, so the
solution is the sum, brought to a total of 1, of what reaches an account after 0, 1, 2, ...
links when every account starts with 1 and passes on ``damping`` of it in equal parts.

Over ``BLOCK`` links, no account's part grows by more than the largest growth over the ``BLOCK`` links
before. That bounds what is still to come, account by account, and ends the sum once every
score is certain to the wanted precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from murmur.functions.posts import mentions
from murmur.session import written

#: Links followed between two written states. Where accounts mention each other in rounds of 2, 3 or 6,
#: parts swing from link to link, and only states a whole round apart compare.
BLOCK = 6


def mention_links(posts: DataFrame) -> DataFrame:
    """``a, b``: account ``a`` mentioned ``b`` at least once, from ``screen_name, text``; plus
    a row without ``b`` for every account that wrote."""
    by = posts.select(F.lower("screen_name").alias("a"), F.explode_outer(mentions("text")).alias("b"))
    return by.distinct()


def one_link_on(state: DataFrame, paths: DataFrame) -> DataFrame:
    """The state (``node, total, part, old_total, old_part``) after every part has moved along its links.

    ``paths`` has ``from, to, passed``, the share that goes this way, null on the path of an account to itself.
    """
    kept = ["total", "old_total", "old_part"]
    moved = paths.join(state, F.col("from") == F.col("node")).select(
        F.col("to").alias("node"),
        (F.col("part") * F.col("passed")).alias("part"),
        *[F.when(F.col("passed").isNull(), F.col(name)).alias(name) for name in kept],
    )
    part = F.coalesce(F.sum("part"), F.lit(0.0))
    return moved.groupBy("node").agg(
        (F.max("total") + part).alias("total"), part.alias("part"), *[F.max(name).alias(name) for name in kept[1:]]
    )


def influence(posts: DataFrame, damping: float = 0.85, precision: float = 0.005) -> DataFrame:
    """``account, mentioned_by, score`` for every account that writes or is mentioned.

    ``posts`` has ``screen_name`` (null: unknown author, whose mentions name accounts but link
    nobody) and ``text``. ``score`` is within the share ``precision`` of the exact PageRank, and the
    scores sum to 1. Repeated posts, repeated mentions and letter case change nothing, nor do
    mentions of oneself. Each block of steps reads the state that the one before wrote.
    """
    seen = written(mention_links(posts), "influence")
    names = seen.select(F.explode(F.array("a", "b")).alias("account")).where("account IS NOT NULL").distinct()
    accounts = written(names.withColumn("node", F.monotonically_increasing_id()), "influence")
    outgoing = seen.where("a <> b").groupBy("a").agg((damping / F.count("*")).alias("passed"))
    ids = accounts.select(F.col("account").alias("b"), F.col("node").alias("to"))
    sources = accounts.join(outgoing, F.col("account") == F.col("a")).select("a", F.col("node").alias("from"), "passed")
    links = written(seen.where("a <> b").join(sources, "a").join(ids, "b").select("from", "to", "passed"), "influence")
    # Every account also hands its own state on to itself, so that a step reads the states once.
    own = accounts.select(F.col("node").alias("from"), F.col("node").alias("to"), F.lit(None).cast("double"))
    paths = links.union(own)

    state = accounts.select("node", F.lit(1.0).alias("total"), F.lit(1.0).alias("part"))
    while True:
        state = state.select("node", "total", "part", F.col("total").alias("old_total"), F.col("part").alias("old_part"))
        for _ in range(BLOCK):
            state = one_link_on(state, paths)
        seen_now = Observation()
        watched = state.observe(
            seen_now,
            F.max(F.when(F.col("old_part") > 0, F.col("part") / F.col("old_part"))).alias("growth"),
            F.max(1 - F.col("old_total") / F.col("total")).alias("added"),
            F.sum("part").alias("moving"),
        )
        state = written(watched.select("node", "total", "part"), "influence")
        growth, added, moving = (seen_now.get[name] or 0.0 for name in ("growth", "added", "moving"))
        bound = added * growth / (1 - growth) if growth < 1 else 1.0
        # Every total is 1 or more, so what moves on in all bounds what any one account misses.
        if min(bound, moving * damping / (1 - damping)) <= precision / 2:
            break
    whole = state.agg(F.sum("total")).first()[0]
    incoming = links.groupBy("to").agg(F.count("*").alias("mentioned_by"))
    ranked = accounts.join(state, "node").join(incoming, F.col("node") == F.col("to"), "left")
    return ranked.select(
        "account",
        F.coalesce("mentioned_by", F.lit(0)).cast("long").alias("mentioned_by"),
        (F.col("total") / F.lit(whole)).alias("score"),
    )
