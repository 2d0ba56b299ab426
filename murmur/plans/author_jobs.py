"""Reports on author accounts as a network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.posts import full_text
from murmur.operators.influence import influence
from murmur.sources import tables


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts ranked by who mentions, answers or retweets them: whom to watch, or to ask."""
    text = full_text("extended_tweet.full_text", "text")
    return influence(tables.posts(spark, tables_dir).select(F.col("user.screen_name").alias("screen_name"), text.alias("text")))
