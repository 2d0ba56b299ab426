"""Jobs that normalise the time columns of posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import times as D
from murmur.session import use_utc
from murmur.sources import tables

DEFAULT_LOCAL_ZONE = "Europe/Paris"


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's creation time as an instant, from the accepted text forms."""
    use_utc(spark)
    return tables.posts(spark, tables_dir).select("id", D.event_time("created_at").alias("event_time"))


def event_time_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's creation time as UTC text, NULL when it cannot be read."""
    use_utc(spark)
    return tables.posts(spark, tables_dir).select("id", D.utc_text(D.event_time("created_at")).alias("created_at"))


def local_time(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_LOCAL_ZONE) -> DataFrame:
    """Each post's creation time as wall-clock text in a time zone (default Europe/Paris)."""
    use_utc(spark)
    return tables.posts(spark, tables_dir).select("id", D.local_time_text("created_at", zone).alias("local_time"))


def account_age_days(spark: SparkSession, tables_dir: str, as_of: dt.datetime = D.DEFAULT_AS_OF) -> DataFrame:
    """Whole days from each author's account creation to ``as_of``."""
    use_utc(spark)
    created = D.event_time(F.col("user.created_at"))
    return tables.posts(spark, tables_dir).select("id", D.age_days(created, as_of).alias("user_age"))


def account_age_years(spark: SparkSession, tables_dir: str, as_of: dt.datetime = D.DEFAULT_AS_OF) -> DataFrame:
    """Author account age in years of 365 days, to one decimal."""
    use_utc(spark)
    days = D.age_days(D.event_time(F.col("user.created_at")), as_of)
    return tables.posts(spark, tables_dir).select("id", D.age_years(days).alias("user_age_years"))
