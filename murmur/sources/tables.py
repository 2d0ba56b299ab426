"""Readers for the Parquet tables the jobs consume.

Each table is read lazily from ``<tables_dir>/<name>.parquet``. Callers project and filter
after reading; Catalyst pushes both into the Parquet scan, so only the needed columns and
row groups are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


#: Tables of fewer splits are small: about a gigabyte at the default split size.
SMALL_SPLITS = 8


def spread(df: DataFrame) -> DataFrame:
    """Give a small table with fewer splits than the cluster has cores a round-robin
    repartition across all cores.

    The per-post jobs are CPU-bound (regular expressions, lexicon lookups). A small table
    stored as one row group is read by a single task; spreading it lets every core work.
    A table of ``SMALL_SPLITS`` or more is read as it is, however many cores there are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_SPLITS):
        return df.repartition(cores)
    return df


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "posts"))


def post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "post_messages"))


def trend_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trend_snapshots")


def track_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "track_keywords")


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon")


def modifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "modifiers")


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


def lang_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "lang_samples"))
