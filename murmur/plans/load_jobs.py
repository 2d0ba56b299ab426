"""Bulk loads of files into an index, and reading trend snapshot files.

These jobs take file locations: the files come from exports, feeds or other teams.
Each load appends the records it read to the index and reports how many rows the index
accepted, counted during the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.session import use_utc
from murmur.sinks.index import append_rows
from murmur.sources.files import read_csv_records, read_jsonl_records, read_trend_files


def _load(records: DataFrame, index_path: str) -> tuple[DataFrame, int]:
    accepted = append_rows(records, index_path)
    return records.sparkSession.read.schema(records.schema).parquet(index_path), accepted


def load_csv(spark: SparkSession, csv_path: str, index_path: str) -> tuple[DataFrame, int]:
    """Append the records of the CSV file(s) to the index; return the index and how many it accepted."""
    use_utc(spark)
    return _load(read_csv_records(spark, csv_path), index_path)


def load_jsonl(spark: SparkSession, jsonl_path: str, index_path: str) -> tuple[DataFrame, int]:
    """Append the objects of the JSON-lines file(s), without ``_id``, to the index."""
    use_utc(spark)
    return _load(read_jsonl_records(spark, jsonl_path), index_path)


def scan_trend_files(spark: SparkSession, path: str) -> DataFrame:
    """Trends of element 0 of every snapshot file under ``path``, one row per position."""
    use_utc(spark)
    return read_trend_files(spark, path)
