"""File readers for bulk loads and trend snapshots.

* CSV: UTF-8, comma-separated, with a header; names come from the header and types are
  inferred. Quoted fields may hold commas, doubled quotes and line breaks, so the files
  are read with ``multiLine`` (a file is then one split: many files read in parallel).
* JSON lines: one object per line; a top-level ``_id`` field is dropped.
* Trend snapshot files: each file is one multi-line JSON array whose element 0 holds a
  ``trends`` list. Files are read whole (one row per file) and element 0 is flattened to
  one row per trend with its list position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.schemas import TREND

SNAPSHOT_FILE = T.ArrayType(
    T.StructType(
        [
            T.StructField("trends", T.ArrayType(TREND)),
            T.StructField("as_of", T.StringType()),
            T.StructField("created_at", T.StringType()),
        ]
    )
)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the CSV file(s) at ``path``; an empty field reads as NULL."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_jsonl_records(spark: SparkSession, path: str) -> DataFrame:
    """Objects of the JSON-lines file(s) at ``path``, without a top-level ``_id``."""
    return spark.read.json(path).drop("_id")


def read_trend_files(spark: SparkSession, path: str, id_column: str = "snapshot_id") -> DataFrame:
    """Flatten element 0 of every snapshot file under ``path``.

    The snapshot id comes from the file location: a file named ``<id>`` with any suffix,
    or else a folder ``<id_column>=<id>``. Columns
    ``snapshot_id, pos, name, tweet_volume``.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    located = F.regexp_extract("_metadata.file_path", rf"(?:/|{id_column}=)([0-9]+)(?:\.[^/]*|/[^/]*)?\z", 1)
    first = F.get(F.from_json(F.col("value"), SNAPSHOT_FILE), 0)
    return files.select(
        located.try_cast("bigint").alias("snapshot_id"),
        F.posexplode(first["trends"]).alias("pos", "t"),
    ).select(
        "snapshot_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("t.name").alias("name"),
        F.col("t.tweet_volume").alias("tweet_volume"),
    )
