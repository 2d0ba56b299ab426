"""Session settings the jobs depend on, and the shared work folder they write into."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Event times are instants; rendering them as text, truncating them to hours or days and
    reading zone-less strings all go through the session zone, so every job fixes it.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).

    On a cluster this is a location every executor can reach (HDFS, object store). The
    jobs never fall back to a machine-local temporary folder: callers that run without the
    setting (for example unit tests) must set it on the session first.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running "
            "jobs that write tables, checkpoints or streams"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of job ``name``.

    Each run gets its own folder, so a rerun never mixes with or deletes an earlier one.
    """
    return f"{checkpoint_root(spark)}/murmur/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder below the checkpoint root and read back.

    What follows neither repeats the work behind it nor carries its plan along, and does not
    depend on the executors that did it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
