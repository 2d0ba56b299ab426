"""Index sinks: append tables of documents, report what was written, export bulk files.

An *index* here is a folder of Parquet files that jobs append to. Writes go through
Spark's commit protocol, so a failed attempt leaves nothing behind and can be retried;
the number of rows written is observed while writing rather than by reading back.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)

DEFAULT_RETRIES = 5


def append_rows(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    retries: int = DEFAULT_RETRIES,
    backoff_seconds: float = 1.0,
) -> int:
    """Append ``df`` to the index at ``path``; return the number of rows stored.

    The count comes from an observation taken during the write. A failed write is retried
    up to ``retries`` more times; the last failure is raised.
    """
    for attempt in range(retries + 1):
        obs = Observation(f"index_write_{attempt}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.mode("append").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.save(path)
            return int(obs.get["rows"])
        except Exception as exc:
            log.warning("write to %s failed (attempt %d): %s", path, attempt + 1, exc)
            if attempt == retries:
                raise
            time.sleep(backoff_seconds * (attempt + 1))
    raise ValueError("retries must not be negative")


def append_counted(df: DataFrame, path: str, **options) -> int:
    """``append_rows`` for reports that count a failed write as 0 rows; the log has the failure."""
    try:
        return append_rows(df, path, **options)
    except Exception:
        return 0


def create_index(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> None:
    """Create an empty index with ``like``'s schema when ``path`` holds none yet."""
    try:
        spark.read.format(fmt).load(path).limit(0).collect()
    except AnalysisException:
        like.limit(0).write.mode("append").format(fmt).save(path)


def bulk_action(index: str, doc_id: str = "id") -> F.Column:
    """The bulk-format action line ``{"index":{"_index":...,"_id":"..."}}``; a NULL id
    leaves ``_id`` out."""
    return F.to_json(
        F.struct(
            F.struct(F.lit(index).alias("_index"), F.col(doc_id).cast("string").alias("_id")).alias("index")
        )
    )


def write_bulk_lines(df: DataFrame, path: str, action: str = "action", document: str = "document") -> None:
    """Write each row as two text lines, the action then the document."""
    df.select(F.concat_ws("\n", F.col(action), F.col(document)).alias("value")).write.mode("append").text(path)


def latest_version(spark: SparkSession, place: str) -> tuple[int, str]:
    """Number and folder of the table that was last put at ``place``; 0 and an empty name before the first."""
    try:
        done = spark.read.schema("version bigint, folder string").json(f"{place}/_versions")
        return max((tuple(row) for row in done.collect()), default=(0, ""))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, ""


def replace_table(df: DataFrame, place: str) -> None:
    """Put ``df`` in the place of the table at ``place``, which may be the one it is read from.

    The new version is written beside the old one and counts once it is complete, so readers always find
    a whole table and a failed write changes nothing. Old versions stay until their owner removes them.
    """
    version, _ = latest_version(df.sparkSession, place)
    folder = uuid.uuid4().hex
    df.write.parquet(f"{place}/{folder}")
    entry = df.sparkSession.createDataFrame([(version + 1, folder)], "version bigint, folder string")
    entry.write.mode("append").json(f"{place}/_versions")


def read_latest(spark: SparkSession, place: str) -> DataFrame:
    """The table that ``replace_table`` last put at ``place``."""
    return spark.read.parquet(f"{place}/{latest_version(spark, place)[1]}")
