"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from murmur.session import run_folder


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    Later steps then neither repeat the work behind it nor depend on any one executor.
    """
    path = run_folder(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
