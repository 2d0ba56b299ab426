"""Line de-duplication by how common a line is on its site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.lines import recurring_lines, without_lines
from murmur.llm.text import carried, read_table, with_texts


def drop_boilerplate_lines(
    docs: DataFrame, max_ratio: float = 0.02, min_pages: int = 3, min_line_chars: int = 1
) -> DataFrame:
    """Take out the lines that more than ``max_ratio`` of a site's pages contain.

    The site is ``source``, a page is a row of ``docs`` (``doc_id, text, source``). Pages that
    are copies or near copies of each other count once, so the text of a much-copied page stays,
    and a line needs ``min_pages`` different pages to go. Lines without a word and those of
    under ``min_line_chars`` characters stay.

    Returns the columns of ``docs`` with ``kept_text`` and ``removed_chars``. A null text stays
    null; pages without a source are one site; repeated rows count as copies; a page of which
    every line goes keeps an empty text.
    """
    common = recurring_lines(docs, min_line_chars, min_pages, max_ratio)
    return without_lines(docs, common, min_line_chars)


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without its site's boilerplate, and how many characters went."""
    cleaned = drop_boilerplate_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "source", F.col("kept_text").alias("text"), "removed_chars")


def clean_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: all documents, their texts without boilerplate lines.

    Returns the columns of ``docs``. A null text stays null; repeated rows stay repeated.
    """
    return with_texts(drop_boilerplate_lines(carried(docs)), docs, "kept_text")
