"""Expressions shared by the corpus operators: words, lines and document keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The characters that separate words: the space and the ASCII controls from tab to return.
BLANKS = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` refers to it.

    A column used inside a lambda is otherwise computed again for every array element.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{BLANKS}]+"), "")


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(f"[^{BLANKS}]+")).cast("long")


def line_hash(line: Column) -> Column:
    """Hash of a line that ignores case and the blanks around it."""
    return F.xxhash64(F.lower(F.trim(line)))


def row_key(df: DataFrame) -> Column:
    """Hash of a document's id, source and text: equal only for rows that repeat each other."""
    # Hashes pass over nulls, so a text without a source needs a mark against a source without a text.
    return F.xxhash64(df["doc_id"], df["source"], df["text"], F.isnull(df["source"]))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns that have one of ``names`` in any case, to make room for results."""
    taken = {name.lower() for name in names}
    return df.select([df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def carried(docs: DataFrame) -> DataFrame:
    """``doc_id, text, source`` of ``docs``, its columns but the text together in ``_document``, where no result takes their place."""
    return docs.select("doc_id", "text", "source", F.struct(*[docs[f"`{c}`"] for c in docs.columns if c.lower() != "text"]).alias("_document"))


def with_texts(done: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` from ``done``, which was made from its ``carried`` rows, with the texts of column ``text``."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return done.select(*[new.get(c.lower(), F.col("_document")[c]).alias(c) for c in docs.columns])
