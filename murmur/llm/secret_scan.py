"""Secrets in documents, found by one automaton that holds all rules."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from murmur.llm.automaton import Scanner
from murmur.llm.spans import SPANS, as_rows, count_kind, listed, of_kinds
from murmur.llm.text import read_table

#: Kind, expression, and the least length of its last group or else of the whole match.
RULES = (
    (
        "assign",
        r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 18),
    ("hex", r"[0-9a-f]{16,}", 16),
    ("github", r"gh[opsur]_[A-Za-z0-9]+", 40),
    ("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
)
BASE_KINDS = ("assign", "access", "hex")


def text_secrets(text: str | None, scanner: Scanner, rules=RULES) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every secret, by start and then by the order of the rules."""
    data = (text or "").encode("utf-8", "replace")
    found = []
    for rule, start, end in scanner.matches(data):
        _, pattern, least = rules[rule]
        match = re.fullmatch(pattern.encode(), data[start:end])
        if len(match[match.lastindex or 0]) >= least:
            found.append((start, rule, end))
    if len(data) != len(text or ""):
        found = [(len(data[:s].decode()), rule, len(data[:e].decode())) for s, rule, e in found]
    return [(rules[rule][0], start, end) for start, rule, end in sorted(found)]


def secrets(text: Column, rules=RULES) -> Column:
    """The secrets of a text as an array of spans; none for null and empty texts."""
    scanner = Scanner([pattern for _, pattern, _ in rules])

    @pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([as_rows(text_secrets(x, scanner, rules)) for x in texts], dtype=object)

    return scan(text)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the base kinds, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", secrets(F.col("text")).alias("found"))
    return docs.select(
        "doc_id",
        *[count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of_kinds(F.col("found"), BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
