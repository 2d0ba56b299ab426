"""Rearranged texts against a plain version, and back."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from murmur.llm import fill_in_middle
from murmur.llm.fill_in_middle import restored

TEXTS = [None, "", "\n", "one line", "a\nb\n", "\n\n\n", "é\nü…\n\r\nlast", "holds <S> itself", "x<\nP>\n<", "line\n" * 5000, "x" * 100_000]


def plain_version(doc_id, text, seed, rate, spm_rate):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text or ""
    first, second = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:first], lines[first:second], lines[second:]))
    if h[3] % 100 < spm_rate:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_as_a_plain_version_does_and_restored(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "?", 1) for k in range(20 * len(TEXTS))] + [(None, "a\nb", "?", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, `OUTPUT` int")
    for rate, spm_rate in ((100, 50), (60, 100)):
        done = fill_in_middle.fill_in_middle(docs, 7, rate, spm_rate)
        back = fill_in_middle.original_text(F.col("output"), F.col("form"))
        got = done.select("doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output", back.alias("back")).collect()
        assert len(got) == len(rows)
        assert all(tuple(r[2:7]) == plain_version(r.doc_id, r.text, 7, rate, spm_rate) for r in got)
        assert all(r.back == (r.text or "") for r in got)
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_every_pair_of_cuts_can_be_undone():
    data = "é<\nP>".encode() * 2
    for first in range(len(data) + 1):
        for second in range(first, len(data) + 1):
            for form in ("psm", "spm"):
                if not re.search(b"<[PSM]>", data):
                    assert restored(fill_in_middle.rearranged(data, first, second, form == "spm"), form) == data


def test_every_document_is_restored(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    want = docs.select(F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"), "doc_id")
    got = fill_in_middle.rearranged_documents(spark, odd_tables).select(F.col("restored_sha256").alias("sha"), "doc_id")
    assert got.exceptAll(want).count() == 0 and got.count() == docs.count()
