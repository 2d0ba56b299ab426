"""From raw documents to a training mix: reject, clean, de-duplicate, decontaminate, weigh.

Every stage takes the session, the documents that are left and the tables folder, and returns
documents; only the last repeats rows. Each result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.llm.balanced_mix import mix_stage
from murmur.llm.decontaminate import clean_of_benchmarks
from murmur.llm.line_dedup import clean_stage
from murmur.llm.quality_rules import keep_good_documents
from murmur.llm.saved import saved
from murmur.llm.simhash_dedup import one_of_each_group
from murmur.llm.text import read_table

STAGES = [
    ("quality rules", keep_good_documents),
    ("line de-duplication", clean_stage),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", clean_of_benchmarks),
    ("source mix", mix_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a tables folder after all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir))
    return docs
