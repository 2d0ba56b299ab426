"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

Each bit position gets a non-zero vector of ``radius + 1`` bits. Each non-zero vector ``v`` of
that length makes a table, which keeps the positions whose vector has an odd product with it.
However two fingerprints differ in ``radius`` positions or fewer, some ``v`` has an even product
with all of those, so its table drops them and both fingerprints get the same key there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

from murmur.llm.components import components
from murmur.llm.saved import saved
from murmur.llm.text import read_table, row_key, without

BITS = 64
HASH_SEED = 42
#: Buckets with more fingerprints are split by the tables of another covering. For a radius of 2 both
#: together drop 15 positions at most, so no bucket then holds over 32,768.
LARGE_BUCKET = 20_000


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The majority bits of the hashes of all word shingles, as a signed 64-bit integer."""
    # bytes.lower and bytes.split know ASCII letters and ASCII blanks only.
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    if len(found) > shingle_words:
        found = list(map(b" ".join, zip(*(found[k:] for k in range(shingle_words)))))
    else:
        found = [b" ".join(found)]
    hashes = np.fromiter(map(xxh64_intdigest, found, repeat(HASH_SEED)), np.uint64, len(found))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def covering_masks(radius: int, shift: int = 0) -> list[int]:
    """The kept positions of each table, as signed 64-bit integers; ``shift`` gives another covering."""
    size = 1 << (radius + 1)
    vectors = [(i + (i // 7) * shift) % (size - 1) + 1 for i in range(BITS)]
    masks = [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, size)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def bucket_links(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what ``radius`` connects among distinct fingerprints, one fewer than there are."""
    rest = members
    reached: list[int] = []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        at = reached.pop()
        # Of a negative number, bitwise_count counts the bits of its absolute value.
        near = np.bitwise_count((rest ^ at).view(np.uint64)) <= radius
        yield from ((int(at), int(x)) for x in rest[near])
        reached.extend(rest[near])
        rest = rest[~near]


def dealt(members: DataFrame, masks: list[int]) -> DataFrame:
    """``members`` (``fingerprint, bucket``) dealt, within their bucket, to one of each table's buckets."""
    keys = [F.xxhash64("bucket", F.lit(t), F.col("fingerprint").bitwiseAND(F.lit(m))) for t, m in enumerate(masks)]
    return members.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links that connect all distinct ``fingerprint`` within ``radius`` bits."""
    distinct = fingerprints.select("fingerprint").distinct().withColumn("bucket", F.lit(0))
    members = saved(dealt(distinct, covering_masks(radius)))
    large = saved(members.groupBy("bucket").count().where(F.col("count") > LARGE_BUCKET).select("bucket"))
    split = dealt(members.join(large, "bucket"), covering_masks(radius, shift=1))
    buckets = (
        members.join(large, "bucket", "left_anti")
        .select("fingerprint", "bucket")
        .union(split)
        .groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [x for m in batch["members"] for x in bucket_links(np.sort(np.asarray(m, np.int64)), radius)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return buckets.mapInPandas(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, row, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text, source``).

    Documents are linked when their fingerprints differ in ``radius`` bits or fewer, and
    ``component_id`` is the smallest id that links lead to. Equal fingerprints are searched
    once. Texts without words, null ones included, have fingerprint 0 and are linked by it.
    A component whose rows all lack an id has a null one. ``row`` is the row's content hash.
    """

    @pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(x, shingle_words) for x in texts], dtype="int64")

    marked = saved(docs.select("doc_id", row_key(docs).alias("row"), fingerprint("text").alias("fingerprint")))
    linked = saved(components(near_links(marked, radius)))
    least = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    rooted = least.join(linked, least["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(ids, "root").select("fingerprint", "root", "component_id")
    return marked.join(named, "fingerprint")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the group of near-duplicates it is in."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: one document of each group of near-duplicates, the one with the smallest id.

    Texts without words, null ones included, are one group. Of repeated rows one stays; rows with equal
    ids are told apart by their content; a null id comes last.
    """
    kept = near_duplicates(docs).groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"))
    keyed = docs.withColumn("_row_key", row_key(docs))
    chosen = keyed.join(kept.select(F.col("first.row").alias("_row_key")), "_row_key").dropDuplicates(["_row_key"])
    return without(chosen, "_row_key")
