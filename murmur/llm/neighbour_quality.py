"""Score document quality by the labels of similar documents.

A text is described by its character triples, which tell what words it uses, by the kinds of
characters that follow each other, and by how much it repeats its words. A truncated singular value decomposition of labelled
examples turns that into short latent vectors. Each document is compared with all labelled ones
by cosine, and the nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.text import read_table

#: Bytes by kind; the marks of markup and tables have one each, and what is not listed is punctuation.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", *"!#$%&*|<", ".,;:'"]
SIDE = 16
STEPS = 10
#: Triples of characters as they are, small letters and capitals alike, share this many places by a hash.
TRIPLES = 4096
TERMS = SIDE**3 + 3 * (STEPS + 1) + TRIPLES
EXAMPLES_OF_A_LABEL = 1_500
LATENT = 48
NEIGHBOURS = 25
BLOCK = 256

KIND_OF_BYTE = np.full(256, len(KINDS), np.uint16)
for _kind, _members in enumerate(KINDS):
    KIND_OF_BYTE[list(_members.encode())] = _kind
KIND_OF_BYTE[128:] = 0  # letters with accents


def describe(text: str | None) -> np.ndarray:
    """Square roots of the shares of character-kind triples, steps of length and repetition, then hashed character triples."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    kinds = KIND_OF_BYTE[np.frombuffer(data, np.uint8)]
    row = np.zeros(TERMS, np.float32)
    if len(kinds) > 2:
        triples = kinds[:-2] * np.uint16(SIDE * SIDE) + kinds[1:-1] * np.uint16(SIDE) + kinds[2:]
        row[: SIDE**3] = np.sqrt(np.bincount(triples, minlength=SIDE**3) / len(triples))
        letters = np.frombuffer(data.lower(), np.uint8).astype(np.uint32)
        hashed = (letters[:-2] * np.uint32(40_503) + letters[1:-1] * np.uint32(2_531) + letters[2:] * np.uint32(157)) % TRIPLES
        row[-TRIPLES:] = np.sqrt(np.bincount(hashed, minlength=TRIPLES) / len(hashed))
    found = text.split()
    count = max(len(found), 1)
    twice = sum(map(str.__eq__, found, found[1:])) / count
    shares = (np.log2(count) / 20, len(set(found)) / count, twice)
    for place, share in enumerate(shares):
        row[SIDE**3 + place * (STEPS + 1) + int(min(share, 1) * STEPS)] = 0.3
    return row


def fit_latent(rows: np.ndarray, size: int = LATENT) -> np.ndarray:
    """Term weights times the leading right singular vectors of the weighted ``rows``."""
    rarity = np.log1p(len(rows) / (1 + (rows > 0).sum(axis=0))).astype(np.float32)
    weighted = rows * rarity
    found = np.random.default_rng(0).standard_normal((rows.shape[1], size + 10)).astype(np.float32)
    for _ in range(4):
        found = np.linalg.qr(weighted.T @ (weighted @ found))[0]
    _, _, turned = np.linalg.svd(weighted @ found, full_matrices=False)
    return rarity[:, None] * (found @ turned[:size].T)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def vote(vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """The similarity-weighted share of label 1 among each vector's nearest ``examples``."""
    alike = vectors @ examples.T
    near = np.argpartition(-alike, min(neighbours, len(examples)) - 1, axis=1)[:, :neighbours]
    weight = np.maximum(np.take_along_axis(alike, near, axis=1), 1e-6)
    return (weight * labels[near]).sum(axis=1) / weight.sum(axis=1)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_examples(docs: DataFrame, labels: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Descriptions and labels of up to ``most`` documents of either label, picked by a hash of their id."""
    known = labels.where(~is_held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
    known = known.groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
    known = known.where("label = other").drop("other")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    picked = [known.where(F.col("label") == x).orderBy(*order).limit(most) for x in (0, 1)]

    def describe_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [describe(x).tobytes() for x in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "terms": rows})

    examples = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    found = examples.mapInPandas(describe_all, "doc_id long, label int, terms binary")
    one_each = found.groupBy("doc_id", "label").agg(F.min("terms").alias("terms"))
    rows = one_each.orderBy("doc_id").collect()
    terms = np.array([np.frombuffer(r.terms, np.float32) for r in rows], np.float32).reshape(-1, TERMS)
    return terms, np.array([r.label for r in rows], np.float32)


def score_quality(docs: DataFrame, labels: DataFrame, most_examples: int = EXAMPLES_OF_A_LABEL) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    Learns from up to ``most_examples`` documents of either label in ``labels`` (``doc_id,
    quality``), never from held-out ones, null labels or ids with two labels. Null and empty texts
    are scored like others, by their length. Without any example every score is 0.5. Repeated
    rows are scored alike.
    """
    terms, known = labelled_examples(docs, labels, most_examples)
    latent = fit_latent(terms) if len(known) else np.zeros((TERMS, 1), np.float32)
    model = docs.sparkSession.sparkContext.broadcast((latent, unit(terms @ latent), known))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        latent, examples, known = model.value
        for batch in batches:
            scores = np.full(len(batch), 0.5)
            for at in range(0, len(batch) if len(known) else 0, BLOCK):
                block = np.array([describe(x) for x in batch["text"].iloc[at : at + BLOCK]])
                scores[at : at + BLOCK] = vote(unit(block @ latent), examples, known)
            yield batch[["doc_id", "held_out"]].assign(score=np.clip(scores, 0, 1))

    marked = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    scored = marked.mapInPandas(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
