"""Mix sources to target weights with balanced sampling by the cube method.

A source that is to fill ``r`` times its size gives every document ``floor(r)`` copies and one
more with the probability that is left. The cube method settles those probabilities to 0 or 1
without changing the expected totals: it moves three undecided documents at a time along the
direction that keeps both their number and their words, until one of them is decided. Blocks of
documents do this side by side; the two or fewer that each leaves over meet in the next pass.
"""

from __future__ import annotations

from itertools import product
from random import Random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.llm.saved import saved
from murmur.llm.text import read_table, row_key, without, word_count

#: Documents that one block settles. Every pass leaves at most two for each block.
BLOCK_ROWS = 4_000
NEAR = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, a row for each source.

    The sources, in code-point order with null last, get the ``weights`` in turn and share the
    total size by them. A target stops at ``most`` times the source's size and the others take
    the excess: sources whose limit is low for their weight are full, and the rest divide what
    those leave.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    weighed = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    others = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("level", left / others)
    open_level = F.max(F.when(F.col("limit") / F.col("weight") > F.col("level"), F.col("level"))).over(every)
    target = F.least("limit", F.coalesce(open_level * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def settle(chances: list[float], sizes: list[int], random: Random) -> list[float]:
    """Move ``chances`` to 0 or 1, all but two or fewer, keeping their sum and that of chance times size."""
    chances = list(chances)
    held: list[int] = []
    for at, chance in enumerate(chances):
        if not NEAR < chance < 1 - NEAR:
            continue
        held.append(at)
        if len(held) < 3:
            continue
        a, b, c = (sizes[i] for i in held)
        # Orthogonal to both (1, 1, 1) and the sizes; any of them if all sizes are equal.
        along = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        up = min((1 - chances[i]) / d if d > 0 else -chances[i] / d for i, d in zip(held, along) if d)
        down = min(chances[i] / d if d > 0 else (chances[i] - 1) / d for i, d in zip(held, along) if d)
        far = up if random.random() * (up + down) < down else -down
        for i, d in zip(held, along):
            chances[i] += far * d
        held = [i for i in held if NEAR < chances[i] < 1 - NEAR]
    return chances


def land(chances: list[float], sizes: list[int]) -> list[float]:
    """Decide the last few: the choice whose words come nearest to what was expected."""
    last = [i for i, x in enumerate(chances) if NEAR < x < 1 - NEAR]
    due = sum(chances[i] * sizes[i] for i in last)
    best = min(product((0.0, 1.0), repeat=len(last)), key=lambda x: abs(sum(s * sizes[i] for s, i in zip(x, last)) - due))
    return [best[last.index(i)] if i in last else round(x) for i, x in enumerate(chances)]


def sample_copies(sized: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``row, copy, extra``: whether each undecided document (``source, row, copy, size, chance``) is taken.

    ``row`` and ``copy`` name a document; equal rows are told apart by ``copy``.
    """

    def flight(last: bool):
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            # Long documents first, so that short ones are left for the landing.
            rows = rows.drop(columns="block").sort_values(["size", "row", "copy"], ascending=False, ignore_index=True)
            sizes = rows["size"].tolist()
            settled = settle(rows["chance"].tolist(), sizes, Random(f"{rows['row'].iloc[0]}:{len(rows)}"))
            return rows.assign(chance=land(settled, sizes) if last else settled)

        return run

    schema = "source string, row long, copy int, size long, chance double"
    open_rows, decided = sized.select("source", "row", "copy", "size", "chance"), []
    while True:
        most = open_rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        blocks = -(-most // block_rows)
        # Every source gets as many blocks as the largest needs, so none gathers more than a block's rows.
        block = F.pmod(F.xxhash64("row", "copy", F.lit(len(decided))), F.lit(max(blocks, 1)))
        run = flight(last=blocks <= 1)
        moved = saved(open_rows.withColumn("block", block).groupBy("source", "block").applyInPandas(run, schema))
        is_open = (F.col("chance") > NEAR) & (F.col("chance") < 1 - NEAR)
        decided.append(moved.where(~is_open))
        if blocks <= 1:
            break
        open_rows = moved.where(is_open)
    every = decided[0]
    for part in decided[1:]:
        every = every.union(part)
    return every.select("row", "copy", F.round("chance").cast("long").alias("extra"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Decide how often each document (``doc_id, text, source``) is taken.

    Returns ``doc_id, row, copy, source, size, source_size, target, copies``; ``size`` is the words
    of the text, 0 for a null one, and ``copies`` lies between 0 and ``most``. Documents without
    words are taken once; they weigh nothing. Null sources form one source. Rows that repeat
    each other are numbered by ``copy`` and decided one by one; reruns agree.
    """
    named = docs.select("doc_id", "source", row_key(docs).alias("row"), word_count(docs["text"]).alias("size"))
    alike = named.groupBy("doc_id", "source", "row", "size").agg(F.count("*").cast("int").alias("n"))
    counted = saved(
        alike.select("doc_id", "source", "row", "size", F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
    )
    sizes = counted.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Written first: its size is then known, and Spark broadcasts it only if it is small.
    targets = saved(source_targets(sizes, weights, most).withColumnRenamed("source", "of"))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
    mixed = counted.join(targets, counted["source"].eqNullSafe(targets["of"])).withColumn("times", times)
    mixed = mixed.withColumn("whole", F.floor(F.col("times") + NEAR)).drop("of")
    chance = F.greatest(F.col("times") - F.col("whole"), F.lit(0.0))
    extra = sample_copies(mixed.where("size > 0").withColumn("chance", chance))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("whole") + F.coalesce("extra", F.lit(0)))
    return mixed.join(extra, ["row", "copy"], "left").select(
        "doc_id", "row", "copy", "source", "size", "source_size", "target", copies.cast("long").alias("copies")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size and source target, and the words the mix takes of it."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def mix_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents the mix takes, each as often as it takes them.

    Repeated rows share what is taken of them. Texts without words have no size and may come or go. A
    null source is one source.
    """
    taken = mix_sources(docs).groupBy(F.col("row").alias("_row_key")).agg(F.sum("copies").alias("_copies")).where("_copies > 0")
    keyed = docs.withColumn("_row_key", row_key(docs)).dropDuplicates(["_row_key"])
    repeated = keyed.join(taken, "_row_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return without(repeated, "_row_key", "_copies", "_copy")
