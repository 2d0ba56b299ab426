"""Find documents that hold benchmark questions, also with other numbers, names or units.

Both sides are turned into templates: numbers, the units after them, and capitalised names
inside a sentence become typed placeholders. Windows of template words are joined by hash. What
stood in the placeholders must then correspond: one value of the question, one in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.quality_rules import doubled_runs
from murmur.llm.saved import saved
from murmur.llm.text import bind, read_table, row_key

#: Starts a placeholder; a letter for its type and the replaced value follow.
MARK = "\x01"
NUMBER = r"(?<![\p{L}\p{N}])([0-9]+(?:[.,][0-9]+)*)"
UNIT = (
    r"(percent|dollars?|euros?|pounds?|metres?|meters?|miles?|feet|inch(?:es)?|hours?|minutes?|seconds?"
    r"|days?|weeks?|months?|years?|kg|km|cm|mm|mg|ml|g|m|l|s|h)\b"
)
#: A capitalised word inside a sentence. Words in capitals alone are no names, so a question shouted is still found.
NAME = r"\p{Lu}(?<=[\p{L}\p{N},;:] \p{Lu})(?=[\p{Ll}'’])[\p{L}\p{M}'’-]*"
BETWEEN_WORDS = r"(?:[^\p{L}\p{M}\p{N}\x01.,]|[.,](?![0-9]))+"
#: Benchmark windows up to this number (about 40 MB) are sent to every task; more are joined by a shuffle.
MAX_BROADCAST_WINDOWS = 500_000
#: Likewise the keys of documents that meet a question, so that the other texts are not shuffled to find them.
MAX_BROADCAST_ROWS = 2_000_000


def template_words(text: Column) -> Column:
    """The lower-case words of a text, its numbers, units and names marked as placeholders."""
    named = F.regexp_replace(F.coalesce(text, F.lit("")), NAME, f"{MARK}a$0")
    measured = F.regexp_replace(named, f"{NUMBER}\\s*{UNIT}", f" {MARK}n$1 {MARK}u$2 ")
    numbered = F.regexp_replace(measured, NUMBER, f" {MARK}n$1 ")
    return F.array_remove(F.split(F.lower(numbered), BETWEEN_WORDS), "")


def run_hashes(hashes: Column, size: int) -> Column:
    """The hash of every run of ``size`` words, by where it starts; none if there are fewer."""
    length = 1
    while length < size:
        step = min(length, size - length)
        hashes = doubled_runs(hashes, step)
        length += step
    return hashes


def windows(texts: DataFrame, *names: str, sizes: list[int]) -> DataFrame:
    """``names, at, size, h``: every run of each of ``sizes`` template words of ``text``.

    ``h`` ignores what the placeholders replaced.
    """
    template = F.transform(
        template_words(F.col("text")),
        lambda w: F.xxhash64(F.when(w.startswith(MARK), F.substring(w, 1, 2)).otherwise(w)),
    )

    def runs(hashes: Column) -> Column:
        return F.concat(
            *[
                F.transform(run_hashes(hashes, n), lambda h, at: F.struct(at.alias("at"), F.lit(n).alias("size"), h.alias("h")))
                for n in sizes
            ]
        )

    return texts.select(*names, F.explode(bind(template, runs)).alias("w")).select(*names, "w.*")


def replaced(found: Column, at: Column, size: Column) -> Column:
    """What stands in the placeholders of a run of template words, in order."""
    return F.filter(F.slice(found, at + 1, size), lambda w: w.startswith(MARK))


def question_windows(benchmark: DataFrame, size: int, min_plain: int) -> DataFrame:
    """``item_id, item_at, size, h, item_values`` of the windows that tell a question from other text."""
    worded = benchmark.where("item_id IS NOT NULL").select("item_id", "text", template_words(F.col("text")).alias("found"))
    asked = saved(worded.withColumn("n", F.least(F.size("found"), F.lit(size))).where(F.col("n") >= min_plain))
    sizes = sorted(row["n"] for row in asked.select("n").distinct().collect())
    cut = windows(asked, "item_id", "found", "n", sizes=sizes or [size]).where("size = n")
    values = replaced(F.col("found"), F.col("at"), F.col("size"))
    plain = F.col("size") - F.size("item_values")
    told = cut.select("item_id", F.col("at").alias("item_at"), "size", "h", values.alias("item_values"))
    return told.where((plain >= min_plain) & (2 * plain >= F.col("size"))).distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 11, min_plain: int = 3) -> DataFrame:
    """``row, item_id`` for each benchmark question that a document repeats.

    A question is found where ``size`` words in a row are the same, numbers, units and names aside, and a
    shorter question where the document has all of it; it does not matter where in the text. At least
    ``min_plain`` of these words, and half of them, must be other than numbers, units and names,
    so that neither a single word nor a list of years is a match. ``row`` is the document's content
    hash. Null and empty texts on either side match nothing; repeated questions are reported
    once for each id.
    """
    asked = saved(question_windows(benchmark, size, min_plain))
    sizes = sorted({size} | {row["size"] for row in asked.select("size").distinct().collect()})
    if asked.count() <= MAX_BROADCAST_WINDOWS:
        asked = F.broadcast(asked)
    texts = docs.select(row_key(docs).alias("row"), "text")
    met = windows(texts, "row", sizes=sizes).join(asked, ["h", "size"])
    # Few documents meet a question at all; only those are read again for what their placeholders replaced.
    places = saved(met.groupBy("row").agg(F.collect_set(F.struct("item_id", "item_at", "at", "size", "item_values")).alias("places")))
    rows = places.select("row")
    if rows.count() <= MAX_BROADCAST_ROWS:
        rows = F.broadcast(rows)
    chosen = texts.join(rows, "row", "left_semi").dropDuplicates(["row"])
    again = chosen.join(places, "row").select("row", "places", template_words(F.col("text")).alias("found"))
    placed = again.select("row", "found", F.explode("places").alias("p")).select(
        "row",
        "p.item_id",
        (F.col("p.at") - F.col("p.item_at")).alias("offset"),
        F.arrays_zip("p.item_values", replaced(F.col("found"), F.col("p.at"), F.col("p.size")).alias("values")).alias("pairs"),
    )
    slots = placed.groupBy("row", "item_id", "offset").agg(F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    consistent = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["item_values"])))
    return slots.where(consistent).select("row", "item_id").distinct()


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark questions it repeats."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    items = found.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    named = docs.select("doc_id", row_key(docs).alias("row")).join(items, "row", "left")
    return named.select("doc_id", F.isnotnull("items").alias("contaminated"), "items")


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents that repeat no benchmark question.

    Null and empty texts stay, and so do all repeated rows of a clean document.
    """
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark")).select("row").distinct()
    return docs.join(found, row_key(docs) == found["row"], "left_anti")
