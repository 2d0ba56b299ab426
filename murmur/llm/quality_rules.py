"""Quality rules: reject documents that are short, repetitive, or little but recurring lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.lines import recurring_lines, without_lines
from murmur.llm.text import BLANKS, bind, carried, read_table, with_texts, without, words

WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def doubled_runs(runs: Column, length: int) -> Column:
    """Hashes of all runs twice as long, from those of the runs of ``length`` words."""

    def joined(x: Column) -> Column:
        ahead = F.slice(x, length + 1, F.size(x))
        return F.zip_with(F.slice(x, 1, F.greatest(F.size(x) - length, F.lit(0))), ahead, lambda a, b: F.xxhash64(a, b))

    return bind(runs, joined)


def repeated_window_words(found: Column) -> Column:
    """How many of the words ``found`` lie in a window of eight that stands there twice or more.

    Each step binds the one before, so it costs the same wherever the optimizer moves it.
    """

    def covered(at: Column) -> Column:
        ends = F.concat(F.slice(at, 2, F.size(at)), F.array(F.element_at(at, -1) + WINDOW))
        return F.aggregate(
            F.zip_with(at, ends, lambda a, b: F.least(b - a, F.lit(WINDOW))), F.lit(0), lambda total, n: total + n
        )

    def repeated(pairs: Column) -> Column:
        """Starts, in order, of the windows whose hash a neighbour in hash order shares."""
        return F.sort_array(
            F.filter(
                F.transform(
                    pairs,
                    lambda x, i: F.when(
                        F.coalesce(F.get(pairs, i - 1)["h"] == x["h"], F.lit(False))
                        | F.coalesce(F.get(pairs, i + 1)["h"] == x["h"], F.lit(False)),
                        x["i"],
                    ),
                ),
                lambda i: i.isNotNull(),
            )
        )

    def count(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        counted = bind(bind(pairs, repeated), covered)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(counted)

    runs = F.transform(found, lambda w: F.xxhash64(w))
    for length in (1, 2, 4):
        runs = doubled_runs(runs, length)
    return bind(runs, count).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with word, symbol, repeated-line and repeated-window counts of each text."""
    docs = without(docs, "found_words", "text_chars", "kept", *MEASURES)
    text = F.coalesce(docs["text"], F.lit(""))
    with_words = docs.withColumn("found_words", words(docs["text"]))
    found = F.col("found_words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    measured = with_words.select(
        *docs.columns,
        F.length(text).alias("text_chars"),
        F.size(found).cast("long").alias("n_words"),
        F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(found).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def apply_quality_rules(
    docs: DataFrame,
    max_documents: int = 50,
    min_line_chars: int = 1,
    max_removed_share: float = 0.7,
) -> DataFrame:
    """Judge every document (``doc_id, text, source``) and take recurring lines out of it.

    A line of ``min_line_chars`` characters or more that over ``max_documents`` distinct documents of one
    host hold is removed there. Copies and near copies of a document are not distinct, so they do not
    condemn its lines. A document is depleted when over ``max_removed_share`` of its text goes.

    Returns the columns of ``docs`` with the measures, ``base_failed``, ``removed_chars``,
    ``kept_text`` and ``kept``, which replace columns of these names. Null texts count as empty
    and fail. A null source is a host of its own. Repeated rows are judged alike; every input
    row gives one row.
    """
    over = recurring_lines(docs, min_line_chars, max_documents + 1)
    judged = without_lines(text_measures(docs), over, min_line_chars)
    depleted = F.col("removed_chars") > max_removed_share * F.col("text_chars")
    return judged.withColumn("kept", ~F.col("base_failed") & ~depleted).drop("text_chars")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures and verdict of every document."""
    judged = apply_quality_rules(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", *MEASURES, "kept", "removed_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents that pass, without the lines that recur across their host.

    Returns the columns of ``docs``. Null and empty texts fail; repeated rows are judged alike and all stay or go.
    """
    return with_texts(apply_quality_rules(carried(docs)).where("kept"), docs, "kept_text")
