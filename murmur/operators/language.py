"""Language identification with character n-grams and naive Bayes.

*Fitting* counts, per language label, every 1- to 3-code-point gram of the lower-cased
letter runs of the training texts, each run padded with one space on both sides (a lone
space is not a gram). It is one exploded ``groupBy(lang, gram).count()`` with map-side
partial aggregation.

*Detection* scores a text against every language with add-one smoothing:
``log P(l) + sum_g log((c_lg + 1) / (N_l + V))`` where ``c_lg`` is the gram count,
``N_l`` the language's total and ``V`` the vocabulary size. Rewritten as
``log P(l) - G log(N_l + V) + sum_{g seen} log(c_lg + 1)``, only grams present in the
profile contribute a lookup. The profile is pivoted to one row per gram holding the
``log(c + 1)`` of every language, joined to the exploded grams of the posts (broadcast
when its row count is under a checked bound, a shuffle join otherwise), and summed per
post with map-side partial aggregation, so each post sends one small row through the
shuffle. Texts without letters are ``unknown``; ties go to the smaller language code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.operators.models import collect_bounded
from murmur.session import run_folder

UNKNOWN = "unknown"
# Gram tables of at most this many weights (one per gram and language) are broadcast to the
# scoring join: about 25 MB, however many languages there are.
BROADCAST_WEIGHTS = 1_500_000
# Largest number of language labels a model may hold (they become columns).
MAX_LANGUAGES = 500


def text_grams(text: Column | str) -> Column:
    """All 1- to 3-grams of the padded, lower-cased letter runs of a text."""
    t = F.col(text) if isinstance(text, str) else text
    runs = F.regexp_extract_all(F.lower(t), F.lit(r"\p{L}+"), 0)
    padded = F.transform(runs, lambda w: F.concat(F.lit(" "), w, F.lit(" ")))

    def grams(p: Column) -> Column:
        n = F.length(p)
        ones = F.transform(F.sequence(F.lit(2), n - 1), lambda i: F.substring(p, i, 1))
        twos = F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.substring(p, i, 2))
        threes = F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(p, i, 3))
        return F.concat(ones, twos, threes)

    return F.flatten(F.transform(padded, grams))


def fit_profile(samples: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Gram counts per language: ``lang, gram, n``."""
    return (
        samples.select(F.col(lang).alias("lang"), F.explode(text_grams(text)).alias("gram"))
        .groupBy("lang", "gram")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def training_split(samples: DataFrame, holdout_mod: int = 5) -> tuple[DataFrame, DataFrame]:
    """Rows with ``sample_id % holdout_mod <> 0`` train; the rest are held out."""
    held = F.pmod(F.col("sample_id"), F.lit(holdout_mod)) == 0
    return samples.where(~held), samples.where(held)


@dataclass(frozen=True)
class LanguageModel:
    """Labels (sorted), per-label constants, and the gram weight table."""

    languages: tuple[str, ...]
    constants: tuple[float, ...]  # log P(l) for each label
    per_gram_cost: tuple[float, ...]  # log(N_l + V) for each label
    weights: DataFrame  # gram, w: array<double> of log(c_lg + 1) per label
    vocabulary: int

    @classmethod
    def fit(cls, samples: DataFrame, text: str = "text", lang: str = "lang") -> "LanguageModel":
        profile = fit_profile(samples, text, lang).cache()
        stats = collect_bounded(
            profile.groupBy("lang").agg(F.sum("n").alias("total")).orderBy("lang"),
            "language labels",
            MAX_LANGUAGES,
        )
        docs = {
            r.lang: r.docs
            for r in collect_bounded(
                samples.groupBy(F.col(lang).alias("lang")).agg(F.count(F.lit(1)).alias("docs")),
                "language labels",
                MAX_LANGUAGES,
            )
        }
        languages = tuple(r.lang for r in stats)
        vocabulary = profile.select("gram").distinct().count()
        total_docs = sum(docs[lg] for lg in languages)
        constants = tuple(math.log(docs[lg] / total_docs) for lg in languages)
        costs = tuple(math.log(r.total + vocabulary) for r in stats)
        index = F.create_map(*[x for i, lg in enumerate(languages) for x in (F.lit(lg), F.lit(i))])
        weights = (
            profile.groupBy("gram")
            .agg(F.map_from_entries(F.collect_list(F.struct(index[F.col("lang")], F.log(F.col("n") + 1)))).alias("m"))
            .select("gram", F.array(*[F.coalesce(F.col("m")[i], F.lit(0.0)) for i in range(len(languages))]).alias("w"))
        )
        # The fitted weights are written as a table in the shared folder and read back: the
        # model no longer depends on the training lineage or on cached blocks, and the
        # cached profile is released.
        spark = samples.sparkSession
        folder = run_folder(spark, "language_model")
        weights.write.parquet(folder)
        profile.unpersist()
        return cls(languages, constants, costs, spark.read.parquet(folder), vocabulary)

    def detect(
        self, df: DataFrame, text: str, keep: list[str], out: str = "lang", broadcast_limit: int = BROADCAST_WEIGHTS
    ) -> DataFrame:
        """Most probable label of ``text`` for every row of ``df``; returns ``keep`` columns
        and ``out``. Every input row gives one output row, duplicates included. Each distinct
        text is scored once, under two hashes of it, and its label joined back, so that the
        other columns never go through the expansion into grams. The gram
        table is broadcast when it has at most ``broadcast_limit`` weights; otherwise it is a
        shuffle join, where adaptive execution splits the partitions of very common grams."""
        key, grams, count = ["__lang_key", "__lang_check"], "__lang_grams", "__lang_count"
        hashed = df.select(*keep, F.col(text).alias("__lang_text")).select(
            "*", F.xxhash64("__lang_text").alias(key[0]), F.hash("__lang_text").alias(key[1])
        )
        texts = hashed.select(*key, "__lang_text").dropDuplicates(key)
        rows = texts.select(*key, text_grams("__lang_text").alias(grams)).withColumn(
            count, F.when(F.col(grams).isNull(), F.lit(0)).otherwise(F.size(grams))
        )
        gram, weight = "__lang_gram", "__lang_w"
        exploded = rows.select(*key, count, F.explode_outer(grams).alias(gram))
        weights = self.weights.select(F.col("gram").alias(gram), F.col("w").alias(weight))
        if self.vocabulary * len(self.languages) <= broadcast_limit:
            weights = F.broadcast(weights)
        joined = exploded.join(weights, gram, "left")
        n = len(self.languages)
        sums = joined.groupBy(*key, count).agg(
            *[F.sum(F.col(weight)[i]).alias(f"__lang_s{i}") for i in range(n)]
        )
        scores = F.array(
            *[
                F.lit(self.constants[i])
                - F.col(count) * F.lit(self.per_gram_cost[i])
                + F.coalesce(F.col(f"__lang_s{i}"), F.lit(0.0))
                for i in range(n)
            ]
        )
        best = F.array_position(scores, F.array_max(scores)).cast("int")
        label = F.when(F.col(count) == 0, F.lit(UNKNOWN)).otherwise(
            F.element_at(F.lit(list(self.languages)), best)
        )
        labels = sums.select(*key, label.alias(out))
        return hashed.drop("__lang_text").join(labels, key).select(*keep, out)
