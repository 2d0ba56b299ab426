"""Language identification jobs: fit profiles, detect post languages, measure accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.language import LanguageModel, fit_profile, training_split
from murmur.session import use_utc
from murmur.sources import tables

# Held-out samples need this many letters to count towards accuracy figures.
MIN_EVAL_LETTERS = 1


def language_profile_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character 1- to 3-gram counts per language over the training samples."""
    use_utc(spark)
    train, _ = training_split(tables.lang_samples(spark, tables_dir))
    return fit_profile(train)


def _model(spark: SparkSession, tables_dir: str) -> LanguageModel:
    train, _ = training_split(tables.lang_samples(spark, tables_dir))
    return LanguageModel.fit(train)


def detect_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detected language of each post's text ('unknown' without letters)."""
    use_utc(spark)
    model = _model(spark, tables_dir)
    return model.detect(tables.posts(spark, tables_dir), "text", ["id"])


def language_detect_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: held-out samples with at least one letter, and how many are detected."""
    use_utc(spark)
    samples = tables.lang_samples(spark, tables_dir)
    train, held = training_split(samples)
    model = LanguageModel.fit(train)
    letters = F.length(F.regexp_replace(F.col("text"), r"\P{L}+", ""))
    held = held.where(letters >= MIN_EVAL_LETTERS).select("sample_id", F.col("lang").alias("label"), "text")
    detected = model.detect(held, "text", ["sample_id", "label"], "detected")
    return (
        detected.groupBy(F.col("label").alias("lang"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.sum((F.col("detected") == F.col("label")).cast("bigint")).alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("samples"))
    )
