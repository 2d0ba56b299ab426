"""Language profiles and detection: gram laws and held-out accuracy."""

from __future__ import annotations

from pyspark.sql import functions as F

from murmur.operators.language import LanguageModel, fit_profile, text_grams, training_split
from murmur.plans import language_jobs
from murmur.sources import tables
from tests.conftest import column_values


def test_grams_of_a_word(spark):
    grams = column_values(spark, ["Ab", "12 !", None], text_grams)
    assert sorted(grams[0]) == sorted(["a", "b", " a", "ab", "b ", " ab", "ab "])
    assert grams[1] == []
    assert grams[2] is None


def test_one_grams_count_letters(spark, tables_dir):
    train, _ = training_split(tables.lang_samples(spark, tables_dir))
    profile = fit_profile(train)
    ones = profile.where(F.length("gram") == 1).groupBy("lang").agg(F.sum("n").alias("n"))
    letters = train.groupBy("lang").agg(
        F.sum(F.length(F.regexp_replace(F.lower("text"), r"\P{L}+", ""))).alias("n")
    )
    assert sorted(ones.collect()) == sorted(letters.collect())


def test_held_out_accuracy(spark):
    """With at least 50 held-out samples per language: 0.9 per language, 0.95 overall."""
    import os

    from tests.conftest import data_root

    acc = language_jobs.language_detect_accuracy(spark, os.path.join(data_root(), "sf0.1")).collect()
    assert min(r.samples for r in acc) >= 50
    total = sum(r.samples for r in acc)
    correct = sum(r.correct for r in acc)
    assert correct / total >= 0.95
    for r in acc:
        assert r.accuracy >= 0.9, r


def test_detect_keeps_rows_and_labels(spark, tables_dir):
    train, _ = training_split(tables.lang_samples(spark, tables_dir))
    model = LanguageModel.fit(train)
    df = spark.createDataFrame(
        [(1, "the cat and the dog are here"), (1, "the cat and the dog are here"), (2, None), (3, "123 !!"), (4, "")],
        "id int, text string",
    )
    out = sorted(tuple(r) for r in model.detect(df, "text", ["id"]).collect())
    assert len(out) == 5
    assert out[2:] == [(2, "unknown"), (3, "unknown"), (4, "unknown")]
    assert out[0][1] in model.languages


def test_shuffle_join_path_matches_broadcast(spark, tables_dir):
    train, held = training_split(tables.lang_samples(spark, tables_dir))
    model = LanguageModel.fit(train)
    texts = held.select("sample_id", "text")
    a = model.detect(texts, "text", ["sample_id"], "a")
    b = model.detect(texts, "text", ["sample_id"], "b", broadcast_limit=0)
    both = a.join(b, "sample_id")
    assert both.count() == texts.count()
    assert both.where(F.col("a") != F.col("b")).count() == 0
