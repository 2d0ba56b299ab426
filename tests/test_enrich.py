"""Enriched records: row counts kept, JSON documents parse back to the same values."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from murmur.operators import enrich as E
from murmur.operators.cleaning import StopWords
from murmur.operators.language import LanguageModel, training_split
from murmur.operators.sentiment import SentimentModel
from murmur.plans import context, post_jobs
from murmur.sources import tables


@pytest.fixture(scope="module")
def enriched(spark, tables_dir):
    return post_jobs.enrich_posts(spark, tables_dir).cache()


def test_enrichment_keeps_rows_and_columns(spark, tables_dir, enriched):
    assert enriched.columns == E.ENRICHED_COLUMNS
    assert enriched.count() == tables.posts(spark, tables_dir).count()


def test_json_documents_parse_back(spark, enriched):
    parsed = F.from_json(E.json_documents(enriched), enriched.schema, {"timestampFormat": E.ISO_TIMESTAMP})
    original = F.struct(*[F.col(f"`{c}`") for c in enriched.columns])
    mismatched = enriched.select(original.alias("a"), parsed.alias("b")).where(~F.equal_null("a", "b"))
    assert mismatched.count() == 0


def test_json_leaves_out_nulls(spark, enriched):
    docs = enriched.where(F.col("topic").isNull()).select(E.json_documents(enriched).alias("j")).limit(20).collect()
    assert docs
    for d in docs:
        assert "topic" not in json.loads(d.j)


def test_bulk_export_pairs(spark, tables_dir):
    pairs = post_jobs.bulk_export(spark, tables_dir)
    rows = pairs.limit(50).collect()
    for r in rows:
        action = json.loads(r.action)
        doc = json.loads(r.document)
        if r.id is None:
            assert action == {"index": {"_index": "main_index"}}
        else:
            assert action == {"index": {"_index": "main_index", "_id": str(r.id)}}
            assert doc["id"] == r.id
        assert "\n" not in r.document


def test_flat_posts(spark, tables_dir):
    ctx = context.enrich_context(spark, tables_dir)
    train, _ = training_split(tables.lang_samples(spark, tables_dir))
    model = LanguageModel.fit(train)
    flat = E.flat_posts(tables.posts(spark, tables_dir), ctx, model)
    assert flat.columns == E.FLAT_COLUMNS
    assert flat.count() == tables.posts(spark, tables_dir).count()
    langs = {r.lang for r in flat.select("lang").distinct().collect()}
    assert langs <= set(model.languages) | {"unknown"}


def test_sink_write_count(spark, tables_dir):
    assert post_jobs.sink_write_count(spark, tables_dir).first().written == tables.posts(spark, tables_dir).count()


def test_long_model_tables_are_joined_with_the_same_result(spark, small_tables):
    ctx = context.enrich_context(spark, small_tables)
    joined = E.EnrichContext(
        terms=ctx.terms,
        sentiment=SentimentModel.from_tables(tables.lexicon(spark, small_tables), tables.modifiers(spark, small_tables), limit=1),
        stop_words=StopWords.from_table(tables.stop_words(spark, small_tables), limit=1),
    )
    posts = tables.posts(spark, small_tables)
    got, want = (sorted(map(str, E.enrich_posts(posts, c).collect())) for c in (joined, ctx))
    assert got == want
