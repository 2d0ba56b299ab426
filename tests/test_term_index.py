"""Long term lists match posts as short ones do."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from murmur.operators import term_index
from murmur.operators.trends import track_filter


def test_many_terms_match_like_a_few(spark, tables_dir, monkeypatch):
    posts = spark.read.parquet(f"{tables_dir}/posts.parquet").select("id", "text")
    draw = random.Random(4)
    words = [w for r in posts.where("text IS NOT NULL").limit(300).collect() for w in r.text.split()]
    names = [" ".join(draw.sample(words, draw.choice([1, 1, 2, 3]))) for _ in range(200)] + ["#The", "@the the", "#", "a #", "", " ", " the\n"]
    terms = term_index.distinct_terms(spark.createDataFrame([(x,) for x in [*names, None]], "term string"))
    few = [r.term for r in terms.collect()]
    assert "the the" in few and not {"", "#", "a "} & set(few)
    want = track_filter(posts, few).select("id", F.explode("terms").alias("term"))
    for limit in (term_index.MAX_BROADCAST_TERMS, 0):
        monkeypatch.setattr(term_index, "MAX_BROADCAST_TERMS", limit)
        got = term_index.match_terms(posts, terms)
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 < got.count()


def test_a_hundred_thousand_terms(spark, tables_dir):
    posts = spark.read.parquet(f"{tables_dir}/posts.parquet").select("id", "text")
    many = spark.range(100_000).select(F.concat(F.lit("the unseen"), "id").alias("term")).union(spark.createDataFrame([("the",)], "term string"))
    got = term_index.match_terms(posts, many)
    assert got.count() == track_filter(posts, ["the"]).count() > 0
