"""What the trained models tell apart."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from murmur.llm import neighbour_quality, personal_data


def word(draw):
    return "".join(draw.choices("abcdeilmnorstu", k=draw.randint(3, 9)))


def test_written_out_addresses_are_found(spark):
    # Made-up addresses in made-up sentences.
    draw = random.Random(2)

    def sentence(address):
        return f"{' '.join(word(draw) for _ in range(6))} {address} {' '.join(word(draw) for _ in range(6))}"

    plain = [sentence(f"{word(draw)}.{word(draw)}@{word(draw)}.example.{draw.choice(['com', 'org'])}") for _ in range(1500)]
    tagger = personal_data.train(spark.createDataFrame([(x,) for x in plain], "text string"))
    for at, dot in ((" (at) ", " (dot) "), (" [at] ", " [dot] "), (" at ", " dot ")):
        addresses = [f"{word(draw)}.{word(draw)}{at}{word(draw)}{dot}org" for _ in range(60)]
        texts = [sentence(x) for x in addresses]
        found = personal_data.text_spans(texts, tagger)[1]
        assert sum([t[a:b] for _, a, b in s] == [x] for t, s, x in zip(texts, found, addresses)) >= 45
    quiet = [sentence(x) for x in ("we met at home", "a dot on the map", "look (at) this", "at noon dot")]
    assert not any(personal_data.text_spans(quiet, tagger)[1])


def test_votes_are_those_of_the_nearest_by_cosine():
    draw = np.random.default_rng(1)
    vectors, examples = (neighbour_quality.unit(draw.standard_normal((n, 9))) for n in (40, 300))
    labels = draw.integers(0, 2, 300)
    for row, score in zip(vectors, neighbour_quality.vote(vectors, examples, labels, 7)):
        near = sorted(((float(row @ x), int(y)) for x, y in zip(examples, labels)), reverse=True)[:7]
        assert abs(score - sum(c for c, y in near if y) / sum(c for c, _ in near)) < 1e-6


def test_spam_in_good_sentences_is_told_from_prose(spark):
    """Both kinds have the same word lengths, capitals and punctuation; only the words differ."""
    draw = random.Random(3)
    kinds = [[word(draw) for _ in range(300)] for _ in range(2)]
    kinds[0] = ["".join(draw.sample(w, len(w))) for w in kinds[1]]

    def text(good):
        return " ".join(" ".join(draw.choices(kinds[good], k=9)).capitalize() + "." for _ in range(12))

    docs = spark.createDataFrame([(k, text(k % 2)) for k in range(400)], "doc_id long, text string")
    scored = neighbour_quality.score_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")))
    held = scored.where("held_out").collect()
    assert len(held) > 80 and sum(r.predicted == r.doc_id % 2 for r in held) >= 0.95 * len(held)
