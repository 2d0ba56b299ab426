"""Sentiment scores against a plain-Python implementation of the same rules."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from murmur.operators.sentiment import SentimentModel, sentiment_label, with_polarity, with_valence
from murmur.sources import tables
from tests.conftest import column_values

# Unicode white space as Java's (?U)\s understands it.
WHITE = "\t\n\x0b\x0c\r \x85\xa0                　"
TOKEN = re.compile(f"[^{re.escape(WHITE)}]+")
EDGE = re.compile(r"^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$")


def stripped(text):
    return [t for t in (EDGE.sub("", x) for x in TOKEN.findall(text)) if t]


def polarity(text, m: SentimentModel):
    if text is None:
        return None
    toks = [t.lower() for t in stripped(text)]
    total, n = Decimal(0), 0
    for i, t in enumerate(toks):
        if t not in m.polarity:
            continue
        f = Decimal(1)
        if i > 0:
            prev = toks[i - 1]
            if prev in m.intensity:
                f = Decimal(m.intensity[prev])
            elif prev in m.negators:
                f = Decimal("-0.5")
        total += Decimal(m.polarity[t]) * f
        n += 1
    if n == 0:
        return 0.0
    return max(-1.0, min(1.0, float(total / n)))


def grow(v, x):
    return v + x if v > 0 else v - x if v < 0 else v


def half_up(x: Decimal, places: int) -> float:
    return float(x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def valence(text, m: SentimentModel):
    if text is None:
        return None
    orig = stripped(text)
    toks = [t.lower() for t in orig]
    if not toks:
        return (0.0, 0.0, 0.0, 0.0)

    def caps(t):
        return t.upper() == t and t.lower() != t

    cap_diff = any(not caps(t) for t in orig)
    but = toks.index("but") if "but" in toks else None
    scores = []
    for i, t in enumerate(toks):
        if t not in m.valence:
            scores.append(Decimal(0))
            continue
        v = Decimal(m.valence[t])
        if caps(orig[i]) and cap_diff:
            v = grow(v, Decimal("0.733"))
        for j, decay in zip((1, 2, 3), ("1", "0.95", "0.9")):
            if i - j >= 0 and toks[i - j] in m.boost:
                v = grow(v, Decimal(m.boost[toks[i - j]]) * Decimal(decay))
        for j in (1, 2, 3):
            if i - j >= 0 and toks[i - j] in m.negators:
                v = v * Decimal("-0.74")
        if but is not None and i < but:
            v = v * Decimal("0.5")
        elif but is not None and i > but:
            v = v * Decimal("1.5")
        scores.append(v)
    s = sum(scores, Decimal(0))
    s = grow(s, Decimal("0.292") * min(text.count("!"), 4))
    sd = float(s)
    compound = half_up(Decimal(sd / math.sqrt(sd * sd + 15)), 4)
    p = sum((v + 1 for v in scores if v > 0), Decimal(0))
    n = sum((1 - v for v in scores if v < 0), Decimal(0))
    u = Decimal(sum(1 for v in scores if v == 0))
    whole = p + n + u
    return (half_up(p / whole, 3), half_up(u / whole, 3), half_up(n / whole, 3), compound)


@pytest.fixture(scope="module")
def model(spark, tables_dir):
    return SentimentModel.from_tables(tables.lexicon(spark, tables_dir), tables.modifiers(spark, tables_dir))


def _posts(spark, folder):
    return tables.posts(spark, folder).select("id", "text")


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables"])
def test_polarity_matches_plain_python_rules(spark, model, request, which):
    folder = request.getfixturevalue(which)
    rows = with_polarity(_posts(spark, folder), "text", model).collect()
    assert rows
    for r in rows:
        want = polarity(r.text, model)
        if want is None:
            assert r.polarity is None
        else:
            assert r.polarity == pytest.approx(want, abs=1e-12), r.text


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables"])
def test_valence_matches_plain_python_rules(spark, model, request, which):
    folder = request.getfixturevalue(which)
    rows = with_valence(_posts(spark, folder), "text", model, "s").collect()
    bad = []
    for r in rows:
        want = valence(r.text, model)
        got = None if r.s is None else (r.s.pos, r.s.neu, r.s.neg, r.s.compound)
        if want is None or got is None:
            if want != got:
                bad.append((r.text, got, want))
            continue
        if any(abs(a - b) > 1e-9 for a, b in zip(got, want)):
            bad.append((r.text, got, want))
    assert not bad, bad[:3]


def test_valence_ranges(spark, model, tables_dir):
    from pyspark.sql import functions as F

    scored = with_valence(_posts(spark, tables_dir), "text", model, "s").where(
        F.col("s").isNotNull() & (F.col("s.pos") + F.col("s.neu") + F.col("s.neg") > 0)
    )
    out = scored.select(
        F.min("s.compound").alias("lo"), F.max("s.compound").alias("hi"),
        F.max(F.abs(F.col("s.pos") + F.col("s.neu") + F.col("s.neg") - 1)).alias("drift"),
    ).first()
    assert -1 <= out.lo <= out.hi <= 1
    assert out.drift <= 0.0021


def test_labels(spark):
    out = column_values(spark, [0.001, 0.0, -0.001, None], sentiment_label, "double")
    assert out == ["positive", "neutral", "negative", None]


def test_polarity_examples(spark, model):
    texts = ["", None, "good", "not good", "very good", "zzz"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = [r.polarity for r in with_polarity(df, "text", model).orderBy("id").collect()]
    assert got == [pytest.approx(polarity(t, model)) if t is not None else None for t in texts]


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables"])
def test_join_scoring_matches_literal_scoring(spark, request, which):
    """Lexicons over the literal bound are scored with joins, with identical results."""
    from pyspark.sql import functions as F

    folder = request.getfixturevalue(which)
    lex, mods = tables.lexicon(spark, folder), tables.modifiers(spark, folder)
    literal = SentimentModel.from_tables(lex, mods)
    joined = SentimentModel.from_tables(lex, mods, limit=1)
    assert literal.tables is None and joined.tables is not None
    posts = _posts(spark, folder).withColumn("k", F.monotonically_increasing_id()).cache()
    a = with_valence(with_polarity(posts, "text", literal, "pa"), "text", literal, "va")
    b = with_valence(with_polarity(posts, "text", joined, "pb"), "text", joined, "vb")
    both = a.join(b.select("k", "pb", "vb"), "k")
    assert both.count() == posts.count()
    assert both.where(~F.equal_null("pa", "pb") | ~F.equal_null("va", "vb")).count() == 0
    posts.unpersist()


def test_scores_match_rules_on_random_texts(spark, model, tables_dir):
    """Made-up texts dense in negators, boosters, capitals, 'but' and '!', scored by the
    literal and the join paths."""
    import random

    rng = random.Random(11)
    words = sorted(model.valence)[:60] + sorted(model.polarity)[:40]
    mods = sorted(model.boost) + sorted(model.intensity) + sorted(model.negators)
    extra = ["but", "BUT", "the", "zzz", "!", "!!!", "x!", "GOOD", "Good", "(nice)", "not,", "don’t"]
    texts = []
    for _ in range(500):
        k = rng.randint(0, 12)
        toks = [rng.choice(words + mods * 2 + extra) for _ in range(k)]
        toks = [t.upper() if rng.random() < 0.15 else t for t in toks]
        texts.append(" ".join(toks) + rng.choice(["", "!", "!!!!!!", " ."]))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    joined = SentimentModel.from_tables(tables.lexicon(spark, tables_dir), tables.modifiers(spark, tables_dir), limit=1)
    for scorer in (model, joined):
        rows = with_valence(with_polarity(df, "text", scorer), "text", scorer, "s").orderBy("i").collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert r.polarity == pytest.approx(polarity(r.text, model), abs=1e-12), r.text
            want = valence(r.text, model)
            got = (r.s.pos, r.s.neu, r.s.neg, r.s.compound)
            assert all(abs(a - b) <= 1e-9 for a, b in zip(got, want)), (r.text, got, want)


def test_polarity_does_not_depend_on_the_size_of_the_lexicon(spark):
    modifiers = spark.createDataFrame([], "word string, negates boolean, boost decimal(6,3), intensity decimal(6,3)")
    words = spark.range(5000).selectExpr("concat('word', id) word", "cast(1 as decimal(6,3)) valence", "cast(id / 5000 as decimal(6,3)) polarity")
    posts = spark.createDataFrame([("word0 word2500 other",), ("word4000",), ("",), (None,)], "text string")
    for lexicon, want in ((words, [0.25, 0.8, 0.0, None]), (words.limit(0), [0.0, 0.0, 0.0, None])):
        model = SentimentModel.from_tables(lexicon, modifiers)
        assert model.tables is None
        assert [r.polarity for r in with_polarity(posts, "text", model).collect()] == want
