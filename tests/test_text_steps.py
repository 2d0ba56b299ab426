"""Cleaning steps on hand-written cases, including NULL and the empty string."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from murmur.functions import text as T
from tests.conftest import column_values

STOP = ["the", "is", "die", "a"]

CASES = [
    (T.mask_urls, "go https://t.co/x now", "go website  now"),
    (T.mask_urls, "mail bob@site.com now", "mail website now"),
    (T.mask_urls, "ok.see you", "website you"),
    (T.mask_urls, "site.nl", "site.nl"),
    (T.mask_urls, "see www.x.org/a\tand", "see website \tand"),
    (T.mask_urls, "xhttp://a b", "xwebsite  b"),
    (T.mask_emails, "hi @bob bye", "hi  email bye"),
    (T.mask_emails, "a@b", " email "),
    (T.strip_html, "<b>x</b> y", "x y"),
    (T.strip_html, "1 < 2 > 0", "1  0"),
    (T.strip_html, "<a\nb>", "<a\nb>"),
    (T.strip_parentheses, "a (b (c) d) e", "a  d) e"),
    (T.strip_parentheses, "a (b\nc) d (e", "a  d (e"),
    (T.drop_numeric_tokens, "top 10 covid19  news", "top news"),
    (T.drop_numeric_tokens, " \t ", ""),
    (T.drop_numeric_tokens, "a ٣b c", "a c"),
    (T.strip_special, "it’s #ok_now… é", "its oknow… é"),
    (T.collapse_repeats, "go go Go go", "go Go go"),
    (T.collapse_repeats, "a a ab ab b", "a ab b"),
    (T.collapse_repeats, "  x  x\ty ", "x y"),
    (T.collapse_spaces, "  a \t b ", " a b "),
    (T.collapse_spaces, "a b c", "a b c"),
    (T.strip_punctuation, "it’s $ok!", "it’s ok"),
    (T.mask_phones, "call (555) 010-0199 now", "call  phone number  now"),
    (T.mask_phones, "no 12-34 here", "no 12-34 here"),
    (T.letters_only, "Ab_c9é", " b_c  "),
    (T.letters_only, "a🚀b", "a b"),
]


@pytest.mark.parametrize("fn,text,expected", CASES)
def test_step_examples(spark, fn, text, expected):
    assert column_values(spark, [text], fn) == [expected]


@pytest.mark.parametrize("fn", sorted({c[0] for c in CASES}, key=lambda f: f.__name__))
def test_null_stays_null_and_empty_stays_empty(spark, fn):
    out = column_values(spark, [None, ""], fn)
    assert out[0] is None
    assert out[1] == ""


def test_tokenize(spark):
    out = column_values(spark, [" a  b ", "", " \n ", None, "x y"], T.tokenize)
    assert out == [["a", "b"], [], [], None, ["x", "y"]]


def test_drop_stopwords_is_case_sensitive(spark):
    out = column_values(spark, ["The cat the die war cat", None, "the"], lambda c: T.drop_stopwords(c, STOP))
    assert out == ["The cat war cat", None, ""]


def test_text_length_counts_code_points(spark):
    assert column_values(spark, ["é🚀", "", None, "❤️"], T.text_length) == [2, 0, None, 2]


CLEAN_CASES = [
    (
        "RT @amy: The <b>launch</b> is great great!! (really) 24h https://t.co/x #Space",
        "RT email The launch great website Space",
    ),
    ("cat the cat", "cat cat"),
    ("fish &amp; chips", "fish amp chips"),
    ("", ""),
    (None, None),
]


@pytest.mark.parametrize("text,expected", CLEAN_CASES)
def test_clean_text_examples(spark, text, expected):
    assert column_values(spark, [text], lambda c: T.clean_text(c, STOP)) == [expected]
    assert column_values(spark, [text], lambda c: T.clean_text_stepwise(c, STOP)) == [expected]


def test_clean_text_matches_stepwise_chain_on_posts(spark, tables_dir, odd_tables):
    """The fused cleaning equals the literal ten-step chain on every post text."""
    from murmur.operators.cleaning import StopWords
    from murmur.sources import tables

    for folder in (tables_dir, odd_tables):
        words = StopWords.from_table(tables.stop_words(spark, folder)).words
        posts = tables.posts(spark, folder).select("text")
        diff = posts.where(
            ~F.equal_null(T.clean_text("text", words), T.clean_text_stepwise("text", words))
        )
        assert diff.count() == 0


def test_join_path_for_long_stop_lists_matches_literal_path(spark, tables_dir, odd_tables):
    """Stop lists too long to embed are applied with a join; results are the same."""
    from murmur.operators.cleaning import StopWords, with_clean_text, with_dropped_stopwords
    from murmur.sources import tables

    for folder in (tables_dir, odd_tables):
        words = tables.stop_words(spark, folder)
        posts = tables.posts(spark, folder).select("id", "text").withColumn("k", F.monotonically_increasing_id())
        posts = posts.cache()
        for fn in (with_clean_text, with_dropped_stopwords):
            literal = fn(posts, "text", StopWords.from_table(words), "a")
            joined = fn(posts, "text", StopWords.from_table(words, limit=1), "b")
            both = literal.join(joined.select("k", "b"), "k")
            assert both.count() == posts.count()
            assert both.where(~F.equal_null("a", "b")).count() == 0
        posts.unpersist()


def _random_texts(n: int, seed: int) -> list[str]:
    """Made-up texts dense in the characters the cleaning steps react to."""
    import random

    rng = random.Random(seed)
    pieces = [
        "go", "Go", "the", "The", "a", "cat", "cat", "RT", "@amy:", "amy@site.com", "bob@x", "www.x.org",
        "https://t.co/x", "http://a.b", "ok.see", "site.nl", "x.com/y", "<b>", "</b>", "<a", "b>", "(aside)",
        "(open", "close)", "24h", "top10", "٣x", "it’s", "#tag_1", "$5", "!!", "...", "é", "🚀", "❤️",
        "&amp;", "555-010-0199", "(555)", "010-0199", "\t", "\n", "  ", " ", " ", "",
    ]
    out = []
    for _ in range(n):
        k = rng.randint(0, 14)
        seps = [" ", " ", " ", "", "\t", "\n", "  "]
        out.append("".join(rng.choice(pieces) + rng.choice(seps) for _ in range(k)))
    return out


def test_fused_cleaning_equals_stepwise_on_random_texts(spark):
    texts = _random_texts(600, 7) + [None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    diff = df.where(~F.equal_null(T.clean_text("x", STOP), T.clean_text_stepwise("x", STOP)))
    assert diff.count() == 0, diff.limit(3).collect()
