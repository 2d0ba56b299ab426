"""Text-cleaning steps as Spark column expressions.

Every step maps a string column to a string column (``tokenize`` gives an array) and keeps
NULL as NULL. They are built from ``regexp_replace``, ``translate`` and array higher-order
functions, so a cleaning job is one projection evaluated in the JVM: no shuffle and no
Python worker, whatever the size of the table.

Patterns use Java regular expressions. ``(?U)`` makes ``\\s``/``\\S`` mean Unicode white
space (tabs, line breaks, no-break spaces, ...). ``\\p{Punct}`` without that flag is the
32 ASCII punctuation marks.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Domain suffixes that mark a dotted token as a web address (as the cleaning rules list
# them; "nel" is part of the list as given, "nl" is not).
URL_SUFFIXES = "net com org info edu gov uk de ca jp fr au us ru ch it nel se no es mil".split()

# The 32 ASCII punctuation marks.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Right single quotation mark, removed together with the ASCII marks by strip_special.
RIGHT_SINGLE_QUOTE = "’"

URL_PATTERN = (
    r"(?U)(?:https?://|www\.)\S+"
    r"|(?<!\S)\S+\.(?:" + "|".join(URL_SUFFIXES) + r")\S*\s?"
)
AT_TOKEN_PATTERN = r"(?U)(?<!\S)\S*@\S*\s?"
TAG_PATTERN = r"<[^>\n]*>"
PAREN_PATTERN = r"\([^)]*\)"
DIGIT_PATTERN = r"\p{Nd}"
SPACES_PATTERN = r"(?U)\s+"
TOKEN_PATTERN = r"(?U)\S+"
PHONE_PATTERN = r"\(?\p{Nd}{3}\P{Nd}{0,3}\p{Nd}{3}\P{Nd}{0,3}\p{Nd}{4}"
NON_LETTER_PATTERN = r"[^a-z_]"
# A token (at a token boundary) followed by one or more copies of itself, in text whose
# tokens are joined by single spaces; replaced by the token once.
REPEAT_PATTERN = r"(?<![^ ])([^ ]+)(?: \1(?![^ ]))++"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_urls(c: Column | str) -> Column:
    """Replace links, ``www.`` addresses and dotted domain-like tokens with ``"website "``."""
    return F.regexp_replace(_col(c), URL_PATTERN, "website ")


def mask_emails(c: Column | str) -> Column:
    """Replace every token holding an ``@`` (addresses and mentions) with ``" email "``."""
    return F.regexp_replace(_col(c), AT_TOKEN_PATTERN, " email ")


def strip_html(c: Column | str) -> Column:
    """Delete each ``<...>`` tag that does not span a line feed; entities stay."""
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


def strip_parentheses(c: Column | str) -> Column:
    """Delete from each ``(`` to the first ``)`` after it; nesting is ignored."""
    return F.regexp_replace(_col(c), PAREN_PATTERN, "")


def tokenize(c: Column | str) -> Column:
    """Split text into maximal runs of non-white-space characters."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def _join(tokens: Column) -> Column:
    return F.array_join(tokens, " ")


def _no_digit(t: Column) -> Column:
    return ~t.rlike(DIGIT_PATTERN)


def drop_numeric_tokens(c: Column | str) -> Column:
    """Drop tokens containing a decimal digit of any script; rejoin with single spaces."""
    return _join(F.filter(tokenize(c), _no_digit))


def strip_special(c: Column | str) -> Column:
    """Delete the ASCII punctuation marks and the right single quote."""
    return F.translate(_col(c), ASCII_PUNCTUATION + RIGHT_SINGLE_QUOTE, "")


def strip_punctuation(c: Column | str) -> Column:
    """Delete the 32 ASCII punctuation marks; other punctuation stays."""
    return F.translate(_col(c), ASCII_PUNCTUATION, "")


def collapse_joined(joined: Column) -> Column:
    """Collapse runs of equal adjacent tokens in single-space-joined text."""
    return F.regexp_replace(joined, REPEAT_PATTERN, "$1")


def collapse_repeats(c: Column | str) -> Column:
    """Keep one token of each run of adjacent equal tokens (case-sensitive)."""
    return collapse_joined(_join(tokenize(c)))


def collapse_spaces(c: Column | str) -> Column:
    """Turn each run of white space into one space, without trimming the ends."""
    return F.regexp_replace(_col(c), SPACES_PATTERN, " ")


@lru_cache(maxsize=16)
def _literals(words: tuple[str, ...]) -> tuple[Column, ...]:
    return tuple(F.lit(w) for w in words)


def _not_listed(words: Iterable[str]):
    listed = tuple(sorted(set(words)))
    if not listed:
        return lambda t: F.lit(True)
    literals = _literals(listed)
    return lambda t: ~t.isin(*literals)


def drop_stopwords(c: Column | str, words: Iterable[str]) -> Column:
    """Drop tokens equal (case-sensitive) to a listed stop word; rejoin with single spaces.

    ``words`` is a bounded list; ``isin`` over a long literal list is planned as a hashed
    set (``INSET``), so each token costs one hash probe.
    """
    return _join(F.filter(tokenize(c), _not_listed(words)))


def mask_phones(c: Column | str) -> Column:
    """Replace 3-3-4 digit phone numbers with ``" phone number "``; other text is kept."""
    return F.regexp_replace(_col(c), PHONE_PATTERN, " phone number ")


def letters_only(c: Column | str) -> Column:
    """Replace every code point other than ``a``-``z`` and ``_`` with a space."""
    return F.regexp_replace(_col(c), NON_LETTER_PATTERN, " ")


def text_length(c: Column | str) -> Column:
    """Number of Unicode code points."""
    return F.length(_col(c))


def clean_text(c: Column | str, stop_words: Iterable[str]) -> Column:
    """The full cleaning chain, in order: mask_urls, mask_emails, strip_html,
    strip_parentheses, drop_numeric_tokens, strip_special, collapse_repeats,
    collapse_spaces, strip_punctuation, drop_stopwords. Case is never changed.

    The four regex steps run on the string; the token steps share one tokenization:
    ``strip_special`` only deletes characters inside tokens, so applying it per token and
    dropping tokens it empties is the same as applying it to the joined string and
    re-splitting. After ``strip_special`` no ASCII punctuation is left and tokens are
    joined by single spaces, so ``collapse_spaces`` and ``strip_punctuation`` change
    nothing and are not evaluated.
    """
    masked = strip_parentheses(strip_html(mask_emails(mask_urls(c))))
    tokens = F.filter(tokenize(masked), _no_digit)
    tokens = F.filter(
        F.transform(tokens, lambda t: F.translate(t, ASCII_PUNCTUATION + RIGHT_SINGLE_QUOTE, "")),
        lambda t: t != "",
    )
    collapsed = F.split(collapse_joined(_join(tokens)), " ")
    return _join(F.filter(collapsed, _not_listed(stop_words)))


def clean_text_stepwise(c: Column | str, stop_words: Iterable[str]) -> Column:
    """``clean_text`` written as the literal chain of the ten steps (slower; for checks)."""
    out = mask_urls(c)
    out = mask_emails(out)
    out = strip_html(out)
    out = strip_parentheses(out)
    out = drop_numeric_tokens(out)
    out = strip_special(out)
    out = collapse_repeats(out)
    out = collapse_spaces(out)
    out = strip_punctuation(out)
    return drop_stopwords(out, stop_words)


def strip_edge_punctuation(t: Column) -> Column:
    """The token without leading and trailing ASCII punctuation (a character-set trim)."""
    return F.trim(t, F.lit(ASCII_PUNCTUATION))


def normalized_tokens(c: Column | str) -> Column:
    """Tokens for lexicon lookups: white-space split, edge ASCII punctuation stripped,
    lower-cased, empty tokens dropped."""
    return F.filter(
        F.transform(tokenize(c), lambda t: F.lower(strip_edge_punctuation(t))),
        lambda t: t != "",
    )


def stripped_tokens(c: Column | str) -> Column:
    """Like ``normalized_tokens`` but keeping case (needed to spot all-capital words)."""
    return F.filter(
        F.transform(tokenize(c), strip_edge_punctuation),
        lambda t: t != "",
    )
