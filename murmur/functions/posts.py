"""Small per-post expressions: device class, retweet test, whole text, hashtags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device classes, tested in this order as case-sensitive substrings of the client field.
DEVICES = ["Android", "iPhone", "iPad", "Web App"]
UNKNOWN_DEVICE = "Unknown"

RETWEET_PREFIX = "RT @"

HASHTAG_PATTERN = r"#([\p{L}\p{Nd}_]+)"
MENTION_PATTERN = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def device_class(source: Column | str) -> Column:
    """First listed device name found in the client string, else ``Unknown``; NULL stays NULL."""
    s = _col(source)
    out = F.when(s.isNull(), F.lit(None).cast("string"))
    for name in DEVICES:
        out = out.when(s.contains(name), F.lit(name))
    return out.otherwise(F.lit(UNKNOWN_DEVICE))


def is_retweet(text: Column | str) -> Column:
    """True when the text starts with ``RT @`` (case-sensitive, nothing trimmed)."""
    return _col(text).startswith(RETWEET_PREFIX)


def full_text(extended_text: Column | str, text: Column | str) -> Column:
    """The extended text when present, else the text."""
    return F.coalesce(_col(extended_text), _col(text))


def spelled_hashtags(text: Column | str) -> Column:
    """The hashtags of a text as written, without ``#``: maximal runs of letters, digits and
    ``_`` after it that hold at least one letter."""
    tags = F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), 1)
    return F.filter(tags, lambda t: t.rlike(r"\p{L}"))


def hashtags(text: Column | str) -> Column:
    """Distinct lower-cased hashtags of a text."""
    return F.array_distinct(F.transform(spelled_hashtags(text), lambda t: F.lower(t)))


def mentions(text: Column | str) -> Column:
    """Distinct lower-cased handles mentioned in a text: the ASCII letters, digits and ``_``
    after an ``@`` that does not itself follow one of them."""
    handles = F.regexp_extract_all(_col(text), F.lit(MENTION_PATTERN), 1)
    return F.array_distinct(F.transform(handles, lambda t: F.lower(t)))
