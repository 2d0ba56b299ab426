"""Time parsing and formatting as column expressions.

Creation times arrive as text in the feed format ``EEE MMM dd HH:mm:ss Z yyyy`` (for
example ``Mon Mar 02 14:05:44 +0000 2026``), sometimes in other shapes. The parsers are
strict: a string is read only when the whole of it has one of the accepted forms, and
anything else is NULL. All parsing carries an explicit offset, so results do not depend on
the session time zone; formatting to text assumes a UTC session (see ``session.use_utc``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday abbreviations accepted at the head of the feed format.
WEEKDAYS = "Mon Tue Wed Thu Fri Sat Sun".split()

FEED_PATTERN = "MMM dd HH:mm:ss Z yyyy"
ZONED_PATTERN = "yyyy-MM-dd HH:mm:ss Z"
_WEEKDAY_HEAD = r"^(?:" + "|".join(WEEKDAYS) + ") "
_PLAIN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_ISO_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"

DAY_MICROS = 86_400_000_000

DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse(text: Column, pattern: str) -> Column:
    return F.try_to_timestamp(text, F.lit(pattern))


def parse_feed_time(c: Column | str) -> Column:
    """Strictly parse the full feed format (weekday required, not checked); offset applied."""
    s = _col(c)
    return F.when(s.rlike(_WEEKDAY_HEAD), _parse(F.substring(s, 5, 1 << 20), FEED_PATTERN))


def event_time(c: Column | str) -> Column:
    """The instant written in a creation-time string, or NULL.

    Accepted forms: the feed format (with or without its weekday), ``yyyy-MM-dd HH:mm:ss``
    read as UTC, and ``yyyy-MM-ddTHH:mm:ssZ``.
    """
    s = _col(c)
    return F.coalesce(
        parse_feed_time(s),
        _parse(s, FEED_PATTERN),
        F.when(s.rlike(_PLAIN), _parse(F.concat(s, F.lit(" +0000")), ZONED_PATTERN)),
        F.when(
            s.rlike(_ISO_Z),
            _parse(
                F.concat(F.substring(s, 1, 10), F.lit(" "), F.substring(s, 12, 8), F.lit(" +0000")),
                ZONED_PATTERN,
            ),
        ),
    )


def utc_text(ts: Column | str) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss+00:00`` (UTC session)."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss'+00:00'")


def local_time_text(c: Column | str, zone: str) -> Column:
    """Feed-format time shown as ``yyyy-MM-dd HH:mm:ss`` wall-clock time in ``zone``."""
    return F.date_format(F.from_utc_timestamp(parse_feed_time(c), zone), "yyyy-MM-dd HH:mm:ss")


def parse_local_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as a zone-less timestamp; NULL for any other form."""
    s = _col(c)
    return F.when(s.rlike(_PLAIN), s.try_cast("timestamp_ntz"))


def _as_of_lit(as_of: dt.datetime) -> Column:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    micros = round(as_of.timestamp() * 1_000_000)
    return F.lit(micros).cast("bigint")


def age_days(created: Column, as_of: dt.datetime = DEFAULT_AS_OF) -> Column:
    """Whole 24-hour periods from ``created`` to ``as_of``, rounded down (negative when
    ``created`` is later)."""
    diff = _as_of_lit(as_of) - F.unix_micros(created)
    return F.floor(diff / F.lit(DAY_MICROS)).cast("bigint")


def age_years(days: Column) -> Column:
    """Day count in years of 365 days, to one decimal, halves away from zero."""
    return F.round(days / F.lit(365.0), 1)
