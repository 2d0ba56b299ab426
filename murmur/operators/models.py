"""Loading small model tables (stop words, lexicons, modifiers) into expressions.

A model table that is proven small is turned into literals inside the projection that
uses it, so scoring a post is a pure map-side expression: no join, no shuffle, and the
post rows never move. The proof is the collection itself: at most ``limit + 1`` rows are
read, and a table that yields more is not embedded; callers then switch to a join-based
path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Largest model table embedded as literals. Stop-word lists and sentiment lexicons are
# a few hundred to some ten thousand entries; a larger table is joined.
MAX_LITERAL_ROWS = 10_000


class ModelTooLarge(ValueError):
    """Raised when a model table exceeds the bound for literal embedding."""


def collect_bounded(df: DataFrame, what: str, limit: int = MAX_LITERAL_ROWS) -> list:
    """Collect a small table after checking that it holds at most ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ModelTooLarge(f"{what} has more than {limit} rows; use the join-based path")
    return rows


def collect_if_small(df: DataFrame, limit: int = MAX_LITERAL_ROWS) -> list | None:
    """The rows of ``df`` when it has at most ``limit`` of them, else ``None``; one job
    that reads at most ``limit + 1`` rows."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None
