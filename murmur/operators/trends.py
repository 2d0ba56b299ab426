"""Trend ranking, track lists, and tagging or tracking posts by the tracked terms.

A trend snapshot is a ranked list ``trends: array<struct<name, url, query, tweet_volume>>``.
Ranking keeps everything inside the row: the list is sorted as an array and sliced, so a
snapshot never leaves its partition. Only the de-duplication of snapshots stored twice
shuffles, on ``snapshot_id``, over a table that is small next to the posts.

The terms used to tag or track posts are at most ``n + 1`` strings (the top ``n`` trends
and the keyword). They are taken to the driver as parameters, bounded by ``n``, and
evaluated against every post as literal expressions: tagging and tracking are narrow
projections with no join and no shuffle of posts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import strip_edge_punctuation, tokenize

DEFAULT_TOP_N = 3
WORLDWIDE_WOEID = 1


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per ``snapshot_id``; copies stored twice count once."""
    return snapshots.dropDuplicates(["snapshot_id"])


def fill_volumes(trends: Column) -> Column:
    """The trend list with NULL volumes replaced by 0."""
    return F.transform(
        trends,
        lambda t: t.withField("tweet_volume", F.coalesce(t["tweet_volume"], F.lit(0).cast("bigint"))),
    )


def ranked_trends(trends: Column, n: int) -> Column:
    """The ``n`` highest-volume entries (NULL volume = 0), highest first, ties to the later
    list position; as ``array<struct<tweet_volume, pos, name>>``."""
    keyed = F.transform(
        trends,
        lambda t, i: F.struct(
            F.coalesce(t["tweet_volume"], F.lit(0).cast("bigint")).alias("tweet_volume"),
            i.alias("pos"),
            t["name"].alias("name"),
        ),
    )
    return F.slice(F.sort_array(keyed, asc=False), 1, n)


def top_topics(snapshots: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """One row per snapshot and rank 1..min(n, list length):
    ``snapshot_id, rank, name, tweet_volume``."""
    top = distinct_snapshots(snapshots).select(
        "snapshot_id", F.posexplode(ranked_trends(F.col("trends"), n)).alias("i", "t")
    )
    return top.select(
        "snapshot_id",
        (F.col("i") + 1).cast("int").alias("rank"),
        F.col("t.name").alias("name"),
        F.col("t.tweet_volume").alias("tweet_volume"),
    )


def build_track_list(snapshots: DataFrame, keyword: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per snapshot: the top ``n`` trends (priority 1..m) and then the keyword (priority
    m + 1). Columns ``snapshot_id, priority, term, tweet_volume, is_keyword``."""
    entries = F.concat(
        F.transform(
            ranked_trends(F.col("trends"), n),
            lambda t: F.struct(
                t["name"].alias("term"), t["tweet_volume"].alias("tweet_volume"), F.lit(False).alias("is_keyword")
            ),
        ),
        F.array(
            F.struct(
                F.lit(keyword).alias("term"),
                F.lit(None).cast("bigint").alias("tweet_volume"),
                F.lit(True).alias("is_keyword"),
            )
        ),
    )
    rows = distinct_snapshots(snapshots).select("snapshot_id", F.posexplode(entries).alias("i", "e"))
    return rows.select(
        "snapshot_id",
        (F.col("i") + 1).cast("int").alias("priority"),
        F.col("e.term").alias("term"),
        F.col("e.tweet_volume").alias("tweet_volume"),
        F.col("e.is_keyword").alias("is_keyword"),
    )


def with_filled_volumes(snapshots: DataFrame) -> DataFrame:
    """Snapshots as stored, with NULL trend volumes replaced by 0."""
    return distinct_snapshots(snapshots).withColumn("trends", fill_volumes(F.col("trends")))


def default_snapshot(snapshots: DataFrame, woeid: int = WORLDWIDE_WOEID) -> DataFrame:
    """The latest snapshot of a place (largest ``as_of``, ties to the larger id)."""
    return (
        snapshots.where(F.col("location.woeid") == woeid)
        .orderBy(F.col("as_of").desc(), F.col("snapshot_id").desc())
        .limit(1)
    )


def read_keyword(keywords: DataFrame, keyword_id: int = 1) -> str:
    """Content of one keyword file, byte for byte (trailing newline and spaces kept)."""
    row = keywords.where(F.col("keyword_id") == keyword_id).select("content").limit(1).collect()
    if not row:
        raise ValueError(f"no keyword with keyword_id {keyword_id}")
    return row[0].content


@dataclass(frozen=True)
class TrackTerms:
    """The tracked terms: top trend names by rank (1 first) and the keyword."""

    trends: tuple[str, ...]
    keyword: str

    @property
    def ordered(self) -> list[str]:
        """All terms in priority order: trends by rank, then the keyword."""
        return [*self.trends, self.keyword]


def current_terms(snapshots: DataFrame, keyword: str, n: int = DEFAULT_TOP_N) -> TrackTerms:
    """Top ``n`` trend names of the default snapshot plus the keyword.

    At most ``n`` names reach the driver: the ranking runs on the executors and only the
    sliced list is collected.
    """
    row = default_snapshot(snapshots).select(ranked_trends(F.col("trends"), n).alias("top")).collect()
    names = tuple(t["name"] for t in row[0].top) if row and row[0].top is not None else ()
    return TrackTerms(names, keyword)


def track_terms(keywords: DataFrame, trends: tuple[str, ...]) -> DataFrame:
    """For each keyword file: priorities 1..m hold the trend names, m + 1 its content."""
    names = [F.lit(t) for t in trends]
    terms = F.concat(F.array(*names).cast("array<string>"), F.array(F.col("content")))
    return keywords.select("keyword_id", F.posexplode(terms).alias("i", "term")).select(
        "keyword_id", (F.col("i") + 1).cast("int").alias("priority"), "term"
    )


def tag_topic(text: Column | str, terms: TrackTerms) -> Column:
    """The keyword when it occurs in the text (case-sensitive substring); else the matching
    trend with the largest rank number; else NULL."""
    t = F.col(text) if isinstance(text, str) else text
    out = F.when(t.contains(terms.keyword), F.lit(terms.keyword))
    for name in reversed(terms.trends):
        out = out.when(t.contains(name), F.lit(name))
    return out


def _term_words(term: str) -> list[str]:
    words = []
    for w in term.split():
        if w[:1] in ("#", "@"):
            w = w[1:]
        words.append(w.lower())
    return words


def track_tokens(text: Column | str) -> Column:
    """Distinct tracking tokens of a text: white-space split, edge ASCII punctuation
    (including a leading ``#`` or ``@``) removed, lower-cased."""
    return F.array_distinct(
        F.transform(tokenize(text), lambda t: F.lower(strip_edge_punctuation(t)))
    )


def matched_terms(tokens: Column, terms: list[str]) -> Column:
    """The terms (in the given order, duplicates kept) all of whose words occur among
    ``tokens``. A term with no words or an empty word matches nothing."""
    hits = []
    for term in terms:
        words = _term_words(term)
        if not words or any(w == "" for w in words):
            continue
        cond = F.lit(True)
        for w in words:
            cond = cond & F.array_contains(tokens, F.lit(w))
        hits.append(F.when(cond, F.lit(term)))
    if not hits:
        return F.array().cast("array<string>")
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def track_filter(posts: DataFrame, terms: list[str], text: str = "text") -> DataFrame:
    """Posts matching at least one tracked term, with column ``terms`` listing the matches
    in priority order. Case is ignored; each word of a term must equal a whole token."""
    tok = "__track_tokens"
    staged = posts.withColumn(tok, track_tokens(text))
    return (
        staged.withColumn("terms", matched_terms(F.col(tok), terms))
        .where(F.size("terms") > 0)
        .drop(tok)
    )

