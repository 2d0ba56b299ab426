"""Lexicon sentiment scoring: polarity, its label, and rule-based valence scores.

Both scorers read a post's tokens (white-space split, edge ASCII punctuation stripped,
lower-cased) against a lexicon table ``(word, valence, polarity)`` and a modifier table
``(word, negates, boost, intensity)``.

*Polarity* is the mean lexicon polarity of the listed tokens, each multiplied by the
intensity of an intensifier just before it, or by -0.5 after a negator, clamped to
[-1, 1].

*Valence* follows the rule-based scheme of Hutto and Gilbert (ICWSM 2014): capitalised
words, boosters up to three tokens back, negators, a contrastive ``but`` and
exclamation marks adjust each word's valence; ``compound`` normalises the sum to (-1, 1)
and ``pos``/``neu``/``neg`` are the shares of positive, neutral and negative mass.

All arithmetic on lexicon values is done in decimals so that sums are exact (a polarity
of exactly zero is ``neutral`` however the terms are ordered); only ``compound`` goes
through a square root.

Model tables under the literal bound are embedded as literals (see ``models``) and the
scores are one projection over the posts: no shuffle, no Python worker. Tokens are
materialised in their own projection first and then read by the lambdas. Larger tables
are scored with joins instead (``sentiment_join``).
"""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import normalized_tokens, stripped_tokens
from murmur.operators.models import MAX_LITERAL_ROWS, collect_if_small

# Rule constants of the valence scheme.
CAPS_INCREMENT = "0.733"
BOOSTER_DECAY = ["1", "0.95", "0.9"]
NEGATION_FACTOR = "-0.74"
BUT_BEFORE = "0.5"
BUT_AFTER = "1.5"
EXCLAMATION_INCREMENT = "0.292"
EXCLAMATION_MAX = 4
COMPOUND_ALPHA = 15
# Polarity factor after a negator.
POLARITY_NEGATION = "-0.5"

DEC = "decimal(28,12)"
LEX = "decimal(6,3)"
WORDS_IN_MAP = 4


@dataclass(frozen=True)
class SentimentModel:
    """Lexicon and modifiers, as plain Python values collected under a size check, or,
    when either table is over the bound, the tables themselves (scored with joins)."""

    valence: dict[str, object]
    polarity: dict[str, object]
    boost: dict[str, object]
    intensity: dict[str, object]
    negators: frozenset[str]
    tables: tuple[DataFrame, DataFrame] | None = None

    @classmethod
    def from_tables(
        cls, lexicon: DataFrame, modifiers: DataFrame, limit: int = MAX_LITERAL_ROWS
    ) -> "SentimentModel":
        lex = collect_if_small(lexicon.select("word", "valence", "polarity"), limit)
        mods = collect_if_small(modifiers.select("word", "negates", "boost", "intensity"), limit) if lex is not None else None
        if lex is None or mods is None:
            return cls({}, {}, {}, {}, frozenset(), tables=(lexicon, modifiers))
        return cls(
            valence={r.word: r.valence for r in lex if r.word is not None and r.valence is not None},
            polarity={r.word: r.polarity for r in lex if r.word is not None and r.polarity is not None},
            boost={r.word: r.boost for r in mods if r.word is not None and r.boost is not None},
            intensity={
                r.word: r.intensity for r in mods if r.word is not None and r.intensity is not None
            },
            negators=frozenset(r.word for r in mods if r.word is not None and r.negates),
        )


def _sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_lookup(table: dict[str, object], token: str, value_type: str = LEX) -> str:
    """SQL for the value of ``token`` in ``table`` (NULL when unlisted).

    The table is one JSON constant, which the optimizer evaluates once, so planning stays
    quick with hundreds of thousands of words. A map is searched from its first key on, so
    the words are dealt into maps of about ``WORDS_IN_MAP`` by their checksum, and a token is
    looked up in its own: the cost of a token does not grow with the table.
    """
    if not table:
        return f"CAST(NULL AS {value_type})"
    count = len(table) // WORDS_IN_MAP + 1
    parts: list[list[str]] = [[] for _ in range(count)]
    for word in sorted(table):
        parts[zlib.crc32(word.encode()) % count].append(f"{json.dumps(word)}:{table[word]}")
    maps = _sql_string("[" + ",".join("{" + ",".join(part) + "}" for part in parts) + "]")
    place = f"CAST(crc32(CAST({token} AS BINARY)) % {count} AS INT) + 1"
    return f"try_element_at(try_element_at(from_json({maps}, 'array<map<string, {value_type}>>'), {place}), {token})"


def _sql_is_in(words: frozenset[str], token: str) -> str:
    if not words:
        return "false"
    return f"coalesce({token} IN ({', '.join(_sql_string(w) for w in sorted(words))}), false)"


def _shifted(tokens: Column, back: int) -> Column:
    """Array of the tokens ``back`` places earlier (NULL where there is none)."""
    pad = F.array_repeat(F.lit(None).cast("string"), F.least(F.size(tokens), F.lit(back)))
    head = F.slice(tokens, 1, F.greatest(F.size(tokens) - back, F.lit(0)))
    return F.concat(pad, head)


def _dec(value: str) -> Column:
    return F.lit(value).cast(DEC)


_DEC0 = f"CAST(0 AS {DEC})"
_DEC1 = f"CAST(1 AS {DEC})"


def sentiment_label(polarity: Column | str) -> Column:
    """``positive`` above zero, ``negative`` below, ``neutral`` at exactly zero."""
    p = F.col(polarity) if isinstance(polarity, str) else polarity
    return (
        F.when(p > 0, F.lit("positive"))
        .when(p < 0, F.lit("negative"))
        .when(p == 0, F.lit("neutral"))
    )


def with_polarity(
    df: DataFrame, text: str, model: SentimentModel, out: str = "polarity", tokens: str | None = None
) -> DataFrame:
    """Add column ``out``: polarity of ``text`` in [-1, 1]; 0.0 when no word is listed,
    NULL for NULL text. ``tokens`` names a column already holding the lookup tokens of
    ``text`` (as ``with_valence(keep_tokens=...)`` leaves it), to tokenize only once."""
    if model.tables is not None:
        from murmur.operators.sentiment_join import score_with_joins

        return score_with_joins(df, text, *model.tables, polarity_out=out, valence_out=None)
    tk, prev = "__pol_tokens", "__pol_prev"
    staged = df.withColumn(tk, F.col(tokens) if tokens else normalized_tokens(text))
    staged = staged.withColumn(prev, _shifted(F.col(tk), 1))

    factor = (
        f"CASE WHEN p IS NULL THEN {_DEC1} "
        f"WHEN ({_sql_lookup(model.intensity, 'p')}) IS NOT NULL "
        f"THEN CAST({_sql_lookup(model.intensity, 'p')} AS {DEC}) "
        f"WHEN {_sql_is_in(model.negators, 'p')} THEN CAST({POLARITY_NEGATION} AS {DEC}) "
        f"ELSE {_DEC1} END"
    )
    scores = F.expr(
        f"zip_with(`{tk}`, `{prev}`, (t, p) -> "
        f"CAST(CAST({_sql_lookup(model.polarity, 't')} AS {DEC}) * ({factor}) AS {DEC}))"
    )
    # One pass over the scores: exact sum and number of listed tokens.
    start = F.struct(_dec("0").alias("s"), F.lit(0).alias("n"))
    totals = F.aggregate(
        scores,
        start,
        lambda acc, x: F.when(x.isNull(), acc).otherwise(
            F.struct((acc["s"] + x).cast(DEC).alias("s"), (acc["n"] + 1).alias("n"))
        ),
    )
    tot = "__pol_totals"
    staged = staged.withColumn(tot, totals)
    n = F.col(tot)["n"]
    mean = (F.col(tot)["s"] / n).cast("double")
    value = (
        F.when(F.col(text).isNull(), F.lit(None).cast("double"))
        .when(n == 0, F.lit(0.0))
        .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), mean)))
    )
    return staged.withColumn(out, value).drop(tk, prev, tot)


def _grow(v: Column, x: Column) -> Column:
    """Move ``v`` away from zero by ``x`` (``v + sign(v) * x``), staying in decimals."""
    return F.when(v > 0, (v + x).cast(DEC)).when(v < 0, (v - x).cast(DEC)).otherwise(v)


def _all_caps(t: Column) -> Column:
    return (F.upper(t) == t) & (F.lower(t) != t)


def with_valence(
    df: DataFrame, text: str, model: SentimentModel, out: str = "sentiment", keep_tokens: str | None = None
) -> DataFrame:
    """Add struct column ``out`` = (pos, neu, neg, compound) for ``text``.

    Zeros when the text has no tokens; NULL for NULL text. With ``keep_tokens`` the
    lower-cased lookup tokens stay in a column of that name for ``with_polarity``.
    """
    if model.tables is not None:
        from murmur.operators.sentiment_join import score_with_joins

        scored = score_with_joins(df, text, *model.tables, polarity_out=None, valence_out=out)
        return scored.withColumn(keep_tokens, normalized_tokens(text)) if keep_tokens else scored
    st, tk = "__val_case", "__val_tokens"
    caps, cap_diff, idx, but = "__val_caps", "__val_capdiff", "__val_idx", "__val_but"
    p1, p2, p3 = "__val_p1", "__val_p2", "__val_p3"
    staged = df.withColumn(st, stripped_tokens(text))
    staged = staged.withColumn(tk, F.transform(F.col(st), lambda t: F.lower(t)))
    staged = staged.select(
        "*",
        F.transform(F.col(st), _all_caps).alias(caps),
        F.exists(F.col(st), lambda t: ~_all_caps(t)).alias(cap_diff),
        F.transform(F.col(tk), lambda t, i: i).alias(idx),
        F.array_position(F.col(tk), "but").alias(but),
        _shifted(F.col(tk), 1).alias(p1),
        _shifted(F.col(tk), 2).alias(p2),
        _shifted(F.col(tk), 3).alias(p3),
    )
    zipped = f"arrays_zip(`{tk}`, `{caps}`, `{idx}`, `{p1}`, `{p2}`, `{p3}`)"

    def f(name: str) -> str:
        return f"s.`{name}`"

    def negation(prev: str) -> str:
        return f"CASE WHEN {_sql_is_in(model.negators, prev)} THEN CAST({NEGATION_FACTOR} AS {DEC}) ELSE {_DEC1} END"

    def boost(prev: str, decay: str) -> str:
        return f"coalesce(CAST(CAST({_sql_lookup(model.boost, prev)} AS {DEC}) * {decay} AS {DEC}), {_DEC0})"

    caps_inc = f"CASE WHEN {f(caps)} AND `{cap_diff}` THEN CAST({CAPS_INCREMENT} AS {DEC}) ELSE {_DEC0} END"
    increments = ", ".join([caps_inc] + [boost(f(pc), d) for pc, d in zip([p1, p2, p3], BOOSTER_DECAY)])
    grow = f"(v, x) -> CASE WHEN v > 0 THEN CAST(v + x AS {DEC}) WHEN v < 0 THEN CAST(v - x AS {DEC}) ELSE v END"
    but_factor = (
        f"CASE WHEN `{but}` > 0 AND {f(idx)} + 1 < `{but}` THEN CAST({BUT_BEFORE} AS {DEC}) "
        f"WHEN `{but}` > 0 AND {f(idx)} + 1 > `{but}` THEN CAST({BUT_AFTER} AS {DEC}) ELSE {_DEC1} END"
    )
    scale = f"CAST({negation(f(p1))} * {negation(f(p2))} * {negation(f(p3))} * {but_factor} AS {DEC})"
    # Per token: base valence grown for capitals and boosters in order, then scaled for
    # negators and the position relative to "but"; unlisted tokens score 0.
    scores = F.expr(
        f"transform({zipped}, s -> coalesce(CAST(aggregate(array({increments}), "
        f"CAST({_sql_lookup(model.valence, f(tk))} AS {DEC}), {grow}) * {scale} AS {DEC}), {_DEC0}))"
    )

    vs, tot = "__val_scores", "__val_totals"
    scored = staged.withColumn(vs, scores)
    # One pass over the scores: sum, positive mass, negative mass, neutral count.
    start = F.struct(
        _dec("0").alias("s"), _dec("0").alias("p"), _dec("0").alias("n"), F.lit(0).alias("u")
    )

    def merge(acc: Column, x: Column) -> Column:
        return F.struct(
            (acc["s"] + x).cast(DEC).alias("s"),
            F.when(x > 0, (acc["p"] + x + 1).cast(DEC)).otherwise(acc["p"]).alias("p"),
            F.when(x < 0, (acc["n"] - x + 1).cast(DEC)).otherwise(acc["n"]).alias("n"),
            (acc["u"] + F.when(x == 0, 1).otherwise(0)).alias("u"),
        )

    scored = scored.withColumn(tot, F.aggregate(F.col(vs), start, merge))
    t = F.col(tot)
    bangs = F.least(
        F.length(F.col(text)) - F.length(F.replace(F.col(text), F.lit("!"), F.lit(""))),
        F.lit(EXCLAMATION_MAX),
    )
    emphasis = (_dec(EXCLAMATION_INCREMENT) * bangs).cast(DEC)
    s = _grow(t["s"], emphasis)
    s_d = s.cast("double")
    compound = F.round(s_d / F.sqrt(s_d * s_d + F.lit(float(COMPOUND_ALPHA))), 4)
    whole = (t["p"] + t["n"] + t["u"].cast(DEC)).cast(DEC)

    def share(part: Column) -> Column:
        return F.round((part / whole).cast("decimal(38,12)"), 3).cast("double")

    empty = F.size(F.col(vs)) == 0
    zero = F.lit(0.0)
    result = F.when(F.col(text).isNull(), F.lit(None)).otherwise(
        F.struct(
            F.when(empty, zero).otherwise(share(t["p"])).alias("pos"),
            F.when(empty, zero).otherwise(share(t["u"].cast(DEC))).alias("neu"),
            F.when(empty, zero).otherwise(share(t["n"])).alias("neg"),
            F.when(empty, zero).otherwise(compound).alias("compound"),
        )
    )
    helpers = [st, tk, caps, cap_diff, idx, but, p1, p2, p3, vs, tot]
    scored = scored.withColumn(out, result)
    if keep_tokens:
        scored = scored.withColumnRenamed(tk, keep_tokens)
        helpers.remove(tk)
    return scored.drop(*helpers)
