"""Sentiment scoring with joins, for lexicons too large to embed as literals.

The rules are those of ``operators.sentiment``. Tokens are exploded with their position
and their three predecessors, the lexicon is joined on the token and the modifier table on
each predecessor (adaptive execution broadcasts whichever side is small and splits skewed
partitions of very common tokens), each token is scored with plain column expressions in
generated code, and the sums are joined back to the posts on the text itself. Scores
depend only on the text, so each distinct text is scored once (a retweet posted a
million times is scored once) and the join key is deterministic under task retries.
This costs shuffles the literal path avoids; it is used only when a model table is over
the literal bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import stripped_tokens
from murmur.operators import sentiment as S

DEC = S.DEC
LEX = S.LEX


def _d(value: str) -> Column:
    return F.lit(value).cast(DEC)


def _grow(v: Column, x: Column) -> Column:
    return F.when(v > 0, (v + x).cast(DEC)).when(v < 0, (v - x).cast(DEC)).otherwise(v)


def _all_caps(t: Column) -> Column:
    return (F.upper(t) == t) & (F.lower(t) != t)


def score_with_joins(
    df: DataFrame,
    text: str,
    lexicon: DataFrame,
    modifiers: DataFrame,
    polarity_out: str | None = "polarity",
    valence_out: str | None = "sentiment",
) -> DataFrame:
    """Add polarity and/or valence columns to ``df`` using joins against the model tables."""
    rk = "__sj_text"
    st = "__sj_case"
    texts = df.select(F.col(text).alias(rk)).where(F.col(rk).isNotNull()).distinct()
    tokens = texts.select(rk, stripped_tokens(rk).alias(st)).select(
        rk,
        F.exists(st, lambda t: ~_all_caps(t)).alias("cap_diff"),
        F.array_position(F.transform(st, lambda t: F.lower(t)), "but").alias("but"),
        F.posexplode(st).alias("i", "orig"),
        F.transform(st, lambda t: F.lower(t)).alias("__sj_low"),
    )
    tokens = tokens.select(
        rk,
        "cap_diff",
        "but",
        "i",
        _all_caps(F.col("orig")).alias("caps"),
        F.lower("orig").alias("tok"),
        *[
            F.when(F.col("i") >= k, F.get(F.col("__sj_low"), F.col("i") - k)).alias(f"p{k}")
            for k in (1, 2, 3)
        ],
    )
    lex = lexicon.select(
        F.col("word").alias("tok"),
        F.col("valence").cast(LEX).alias("valence"),
        F.col("polarity").cast(LEX).alias("lex_polarity"),
    ).where(F.col("tok").isNotNull())
    mods = modifiers.select("word", "negates", F.col("boost").cast(LEX), F.col("intensity").cast(LEX)).where(
        F.col("word").isNotNull()
    )
    joined = tokens.join(lex, "tok", "left")
    for k in (1, 2, 3):
        m = mods.select(
            F.col("word").alias(f"p{k}"),
            F.coalesce(F.col("negates"), F.lit(False)).alias(f"neg{k}"),
            F.col("boost").alias(f"boost{k}"),
            F.col("intensity").alias(f"int{k}"),
        )
        joined = joined.join(m, f"p{k}", "left")

    # Valence of one token, step by step as in the literal scorer.
    v = joined.withColumn("v0", F.col("valence").cast(DEC))
    v = v.withColumn(
        "v1", F.when(F.col("caps") & F.col("cap_diff"), _grow(F.col("v0"), _d(S.CAPS_INCREMENT))).otherwise(F.col("v0"))
    )
    for k, decay in zip((1, 2, 3), S.BOOSTER_DECAY):
        amount = (F.col(f"boost{k}") * _d(decay)).cast(DEC)
        v = v.withColumn(f"v{k + 1}", F.coalesce(_grow(F.col(f"v{k}"), amount), F.col(f"v{k}")))
    neg = _d(S.NEGATION_FACTOR)
    negation = F.lit(1).cast(DEC)
    for k in (1, 2, 3):
        negation = (negation * F.when(F.coalesce(F.col(f"neg{k}"), F.lit(False)), neg).otherwise(_d("1"))).cast(DEC)
    but_factor = (
        F.when((F.col("but") > 0) & (F.col("i") + 1 < F.col("but")), _d(S.BUT_BEFORE))
        .when((F.col("but") > 0) & (F.col("i") + 1 > F.col("but")), _d(S.BUT_AFTER))
        .otherwise(_d("1"))
    )
    v = v.withColumn("score", F.coalesce((F.col("v4") * negation * but_factor).cast(DEC), _d("0")))
    # Polarity of one token: lexicon polarity times the factor of the token just before.
    factor = (
        F.when(F.col("p1").isNull(), _d("1"))
        .when(F.col("int1").isNotNull(), F.col("int1").cast(DEC))
        .when(F.coalesce(F.col("neg1"), F.lit(False)), F.lit(S.POLARITY_NEGATION).cast(DEC))
        .otherwise(_d("1"))
    )
    v = v.withColumn("pol", (F.col("lex_polarity").cast(DEC) * factor).cast(DEC))

    S_, P_, N_, U_, PS, PN = "__sj_s", "__sj_p", "__sj_n", "__sj_u", "__sj_pol_sum", "__sj_pol_n"
    sums = v.groupBy(rk).agg(
        F.sum("score").cast(DEC).alias(S_),
        F.sum(F.when(F.col("score") > 0, F.col("score") + 1).otherwise(_d("0"))).cast(DEC).alias(P_),
        F.sum(F.when(F.col("score") < 0, 1 - F.col("score")).otherwise(_d("0"))).cast(DEC).alias(N_),
        F.sum(F.when(F.col("score") == 0, 1).otherwise(0)).alias(U_),
        F.sum("pol").cast(DEC).alias(PS),
        F.count("pol").alias(PN),
    )
    out = df.join(sums, F.col(text) == sums[rk], "left")
    t = F.col(text)
    if polarity_out:
        mean = (F.col(PS) / F.col(PN)).cast("double")
        value = (
            F.when(t.isNull(), F.lit(None).cast("double"))
            .when(F.coalesce(F.col(PN), F.lit(0)) == 0, F.lit(0.0))
            .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), mean)))
        )
        out = out.withColumn(polarity_out, value)
    if valence_out:
        bangs = F.least(F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit(""))), F.lit(S.EXCLAMATION_MAX))
        s = _grow(F.col(S_), (_d(S.EXCLAMATION_INCREMENT) * bangs).cast(DEC))
        s_d = s.cast("double")
        compound = F.round(s_d / F.sqrt(s_d * s_d + F.lit(float(S.COMPOUND_ALPHA))), 4)
        whole = (F.col(P_) + F.col(N_) + F.col(U_).cast(DEC)).cast(DEC)

        def share(part: Column) -> Column:
            return F.round((part / whole).cast("decimal(38,12)"), 3).cast("double")

        empty = F.col(S_).isNull()
        zero = F.lit(0.0)
        result = F.when(t.isNull(), F.lit(None)).otherwise(
            F.struct(
                F.when(empty, zero).otherwise(share(F.col(P_))).alias("pos"),
                F.when(empty, zero).otherwise(share(F.col(U_).cast(DEC))).alias("neu"),
                F.when(empty, zero).otherwise(share(F.col(N_))).alias("neg"),
                F.when(empty, zero).otherwise(compound).alias("compound"),
            )
        )
        out = out.withColumn(valence_out, result)
    return out.drop(rk, S_, P_, N_, U_, PS, PN)
