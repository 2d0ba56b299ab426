"""Running a caller-supplied Python scoring function over a text column.

Some scorers only exist as Python code (a third-party sentiment package, a trained
model). ``apply_scorer`` runs one through an iterator Pandas UDF: Arrow moves the text in
batches, the scorer is built once per task (not per row), and its structured result is
attached as a struct column. This is the only place where Python evaluates rows; the
built-in jobs do not depend on it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Scorer = Callable[[pd.Series], pd.DataFrame]


def apply_scorer(
    df: DataFrame, text: str, make_scorer: Callable[[], Scorer], schema: T.StructType, out: str = "scores"
) -> DataFrame:
    """Add struct column ``out`` = ``make_scorer()(texts)`` for each batch of rows.

    ``make_scorer`` is called once per task; the scorer it returns maps a Series of texts
    (NULL as ``None``) to a DataFrame with the columns of ``schema``. Its module is
    shipped by value, so workers need not have it installed.
    """
    for name in {__name__, make_scorer.__module__}:
        module = sys.modules.get(name)
        if module is not None and name != "__main__":
            cloudpickle.register_pickle_by_value(module)

    @F.pandas_udf(schema)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = make_scorer()
        for texts in batches:
            yield scorer(texts)

    return df.withColumn(out, score(F.col(text)))


TEXT_STATS_SCHEMA = T.StructType(
    [
        T.StructField("words", T.IntegerType()),
        T.StructField("capitals_share", T.DoubleType()),
        T.StructField("exclamations", T.IntegerType()),
    ]
)


def text_stats_scorer() -> Scorer:
    """A small example scorer: word count, share of upper-case letters, and '!' count."""

    def score(texts: pd.Series) -> pd.DataFrame:
        s = texts.astype("string")
        letters = s.str.count(r"[^\W\d_]")
        upper = s.str.count(r"[A-Z]")
        return pd.DataFrame(
            {
                "words": s.str.split().str.len().astype("Int32"),
                "capitals_share": (upper / letters.where(letters > 0)).astype("Float64"),
                "exclamations": s.str.count("!").astype("Int32"),
            }
        )

    return score
