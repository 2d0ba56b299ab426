"""Time parsing on hand-written cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from murmur.functions import times as D
from tests.conftest import column_values

UTC = dt.timezone.utc


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None else None


def test_event_time_accepted_forms(spark):
    inputs = [
        "Tue Dec 15 14:05:44 +0200 2020",
        "Mon Dec 15 14:05:44 -0130 2020",
        "Dec 15 14:05:44 +0000 2020",
        "2020-12-15 14:05:44",
        "2020-12-15T14:05:44Z",
        "junk",
        "",
        None,
        "2020-12-15T14:05:44+01:00",
        "Tue Dec 15 14:05:44 +0200 2020 ",
        "Xyz Dec 15 14:05:44 +0200 2020",
    ]
    out = column_values(spark, inputs, D.event_time)
    assert out[:5] == [
        dt.datetime(2020, 12, 15, 12, 5, 44),
        dt.datetime(2020, 12, 15, 15, 35, 44),
        dt.datetime(2020, 12, 15, 14, 5, 44),
        dt.datetime(2020, 12, 15, 14, 5, 44),
        dt.datetime(2020, 12, 15, 14, 5, 44),
    ]
    assert out[5:] == [None] * 6


def test_event_time_text(spark):
    out = column_values(spark, ["Tue Dec 15 14:05:44 +0200 2020", "junk"], lambda c: D.utc_text(D.event_time(c)))
    assert out == ["2020-12-15 12:05:44+00:00", None]


def test_local_time_applies_zone_and_offset(spark):
    out = column_values(
        spark,
        ["Tue Dec 15 14:05:44 +0000 2020", "Wed Jul 01 10:00:00 +0200 2020", "Dec 15 14:05:44 +0000 2020"],
        lambda c: D.local_time_text(c, "Europe/Paris"),
    )
    assert out == ["2020-12-15 15:05:44", "2020-07-01 10:00:00", None]


def test_parse_local_text_is_exact(spark):
    out = column_values(spark, ["2020-12-15 14:05:44", "2020-12-15T14:05:44", "2020-02-30 00:00:00", None], D.parse_local_text)
    assert out == [dt.datetime(2020, 12, 15, 14, 5, 44), None, None, None]


def test_account_age(spark):
    as_of = dt.datetime(2021, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame(
        [
            (1, "Mon Jul 01 00:00:00 +0000 2019"),
            (2, "Thu Dec 31 23:00:00 +0000 2020"),
            (3, "Fri Jan 01 01:00:00 +0000 2021"),
            (4, "unknown"),
        ],
        "i int, c string",
    )
    days = D.age_days(D.event_time(F.col("c")), as_of)
    rows = df.select("i", days.alias("d"), D.age_years(days).alias("y")).orderBy("i").collect()
    assert [(r.d, r.y) for r in rows] == [(550, 1.5), (0, 0.0), (-1, -0.0), (None, None)]
