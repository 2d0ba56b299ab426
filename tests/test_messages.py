"""Decoding topic messages: validity, quarantine reasons and twice-encoded posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from murmur.schemas import MESSAGE
from murmur.sources import messages as M
from murmur.sources import tables

GOOD = (
    b'{"id": 7, "text": "hi", "created_at": "Tue Dec 15 14:05:44 +0000 2020", "source": "web",'
    b' "user": {"screen_name": "amy", "created_at": "Mon Jul 01 00:00:00 +0000 2019"}, "extra": 1}'
)


def _messages(spark, values):
    t = dt.datetime(2026, 3, 2)
    rows = [("t", 0, i, t, bytearray(v) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE)


def test_reasons(spark):
    values = [
        GOOD,
        b"{oops",
        b'{"limit": {"track": 3}}',
        GOOD.replace(b'"hi"', b'"h\xffi"'),
        GOOD + b" trailing",
        b'"just a string"',
        GOOD.replace(b'"source": "web",', b""),
    ]
    rows = M.decode_posts(_messages(spark, values)).orderBy("msg_offset").collect()
    assert [r.reason for r in rows] == [
        None, M.MALFORMED, M.MISSING_FIELDS, M.MALFORMED, M.MALFORMED, M.MALFORMED, M.MISSING_FIELDS,
    ]
    assert rows[0].id == 7 and rows[0].user.screen_name == "amy" and rows[0].corrupt_record is None
    assert rows[1].corrupt_record == "{oops" and rows[1].id is None
    assert "�" in rows[3].corrupt_record


def test_accepted_plus_rejected_is_everything(spark, tables_dir):
    topic = tables.post_messages(spark, tables_dir).where(F.col("topic") == "feed_stream_Lumora")
    total = topic.count()
    valid = M.valid_posts(topic).count()
    rejected = M.rejected_messages(topic).count()
    assert valid + rejected == total
    assert rejected > 0 and valid > 0


def test_unwrap_compact(spark):
    values = [
        b'"{\\"user\\": \\"amy\\", \\"date\\": \\"2026-03-02 10:00:00\\", \\"text\\": \\"a \\\\u00e9\\"}"',
        b'{"user": "bob", "text": "plain"}',
        b'"not json"',
        b"{cut",
    ]
    rows = M.unwrap_compact(_messages(spark, values)).orderBy("msg_offset").collect()
    assert (rows[0].user, rows[0].date, rows[0].text, rows[0].is_object) == ("amy", "2026-03-02 10:00:00", "a é", True)
    assert (rows[1].user, rows[1].date, rows[1].text, rows[1].is_object) == ("bob", None, "plain", True)
    assert [r.is_object for r in rows[2:]] == [False, False]
    assert [r.user for r in rows[2:]] == [None, None]


def test_wrong_json_types_are_null(spark):
    # Made-up messages whose fields carry values of the wrong JSON type.
    values = [
        b'{"id": "7", "text": 5, "created_at": "x", "source": true, "truncated": "no", "lang": ["en"],'
        b' "user": {"screen_name": {"a": 1}, "created_at": "y", "id": 3}}',
    ]
    row = M.decode_posts(_messages(spark, values)).first()
    assert (row.id, row.text, row.source, row.truncated, row.lang) == (None, None, None, None, None)
    assert row.created_at == "x" and row.user.id == 3 and row.user.screen_name is None
    assert row.reason == M.MISSING_FIELDS
