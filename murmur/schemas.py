"""Fixed schemas for posts, topic messages and scores.

A post is decoded against one declared schema instead of inferring it per batch: the
plan stays stable, unknown fields are dropped, and a wrongly typed field becomes null
rather than changing the column type.
"""

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("statuses_count", T.LongType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
    ]
)

EXTENDED = T.StructType([T.StructField("full_text", T.StringType())])

POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user", USER),
        T.StructField("extended_tweet", EXTENDED),
    ]
)

POST_COLUMNS = [f.name for f in POST.fields]

# The compact record of the prototype feed: author, local date text and whole text.
COMPACT_POST = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# A message of a topic log, shaped like a Kafka record with the key dropped.
MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

SENTIMENT = T.StructType(
    [
        T.StructField("pos", T.DoubleType()),
        T.StructField("neu", T.DoubleType()),
        T.StructField("neg", T.DoubleType()),
        T.StructField("compound", T.DoubleType()),
    ]
)

TREND = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("tweet_volume", T.LongType()),
    ]
)
