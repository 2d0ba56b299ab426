"""Topic logs: reading them as streams or tables, decoding and validating messages.

A topic log has the shape of a Kafka record without its key: ``topic, topic_partition,
msg_offset, received_at, value: binary``. The same decoding code serves a live Kafka
subscription and a landed log read from files, batch or streaming.

A message is *valid* when its bytes are UTF-8 and hold one complete JSON object, and
that object carries the fields the enrichment cannot do without (``text``,
``created_at``, ``source`` and ``user.created_at``). Invalid messages are kept with a
reason (``malformed`` or ``missing_fields``) so that a bad message never stops a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.schemas import COMPACT_POST, MESSAGE, POST, POST_COLUMNS

TOPIC_PREFIX = "feed_stream_"
COMPACT_TOPIC = "compact_posts"

MALFORMED = "malformed"
MISSING_FIELDS = "missing_fields"

REQUIRED_FIELDS = ["text", "created_at", "source", "user.created_at"]


def keyword_topic(keyword: str) -> str:
    """Topic the tracked posts of a keyword are published on."""
    return TOPIC_PREFIX + keyword


def read_topic_files(spark: SparkSession, folder: str, topic: str, file_glob: str | None = None) -> DataFrame:
    """A landed topic log (Parquet files under ``folder``), one topic, as a batch table."""
    reader = spark.read.schema(MESSAGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder).where(F.col("topic") == topic)


def stream_topic_files(
    spark: SparkSession,
    folder: str,
    topic: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A landed topic log as a stream: new files under ``folder`` become new messages."""
    reader = spark.readStream.schema(MESSAGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).where(F.col("topic") == topic)


def stream_kafka_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest"
) -> DataFrame:
    """A Kafka subscription in the topic-log shape (the key is dropped).

    ``starting_offsets="earliest"`` replays the topic from its start; combine it with
    ``trigger(availableNow=True)`` for a bounded backfill. Needs the Kafka connector on the
    classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        "value",
    )


def _parse_schema(schema: T.StructType) -> T.StructType:
    """``schema`` with every string field read as a variant, so that its JSON type can be
    checked (a number, boolean, object or array where text is expected must become NULL,
    while reading it as a string would render it as text)."""
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            fields.append(T.StructField(f.name, T.VariantType()))
        elif isinstance(f.dataType, T.StructType):
            fields.append(T.StructField(f.name, _parse_schema(f.dataType)))
        else:
            fields.append(f)
    return T.StructType(fields)


def json_string(v: Column) -> Column:
    """The text of a JSON string value; NULL for any other JSON type or JSON null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def _typed(parsed: Column, schema: T.StructType) -> list[Column]:
    """Columns of ``schema`` taken from a struct parsed with ``_parse_schema(schema)``."""
    out = []
    for f in schema.fields:
        field = parsed[f.name]
        if isinstance(f.dataType, T.StringType):
            out.append(json_string(field).alias(f.name))
        elif isinstance(f.dataType, T.StructType):
            out.append(F.when(field.isNotNull(), F.struct(*_typed(field, f.dataType))).alias(f.name))
        else:
            out.append(field.alias(f.name))
    return out


POST_PARSE = _parse_schema(POST)
COMPACT_PARSE = _parse_schema(COMPACT_POST)


def value_text(value: Column | str = "value") -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def _is_single(text: Column, kind: str) -> Column:
    """Whether the text is one complete JSON value of ``kind`` (``OBJECT`` or ``STRING``).

    The parser ignores what follows the first value. Within an array a second value or a stray
    brace shows, within an object a stray bracket does.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<variant>", strict)
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v variant", strict)["v"]
    return (F.size(listed) == 1) & F.schema_of_variant(F.get(listed, 0)).startswith(kind) & held.isNotNull()


def _is_object(text: Column) -> Column:
    """Whether the text is one complete JSON object."""
    return _is_single(text, "OBJECT")


def accept_repeated_names(messages: DataFrame) -> None:
    """Let the session decode JSON objects that name a field twice, which JSON allows; the last one counts."""
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def malformed(value: Column | str = "value") -> Column:
    """True when the bytes are not UTF-8 or do not hold one complete JSON object."""
    v = F.col(value) if isinstance(value, str) else value
    raw = v.cast("string")
    return ~F.coalesce(F.is_valid_utf8(raw) & _is_object(raw), F.lit(False))


def decode_posts(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode message values into the post columns and a ``reason`` (NULL when valid).

    Columns: ``keep`` (default ``topic_partition, msg_offset``), the post columns,
    ``corrupt_record`` (the value as text when malformed) and ``reason``.
    """
    accept_repeated_names(messages)
    keep = keep if keep is not None else ["topic_partition", "msg_offset"]
    bad, raw = "__msg_bad", "__msg_raw"
    staged = messages.select(*keep, "value", malformed("value").alias(bad))
    # Parse once into its own column; the typed fields below all read that column.
    staged = staged.select(
        *keep, "value", bad, F.when(~F.col(bad), F.from_json(F.col("value").cast("string"), POST_PARSE)).alias(raw)
    )
    post = F.when(F.col(raw).isNotNull(), F.struct(*_typed(F.col(raw), POST)))
    missing = F.lit(False)
    parsed = staged.select(*keep, "value", bad, post.alias("__msg_post"))
    for field in REQUIRED_FIELDS:
        missing = missing | F.col(f"__msg_post.{field}").isNull()
    return parsed.select(
        *keep,
        *[F.col(f"__msg_post.{c}").alias(c) for c in POST_COLUMNS],
        F.when(F.col(bad), value_text("value")).alias("corrupt_record"),
        F.when(F.col(bad), F.lit(MALFORMED)).when(missing, F.lit(MISSING_FIELDS)).alias("reason"),
        "value",
    )


def valid_posts(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid messages decoded to post columns (plus ``keep``)."""
    keep = keep if keep is not None else ["topic_partition", "msg_offset"]
    return decode_posts(messages, keep).where(F.col("reason").isNull()).select(*keep, *POST_COLUMNS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Invalid messages: ``topic_partition, msg_offset, reason, value`` (bytes as received)."""
    return (
        decode_posts(messages)
        .where(F.col("reason").isNotNull())
        .select("topic_partition", "msg_offset", "reason", "value")
    )


def unwrap_compact(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode twice-encoded compact posts: a JSON string literal holding the object, or the
    object itself. Columns ``keep`` + ``user, date, text`` + ``is_object``."""
    accept_repeated_names(messages)
    keep = keep if keep is not None else ["topic_partition", "msg_offset"]
    raw = F.col("value").cast("string")
    valid_text = F.is_valid_utf8(raw)
    stripped = F.ltrim(raw)
    literal = F.when(_is_single(raw, "STRING"), F.get_json_object(raw, "$"))
    inner = F.when(stripped.startswith('"'), literal).otherwise(raw)
    staged = messages.select(*keep, F.when(valid_text, inner).alias("__cp_inner"))
    obj = F.coalesce(_is_object(F.col("__cp_inner")), F.lit(False))
    staged = staged.select(
        *keep, obj.alias("is_object"), F.when(obj, F.from_json(F.col("__cp_inner"), COMPACT_PARSE)).alias("__cp_raw")
    )
    fields = _typed(F.col("__cp_raw"), COMPACT_POST)
    return staged.select(*keep, *fields, "is_object")
