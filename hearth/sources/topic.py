"""Decoding message-bus records (Kafka row shape) into typed events.

A record's value is UTF-8 JSON ``{"schema_id": N, "payload": {...}}``.  Two
payload versions are registered and read with one schema, in one parse; unknown
ids and unreadable values are set aside with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The payload fields of all registered versions.  Version 1 has whole amounts and neither currency, region nor tags.
PAYLOAD = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("event_time", T.StringType()),
    ]
)
VERSIONS = (1, 2)
SECOND_VERSION_FIELDS = ("currency", "region", "tags")

ENVELOPE = T.StructType([T.StructField("schema_id", T.LongType()), T.StructField("payload", PAYLOAD)])
# Put after a record's text to see that nothing else follows its object.
END = '{"schema_id":-1}'

# An ISO-8601 instant in UTC: date, 'T', time with optional seconds and fraction, then Z or a zero offset.
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]00:?00)$"

EVENT_COLUMNS = [
    "event_id",
    "schema_id",
    "topic",
    "account",
    "kind",
    "amount",
    "currency",
    "region",
    "tags",
    "event_time",
]


def parse_instant(text: Column) -> Column:
    """ISO-8601 UTC text to a timestamp; null when it does not parse."""
    with_seconds = F.regexp_replace(text, r"(T\d{2}:\d{2})(?=[Z+-])", "$1:00")  # the cast needs them
    return F.when(text.rlike(ISO_UTC), with_seconds.try_cast("timestamp"))


def decode_records(records: DataFrame) -> DataFrame:
    """Decode topic records by schema id.

    Adds the event columns and ``error`` (null for a valid record, else one of
    ``null_value``, ``not_object``, ``unknown_schema``, ``bad_payload``) and
    keeps the record's coordinates (topic, partition, offset, timestamp).
    """
    text = F.col("value").cast("string")
    # The parser stops at the end of an object, whatever comes next.  As a list's element with another behind it, a
    # text is read only if it is one value.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(f",{END}]")), T.ArrayType(ENVELOPE))
    whole = (F.size("_list") == 2) & (F.get("_list", F.lit(1))["schema_id"] == -1)
    df = records.select("topic", "partition", "offset", "timestamp", text.alias("_text"), listed.alias("_list"))
    df = df.withColumn("_env", F.when(whole, F.get("_list", F.lit(0)))).withColumn("_sid", F.col("_env.schema_id"))

    def field(name: str) -> Column:
        value = F.col(f"_env.payload.{name}")
        return F.when(F.col("_sid") != 1, value) if name in SECOND_VERSION_FIELDS else value

    df = df.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "_text",
        F.col("_env").isNotNull().alias("_is_object"),
        F.col("_sid").try_cast("int").alias("schema_id"),
        *[field(name).alias(name) for name in ("event_id", "account", "kind", "amount")],
        F.upper(F.trim(field("currency"))).alias("currency"),
        field("currency").alias("currency_raw"),
        field("region").alias("region"),
        field("tags").alias("tags"),
        parse_instant(field("event_time")).alias("event_time"),
    )
    error = (
        F.when(F.col("_text").isNull(), F.lit("null_value"))
        .when(~F.col("_is_object"), F.lit("not_object"))
        .when(F.col("schema_id").isNull() | ~F.col("schema_id").isin(*VERSIONS), F.lit("unknown_schema"))
        .when(
            F.col("event_id").isNull()
            | F.col("account").isNull()
            | F.col("kind").isNull()
            | F.col("event_time").isNull(),
            F.lit("bad_payload"),
        )
    )
    out = df.withColumn("error", error)
    # Pass the decoded row through a one-element generator: its output is computed once
    # per record, so later filters on these columns do not re-run the JSON parse (the
    # optimizer would otherwise inline the parse into every predicate that uses it).
    return out.select(F.inline(F.array(F.struct(*[F.col(c) for c in out.columns]))))


def valid_events(decoded: DataFrame) -> DataFrame:
    """Valid decoded records, one row per record copy, with record_ts."""
    return decoded.where(F.col("error").isNull()).select(*EVENT_COLUMNS, F.col("timestamp").alias("record_ts"), "partition", "offset")


def quarantined(decoded: DataFrame) -> DataFrame:
    """Invalid records with their coordinates, raw text and reason."""
    return decoded.where(F.col("error").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", F.col("_text").alias("value_text"), F.col("error").alias("reason")
    )


def dedup_events(valid: DataFrame, keep_coordinates: bool = False) -> DataFrame:
    """One row per event_id: the earliest copy's fields and its broker time.

    Re-reads and producer retries repeat an event; copies are reduced with a
    map-side partial aggregate keyed by event_id, so no key is hot.  Ties on
    broker time break by (topic, partition, offset).  With
    ``keep_coordinates`` the kept copy's partition and offset stay as columns,
    so that the result can itself be merged with later copies.
    """
    fields = [c for c in EVENT_COLUMNS if c != "event_id"] + ["partition", "offset"]
    order = F.struct("record_ts", "topic", "partition", "offset")
    reduced = valid.groupBy("event_id").agg(F.min_by(F.struct(*fields), order).alias("e"), F.min("record_ts").alias("record_ts"))
    keep = fields if keep_coordinates else fields[:-2]
    return reduced.select("event_id", *[F.col(f"e.{c}").alias(c) for c in keep], "record_ts")


def events_from_records(records: DataFrame) -> DataFrame:
    """The clean events table of a set of topic records (batch form of the ingest stream)."""
    return dedup_events(valid_events(decode_records(records)))
