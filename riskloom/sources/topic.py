"""The transactions topic: message decoding, offline stream sources and event encoding.

A message value is a JSON object with the nine fields of a transaction event.
Decoding never fails a row: malformed messages are marked and kept so that the
caller can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.config import MONEY_COLUMNS
from riskloom.functions.json import json_number, json_object, json_string

STRING_FIELDS = ("transaction_id", "timestamp", "type")
EVENT_FIELDS = STRING_FIELDS + MONEY_COLUMNS + ("is_fraud_true",)

# Message layout of a log consumer: position, append time and the raw value.
TOPIC_SCHEMA = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def decode_events(messages: DataFrame, value: str = "value", keep_value: bool = False) -> DataFrame:
    """Decode each message into the nine event fields plus ``json_ok``.

    ``json_ok`` is false unless the value is one JSON object; then every field
    is NULL.  Strings stay exactly as sent, and a non-string gives NULL.  Money
    fields take JSON numbers (NaN included); quoted numbers give NULL.  The
    label is truncated to an integer.  Other columns of ``messages`` pass through,
    and the raw value too with ``keep_value``.
    """
    keep = [c for c in messages.columns if c != value or keep_value]
    # The parse sits in a generator (a one-element inline), so that later filters,
    # such as "scorable" or "is an alert", are not pushed beneath it with the parse
    # copied into each condition; every message is parsed once.
    event = json_object(F.col(value).cast("string"), EVENT_FIELDS)
    parsed = messages.select(*keep, F.inline(F.array(F.struct(event.alias("_event")))))
    fields = {c: json_string(F.col("_event")[c]) for c in STRING_FIELDS}
    fields |= {c: json_number(F.col("_event")[c]) for c in MONEY_COLUMNS}
    fields["is_fraud_true"] = json_number(F.col("_event")["is_fraud_true"]).try_cast("int")
    return parsed.select(*keep, F.col("_event").isNotNull().alias("json_ok"), *[v.alias(k) for k, v in fields.items()])


def read_topic_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream captured topic files arriving in ``folder`` (the offline stand-in for a broker)."""
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """Subscribe to a broker topic; needs Spark's Kafka connector on the classpath."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return raw.select(
        F.col("offset").alias("kafka_offset"), F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("kafka_timestamp"), F.col("value").cast("string").alias("value"))


def publish_kafka(events: DataFrame, servers: str, topic: str) -> None:
    """Send encoded events (a ``value`` column) to a broker topic."""
    events.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("topic", topic).save()


def publish_text(events: DataFrame, path: str) -> None:
    """Write encoded events as one JSON line each to a text folder (offline topic)."""
    events.select("value").write.mode("errorifexists").text(path)
