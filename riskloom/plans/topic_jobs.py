"""Jobs over the captured transactions topic: decoding, checks and event times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import LABEL, MONEY_COLUMNS
from riskloom.functions.numeric import complete_features
from riskloom.functions.times import floor_minutes
from riskloom.operators.events import validate_events as add_reject_reason
from riskloom.operators.events import with_event_time
from riskloom.operators.replay import EVENT_ORDER, replay_class_mix
from riskloom.operators.replay import encode_history_events as encode
from riskloom.session import materialize, run_folder, use_utc
from riskloom.sources import topic
from riskloom.sources.history import history_features
from riskloom.sources.tables import IDENTITY_COLUMNS, name_rows, read_table

DECODED_COLUMNS = ("kafka_partition", "kafka_offset", "kafka_timestamp", "json_ok") + topic.EVENT_FIELDS


def decoded_topic(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return topic.decode_events(read_table(spark, folder, "txn_stream"))


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded into the nine event fields, with its log position."""
    return decoded_topic(spark, folder).select(*DECODED_COLUMNS)


def write_quarantine(checked: DataFrame, path: str) -> None:
    """Store rejected messages with their raw value and reason."""
    checked.filter(F.col("reject_reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "kafka_timestamp", "value", "reject_reason"
    ).write.mode("errorifexists").parquet(path)


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Reject reason per message (NULL when scorable); rejects are also quarantined."""
    use_utc(spark)
    messages = read_table(spark, folder, "txn_stream")
    checked = add_reject_reason(topic.decode_events(messages, keep_value=True))
    write_quarantine(checked, run_folder(spark, "quarantine") + "/rejected")
    return checked.select("kafka_partition", "kafka_offset", "reject_reason")


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of every message as an instant, with the text format it had."""
    return with_event_time(decoded_topic(spark, folder)).select("kafka_partition", "kafka_offset", "ts",
                                                                "time_format")


def encode_history_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows as numbered JSON events, also written as one text line each."""
    use_utc(spark)
    rows = read_table(spark, folder, "txn_history").select(*EVENT_ORDER).na.drop(subset=["type", LABEL])
    for c in MONEY_COLUMNS:
        rows = rows.filter(F.col(c).isNotNull())
    events = materialize(encode(name_rows(rows), list(IDENTITY_COLUMNS)), "history-events-rows")
    topic.publish_text(events, run_folder(spark, "history-events") + "/events")
    return events


def replay_history_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Replay as many events as there are candidate rows, 20% fraud, seed 42; also written as text."""
    use_utc(spark)
    rows = history_features(read_table(spark, folder, "txn_history"), keep=["step"])
    candidates = name_rows(rows.filter(complete_features() & F.col(LABEL).isNotNull()))
    events = materialize(replay_class_mix(candidates, candidates.count(), 0.2, 42, list(IDENTITY_COLUMNS)), "replay-rows")
    topic.publish_text(events, run_folder(spark, "replay-events") + "/events")
    return events


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected topic messages per reject reason and hour of arrival, to watch producer health."""
    use_utc(spark)
    checked = add_reject_reason(topic.decode_events(read_table(spark, folder, "txn_stream")))
    rejected = checked.filter(F.col("reject_reason").isNotNull())
    return rejected.groupBy(floor_minutes("kafka_timestamp", 60).alias("hour"), "reject_reason").agg(
        F.count(F.lit(1)).alias("messages"))
