"""The one alert table: alerts from the store, from CSV files and from the detector, together.

The table holds every row of every source once, in buckets by transaction id.  Copies of an alert therefore stand
in one bucket, and readers find the alerts among them without a shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import ALERT_COLUMNS, ALERT_DOUBLE_COLUMNS, ALERT_INT_COLUMNS
from riskloom.functions.times import parse_event_time
from riskloom.operators.ordering import number_rows
from riskloom.session import materialize

#: Fixed, as the files of a table must not be dealt in two ways.
BUCKETS = 64
#: Ids given to alerts from files begin here: above those of the store, below those of the detector.
FIRST_FILE_ID = 1 << 60
SOURCES = ("stored", "files", "topic")

_TYPES = {"timestamp": "double"} | {c: "int" for c in ALERT_INT_COLUMNS} | {c: "double" for c in ALERT_DOUBLE_COLUMNS}
#: ``id_hash`` stands for the transaction id and is never NULL; ``micros`` is the event time.  ``rank`` is the source's
#: place in SOURCES, and ``place``, ``number`` and ``part`` name the row within it.
COLUMNS = {"id_hash": "bigint", "transaction_id": "string", "micros": "bigint", "rank": "int", "place": "string", "number": "bigint",
           "part": "int", "id": "bigint", "created_at": "timestamp",
           **{c: _TYPES.get(c, "string") for c in ALERT_COLUMNS if c != "transaction_id"}}
ROW_NAME = ["id_hash", "rank", "place", "number", "part"]


def open_table(spark: SparkSession, path: str) -> str:
    """The name of the table whose files are at ``path``; it is made known to this session's catalog if need be."""
    name = "alerts_" + hashlib.sha1(path.encode()).hexdigest()[:12]
    columns = ", ".join(f"`{c}` {t}" for c, t in COLUMNS.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"CLUSTERED BY (id_hash) INTO {BUCKETS} BUCKETS LOCATION '{path}'")
    return name


def _rows(alerts: DataFrame, source: str, place: Column, number: Column, part: Column, ident: Column, created: Column) -> DataFrame:
    values = {"id_hash": F.xxhash64("transaction_id"), "micros": F.round(F.col("timestamp") * 1e6).cast("bigint"), "rank": F.lit(SOURCES.index(source)), "place": place,
              "number": number, "part": part, "id": ident, "created_at": created}
    return alerts.select(*(values.get(c, F.col(c)).cast(t).alias(c) for c, t in COLUMNS.items()))


def stored_rows(store: DataFrame) -> DataFrame:
    return _rows(store, "stored", F.lit(""), F.col("id"), F.lit(0), F.col("id"), F.col("created_at"))


def file_rows(alerts: DataFrame) -> DataFrame:
    """Rows as read from CSV files; their ids are given when they are added."""
    time, _ = parse_event_time(F.col("timestamp"))
    alerts = alerts.withColumn("timestamp", F.unix_micros(time) / 1e6)
    return _rows(alerts, "files", F.col("path"), F.col("line_no"), F.lit(0), F.lit(None), F.current_timestamp())


def topic_rows(alerts: DataFrame) -> DataFrame:
    """Alerts that the detector has stored, which have ids already."""
    return _rows(alerts, "topic", F.lit(""), F.col("kafka_offset"), F.col("kafka_partition"), F.col("id"), F.col("created_at"))


def add_rows(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Add those ``rows`` to the table that it does not hold yet.  A run that is repeated adds nothing."""
    new = materialize(rows.join(spark.table(name), ROW_NAME, "left_anti"), "new-alert-rows")
    given = new.filter(F.col("id").isNotNull())
    unnamed = new.filter(F.col("id").isNull()).drop("id")
    top = spark.table(name).filter(F.col("rank") == SOURCES.index("files")).agg(F.max("id")).first()[0] or FIRST_FILE_ID
    named = number_rows(unnamed, [F.col("place"), F.col("number")], "id", start=top + 1)
    # Dealt like the table, so that each task writes to one bucket.
    given.unionByName(named).repartition(BUCKETS, "id_hash").select(*COLUMNS).write.insertInto(name)


def read_alerts(spark: SparkSession, name: str) -> DataFrame:
    """Each alert of the table once, in the layout that the alert reports read, with its ``source`` and ``copies``.

    An alert is a transaction id and an event time.  Of its rows a stored one counts before one from a file, and
    that before one from the topic.
    """
    rest = [c for c in COLUMNS if c not in ("id_hash", "transaction_id", "micros")]
    first = spark.table(name).groupBy("id_hash", "transaction_id", "micros").agg(
        F.min_by(F.struct(*rest), F.struct("rank", "place", "number", "part")).alias("row"), F.count("*").alias("copies"))
    source = F.get(F.array(*map(F.lit, SOURCES)), F.col("row.rank"))
    return first.select("row.id", "row.created_at", source.alias("source"), "copies", "transaction_id",
                        *(f"row.{c}" for c in ALERT_COLUMNS if c != "transaction_id"))
