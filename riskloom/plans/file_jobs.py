"""Jobs over the CSV alert folders and the alert table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import ALERT_COLUMNS
from riskloom.session import lasting_folder, read_stored, use_utc
from riskloom.sources import alert_files
from riskloom.sources.tables import read_table

ALERT_FOLDER = "/data/alerts_csv"


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "alert_csv_files")


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Data files of the alert folders with their sizes."""
    return alert_files.file_inventory(_listing(spark, folder))


def read_alert_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed alert rows of every CSV data file, aligned by header name."""
    return alert_files.read_alert_files(_listing(spark, folder))


def read_last_alert_files(spark: SparkSession, folder: str) -> DataFrame:
    """Alert rows of the last 80 files of the main alert folder."""
    rows = alert_files.read_last_files(_listing(spark, folder), ALERT_FOLDER, 80)
    return rows.select("path", "line_no", "transaction_id", "timestamp", "type", "amount", "ml_score", "severity",
                       "is_fraud_final", "is_fraud_true")


def backfill_alerts_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Move alerts from the CSV folders into the alert table, each once, and return all that were moved.

    They are kept in a lasting folder beside the stored alerts, so a second run appends none.
    """
    store = read_table(spark, folder, "alert_store")
    target = lasting_folder(spark, folder, "backfilled-alerts")
    schema = store.select("id", "created_at", *ALERT_COLUMNS).schema
    rows = alert_files.backfill_rows(alert_files.read_alert_files(_listing(spark, folder)), store,
                                     read_stored(spark, target, schema))
    appended = alert_files.append_alerts(rows, target)
    logging.getLogger(__name__).info("appended %d alerts to %s", appended, target)
    return read_stored(spark, target, schema)
