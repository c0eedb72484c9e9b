"""Topic decoding, event checks and time parsing against a plain-Python reading of each message."""

import datetime as dt
import json
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from riskloom.config import MONEY_COLUMNS
from riskloom.sources.topic import decode_events

STRINGS = ("transaction_id", "timestamp", "type")

# Made-up messages covering the odd shapes a topic carries.
EDGE_VALUES = [
    None, "", "   ", "garbage", "[1, 2]", "123", '"text"', "{}", '{"transaction_id": "txn_1"',
    '{"transaction_id": "txn_2", "timestamp": "1772382284.350866", "type": "CASH_OUT", "amount": 1.5, '
    '"oldbalanceOrg": 0.0, "newbalanceOrig": 0.0, "oldbalanceDest": 2.0, "newbalanceDest": 3.5, "is_fraud_true": 1.0}',
    '{"transaction_id": 7, "type": "transfer", "amount": "12.5", "oldbalanceOrg": NaN, "newbalanceOrig": true, '
    '"extra": {"a": 1}, "is_fraud_true": "1"}',
    '{"transaction_id": "x", "timestamp": "2026-03-01T07:08:27.324983", "type": "DEBIT", "amount": -5, '
    '"oldbalanceOrg": 1, "newbalanceOrig": 2, "oldbalanceDest": 3, "newbalanceDest": null}',
    '{"timestamp": " 2026-03-01T07:08:27Z ", "type": "PAYMENT"}',
    '{"timestamp": "2026-02-30T10:00:00"}', '{"timestamp": "not-a-time"}', '{"timestamp": "1772382284."}',
    '{"type": "DEBIT", "amount": "NaN", "oldbalanceOrg": NaN, "newbalanceOrig": 1, "oldbalanceDest": 1, '
    '"newbalanceDest": 1}',
    '{"type": "DEBIT"} trailing', '{"type": "DEBIT"}]', '{"type": "DEBIT"},{"type": "DEBIT"}', "{'type': 'DEBIT'}",
    '{"type": 7, "amount": "Infinity", "extra": {"type": "DEBIT", "amount": 1}}', "null", '{"type": "A", "type": "B"}',
    '{"timestamp": "1772382284350866"}',
]


def expected_decode(value):
    try:
        obj = json.loads(value) if value is not None else None
    except (ValueError, TypeError):
        obj = None
    if not isinstance(obj, dict):
        return (False,) + (None,) * 9
    out = [True]
    for k in STRINGS:
        v = obj.get(k)
        out.append(v if isinstance(v, str) else None)
    for k in MONEY_COLUMNS:
        v = obj.get(k)
        out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
    v = obj.get("is_fraud_true")
    out.append(int(v) if isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v) else None)
    return tuple(out)


def expected_reason(dec):
    if not dec[0]:
        return "bad_json"
    if dec[3] is None:
        return "invalid_type"
    for name, v in zip(MONEY_COLUMNS, dec[4:9]):
        if v is None or math.isnan(v):
            return f"invalid_{name}"
    return None


def expected_time(text):
    if text is None:
        return None, None
    x = text.strip()
    if re.fullmatch(r"[0-9]+(\.[0-9]*)?", x):
        micros = int((Decimal(x) * 1000000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        if micros >= 2 ** 63:  # no instant is that late
            return None, None
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros), "epoch"
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?", x):
        try:
            t = dt.datetime.fromisoformat(x.replace("Z", "+00:00"))
        except ValueError:
            return None, None
        if t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return t, "iso"
    return None, None


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _messages(spark, values):
    rows = [(i, 0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_offset long, kafka_partition int, kafka_timestamp timestamp, value string")


def test_quarantine_summary_counts_every_reject(spark, sf_dir):
    from pyspark.sql import functions as F

    from riskloom.plans import topic_jobs

    summary = topic_jobs.quarantine_summary(spark, sf_dir)
    rejects = topic_jobs.validate_events(spark, sf_dir).filter(F.col("reject_reason").isNotNull())
    assert summary.agg(F.sum("messages")).first()[0] == rejects.count()
    by_reason = {r["reject_reason"]: r["n"] for r in summary.groupBy("reject_reason").agg(
        F.sum("messages").alias("n")).collect()}
    assert by_reason == {r["reject_reason"]: r["count"] for r in rejects.groupBy("reject_reason").count().collect()}
