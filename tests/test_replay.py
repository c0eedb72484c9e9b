"""Event encoding round trips and the class mix of replayed history."""

import json
import math

from pyspark.sql import functions as F

from riskloom.plans import topic_jobs
from riskloom.sources.tables import read_table


def test_encode_round_trip_and_order(spark, sf_dir):
    events = topic_jobs.encode_history_events(spark, sf_dir).orderBy("seq").collect()
    assert [e["seq"] for e in events] == list(range(len(events)))
    ledger = read_table(spark, sf_dir, "txn_history").filter(
        F.col("type").isNotNull() & F.col("isFraud").isNotNull() & F.col("amount").isNotNull()
        & F.col("oldbalanceOrg").isNotNull() & F.col("newbalanceOrig").isNotNull()
        & F.col("oldbalanceDest").isNotNull() & F.col("newbalanceDest").isNotNull())
    assert len(events) == ledger.count()
    keys = list(json.loads(events[0]["value"]).keys())
    assert keys == ["transaction_id", "timestamp", "type", "amount", "oldbalanceOrg", "newbalanceOrig",
                    "oldbalanceDest", "newbalanceDest", "is_fraud_true"]
    parsed = [json.loads(e["value"]) for e in events]
    steps = [(int(p["timestamp"]) - 1772323200) // 3600 + 1 for p in parsed]
    assert steps == sorted(steps)
    want = sorted((r["type"], repr(r["amount"]), r["isFraud"]) for r in ledger.collect())
    assert sorted((p["type"], repr(float(p["amount"])), p["is_fraud_true"]) for p in parsed) == want


def test_replay_class_mix_bound(spark, sf_dir):
    events = topic_jobs.replay_history_to_topic(spark, sf_dir).collect()
    n = len(events)
    fraud = sum(json.loads(e["value"])["is_fraud_true"] for e in events)
    assert abs(fraud - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)
    assert sorted(e["seq"] for e in events) == list(range(n))
    again = topic_jobs.replay_history_to_topic(spark, sf_dir).orderBy("seq").collect()
    assert [e["value"] for e in sorted(events, key=lambda e: e["seq"])] == [e["value"] for e in again]
