"""Retraining on live traffic: which events count, which rows are copies, and which forest the detector loads next."""

import datetime as dt
import json
from collections import Counter

import pytest

from riskloom.config import FEATURES, LABEL
from riskloom.plans import model_jobs, note_jobs
from riskloom.session import materialize
from riskloom.sources import tables
from riskloom.sources.tables import IDENTITY_COLUMNS, name_rows

EVENT = ("transaction_id string, timestamp string, ts timestamp, kafka_offset long, kafka_partition int, type string, "
         "amount double, oldbalanceOrg double, newbalanceOrig double, oldbalanceDest double, newbalanceDest double, "
         "is_fraud_true int, reject_reason string")


def test_copies_are_numbered(spark, monkeypatch):
    monkeypatch.setattr(tables, "COPIES_AT_ONCE", 7)
    rows = [(1, None)] * 50 + [(2, float("nan"))] * 7 + [(3, 1.0)]
    named = name_rows(spark.createDataFrame(rows, "k int, v double").repartition(5)).collect()
    assert Counter(r["k"] for r in named) == {1: 50, 2: 7, 3: 1}
    assert len({tuple(r[c] for c in IDENTITY_COLUMNS) for r in named}) == 58
    assert sorted(r[IDENTITY_COLUMNS[1]] for r in named if r["k"] == 1) == list(range(50))


@pytest.mark.parametrize("habits_change", [True, False])
def test_the_better_forest_is_deployed(spark, tmp_path, monkeypatch, habits_change):
    # Made-up transactions: fraud empties accounts in the ledger, and may come as payments later on.
    monkeypatch.setattr(model_jobs, "SETTINGS", model_jobs.TrainingSettings(trees=10, max_depth=5))
    monkeypatch.setattr(model_jobs.train_forest, "__defaults__", (model_jobs.SETTINGS, False))

    def row(i, fraud, kind):
        money = (9000.0 + i, 9000.0 + i, 0.0) if fraud else (10.0 + i, 9000.0, 8990.0 - i)
        return (kind if fraud else "PAYMENT", *money, 0.0, 0.0) if kind == "TRANSFER" else (
            kind, 500000.0 + i if fraud else 10.0 + i, 9000.0, 8990.0 - i, 0.0, 0.0)

    ledger = [(*row(i, i % 5 == 0, "TRANSFER"), int(i % 5 == 0)) for i in range(400)]
    kinds = {name: "double" for name in FEATURES} | {"type": "string", LABEL: "int"}
    spark.createDataFrame(ledger, ", ".join(f"{k} {v}" for k, v in kinds.items())).write.parquet(
        f"{tmp_path}/txn_history.parquet")
    messages = []
    for i in range(200):
        fraud = i % 4 == 0
        values = dict(zip(FEATURES, row(i, fraud, "PAYMENT" if habits_change else "TRANSFER")))
        value = json.dumps({"transaction_id": f"t{i}", "timestamp": str(1772323200 + i), **values, "is_fraud_true": int(fraud)})
        messages.append((i, 0, value))
    spark.createDataFrame(messages, "kafka_offset long, kafka_partition int, value string").selectExpr(
        "*", "timestamp_seconds(1772323200 + kafka_offset) AS kafka_timestamp").write.parquet(f"{tmp_path}/txn_stream.parquet")

    before = model_jobs.latest_forest(spark, str(tmp_path))
    result = {r["model"]: r for r in model_jobs.retrain_on_live_labels(spark, str(tmp_path)).collect()}
    assert [result[m]["test_rows"] for m in result] == [40, 40] and result["new"]["test_fraud"] == 10
    assert result["new"]["train_rows"] == 560 and result["current"]["train_rows"] is None
    assert (result["new"]["deployed"], result["current"]["deployed"]) == (habits_change, not habits_change)
    after = model_jobs.latest_forest(spark, str(tmp_path))
    assert (after != before) == habits_change
    assert after.test_rows == (40 if habits_change else before.test_rows)


def test_open_case(spark, sf_dir):
    case = note_jobs.open_case(spark, sf_dir).collect()
    assert len({r["id"] for r in case}) == 1
    other = materialize(note_jobs.attach_explanations(spark, sf_dir).filter("explanation is not null"), "with-notes").first()
    found = note_jobs.open_case(spark, sf_dir, other["transaction_id"]).collect()
    assert other["explanation"] in {r["explanation"] for r in found}
    assert note_jobs.open_case(spark, sf_dir, "no such id").count() == 0
