"""Boundary cases of the detector's rules, severity ladder and risk levels."""

import pytest

from riskloom.config import DetectionSettings
from riskloom.functions.rules import apply_rules, risk_level

# type, amount, old sender balance, new sender balance, score, threshold,
# then expected: high amount, zero balance, final, anomaly, severity, risk level.
CASES = [
    ("CASH_OUT", 450000.0, 450000.0, 0.0, 0.91, 0.6, 1, 0, 1, 1.21, "critical", "CRITICAL"),
    ("PAYMENT", 400000.0, 500000.0, 100000.0, 0.1, 0.6, 0, 0, 0, 0.1, "none", "MINIMAL"),
    ("PAYMENT", 400000.01, 0.0, 0.0, 0.1, 0.6, 1, 0, 1, 0.4, "critical", "MINIMAL"),
    ("TRANSFER", 50000.0, 0.0, 0.0, 0.3, 0.6, 0, 0, 0, 0.3, "none", "LOW"),
    ("TRANSFER", 50000.01, 0.0, 0.0, 0.3, 0.6, 0, 1, 1, 0.5, "high", "LOW"),
    ("CASH_OUT", 500000.0, 0.0, 0.0, 1.0, 0.6, 1, 1, 1, 1.5, "critical", "CRITICAL"),
    ("DEBIT", 100.0, 500.0, 400.0, 0.595, 0.6, 0, 0, 0, 0.595, "none", "MEDIUM"),
    ("DEBIT", 100.0, 500.0, 400.0, 0.6, 0.6, 0, 0, 1, 0.6, "high", "MEDIUM"),
    ("DEBIT", 100.0, 500.0, 400.0, 0.7, 0.6, 0, 0, 1, 0.7, "high", "HIGH"),
    ("DEBIT", 100.0, 500.0, 400.0, 0.9, 0.6, 0, 0, 1, 0.9, "critical", "CRITICAL"),
    ("DEBIT", 100.0, 500.0, 400.0, 0.4, 0.3, 0, 0, 1, 0.4, "medium", "LOW"),
    ("DEBIT", 100.0, 500.0, 400.0, 0.35, 0.3, 0, 0, 1, 0.35, "low", "LOW"),
    ("TRANSFER", None, 0.0, 0.0, 0.5, 0.6, None, None, None, None, "none", "MEDIUM"),
    ("TRANSFER", None, 0.0, 0.0, 0.7, 0.6, None, None, 1, None, "high", "HIGH"),
]


@pytest.mark.parametrize("case", CASES)
def test_boundary(spark, case):
    typ, amount, old, new, score, t, high, zero, final, anomaly, severity, risk = case
    df = spark.createDataFrame(
        [(typ, amount, old, new, 0.0, 0.0, score)],
        "type string, amount double, oldbalanceOrg double, newbalanceOrig double, oldbalanceDest double, "
        "newbalanceDest double, ml_score double")
    row = apply_rules(df, DetectionSettings(ml_threshold=t)).withColumn("risk", risk_level("ml_score")).first()
    assert row["high_amount_flag"] == high
    assert row["zero_balance_mismatch"] == zero
    assert row["is_fraud_final"] == final
    if anomaly is None:
        assert row["anomaly_score"] is None
    else:
        assert row["anomaly_score"] == pytest.approx(anomaly)
    assert row["severity"] == severity
    assert row["risk"] == risk


def test_golden_summary_ratios(spark):
    """The published confusion counts give the published ratios."""
    from pyspark.sql import functions as F

    from riskloom.operators.evaluation import classification_report

    counts = spark.createDataFrame([(44, 19, 10, 39927)], "tp long, fp long, fn long, tn long")
    rep = {r["label"]: r for r in classification_report(counts).collect()}
    assert round(rep["1"]["precision"], 4) == 0.6984
    assert round(rep["1"]["recall"], 4) == 0.8148
    assert round(rep["1"]["f1"], 4) == 0.7521
    assert round(rep["accuracy"]["f1"], 4) == 0.9993
    assert counts.select(F.lit(1)).count() == 1
