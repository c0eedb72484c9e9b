"""Severity shares by day, on alerts worked out by hand."""

import datetime as dt

import pytest

from riskloom.operators.alerts import severity_drift
from riskloom.plans.alert_reports import alert_severity_drift


def test_shares_and_changes(spark):
    days = [(1, "high"), (1, "high"), (1, "low"), (1, "unknown"), (4, "high")]
    rows = [(dt.datetime(2026, 3, d, 12), s) for d, s in days]
    out = {(r["day"].day, r["severity"]): r for r in severity_drift(spark.createDataFrame(rows, "created_at timestamp, severity string")).collect()}
    assert len(out) == 12
    assert (out[1, "high"]["alerts"], out[1, "high"]["share"], out[1, "high"]["change"]) == (2, 0.5, None)
    assert (out[4, "high"]["share"], out[4, "high"]["change"], out[4, "low"]["change"]) == (1.0, 0.5, -0.25)


def test_shares_of_a_day_sum_to_one(spark, sf_dir):
    days = alert_severity_drift(spark, sf_dir).groupBy("day").agg({"share": "sum", "severity": "count"}).collect()
    assert days and all(r[1] == pytest.approx(1) and r[2] == 6 or r[2] == pytest.approx(1) and r[1] == 6 for r in days)
