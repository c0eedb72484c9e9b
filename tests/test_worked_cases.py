"""Reports and curves on a few rows, against results worked out by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskloom.operators import alerts, evaluation

ALERT = ("id long, transaction_id string, timestamp double, type string, amount double, ml_score double, "
         "severity string, is_fraud_ml int, is_fraud_true int, rule_flag int")


def stored(spark, *rows):
    return spark.createDataFrame(list(rows), ALERT)


@pytest.fixture(scope="module")
def clean(spark):
    return alerts.clean_alerts(stored(
        spark,
        (4, "txn_1", 60.0, "TRANSFER", 10.0, 0.9, "Critical", 1, 1, 0),
        (2, "txn_1", 60.0, "TRANSFER", 10.0, 0.7, "high", 1, None, 1),  # stored first, so this copy stays
        (3, "TXN_2", 60.0, "CASH_OUT", 20.0, 0.8, " high", 0, 1, 1),
        (5, "txn_3", None, "TRANSFER", None, 0.95, "critical", 0, 0, None),
        (6, None, 119.5, "TRANSFER", 5.0, 0.99, None, 1, 1, 0),
        (7, "txn_4", 120.0, "PAYMENT", 1.0, None, "low", 0, None, 0)))


def test_headline_figures(clean):
    assert tuple(alerts.alert_kpis(clean).first()) == (5, 0.86, 2, 36.0, 1, 2)


def test_search_breaks_ties_by_id_and_puts_unknown_times_last(clean):
    found = alerts.search_alerts(clean, "^txn_", 0.7, ["TRANSFER", "CASH_OUT"]).orderBy("rank").collect()
    assert [(r["rank"], r["id"]) for r in found] == [(1, 2), (2, 3), (3, 5)]
    assert [r["id"] for r in alerts.search_alerts(clean, "", 0, [], limit=2).orderBy("rank").collect()] == [7, 6]
    assert tuple(alerts.search_stats(clean, "^txn_", 0.7, ["TRANSFER", "CASH_OUT"]).first()) == (3, 30.0, 15.0, 20.0)


@pytest.mark.parametrize("limit", [100, None])
def test_review_takes_all_alerts_only_if_none_qualifies(clean, limit):
    def ids(rows):
        return [(r["rank"], r["id"]) for r in alerts.review_candidates(rows, limit=limit).orderBy("rank").collect()]

    assert ids(clean) == [(1, 6), (2, 2), (3, 5)]  # the padded severity of 3 is none of the known words
    assert ids(clean.filter(F.col("id").isin(3, 7))) == [(1, 7), (2, 3)]


def test_timeline_counts_named_alerts_by_minute(clean):
    rows = alerts.detection_timeline(clean).orderBy("minute").collect()
    assert [tuple(r) for r in rows] == [(datetime.fromtimestamp(60), 2, 2, 2), (datetime.fromtimestamp(120), 1, 0, 0)]


def test_histogram_edges(spark):
    scores = [0.0, 0.0499999, 0.05, 0.15, 0.1499, 0.95, 1.0, 1.2, -0.1, None]
    rows = spark.createDataFrame([(s, "high") for s in scores], "ml_score double, severity string")
    found = {round(r["bin_start"] * 20): r["alerts"] for r in alerts.score_histogram(rows).collect()}
    assert found == {0: 2, 1: 2, 2: 1, 3: 1, 19: 3}


def test_curves_with_tied_scores(spark):
    scored = spark.createDataFrame([(1, 0.9), (1, 0.8), (0, 0.8), (0, 0.3)], "y int, s double")
    cum = evaluation.cumulative(scored)
    roc = [(r["fpr"], r["tpr"]) for r in evaluation.roc_curve(cum).orderBy("point").collect()]
    assert roc == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    assert tuple(evaluation.roc_auc(cum).first()) == (0.875, 2, 2)
    assert evaluation.average_precision(cum).first()["ap"] == pytest.approx(0.5 + 0.5 * 2 / 3)


def test_best_threshold_is_the_lowest_of_equals(spark):
    scored = spark.createDataFrame([(1, 0.9), (0, 0.2)], "y int, s double")
    best = evaluation.best_threshold(evaluation.threshold_sweep(scored, evaluation.grid(10, 90, 10))).first()
    assert (best["threshold"], best["f1"]) == (0.3, 1.0)


def test_curves_without_positives(spark):
    cum = evaluation.cumulative(spark.createDataFrame([(0, 0.5)], "y int, s double"))
    assert evaluation.roc_auc(cum).first()["auc"] is None
    assert evaluation.average_precision(cum).first()["ap"] is None
