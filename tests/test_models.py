"""Training, saving, loading and evaluating models: round trips and laws."""

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from riskloom.operators import evaluation as ev
from riskloom.operators import explain
from riskloom.plans import explain_jobs, model_jobs, note_jobs
from riskloom.sources.tables import read_table


@pytest.fixture(scope="module")
def trained(spark, sf_dir):
    return model_jobs.latest_forest(spark, sf_dir)


def test_training_laws(spark, sf_dir, trained):
    assert trained.test_rows == math.ceil(0.2 * trained.sampled_rows)
    split = spark.read.parquet(trained.test_path)
    assert split.count() == trained.test_rows
    assert trained.threshold in [k / 10 for k in range(1, 10)]
    assert trained.test_auc is not None and trained.test_auc > 0.5


def test_holdout_summary_laws(spark, sf_dir, trained):
    rows = {r["metric"]: r["value"] for r in model_jobs.evaluate_forest_holdout(spark, sf_dir).collect()}
    tp, fp, fn, tn = (rows[k] for k in ("True Positives", "False Positives", "False Negatives (missed)",
                                        "True Negatives"))
    assert tp + fp + fn + tn == trained.test_rows
    assert rows["Best Threshold"] == 0.9
    assert rows["Accuracy"] == round((tp + tn) / (tp + fp + fn + tn), 4)
    for k in ("ROC-AUC", "Accuracy", "Precision (Fraud)", "Recall (Fraud)", "F1 Score (Fraud)"):
        assert 0.0 <= rows[k] <= 1.0


def test_save_and_load_report(spark, sf_dir):
    row = model_jobs.save_and_load_model(spark, sf_dir).first()
    assert row["class_name"] == "RandomForestClassifier"
    assert row["categorical"] == ["type"]


def test_weak_label_logistic_accuracy(spark, sf_dir):
    rep = {r["label"]: r for r in model_jobs.train_weak_label_logistic(spark, sf_dir).collect()}
    assert set(rep) == {"0", "1", "accuracy"}
    assert rep["0"]["support"] + rep["1"]["support"] == rep["accuracy"]["support"]
    assert rep["accuracy"]["f1"] >= 0.95


def test_balanced_logistic_report(spark, sf_dir):
    rep = {r["label"]: r for r in model_jobs.train_balanced_logistic(spark, sf_dir).collect()}
    assert rep["0"]["support"] + rep["1"]["support"] == rep["roc_auc"]["support"]
    assert 0.5 < rep["roc_auc"]["f1"] <= 1.0


def test_threshold_tuned_on_validation_split(spark, sf_dir):
    from dataclasses import replace

    settings = replace(model_jobs.SETTINGS, validation_share=0.25, trees=20)
    t = model_jobs.train_forest(spark, sf_dir, settings)
    assert t.threshold in [k / 10 for k in range(1, 10)]
    assert t.test_rows == math.ceil(0.2 * t.sampled_rows)
    assert 0.0 <= t.test_f1 <= 1.0


def test_saved_model_shapley_values_add_up(spark, sf_dir, trained):
    rows = explain_jobs.explain_alerts_with_saved_model(spark, sf_dir)
    per_alert = rows.groupBy("id").agg(F.sum("phi").alias("phi"), F.first("base_value").alias("b"),
                                       F.first("prediction").alias("p"), F.count("feature").alias("n")).collect()
    assert per_alert and all(r["n"] == 6 and abs(r["phi"] - (r["p"] - r["b"])) < 1e-9 for r in per_alert)


def test_every_alert_is_explained(spark, sf_dir, trained):
    every = explain_jobs.explain_every_alert(spark, sf_dir)
    assert every.count() == 6 * explain.complete(read_table(spark, sf_dir, "alert_store")).count()
    some = explain_jobs.explain_alerts_with_saved_model(spark, sf_dir)
    assert some.join(every.withColumnRenamed("phi", "same"), ["id", "feature"]).filter("abs(phi - same) < 1e-9").count() == some.count()


def test_notes_are_written_once_with_their_reasons(spark, sf_dir, trained, tmp_path):
    # A folder of its own, as good notes are kept for later runs over the same tables.
    for name in ("alert_store", "note_cache", "txn_history"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf_dir}/{name}.parquet")

    def generate(prompt):
        if "CASH_OUT" in prompt:
            raise RuntimeError("the made-up service is down")
        return prompt if "TRANSFER" in prompt else " \n"

    first = note_jobs.write_notes_with_reasons(spark, str(tmp_path), generate).collect()
    pending = note_jobs.pending_explanations(spark, str(tmp_path)).filter("transaction_id is not null").count()
    written = [r for r in first if r["explanation"]]
    assert len(first) == pending and 0 < len(written) < pending
    explained = [r for r in written if r["reasons"]]
    assert explained and all(f"- {r['reasons'][0]['feature']}: {r['reasons'][0]['phi']:+.4f}" in r["explanation"] for r in explained)
    second = note_jobs.write_notes_with_reasons(spark, str(tmp_path), lambda prompt: None).collect()
    assert {r["transaction_id"] for r in second} == {r["transaction_id"] for r in first if not r["explanation"]}


def test_thin_roc_curve_keeps_the_area(spark):
    # Scores 0.9, 0.8 and 0.7 add one fraud row each, so the middle one is on a straight line.
    pairs = [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (1, 0.5), (0, 0.5)]
    cum = ev.cumulative(spark.createDataFrame(pairs, "y int, s double"))
    points = sorted(tuple(r) for r in ev.thin_roc_curve(cum).select("point", "fpr", "tpr", "threshold").collect())
    assert points == [(0, 0.0, 0.0, None), (1, 0.0, 0.25, 0.9), (2, 0.0, 0.75, 0.7), (3, 0.5, 0.75, 0.6),
                      (4, 1.0, 1.0, 0.5)]
