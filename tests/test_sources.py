"""Readers and small operators: CSV ledger, multi-part Parquet, unions, lookups, external scorers."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import alerts as alert_ops
from riskloom.operators.detection import external_scorer, stand_in_scorer
from riskloom.sources import history, tables


class FormulaModel:
    """A stand-in model object with predict_proba that reproduces the stand-in score."""

    def predict_proba(self, frame):
        drain = frame["type"].isin(["TRANSFER", "CASH_OUT"]).to_numpy()
        empties = ((frame["oldbalanceOrg"] == frame["amount"]) & (frame["newbalanceOrig"] == 0)).to_numpy()
        points = 40 * drain + 90 * empties + np.minimum(np.floor(frame["amount"].to_numpy() / 5000), 50)
        points = points + 20 * (frame["oldbalanceDest"] == 0).to_numpy()
        p = points / 200
        return np.column_stack([1 - p, p])


def test_csv_reader_cleans_headers(spark):
    folder = tempfile.mkdtemp(prefix="ledger-csv-")
    with open(os.path.join(folder, "part.csv"), "w") as out:
        # Made-up export with padded and prefixed header names.
        out.write(" step ,data/type,amount,oldbalanceOrg,newbalanceOrig,oldbalanceDest,newbalanceDest,isFraud\n")
        out.write("1,TRANSFER,10.5,10.5,0,0,0,1\n2,PAYMENT,abc,1,1,1,1,0\n")
    df = history.read_history_csv(spark, folder)
    rows = sorted(df.select("type", "amount", "isFraud").collect(), key=lambda r: r["type"])
    assert rows[0]["amount"] is None and rows[1]["amount"] == 10.5 and rows[1]["isFraud"] == 1
    with pytest.raises(ValueError, match="isFraud"):
        history.history_features(df.drop("isFraud"))


def test_parquet_parts_and_union(spark):
    folder = tempfile.mkdtemp(prefix="parts-")
    spark.createDataFrame([(1, "a")], "k int, a string").write.parquet(f"{folder}/p=1")
    spark.createDataFrame([(2, 5.0)], "k int, b double").write.parquet(f"{folder}/p=2")
    merged = tables.read_parquet_parts(spark, folder)
    assert set(merged.columns) >= {"k", "a", "b"} and merged.count() == 2
    u = tables.union_parts([spark.createDataFrame([(1,)], "k int"), spark.createDataFrame([("x",)], "a string")])
    assert u.count() == 2 and set(u.columns) == {"k", "a"}
    assert tables.preview(u, 1).count() == 1


def test_lookup_and_review_variants(spark, sf_dir):
    clean = alert_ops.clean_alerts(tables.read_table(spark, sf_dir, "alert_store"))
    some = clean.filter(F.col("transaction_id").isNotNull()).first()["transaction_id"]
    hit = alert_ops.lookup_alert(clean, some).collect()
    newest = clean.filter(F.col("transaction_id") == some).agg(F.max("ts")).first()[0]
    assert len(hit) == 1 and (newest is None or hit[0]["ts"] == newest)
    crit = alert_ops.review_candidates(clean, ["critical"], limit=None, model_flag=False, newest=False)
    assert crit.count() == clean.filter(F.col("severity") == "critical").count()
    assert crit.filter(F.col("severity") != "critical").count() == 0


def test_external_scorer_matches_stand_in(spark, sf_dir):
    rows = tables.read_table(spark, sf_dir, "txn_history").filter(
        F.col("type").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount")
        & F.col("oldbalanceDest").isNotNull())
    a = external_scorer(FormulaModel())(rows).select("ml_score")
    b = stand_in_scorer(rows).select("ml_score")
    got = sorted(r[0] for r in a.collect())
    want = sorted(r[0] for r in b.collect())
    assert len(got) == len(want) and all(math.isclose(x, y, abs_tol=1e-12) for x, y in zip(got, want))


def test_class_balance_by_split(spark):
    df = spark.createDataFrame([("test", 1), ("test", 0), ("train", 0), ("train", 0)], "split string, isFraud int")
    got = {(r["split"], r["isFraud"]): r["share"] for r in history.class_balance_by(df, "split").collect()}
    assert got == {("test", 1): 0.5, ("test", 0): 0.5, ("train", 0): 1.0}
