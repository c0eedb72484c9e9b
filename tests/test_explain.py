"""Exact Shapley values and weighted contributions against direct computation."""

import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from riskloom.config import FEATURES
from riskloom.operators import explain
from riskloom.plans import explain_jobs


def stand_in(r):
    t, a, oo, no, od = r[0], r[1], r[2], r[3], r[4]
    p = (40 if t in ("TRANSFER", "CASH_OUT") else 0) + (90 if oo == a and no == 0 else 0)
    return (p + min(math.floor(a / 5000), 50) + (20 if od == 0 else 0)) / 200


def brute_shapley(x, background):
    n = len(FEATURES)

    def v(s):
        return sum(stand_in([x[j] if j in s else b[j] for j in range(n)]) for b in background) / len(background)

    phis = []
    for i in range(n):
        total = 0.0
        others = [j for j in range(n) if j != i]
        for k in range(n):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                total += w * (v(set(s) | {i}) - v(set(s)))
        phis.append(total)
    return phis, v(set()), v(set(range(n)))


def test_shapley_matches_brute_force(spark):
    # Made-up rows and background.
    schema = "id long, type string, amount double, oldbalanceOrg double, newbalanceOrig double, " \
             "oldbalanceDest double, newbalanceDest double"
    rows = [(1, "TRANSFER", 250000.0, 250000.0, 0.0, 0.0, 250000.0), (2, "PAYMENT", 900.0, 1000.0, 100.0, 5.0, 0.0),
            (3, "CASH_OUT", 60000.0, 0.0, 0.0, 0.0, 60000.0)]
    bg = [("DEBIT", 100.0, 500.0, 400.0, 0.0, 100.0), ("CASH_OUT", 300000.0, 300000.0, 0.0, 10.0, 0.0),
          ("PAYMENT", 12.0, 0.0, 0.0, 0.0, 0.0)]
    background = explain.background_literal(spark.createDataFrame(bg, schema.split(", ", 1)[1]), 100)
    wide = {r["id"]: r for r in explain.shapley_wide(spark.createDataFrame(rows, schema), background).collect()}
    for r in rows:
        phis, base, pred = brute_shapley(r[1:], bg)
        got = wide[r[0]]
        assert got["phi"] == pytest.approx(phis, abs=1e-12)
        assert got["base_value"] == pytest.approx(base) and got["prediction"] == pytest.approx(pred)


def test_shapley_job_laws(spark, sf_dir):
    sv = explain_jobs.shapley_values(spark, sf_dir)
    per = sv.groupBy("id").agg(F.sum("phi").alias("s"), F.first("base_value").alias("b"),
                               F.first("prediction").alias("p"))
    assert per.filter(F.abs(F.col("s") - (F.col("p") - F.col("b"))) > 1e-9).count() == 0
    assert sv.filter((F.col("feature") == "newbalanceDest") & (F.col("phi") != 0)).count() == 0
    assert sv.groupBy("id").count().filter("count != 6").count() == 0


def test_explanation_sentences(spark, sf_dir):
    rec = explain_jobs.explain_transactions(spark, sf_dir).first()
    values = [c["value"] for c in rec["contributions"]]
    assert [abs(v) for v in values] == sorted((abs(v) for v in values), reverse=True)
    for c, text in zip(rec["contributions"], rec["explanation"]):
        verb = "increases" if c["value"] > 0 else "decreases"
        assert text == f"{c['feature']} {verb} fraud risk by {abs(c['value']):.4f}"


def test_weighted_contributions_brute_force(spark, sf_dir):
    import pyarrow.parquet as pq

    cat = [m for m in pq.read_table(os.path.join(sf_dir, "model_catalog.parquet")).to_pylist()
           if m["model_id"] == "rf-v1"][0]
    alerts = {a["id"]: a for a in pq.read_table(os.path.join(sf_dir, "alert_store.parquet")).to_pylist()}
    got = {r["id"]: r["top_features"] for r in explain_jobs.weighted_contributions(spark, sf_dir).collect()}
    complete = [a for a in alerts.values() if a["type"] is not None and all(
        a[c] is not None and not math.isnan(a[c]) for c in FEATURES[1:])]
    assert set(got) == {a["id"] for a in complete}
    scale = dict(zip(cat["numerical"], zip(cat["scaler_mean"], cat["scaler_std"])))
    for a in complete[:200]:
        vals = []
        for pos, (name, w) in enumerate(zip(cat["encoded_names"], cat["importances"])):
            enc = (a[name] - scale[name][0]) / scale[name][1] if name in scale else float(a["type"] == name[5:])
            vals.append((round(w * abs(enc) + 0.0, 4), pos, name))
        top = sorted(vals, key=lambda t: (-t[0], t[1]))[:6]
        assert [f["feature"] for f in got[a["id"]]] == [n for _, _, n in top]
        assert [f["value"] for f in got[a["id"]]] == pytest.approx([v for v, _, _ in top])
