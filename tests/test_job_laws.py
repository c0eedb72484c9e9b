"""Laws of registered jobs that have no SQL statement, run over the stored tables."""

import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.config import FEATURES, MONEY_COLUMNS
from riskloom.plans import alert_reports, explain_jobs, model_jobs

LEDGER_COLUMNS = ("type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "isFraud")


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.fixture(scope="module")
def ledger(sf_dir):
    return [_key(tuple(r[c] for c in LEDGER_COLUMNS))
            for r in pq.read_table(os.path.join(sf_dir, "txn_history.parquet")).to_pylist()]


def _complete(rows):
    return [r for r in rows if r[0] is not None and r[6] is not None
            and all(v is not None and v != "NaN" for v in r[1:6])]


def test_sample_exact_job(spark, sf_dir, ledger):
    got = [_key(tuple(r)) for r in model_jobs.sample_exact(spark, sf_dir).select(*LEDGER_COLUMNS).collect()]
    assert len(got) == min(200000, len(ledger))
    assert not (Counter(got) - Counter(ledger))


def test_split_jobs(spark, sf_dir, ledger):
    complete = _complete(ledger)
    for job in (model_jobs.random_split, model_jobs.stratified_split):
        rows = job(spark, sf_dir).collect()
        assert Counter(_key(tuple(r[c] for c in LEDGER_COLUMNS)) for r in rows) == Counter(complete)
        assert sum(r["split"] == "test" for r in rows) == math.ceil(0.2 * len(complete))
    strat = Counter((r["split"], r["isFraud"]) for r in model_jobs.stratified_split(spark, sf_dir).collect())
    fraud = sum(1 for r in complete if r[6] == 1)
    test_total = math.ceil(0.2 * len(complete))
    assert abs(strat[("test", 1)] - fraud * test_total / len(complete)) < 1


def test_undersample_job(spark, sf_dir):
    kept = model_jobs.undersample_majority(spark, sf_dir).groupBy("isFraud").count().collect()
    counts = {r["isFraud"]: r["count"] for r in kept}
    assert counts[0] == min(math.floor(counts[1] * 5), counts[0])
    train = model_jobs.stratified_split(spark, sf_dir).filter("split = 'train' and isFraud = 1").count()
    assert counts[1] == train


def test_encode_features_job(spark, sf_dir):
    rows = model_jobs.encode_features(spark, sf_dir)
    types = sorted(r[0] for r in rows.select("type").distinct().collect())
    width = len(types) + len(MONEY_COLUMNS)
    assert rows.filter(F.size("features") != width).count() == 0
    stats = rows.select([F.col("features")[len(types) + j].alias(f"x{j}") for j in range(len(MONEY_COLUMNS))])
    for j in range(len(MONEY_COLUMNS)):
        mean, std = stats.agg(F.avg(f"x{j}"), F.stddev_pop(f"x{j}")).first()
        assert abs(mean) < 1e-6 and (abs(std - 1) < 1e-6 or std == 0)
    first = rows.first()
    assert first["features"][types.index(first["type"])] == 1.0


def test_background_sample_job(spark, sf_dir):
    a = explain_jobs.background_sample(spark, sf_dir).collect()
    b = explain_jobs.background_sample(spark, sf_dir).collect()
    assert len(a) == 100 and len({r["id"] for r in a}) == 100
    assert sorted(r["id"] for r in a) == sorted(r["id"] for r in b)
    assert all(r["type"] is not None and all(r[c] is not None and not math.isnan(r[c]) for c in MONEY_COLUMNS)
               for r in a)


def test_analyst_prompts_job(spark, sf_dir):
    prompts = explain_jobs.analyst_prompts(spark, sf_dir).collect()
    # Alerts with a missing amount need a review too.
    cands = alert_reports.review_candidates(spark, sf_dir).collect()
    assert len(prompts) == len(cands) and {r["id"] for r in prompts} == {r["id"] for r in cands}
    for p in prompts:
        assert "150 words" in p["prompt"] and "Top feature contributions" in p["prompt"]


def test_explain_request_items_job(spark, sf_dir):
    rows = explain_jobs.explain_request_items(spark, sf_dir).collect()
    explain_count = sum(1 for r in pq.read_table(os.path.join(sf_dir, "score_requests.parquet")).to_pylist()
                        if r["endpoint"] == "/explain")
    assert len(rows) == explain_count
    for r in rows:
        if r["reject_reason"] is None:
            assert len(r["contributions"]) == len(FEATURES) == len(r["explanation"])
            assert r["is_fraud"] == (r["fraud_probability"] >= 0.9 - 1e-9) or r["fraud_probability"] == 0.9
        else:
            assert r["fraud_probability"] is None and r["contributions"] is None
