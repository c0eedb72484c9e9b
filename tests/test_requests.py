"""Batch serving of scoring requests against a plain-Python reading of each body."""

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from riskloom.operators.requests import batch_summary, request_load, score_items

FIELDS = ("type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")


def stand_in(t, a, oo, no, od):
    points = (40 if t in ("TRANSFER", "CASH_OUT") else 0) + (90 if oo == a and no == 0 else 0)
    points += min(math.floor(a / 5000), 50) + (20 if od == 0 else 0)
    return points / 200


def number(v):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    try:
        return float(v) if math.isfinite(float(v)) else None
    except ValueError:
        return None


def reason(item):
    if not isinstance(item, dict):
        item = {}
    for f in FIELDS:
        v = item.get(f)
        if v is None:
            return f"missing_{f}"
        if f == "type":
            if not isinstance(v, str):
                return "invalid_type"
        elif number(v) is None:
            return f"invalid_{f}"
    return None


def expected(request_id, endpoint, body):
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        obj = None
    items = None
    if isinstance(obj, dict):
        items = obj.get("transactions") if endpoint == "/predict/batch" else [obj]
    if not isinstance(obj, dict) or not isinstance(items, list):
        return [(request_id, 0, None, "bad_json", None, None, None, None)]
    reasons = [reason(i) for i in items]
    failed = any(r is not None for r in reasons)
    out = []
    for k, (item, r) in enumerate(zip(items, reasons)):
        tid = item.get("transaction_id") if isinstance(item, dict) else None
        tid = None if tid is None else (tid if isinstance(tid, str) else json.dumps(tid))
        if r is None and failed:
            r = "batch_rejected"
        if r is not None:
            out.append((request_id, k, tid, r, None, None, None, None))
            continue
        s = stand_in(item["type"], *[number(item[f]) for f in FIELDS[1:5]])
        level = ("CRITICAL" if s >= 0.9 else "HIGH" if s >= 0.7 else "MEDIUM" if s >= 0.5
                 else "LOW" if s >= 0.3 else "MINIMAL")
        out.append((request_id, k, tid, None, round(s + 1e-12, 4), s >= 0.9, 0.9, level))
    return out


# Made-up request bodies with the failure shapes a service receives.
EDGE = [
    (1, "/predict", '{"type": "CASH_OUT", "amount": 450000, "oldbalanceOrg": 450000, "newbalanceOrig": 0, '
                    '"oldbalanceDest": 0, "newbalanceDest": 0}'),
    (2, "/predict", '{"type": 5, "amount": 1, "oldbalanceOrg": 1, "newbalanceOrig": 1, "oldbalanceDest": 1, '
                    '"newbalanceDest": 1}'),
    (3, "/predict", '{"type": "DEBIT", "amount": "12.5", "oldbalanceOrg": "abc", "newbalanceOrig": 1, '
                    '"oldbalanceDest": 1, "newbalanceDest": 1}'),
    (4, "/predict", ""), (5, "/predict", "[1]"), (6, "/predict/batch", '{"transactions": "x"}'),
    (7, "/predict/batch", '{"transactions": []}'), (8, "/predict/batch", '{"other": 1}'),
    (9, "/predict/batch", '{"transactions": [{"type": "PAYMENT", "amount": -3, "oldbalanceOrg": 0, '
                          '"newbalanceOrig": 0, "oldbalanceDest": 0, "newbalanceDest": 0, "x": 1}]}'),
    (10, "/predict/batch", '{"transactions": [{"type": "PAYMENT", "amount": 3, "oldbalanceOrg": 0, '
                           '"newbalanceOrig": 0, "oldbalanceDest": 0, "newbalanceDest": 0}, {"type": null}]}'),
    (11, "/predict", '{"type": "TRANSFER", "amount": 1'),
    (12, "/predict", '{"type": 5, "extra": {"type": "DEBIT"}}'), (13, "/predict", '{"type": "DEBIT"} trailing'),
    (14, "/predict", '{"type": "DEBIT", "amount": "12.5d"}'), (15, "/predict", '{"type": "DEBIT", "amount": "NaN"}'),
    (16, "/predict/batch", '{"transactions": [5, "{}"]}'),
]


def _requests(spark, source):
    if source == "edge":
        rows = EDGE
    else:
        path = os.path.join(os.environ["TEST_DATA_DIR"], source, "score_requests.parquet")
        rows = [(r["request_id"], r["endpoint"], r["body"]) for r in pq.read_table(path).to_pylist()]
    rows = [r for r in rows if r[1] in ("/predict", "/predict/batch")]
    return rows, spark.createDataFrame(rows, "request_id long, endpoint string, body string")


@pytest.mark.parametrize("source", ["edge", "sf0.01", "odd"])
def test_score_items_match_python(spark, source):
    rows, df = _requests(spark, source)
    got = sorted(tuple(r) for r in score_items(df).collect())
    want = sorted(x for r in rows for x in expected(*r))
    assert [g[:4] for g in got] == [w[:4] for w in want]
    for g, w in zip(got, want):
        if w[4] is not None:
            assert g[4] == pytest.approx(w[4]) and g[5:] == w[5:]


@pytest.mark.parametrize("source", ["edge", "sf0.01"])
def test_batch_summary(spark, source):
    rows, df = _requests(spark, source)
    got = {r["request_id"]: (r["total_scored"], r["total_flagged"]) for r in batch_summary(df).collect()}
    want = {}
    for rid, endpoint, body in rows:
        if endpoint != "/predict/batch":
            continue
        items = expected(rid, endpoint, body)
        if items and all(i[3] is None for i in items) and items[0][1] == 0 and items[0][4] is not None:
            want[rid] = (len(items), sum(1 for i in items if i[5]))
    assert got == want


def test_request_load(spark):
    now = dt.datetime(2026, 3, 1, 10, 59)
    rows = [(i, endpoint, body, now) for i, endpoint, body in EDGE]
    load = request_load(spark.createDataFrame(rows, "request_id long, endpoint string, body string, "
                                                    "received_at timestamp"))
    got = {r["endpoint"]: tuple(r)[1:] for r in load.collect()}
    hour = dt.datetime(2026, 3, 1, 10)
    # An empty batch is no reject; unreadable bodies have no items.
    assert got["/predict/batch"] == (hour, 6, 5, 4, 4 / 6)
    assert got["/predict"] == (hour, 10, 6, 9, 0.9)
