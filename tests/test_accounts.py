"""Pass-through accounts and feature drift against small cases and a pair-by-pair reading."""

import itertools
import math

import pytest

from riskloom.operators.accounts import pass_through_accounts
from riskloom.operators.drift import feature_drift

LEDGER = "step int, type string, amount double, nameOrig string, nameDest string, isFraud int"
FEATURE_ROW = ("type string, amount double, oldbalanceOrg double, newbalanceOrig double, oldbalanceDest double, "
               "newbalanceDest double")


def test_pass_through_matches_pairs(spark):
    # Made-up ledger: every mix of hour, kind and account, with repeats and missing values.
    rows = [(step, kind, float(step), "A", "B", step % 2) for step, kind in itertools.product(
        (1, 20, 45, 69, 200), ("TRANSFER", "CASH_OUT", "transfer"))]
    rows += [(3, "TRANSFER", 7.0, "B", "A", 1), (3, "TRANSFER", 7.0, "B", "A", 1), (3, "TRANSFER", 8.0, None, "A", 0),
             (27, "TRANSFER", math.nan, "B", "A", 0), (300, "TRANSFER", 1.0, "B", None, 0),
             (300, "CASH_OUT", 1.0, None, "B", 0), (45, "CASH_OUT", None, "B", "C", 0)]
    got = {r["account"]: tuple(r)[1:] for r in pass_through_accounts(spark.createDataFrame(rows, LEDGER)).collect()}
    unique, want = list(dict.fromkeys(rows)), {}
    for i, o in itertools.product(unique, unique):
        if i[1] == "TRANSFER" and o[1] == "CASH_OUT" and i[4] and i[4] == o[3] and 0 <= o[0] - i[0] <= 24:
            ins, outs, gaps = want.setdefault(i[4], (set(), set(), []))
            ins.add(i), outs.add(o), gaps.append(o[0] - i[0])

    def total(part):
        amounts = [r[2] for r in part if r[2] is not None and not math.isnan(r[2])]
        return sum(amounts) if amounts else None

    assert got == {a: (len(i), len(o), total(i), total(o), min(g), sum(r[5] for r in i | o))
                   for a, (i, o, g) in want.items()}
    assert set(got) == {"A", "B"}


def test_drift(spark):
    history = spark.createDataFrame([("A", v, 0.0, 0.0, 0.0, v) for v in (1.0, 2.0, 3.0, 4.0)], FEATURE_ROW)
    live = spark.createDataFrame([("A", 3.0, 0.0, 0.0, 0.0, 9.0), ("a", 4.0, 0.0, 0.0, 0.0, 9.0)], FEATURE_ROW)
    for one, other in ((history, live), (live, history)):
        got = {r["feature"]: r["drift"] for r in feature_drift(one, other).collect()}
        assert got == pytest.approx({"type": 0.5, "amount": 0.5, "oldbalanceOrg": 0, "newbalanceOrig": 0,
                                     "oldbalanceDest": 0, "newbalanceDest": 1})
    nothing = feature_drift(history, live.filter("false")).collect()
    assert [r["drift"] for r in nothing] == [None] * 6 and nothing[0]["history_rows"] == 4
