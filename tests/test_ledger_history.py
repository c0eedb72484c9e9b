"""Money trails, daily summaries and the id index against plain readings of the same rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import daily, id_search
from riskloom.operators.trails import trace_stolen_money
from riskloom.session import read_stored, run_folder
from riskloom.sources.tables import read_table

LEDGER = "step int, type string, amount double, nameOrig string, nameDest string, isFraud int"


def _trails(rows):
    """Follow every trail payment by payment."""
    rows = list({tuple("nan" if x != x else x for x in r): r for r in rows}.values())
    moves = [r for r in rows if r[1] in ("TRANSFER", "CASH_OUT") and r[3] is not None and r[4] is not None]
    hops = {i: 1 for i, r in enumerate(moves) if r[5] == 1}
    sent = defaultdict(list)
    for i, r in enumerate(moves):
        sent[r[3]].append(i)
    last = list(hops)
    while last:
        found = {j for i in last for j in sent[moves[i][4]] if moves[j][0] >= moves[i][0] and j not in hops}
        hops |= {j: hops[last[0]] + 1 for j in found}
        last = sorted(found)

    def total(part):
        amounts = [r[2] for r in part if r[2] is not None and r[2] == r[2]]
        return math.fsum(amounts) if amounts else None

    out = {}
    for account in {moves[i][4] for i in hops}:
        into = [i for i in hops if moves[i][4] == account]
        first = min(moves[i][0] for i in into)
        out[account] = (first, min(hops[i] for i in into), total(moves[i] for i in into),
                        total(r for r in moves if r[3] == account and r[0] >= first))
    return out


def test_trails(spark, sf_dir):
    # Made-up payments among a few accounts, with loops, repeats and missing values.
    rng = np.random.default_rng(11)
    rows = [(int(rng.integers(1, 60)), str(rng.choice(["TRANSFER", "CASH_OUT", "PAYMENT"])), float(rng.integers(1, 99)),
             f"C{rng.integers(60)}", f"C{rng.integers(60)}", int(rng.random() < 0.02)) for _ in range(300)]
    rows += rows[:20] + [(5, "TRANSFER", math.nan, "C1", "C2", 1)] * 2 + [(6, "TRANSFER", None, "C2", "X", None), (6, "TRANSFER", 1.0, None, "Y", 1)]
    stored = read_table(spark, sf_dir, "txn_history")
    for table, plain in ((spark.createDataFrame(rows, LEDGER), rows), (stored, [
            (r["step"], r["type"], r["amount"], r["nameOrig"], r["nameDest"], r["isFraud"])
            for r in stored.dropDuplicates().filter("type in ('TRANSFER', 'CASH_OUT')").collect()])):
        found = {r["account"]: tuple(r)[1:] for r in trace_stolen_money(table).collect()}
        want = _trails(plain)
        assert found.keys() == want.keys() and len(want) > 5
        assert all(found[a] == pytest.approx(want[a]) for a in want)
    assert trace_stolen_money(spark.createDataFrame(rows, LEDGER).withColumn("isFraud", F.lit(0))).collect() == []


@pytest.fixture(scope="module")
def busy_ledger(spark):
    """Made-up ledger of 40 days with one very busy merchant and many small ones."""
    day = F.floor(F.col("id") / 3000)
    other = F.concat(F.lit("C"), F.floor(F.pow(F.rand(3), 3) * 1500).cast("string"))
    return spark.range(120000).select(
        (day * 24 + F.pmod("id", F.lit(24)) + 1).cast("int").alias("step"), F.concat(F.lit("S"), F.floor(F.rand(1) * 20000).cast("string")).alias("nameOrig"),
        F.when(F.rand(2) < 0.1, "M").when(F.rand(5) > 0.01, other).alias("nameDest"),
        F.when(F.rand(7) > 0.01, F.exp(F.randn(4))).when(F.rand(8) > 0.5, F.lit(math.nan)).alias("amount")).filter("step not between 100 and 190")


@pytest.mark.parametrize("frequent", [daily.FREQUENT, 0.02])
def test_figures_of_any_days_come_from_summaries(spark, busy_ledger, monkeypatch, frequent):
    # With the larger share, summaries leave out accounts that are among a week's busiest.
    monkeypatch.setattr(daily, "FREQUENT", frequent)
    path = run_folder(spark, "test-summaries")
    rows = busy_ledger.toPandas()
    rows["day"] = (rows["step"] - 1) // 24 + 1
    daily.stored_summaries(busy_ledger.filter("step <= 500"), path)
    before = read_stored(spark, path, daily.SCHEMA).count()
    summaries = daily.stored_summaries(busy_ledger, path)
    assert 0 < before < summaries.count() == rows["day"].nunique() == read_stored(spark, path, daily.SCHEMA).count() + 1
    found = daily.account_activity(summaries).collect()
    assert len(found) == 3 * rows["day"].nunique()
    for r in found:
        part = rows[(rows["day"] <= r["day"]) & (rows["day"] > r["day"] - r["period_days"])]
        amounts = part["amount"].dropna()
        assert r["transactions"] == len(part)
        assert r["senders"] == pytest.approx(part["nameOrig"].nunique(), rel=0.05)
        for share, value in ((0.5, r["median_amount"]), (0.95, r["p95_amount"])):
            assert (amounts < value).mean() <= share + 0.01 and (amounts <= value).mean() >= share - 0.01
    ranked = defaultdict(list)
    for r in daily.busiest_recipients(summaries).collect():
        ranked[r["day"]].append(r)
    inexact = 0
    for day, top in ranked.items():
        counts = rows[(rows["day"] <= day) & (rows["day"] > day - 7)]["nameDest"].value_counts()
        assert len(top) == 10 and sorted(r["rank"] for r in top) == list(range(1, 11))
        for r in top:
            assert r["received"] - r["max_error"] <= counts[r["nameDest"]] <= r["received"]
            assert r["max_error"] <= frequent * counts.sum()
            inexact += r["max_error"] > 0
        assert counts.drop([r["nameDest"] for r in top]).max() <= min(r["received"] for r in top)
    assert len(ranked) == rows["day"].nunique() and bool(inexact) == (frequent == 0.02)


def test_summaries_of_odd_days(spark):
    rows = [(1, None, None, None), (1, math.nan, "a", None), (25, 5.0, "a", "b")]
    table = spark.createDataFrame(rows, "step int, amount double, nameOrig string, nameDest string")
    path = run_folder(spark, "test-summaries")
    assert daily.stored_summaries(table.limit(0), path).collect() == []
    summaries = daily.stored_summaries(table, path)
    found = {(r["day"], r["period_days"]): tuple(r)[2:] for r in daily.account_activity(summaries).collect()}
    assert found[1, 1] == (2, 1, None, None) and found[2, 1] == (1, 1, 5.0, 5.0) and found[2, 7] == (3, 1, 5.0, 5.0)
    assert [tuple(r) for r in daily.busiest_recipients(summaries).collect()] == [(2, 1, "b", 1, 0)]


def test_searches_read_their_piece_alone(spark):
    path = run_folder(spark, "test-index")
    ids = ["txn_1", "TXN_12", "abcabc", "ab", "", None, "É_1", "é_1", "a%b_c", "txn_12"]
    alerts = spark.createDataFrame(list(enumerate(ids)), "id long, transaction_id string")
    id_search.add_to_index(alerts.filter("id < 5"), path)
    for _ in range(2):
        id_search.add_to_index(alerts, path)
    index = read_stored(spark, path, id_search.SCHEMA)
    asked = ["txn_1", "XN_12", "abca", "B", "%", "_", "", "é_1", "none", "n_1.", "txn_1"]
    found = Counter((r["search"], r["id"]) for r in id_search.search(index, asked).collect())

    def lower(text):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)

    assert found == Counter((s, i) for s in set(asked) for i, t in enumerate(ids) if t is not None and lower(s) in lower(t))
    plan = id_search.search(index, ["txn_12"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(piece" in plan or "EqualTo(piece" in plan
