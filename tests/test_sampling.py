"""Seeded sampling and splits: exact sizes, disjoint and complete, independent of partitioning."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import sampling


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up labelled rows with repeats: every tenth row is fraud, and the
    # payload repeats every 7 rows, so identical rows occur often.
    data = [(i, i % 7 * 1.0, 1 if i % 10 == 0 else 0) for i in range(5003)]
    return spark.createDataFrame(data, "rid long, amount double, isFraud int")


def ids(df):
    return sorted(r["rid"] for r in df.select("rid").collect())


def test_sample_exact_size_and_repartition(rows):
    a = sampling.sample_exact(rows, 1234, 42, ["rid"])
    b = sampling.sample_exact(rows.repartition(13), 1234, 42, ["rid"])
    assert len(ids(a)) == 1234
    assert ids(a) == ids(b)
    assert ids(sampling.sample_exact(rows, 1234, 7, ["rid"])) != ids(a)
    assert len(ids(sampling.sample_exact(rows, 10 ** 6, 42, ["rid"]))) == 5003


def test_random_split_exact(rows):
    s = sampling.random_split(rows, 0.2, 42, ["rid"])
    test = s.filter(F.col("split") == "test")
    assert test.count() == math.ceil(0.2 * 5003)
    assert s.count() == 5003 and s.select("rid").distinct().count() == 5003
    assert ids(test) == ids(sampling.random_split(rows.repartition(5), 0.2, 42, ["rid"]).filter("split = 'test'"))


def test_stratified_split_quotas(rows):
    s = sampling.stratified_split(rows, "isFraud", 0.2, 42, ["rid"])
    counts = {(r["split"], r["isFraud"]): r["count"] for r in s.groupBy("split", "isFraud").count().collect()}
    total_test = math.ceil(0.2 * 5003)
    assert counts[("test", 0)] + counts[("test", 1)] == total_test
    assert sampling.stratified_quotas({0: 4502, 1: 501}, total_test) == {0: counts[("test", 0)],
                                                                          1: counts[("test", 1)]}
    assert counts[("test", 1)] in (math.floor(501 * total_test / 5003), math.floor(501 * total_test / 5003) + 1)


def test_stratified_quotas_ties_go_to_larger_class():
    assert sampling.stratified_quotas({0: 5, 1: 5, 2: 10}, 3) == {0: 1, 1: 1, 2: 1}
    assert sampling.stratified_quotas({0: 3, 1: 1}, 1) == {0: 1, 1: 0}


def test_undersample(rows):
    train = sampling.stratified_split(rows, "isFraud", 0.2, 42, ["rid"]).filter("split = 'train'").drop("split")
    fraud = train.filter("isFraud = 1").count()
    legit = train.filter("isFraud = 0").count()
    kept = sampling.undersample(train, "isFraud", 0.2, 42, ["rid"])
    assert kept.filter("isFraud = 1").count() == fraud
    assert kept.filter("isFraud = 0").count() == min(math.floor(fraud / 0.2 + 1e-9), legit)


def test_cut_refinement_with_small_direct_limit(rows, monkeypatch):
    monkeypatch.setattr(sampling, "_DIRECT_LIMIT", 3)
    a = sampling.sample_exact(rows, 777, 42, ["rid"])
    monkeypatch.undo()
    assert ids(a) == ids(sampling.sample_exact(rows, 777, 42, ["rid"]))
