"""Hot keys: one key holding a third of the rows must not change results."""

from pyspark.sql import functions as F

from riskloom.operators import alerts as alert_ops
from riskloom.operators.ordering import number_rows
from riskloom.sources.tables import read_table
from tests.compare import diff


def test_dedupe_with_hot_key(spark):
    # Made-up alerts: a third share one (transaction id, time) pair.
    rows = [(i, "hot" if i % 3 == 0 else f"t{i}", 1.0 if i % 3 == 0 else float(i), "HIGH", 0.7) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, transaction_id string, timestamp double, severity string, "
                                     "ml_score double").repartition(9)
    out = {r["transaction_id"]: r for r in alert_ops.dedupe_alerts(df).collect()}
    assert out["hot"]["id"] == 0 and out["hot"]["copies"] == 1000
    assert len(out) == 2001
    clean = alert_ops.clean_alerts(df)
    assert clean.filter(F.col("severity") != "high").count() == 0


def test_number_rows_with_hot_key(spark):
    df = spark.createDataFrame([(0 if i % 3 == 0 else i, i) for i in range(3000)], "k long, u long").repartition(5)
    out = number_rows(df, [F.col("k"), F.col("u")], "n").orderBy("n").collect()
    assert [r["n"] for r in out] == list(range(3000))
    assert [r["k"] for r in out] == sorted(r["k"] for r in out)
