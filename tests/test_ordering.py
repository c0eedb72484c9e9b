"""Global numbering and running totals without a one-task window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.operators.ordering import number_rows, running_totals


def test_number_rows_consecutive_in_order(spark):
    df = spark.createDataFrame([(i % 37, i) for i in range(2000)], "k int, v int").repartition(7)
    out = number_rows(df, [F.col("k"), F.col("v")], "n", start=5).orderBy("n").collect()
    assert [r["n"] for r in out] == list(range(5, 2005))
    assert [(r["k"], r["v"]) for r in out] == sorted((i % 37, i) for i in range(2000))


def test_running_totals_match_window(spark):
    df = spark.createDataFrame([(i * 0.37 % 1, i % 3) for i in range(3000)], "s double, x int")
    per = df.groupBy("s").agg(F.sum("x").alias("x"))
    got = {r["s"]: r["cum_x"] for r in running_totals(per, "s", ["x"], descending=True, buckets=8).collect()}
    w = Window.orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = {r["s"]: r["c"] for r in per.select("s", F.sum("x").over(w).alias("c")).collect()}
    assert got == want
