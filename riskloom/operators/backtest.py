"""What the detector would have caught under other settings, from one pass over the labelled ledger."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import LABEL
from riskloom.functions.numeric import f1, ratio_or_zero
from riskloom.functions.rules import emptied_sender
from riskloom.operators.detection import Scorer, stand_in_scorer


def _reached(limits: Sequence[float], reaches) -> Column:
    """How many of the ascending ``limits`` a row reaches."""
    return sum((F.when(reaches(limit), 1).otherwise(0) for limit in limits), F.lit(0))


def backtest(ledger: DataFrame, thresholds: Sequence[float], high_amounts: Sequence[float], zero_balances: Sequence[float],
             scorer: Scorer = stand_in_scorer) -> DataFrame:
    """Alerts, fraud caught and money missed under each combination of settings; ``best`` marks the highest F1.

    ``ledger`` has complete features and a label.  A row only matters by how many of the limits it reaches, so rows are
    counted by that first.  The few counts then answer all combinations.
    """
    thresholds, high_amounts, zero_balances = map(sorted, (thresholds, high_amounts, zero_balances))
    amount = F.col("amount")
    levels = scorer(ledger).select(
        LABEL, "amount", _reached(thresholds, lambda t: F.col("ml_score") >= t).alias("score"),
        _reached(high_amounts, lambda h: amount > h).alias("high"),
        _reached(zero_balances, lambda z: emptied_sender() & (amount > z)).alias("zero"))
    counts = levels.groupBy("score", "high", "zero", LABEL).agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
    settings = F.array(*(F.struct(*(F.lit(x).alias(n) for n, x in (
        ("t", i), ("h", j), ("z", k), ("threshold", float(t)), ("high_amount", float(h)), ("zero_balance", float(z)))))
        for (i, t), (j, h), (k, z) in product(*(list(enumerate(x)) for x in (thresholds, high_amounts, zero_balances)))))
    tried = counts.select("*", F.inline(settings))
    alert = (F.col("score") > F.col("t")) | (F.col("high") > F.col("h")) | (F.col("zero") > F.col("z"))
    fraud = F.col(LABEL) == 1

    def total(condition, column="rows"):
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    names = ["threshold", "high_amount", "zero_balance"]
    found = tried.groupBy(*names).agg(total(alert).alias("alerts"), total(alert & fraud).alias("caught"),
                                      total(~alert & fraud).alias("missed"), total(~alert & fraud, "amount").alias("missed_amount"))
    precision, recall = ratio_or_zero(F.col("caught"), F.col("alerts")), ratio_or_zero(F.col("caught"), F.col("caught") + F.col("missed"))
    found = found.withColumns({"precision": precision, "recall": recall, "f1": f1(precision, recall)})
    # One row for each combination: a window over all of them is small.
    order = Window.partitionBy(F.lit(1)).orderBy(F.col("f1").desc(), "alerts", *names)
    return found.select(*names, "alerts", "caught", "missed", "precision", "recall", "f1",
                        F.col("missed_amount").cast("double").alias("missed_amount"), (F.row_number().over(order) == 1).alias("best"))
