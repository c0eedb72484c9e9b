"""Money that passes through an account: received by transfer, then cashed out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pass_through_accounts(ledger: DataFrame, hours: int = 24) -> DataFrame:
    """Accounts that cash out within ``hours`` of receiving a transfer, with the rows that take part.

    Repeated ledger rows count once.  Rows are summed per account and hour before
    transfers and cash-outs meet, so a busy account has one row per hour of the
    ledger, and no pairs are formed.
    """
    moves = ledger.filter(F.col("type").isin("TRANSFER", "CASH_OUT")).dropDuplicates()
    is_in = F.col("type") == "TRANSFER"
    moves = moves.withColumn("account", F.when(is_in, F.col("nameDest")).otherwise(F.col("nameOrig")))
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    fraud = F.col("isFraud") == 1
    hourly = moves.filter(F.col("account").isNotNull()).groupBy("account", "step").agg(
        F.count_if(is_in).alias("ins"), F.count_if(~is_in).alias("outs"),
        F.sum(F.when(is_in, amount)).alias("in_sum"), F.sum(F.when(~is_in, amount)).alias("out_sum"),
        F.count_if(is_in & fraud).alias("in_fraud"), F.count_if(~is_in & fraud).alias("out_fraud"))
    by_hour = Window.partitionBy("account").orderBy("step")
    next_out = F.min(F.when(F.col("outs") > 0, F.col("step"))).over(by_hour.rangeBetween(0, hours))
    last_in = F.max(F.when(F.col("ins") > 0, F.col("step"))).over(by_hour.rangeBetween(-hours, 0))
    near = hourly.withColumns({"next_out": next_out, "last_in": last_in})
    paid_in = (F.col("ins") > 0) & F.col("next_out").isNotNull()
    paid_out = (F.col("outs") > 0) & F.col("last_in").isNotNull()
    return near.filter(paid_in | paid_out).groupBy("account").agg(
        F.sum(F.when(paid_in, F.col("ins")).otherwise(0)).alias("transfers"),
        F.sum(F.when(paid_out, F.col("outs")).otherwise(0)).alias("cash_outs"),
        F.sum(F.when(paid_in, F.col("in_sum"))).alias("amount_in"),
        F.sum(F.when(paid_out, F.col("out_sum"))).alias("amount_out"),
        F.min(F.when(paid_in, F.col("next_out") - F.col("step"))).cast("int").alias("shortest_hours"),
        F.sum(F.when(paid_in, F.col("in_fraud")).otherwise(0)
              + F.when(paid_out, F.col("out_fraud")).otherwise(0)).alias("fraud_rows"))
