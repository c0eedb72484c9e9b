"""Following stolen money from account to account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DRAIN_TYPES
from riskloom.session import materialize


def trace_stolen_money(ledger: DataFrame) -> DataFrame:
    """Accounts that money of known fraud may have reached: first_step, hops, received, sent_on.

    A trail begins with a fraudulent payment and goes on with payments that the receiver makes in the same or a later
    hour.  Round k finds the earliest arrival of trails of up to k payments, and only accounts reached earlier than before
    take part in the next round.  The rounds are as many as the longest such trail has payments.  Repeated ledger
    rows count once.
    """
    moves = ledger.filter(F.col("type").isin(*DRAIN_TYPES) & F.col("nameOrig").isNotNull()
                          & F.col("nameDest").isNotNull()).dropDuplicates()
    moves = materialize(moves.select(
        F.col("nameOrig").alias("sender"), F.col("nameDest").alias("account"), "step", (F.col("isFraud") == 1).alias("fraud"),
        F.when(~F.isnan("amount"), F.col("amount")).alias("amount")), "money-moves")
    # Several payments between two accounts in one hour are one way to go.
    ways = materialize(moves.select("sender", "account", "step").distinct(), "ways")
    hops = 1
    reached = materialize(moves.filter("fraud").groupBy("account").agg(F.min("step").alias("first_step")).withColumn(
        "hops", F.lit(hops)), "reached")
    latest = reached
    while not latest.isEmpty():
        hops += 1
        senders = latest.select(F.col("account").alias("sender"), "first_step")
        arrivals = ways.join(senders, "sender").filter("step >= first_step").groupBy("account").agg(F.min("step").alias("arrival"))
        latest = arrivals.join(reached, "account", "left").filter("first_step is null or arrival < first_step").select(
            "account", F.col("arrival").alias("first_step"), F.coalesce("hops", F.lit(hops)).alias("hops"))
        latest = materialize(latest, "newly-reached")
        reached = materialize(reached.join(latest, "account", "left_anti").unionByName(latest), "reached")
    senders = reached.select(F.col("account").alias("sender"), "first_step")
    sent = moves.join(senders, "sender", "left")
    onward = F.coalesce(F.col("step") >= F.col("first_step"), F.lit(False))
    sent = materialize(sent.filter(onward | F.coalesce("fraud", F.lit(False))).select("sender", "account", "amount", onward.alias("onward")),
                       "trail-rows")
    received = sent.groupBy("account").agg(F.sum("amount").alias("received"))
    sent_on = sent.filter("onward").groupBy(F.col("sender").alias("account")).agg(F.sum("amount").alias("sent_on"))
    return reached.join(received, "account", "left").join(sent_on, "account", "left").select(
        "account", F.col("first_step").cast("int").alias("first_step"), F.col("hops").cast("int").alias("hops"), "received", "sent_on")
