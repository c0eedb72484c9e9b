"""Daily summaries of the ledger, from which figures of any range of days follow without reading it again.

A summary holds mergeable sketches of senders and amounts, and the day's frequent recipients with exact counts.
Recipients that it leaves out have at most ``left_out`` rows that day, so a range of days knows how far off
each count can be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import materialize, read_stored

HOURS = 24
#: Standard error of distinct counts: 0.8 %.
SENDER_BITS = 14
#: Rank error of quantiles: about 0.4 %.
QUANTILE_SIZE = 800
#: A recipient is kept if it has more than this share of a day's rows, or is one of the day's first ``TOP``.
FREQUENT = 0.001
TOP = 10
SCHEMA = ("day int, transactions bigint, senders binary, amounts binary, counted bigint, left_out bigint, "
          "recipients array<struct<nameDest:string,rows:bigint>>")


def _day() -> Column:
    return (F.floor((F.col("step") - 1) / HOURS) + 1).cast("int")


def summarise(ledger: DataFrame) -> DataFrame:
    """One row for each day of ``ledger``."""
    rows = ledger.select(_day().alias("day"), "nameOrig", "nameDest", F.when(~F.isnan("amount"), F.col("amount")).alias("amount"))
    days = materialize(rows.groupBy("day").agg(
        F.count("*").alias("transactions"), F.hll_sketch_agg("nameOrig", SENDER_BITS).alias("senders"),
        F.kll_sketch_agg_double("amount", QUANTILE_SIZE).alias("amounts"), F.count("nameDest").alias("counted")), "days")
    counts = materialize(rows.filter("nameDest is not null").groupBy("day", "nameDest").agg(F.count("*").alias("rows")), "recipients")
    order = Window.partitionBy("day").orderBy(F.col("rows").desc(), "nameDest")
    first = counts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= TOP).select("day", "nameDest", F.lit(True).alias("first"))
    # Both sides of these joins have a bounded number of rows a day.
    marked = counts.join(F.broadcast(first), ["day", "nameDest"], "left").join(F.broadcast(days.select("day", "counted")), "day")
    kept = F.col("first").isNotNull() | (F.col("rows") > FREQUENT * F.col("counted"))
    frequent = marked.groupBy("day").agg(
        F.collect_list(F.when(kept, F.struct("nameDest", "rows"))).alias("recipients"),
        F.coalesce(F.max(F.when(~kept, F.col("rows"))), F.lit(0)).alias("left_out"))
    return days.join(frequent, "day", "left").select(
        "day", "transactions", "senders", "amounts", "counted", F.coalesce("left_out", F.lit(0)).cast("bigint").alias("left_out"),
        F.coalesce("recipients", F.array().cast("array<struct<nameDest:string,rows:bigint>>")).alias("recipients"))


def stored_summaries(ledger: DataFrame, path: str) -> DataFrame:
    """Summaries of all days, reading only the part of the ledger that has none at ``path`` yet.

    A day is stored once a later one has begun, and does not change from then on.  The last day is summarised anew each time.
    """
    stored = read_stored(ledger.sparkSession, path, SCHEMA)
    done = stored.agg(F.max("day")).first()[0] or 0
    new = materialize(summarise(ledger.filter(F.col("step") > done * HOURS)), "new-days")
    last = new.agg(F.max("day")).first()[0]
    finished = new.filter(F.col("day") < last) if last is not None else new
    if not finished.isEmpty():
        finished.coalesce(1).write.mode("append").parquet(path)
    return stored.unionByName(new)


def _periods(summaries: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Each summary once for every period it belongs to, with the period's last day in ``until``."""
    until = summaries.select(F.col("day").alias("until"))
    each = summaries.select("*", F.explode(F.array(*map(F.lit, lengths))).alias("period_days"))
    each = each.select("*", F.explode(F.sequence("day", F.col("day") + F.col("period_days") - 1)).alias("until"))
    # Periods end on days that have rows; there is one row a day.
    return each.join(F.broadcast(until), "until")


def account_activity(summaries: DataFrame, lengths: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Transactions, distinct senders and typical amounts of the last days, for each day and each number of days."""
    merged = _periods(summaries, lengths).groupBy("until", "period_days").agg(
        F.sum("transactions").alias("transactions"), F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("senders"),
        F.kll_merge_agg_double("amounts").alias("amounts"))
    filled = F.kll_sketch_get_n_double("amounts") > 0

    def amount(share):
        return F.when(filled, F.kll_sketch_get_quantile_double("amounts", F.lit(share)))

    return merged.select(F.col("until").alias("day"), "period_days", "transactions", "senders",
                         amount(0.5).alias("median_amount"), amount(0.95).alias("p95_amount"))


def busiest_recipients(summaries: DataFrame, days: int = 7, top: int = TOP) -> DataFrame:
    """For each day, the accounts that received most in the last ``days`` days; at most ``TOP`` are certain to be found.

    ``received`` may be too high by up to ``max_error``: on days whose summary leaves the account out, it counts as
    often as any such account could have received.
    """
    periods = _periods(summaries, [days])
    limits = periods.groupBy("until").agg(F.sum("left_out").alias("limit"))
    found = periods.select("until", "left_out", F.inline("recipients")).groupBy("until", "nameDest").agg(
        F.sum("rows").alias("rows"), F.sum("left_out").alias("known"))
    found = found.join(F.broadcast(limits), "until").withColumn("max_error", F.col("limit") - F.col("known"))
    found = found.withColumn("received", F.col("rows") + F.col("max_error"))
    order = Window.partitionBy("until").orderBy(F.col("received").desc(), "nameDest")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        F.col("until").alias("day"), "rank", "nameDest", "received", "max_error")
