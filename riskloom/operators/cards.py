"""Operators over the older card-payment events: freshness, activity and weak labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import weak_label
from riskloom.functions.times import floor_minutes, iso_text_to_ts
from riskloom.operators.ordering import top_n_ranked


def with_card_time(cards: DataFrame) -> DataFrame:
    """Parse the ISO text time into ``ts`` and drop rows that do not parse."""
    return cards.withColumn("ts", iso_text_to_ts(F.col("timestamp"))).filter(F.col("ts").isNotNull())


def _instant(now: dt.datetime):
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    micros = int(round(now.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def freshness_kpis(timed: DataFrame, now: dt.datetime) -> DataFrame:
    """Events, events in the last minute before ``now``, mean amount, seconds since the newest."""
    now_col = _instant(now)
    return timed.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("ts") > now_col - F.expr("INTERVAL 1 MINUTE")).alias("last_minute"),
        F.avg("amount").alias("mean_amount"),
        ((F.unix_micros(now_col) - F.unix_micros(F.max("ts"))) / 1e6).alias("seconds_since_newest"),
    )


def events_per_minute(timed: DataFrame) -> DataFrame:
    """Events per minute from the first to the last event minute, zeros included.

    The minute spine is built day by day, so a long time span is spread over
    many tasks instead of one row exploding into every minute.
    """
    counts = timed.groupBy(floor_minutes("ts").alias("minute")).agg(F.count("transaction_id").alias("events"))
    bounds = counts.agg(F.min("minute").alias("lo"), F.max("minute").alias("hi"))
    day = 86400 * 1000000
    days = bounds.select("lo", "hi", F.explode(F.sequence(
        F.floor(F.unix_micros("lo") / day).cast("long"), F.floor(F.unix_micros("hi") / day).cast("long"))).alias("d"))
    days = days.repartition("d")
    day_start = F.timestamp_micros(F.col("d") * day)
    day_end = day_start + F.expr("INTERVAL 1439 MINUTES")
    spine = days.select(F.explode(F.sequence(F.greatest(day_start, F.col("lo")), F.least(day_end, F.col("hi")),
                                             F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    return spine.join(counts, "minute", "left").select("minute", F.coalesce("events", F.lit(0)).alias("events"))


def top_values(cards: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``column``, ties by value, ranked."""
    counts = cards.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("events"))
    ranked = top_n_ranked(counts, [F.col("events").desc(), F.col(column).asc()], k)
    return ranked.select("rank", column, "events")


def weak_label_cards(cards: DataFrame) -> DataFrame:
    """One row per card transaction with its rule-based label."""
    unique = cards.dropDuplicates(["transaction_id"])
    return unique.select("transaction_id", "amount", "device_type", "merchant",
                         weak_label().alias("weak_label"))
