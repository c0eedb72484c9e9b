"""Turning ledger rows into topic events: numbering, JSON encoding and class-mixed replay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import LABEL, LEDGER_EPOCH_BASE, MONEY_COLUMNS
from riskloom.operators.ordering import number_rows
from riskloom.operators.sampling import seeded_key

EVENT_ORDER = ("step", "type", "amount", "nameOrig", "nameDest", "oldbalanceOrg", "newbalanceOrig",
               "oldbalanceDest", "newbalanceDest", LABEL)


def event_value(seq: Column) -> Column:
    """The topic's JSON event of a ledger row, numbered ``txn_<seq>``; keys in wire order.

    Money values are JSON numbers; a NaN amount is written as the bare NaN
    token the topic's readers accept, not as a quoted string.
    """
    text = F.to_json(F.struct(
        F.concat(F.lit("txn_"), seq.cast("string")).alias("transaction_id"),
        (F.lit(LEDGER_EPOCH_BASE) + F.lit(3600) * (F.col("step").cast("long") - 1)).cast("string").alias("timestamp"),
        F.col("type").alias("type"),
        *[F.col(c).alias(c) for c in MONEY_COLUMNS],
        F.col(LABEL).cast("int").alias("is_fraud_true"),
    ), {"ignoreNullFields": "false"})
    money = "|".join(MONEY_COLUMNS)
    return F.regexp_replace(text, f'"({money})":"(NaN|Infinity|-Infinity)"', '"$1":$2')


def encode_history_events(rows: DataFrame, identity: list[str]) -> DataFrame:
    """Number rows 0..n-1 in ledger order and encode each as a JSON event.

    ``identity`` breaks ties between identical rows so that a hot run of
    repeated rows can still be spread over partitions.
    """
    order = [F.col(c).asc_nulls_first() for c in EVENT_ORDER] + [F.col(c) for c in identity]
    numbered = number_rows(rows, order, "seq")
    return numbered.select("seq", F.concat(F.lit("txn_"), F.col("seq").cast("string")).alias("transaction_id"),
                           event_value(F.col("seq")).alias("value"))


def _uniform(seed: int, salt: str, col: Column) -> Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash (53 bits used)."""
    bits = F.xxhash64(F.lit(int(seed)), F.lit(salt), col).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / float(1 << 53)


def replay_class_mix(candidates: DataFrame, n: int, p_fraud: float, seed: int, identity: list[str]) -> DataFrame:
    """``n`` events drawn with replacement: fraud with probability ``p_fraud``, uniform within a class.

    Candidates are numbered within their class by a seeded key; each event
    draws a class and an index from hashes of its number and joins to the row
    with that (class, index).  Only the two class counts reach the driver.
    """
    counts = {r[0]: r[1] for r in candidates.groupBy(LABEL).count().collect()}
    fraud, legit = counts.get(1, 0), counts.get(0, 0)
    if fraud == 0:
        raise ValueError("no fraud rows to replay")
    keyed = candidates.withColumn("_k", seeded_key(seed, identity, "replay-order"))
    numbered = number_rows(keyed, [F.col(LABEL).desc(), F.col("_k"), *[F.col(c) for c in identity]], "_n")
    # Class 1 is numbered first, so its rows hold 0..fraud-1 and class 0 follows.
    indexed = numbered.withColumn("_idx", F.when(F.col(LABEL) == 1, F.col("_n")).otherwise(F.col("_n") - fraud))
    events = candidates.sparkSession.range(n).withColumnRenamed("id", "seq")
    is_fraud = (_uniform(seed, "class", F.col("seq")) < p_fraud) | F.lit(legit == 0)
    size = F.when(is_fraud, F.lit(fraud)).otherwise(F.lit(max(legit, 1)))
    pick = F.floor(_uniform(seed, "pick", F.col("seq")) * size).cast("long")
    draws = events.select("seq", F.when(is_fraud, 1).otherwise(0).alias("_cls"), pick.alias("_idx"))
    joined = draws.join(indexed, (draws["_cls"] == indexed[LABEL]) & (draws["_idx"] == indexed["_idx"]))
    return joined.select("seq", F.concat(F.lit("txn_"), F.col("seq").cast("string")).alias("transaction_id"),
                         event_value(F.col("seq")).alias("value"))
