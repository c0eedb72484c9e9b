"""Mixing the sources of a corpus to target numbers of words, by entropy balancing.

Each document gets a rate between 0 and ``MOST_COPIES``: how often it should appear in the
mix.  Among all rates that give a source its target, entropy balancing takes those closest
to uniform; they are exponentially tilted by document size, with one multiplier for each
source, which is the root of a convex dual function and is found by Newton's method.
Rates are then rounded to whole copies.

No constraint spans two sources, so the dual falls apart into one problem for each source.
These are solved in parallel on a histogram of document sizes, never on the documents
themselves, which bounds what a task holds even for a source with a third of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.columns import unused
from riskloom.session import materialize
from riskloom.sources.tables import read_table

MOST_COPIES = 2
WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
#: Documents of one source and size are ranked in this many separate parts, as they can be very many.
PARTS = 256
NEWTON_STEPS = 60


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE,
                     most_copies: int = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size) with column ``target``.

    Sources in code point order, null last, get ``weights`` in turn and divide ``share`` of all words
    by them.  No target exceeds ``most_copies`` times the source; the excess goes to the others by
    weight.  So every target is the smaller of that limit and weight * level, for one common level.
    It is found by filling up the sources that reach their limit first.
    """
    listed = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.array(*map(F.lit, weights))[((F.row_number().over(listed) - 1) % len(weights)).cast("int")]
    ranked = sources.withColumn("weight", turn).withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    whole = Window.partitionBy()
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    ranked = ranked.withColumn("level", level)
    below = F.col("most") / F.col("weight") > F.col("level")
    common = F.min_by(F.when(below, F.col("level")), F.when(below, F.col("most") / F.col("weight"))).over(whole)
    return ranked.withColumn("target", F.least("most", F.coalesce(F.col("weight") * common, "most"))).select(
        "source", "source_size", "target")


def tilted_rates(size: np.ndarray, number: np.ndarray, target: float, most_copies: int = MOST_COPIES) -> np.ndarray:
    """Rates of documents of each size (``number`` documents have it) whose words add up to ``target``.

    The odds of a rate against its upper limit are exp(tilt * size / mean size).  The tilt is found by
    Newton steps, halving the interval in which it must lie whenever a step would leave it.
    """
    total = float((size * number).sum())
    if total == 0:
        return np.ones(len(size))
    if target <= 0 or target >= most_copies * total:
        return np.full(len(size), 0.0 if target <= 0 else float(most_copies))
    scaled = size / (total / number.sum())
    low, high = -1e6, 1e6
    share = target / total / most_copies
    tilt = np.log(share / (1 - share))
    for _ in range(NEWTON_STEPS):
        rate = most_copies / (1 + np.exp(-np.clip(tilt * scaled, -500, 500)))
        gap = float((rate * size * number).sum()) - target
        if abs(gap) <= 1e-9 * total:
            break
        low, high = (low, tilt) if gap > 0 else (tilt, high)
        slope = float((rate * (1 - rate / most_copies) * scaled * size * number).sum())
        ahead = tilt - gap / slope if slope > 0 else low
        tilt = ahead if low < ahead < high else (low + high) / 2
    return most_copies / (1 + np.exp(-np.clip(tilt * scaled, -500, 500)))


def whole_copies(size: np.ndarray, number: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Copies of the documents of each size, within one of rate * number.

    From the largest documents to the smallest, each size makes up for the words that rounding the
    larger ones has left over or taken too much.
    """
    copies, owed = np.zeros(len(size), np.int64), 0.0
    for i in np.argsort(-size, kind="stable"):
        exact = rate[i] * number[i]
        wanted = exact + (owed / size[i] if size[i] else 0.0)
        copies[i] = min(max(round(wanted), np.floor(exact)), np.ceil(exact))
        owed += (exact - copies[i]) * size[i]
    return copies


def _balance(cells: pd.DataFrame) -> pd.DataFrame:
    size, number = cells["size"].to_numpy(np.float64), cells["number"].to_numpy(np.float64)
    rate = tilted_rates(size, number, float(cells["target"].iloc[0]))
    return cells[["source_key", "size", "number"]].assign(copies=whole_copies(size, number, rate))


def mix(documents: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """How many copies of each document the mix takes: doc_id, source, size, source_size, target, copies.

    ``targets`` has a row (source, source_size, target) for each source; by default they come from
    ``weighted_targets``.  A null text has no words; documents without words stay as they are where the
    source has none at all, and otherwise get the rate of an infinitely short one.  Which documents of
    equal source and size get one copy more depends on a hash of their ids, so reruns agree.
    """
    # A null source is a source of its own; the key keeps joins and groups free of nulls.
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sized = materialize(documents.select(
        "doc_id", "source", key.alias("source_key"), word_count(F.col("text")).alias("size"),
        F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).alias("part")), "mix-sizes")
    parts = sized.groupBy("source_key", "size", "part").agg(F.first("source").alias("source"), F.count("*").alias("n"))
    cells = parts.groupBy("source_key", "size").agg(F.first("source").alias("source"), F.sum("n").alias("number"))
    if targets is None:
        targets = weighted_targets(
            cells.groupBy("source").agg(F.sum(F.col("size") * F.col("number")).alias("source_size")))
    goals = materialize(targets.select(key.alias("source_key"), "source_size", "target"), "mix-targets")
    balanced = cells.join(goals, "source_key").groupBy("source_key").applyInPandas(
        _balance, "source_key string, size long, number long, copies long")
    # The copies of one source and size are divided over its parts, then within each part.
    upto = Window.partitionBy("source_key", "size").orderBy("part")
    seen = F.sum("n").over(upto)
    quota = parts.join(balanced, ["source_key", "size"]).select(
        "source_key", "size", "part", "n",
        (F.floor(F.col("copies") * seen / F.col("number"))
         - F.floor(F.col("copies") * (seen - F.col("n")) / F.col("number"))).alias("quota"))
    rank = F.row_number().over(Window.partitionBy("source_key", "size", "part").orderBy(F.xxhash64("doc_id"), "doc_id"))
    each = F.floor(F.col("quota") / F.col("n"))
    copies = each + (rank <= F.col("quota") - each * F.col("n")).cast("long")
    return (sized.join(quota, ["source_key", "size", "part"]).withColumn("copies", copies)
            .join(goals, "source_key").select("doc_id", "source", "size", "source_size", "target", "copies"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their columns as they were.

    Rows of one id count as one document here, and all are repeated alike.
    """
    mix_id, mix_copies, mix_copy = unused(documents, "mix_doc_id", "mix_copies", "mix_copy")
    taken = mix(documents).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = taken.select(F.col("doc_id").alias(mix_id), F.col("copies").cast("int").alias(mix_copies))
    joined = documents.join(taken, F.col("doc_id").eqNullSafe(F.col(mix_id)))
    repeated = F.explode(F.array_repeat(F.lit(0), F.col(mix_copies))).alias(mix_copy)
    return joined.select(*documents.columns, repeated).drop(mix_copy)
