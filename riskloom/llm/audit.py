"""How five document filters interact, in whatever order they are applied.

Each document becomes a 32-bit word with a bit for every subset of the filters: 1 if the document survives that
subset.  Tasks count the bits at each position with carry-save adders, which turn three words into two, so a count costs
a few operations on whole arrays.  The survivors of all 32 subsets then answer every order of the filters.

The filters, by letter; a document fails if it
  A has under 200 words,
  B has fewer distinct words than half of its words,
  C consists of ASCII capitals by more than 2 %,
  D holds one of the characters # $ % & * |
  E has the same text as a document with a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import materialize
from riskloom.sources.tables import read_table

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")

LEAST_WORDS = 200
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"
_SPACE = b" \t\n\v\f\r"
_COUNTED_TOGETHER = 1 << 20


def word_counts(text: bytes) -> tuple[int, int]:
    """Number of words and of distinct words; only the distinct ones of a long text are held in memory."""
    words, distinct, low = 0, set(), 0
    while low < len(text):
        high = low + _COUNTED_TOGETHER
        while high < len(text) and text[high] not in _SPACE:
            high += 1
        found = text[low:high].split()
        words += len(found)
        distinct.update(found)
        low = high
    return words, len(distinct)


def failures(text: str) -> int:
    """Which of the filters A to D reject ``text``: bit 0 for A, bit 1 for B and so on."""
    data = text.encode()
    words, distinct = word_counts(data)
    failed = (words < LEAST_WORDS, 100 * distinct < 50 * words,
              100 * (len(data) - len(data.translate(None, _CAPITALS))) > 2 * len(text),
              len(data.translate(None, _SYMBOLS)) < len(data))
    return sum(1 << i for i, x in enumerate(failed) if x)


#: For every set of failed filters, the word whose bit S says whether a document survives the subset S.
SURVIVAL = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Three words of one weight are added into a sum of that weight and a carry of twice the weight, until
    at most two words of each weight are left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, words[3 * third:]])
        for word in words:
            counts += weight * ((int(word) >> np.arange(32)) & 1)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _survivors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of each subset's survivors among the documents of a batch, by part and labels.

    A subset without E needs no other document, so each row gives those bits.  A subset with E only keeps the first
    of equal texts, so those bits come from the rows of first copies.
    """
    for batch in batches:
        failed = batch["failed"].to_numpy().astype(int)
        alone = SURVIVAL[failed | COPY]
        word = np.where(batch["first_copy"].to_numpy(bool), SURVIVAL[failed] ^ alone, alone)
        groups = batch.groupby(["part", "good", "toxic"], sort=False).indices
        counts = np.array([bit_counts(word[rows]) for rows in groups.values()]).reshape(-1, SUBSETS)
        out = pd.DataFrame(list(groups), columns=["part", "good", "toxic"])
        yield pd.concat([out, pd.DataFrame(counts, columns=[f"s{i}" for i in range(SUBSETS)])], axis=1)


def _orders() -> pd.DataFrame:
    """Every step of every order: the filter's bit and the subsets applied before and after it."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            rows.append(("".join(order), step, bit, before, before | bit))
            before |= bit
    return pd.DataFrame(rows, columns=["filter_order", "step", "bit", "before", "after"])


def _removed_over_all_orders(kept: np.ndarray) -> dict[int, int]:
    """For each filter's bit, the documents it removes, summed over all orders."""
    size, out = len(FILTERS), {}
    for bit in (1 << i for i in range(size)):
        out[bit] = sum(factorial(s.bit_count()) * factorial(size - 1 - s.bit_count()) * int(kept[s] - kept[s | bit])
                       for s in range(SUBSETS) if not s & bit)
    return out


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    steps = _orders()
    bit, before, after = (steps[name].to_numpy() for name in ("bit", "before", "after"))
    everything = SUBSETS - 1
    for batch in batches:
        for part, kept, good, toxic in batch.itertuples(index=False):
            removed = kept[before] - kept[after]
            share = _removed_over_all_orders(kept)
            yield pd.DataFrame({
                "part": part, "filter_order": steps["filter_order"], "step": steps["step"], "kept": kept[after],
                "removed": removed, "redundant": kept[0] - kept[bit] - removed,
                "unique_fails": kept[everything ^ bit] - kept[everything], "good_lost": good[before] - good[after],
                "toxic_lost": toxic[before] - toxic[after], "shapley": [share[b] for b in bit]})


def interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Five rows for each order of the filters and each part of ``documents``, by ``source``.

    kept, removed: documents after the step, and removed by it.  redundant: those that fail its filter but were removed
    before.  unique_fails: those that fail no other filter.  good_lost, toxic_lost: removed ones with label
    ``quality`` or ``toxic`` 1.  shapley: what the filter removes, summed over all orders.

    A null text is empty, and a null source is the part ''.  Of rows that share both id and text one counts as the first
    copy; a row without id is a copy of any with one.  A document labelled twice has a label if either row has it.
    """
    failed = F.pandas_udf(lambda text: text.map(failures), "int")
    text = F.coalesce(F.col("text"), F.lit(""))
    known = labels.groupBy(F.col("doc_id").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    judged = documents.select("doc_id", F.coalesce(F.col("source"), F.lit("")).alias("part"),
                              failed(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"))
    judged = materialize(judged.join(known, "doc_id", "left").fillna(False, ["good", "toxic"]), "judged-documents")
    facts = ["part", "good", "toxic", "failed"]
    # Tasks send one row for each text, so a text that fills a third of the table does not gather anywhere.
    first = judged.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *facts)).alias("first"))
    rows = judged.select(*facts, F.lit(False).alias("first_copy")).unionByName(
        first.select(*(f"first.{name}" for name in facts), F.lit(True).alias("first_copy")))
    bits = [f"s{i}" for i in range(SUBSETS)]
    counts = rows.mapInPandas(_survivors, "part string, good boolean, toxic boolean, " + ", ".join(f"{b} long" for b in bits))

    def total(only):
        return F.array(*(F.sum(F.when(only, F.col(b)).otherwise(0)) for b in bits))

    totals = counts.groupBy("part").agg(total(F.lit(True)).alias("kept"), total(F.col("good")).alias("good"),
                                        total(F.col("toxic")).alias("toxic"))
    return totals.mapInPandas(_report, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                       "unique_fails long, good_lost long, toxic_lost long, shapley long")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all stored documents."""
    return interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
