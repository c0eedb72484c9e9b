"""Near-duplicate join: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

* Texts with the same shingles are joined once, however many documents hold them.
* MinHash values in bands bring together groups of texts among which similar pairs may be.
* In a group, the MinHash values of two texts are compared step by step.  Given k agreements
  in n values, the similarity has a Beta posterior; once the probability that it reaches the
  threshold falls below a tolerance, the pair is dropped.
* The pairs that are left are decided by their exact similarity.

A large group is cut into blocks, and each task compares two of them.  Pairs are counted
where they are found and never become rows.
"""

from __future__ import annotations

from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import Substrings, mix64, pieces, words
from riskloom.llm.columns import unused
from riskloom.llm.components import components
from riskloom.session import materialize
from riskloom.sources.tables import read_table

THRESHOLD = 0.8
SHINGLE_WORDS = 5
#: A pair with similarity s shares a band with probability 1 - (1 - s^8)^48: 0.9998 at 0.8, 0.003 at 0.3.
BANDS, BAND_VALUES = 48, 8
#: MinHash values compared one step after the other, and the least probability at which a pair stays.
STEPS, STEP_VALUES, TOLERANCE = 4, 32, 1e-6
#: Texts in a block, and bytes of shingles; two blocks make a task's memory.
BLOCK_TEXTS, BLOCK_BYTES = 1024, 16 << 20

_ODD = mix64(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64))
_FACTORS, _MASKS = (_ODD >> np.uint64(32)).astype(np.uint32) | np.uint32(1), _ODD.astype(np.uint32)
_PLACES = mix64(np.arange(101, 101 + max(SHINGLE_WORDS, BAND_VALUES), dtype=np.uint64)) | np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row in ascending order, and the rows' bounds.

    A row of fewer than five words has them all as its only shingle; one without words has none.
    """
    starts, ends, bounds = words(data, offsets)
    named = Substrings(data).hashes(starts, ends)
    count = np.diff(bounds)
    left = np.repeat(bounds[1:], count) - np.arange(len(named))  # words from this one to the end of its row
    padded = np.append(named, np.zeros(SHINGLE_WORDS, np.uint64))
    total = np.zeros(len(named), np.uint64)
    for i in range(SHINGLE_WORDS):
        total += np.where(left > i, padded[i:i + len(named)] * _PLACES[i], np.uint64(0))
    total = mix64(total)
    found = [np.unique(total[a:max(a + 1, b - SHINGLE_WORDS + 1)]) if b > a else total[:0]
             for a, b in zip(bounds[:-1], bounds[1:])]
    return (np.concatenate(found) if found else total[:0]), np.concatenate([[0], np.cumsum([len(f) for f in found])])


def min_hashes(found: np.ndarray, bounds: np.ndarray, number: int) -> np.ndarray:
    """``number`` MinHash values of each row, each the least value of its shingles under another permutation."""
    out = np.zeros((len(bounds) - 1, number), np.uint32)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        short, first = (found >> np.uint64(32)).astype(np.uint32), bounds[filled]
        for i in range(number):
            out[filled, i] = np.minimum.reduceat((short ^ _MASKS[i]) * _FACTORS[i], first)
    return out


def _prints(text: pa.Array) -> pa.Array:
    """Two hashes of the set of shingles, and a hash of each band; all null for a text without words."""
    keys, bands, empty = [], [], []
    for _, _, data, offsets in pieces(text):
        found, bounds = shingles(data, offsets)
        sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(
            np.stack([found, mix64(found ^ np.uint64(0x5851F42D4C957F2D))], 1), axis=0, dtype=np.uint64)])
        keys.append(sums[bounds[1:]] - sums[bounds[:-1]])
        values = min_hashes(found, bounds, BANDS * BAND_VALUES).reshape(-1, BANDS, BAND_VALUES).astype(np.uint64)
        joined = (values * _PLACES[:BAND_VALUES]).sum(2, dtype=np.uint64)
        bands.append(mix64(joined + _ODD[:BANDS]))
        empty.append(np.diff(bounds) == 0)
    if not keys:
        return pa.array([], pa.struct([("key_a", pa.int64()), ("key_b", pa.int64()), ("bands", pa.list_(pa.int64()))]))
    keys, bands, empty = np.concatenate(keys).view(np.int64), np.concatenate(bands).view(np.int64), np.concatenate(empty)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
    return pa.StructArray.from_arrays([pa.array(keys[:, 0], mask=empty), pa.array(keys[:, 1], mask=empty), lists],
                                      ["key_a", "key_b", "bands"])


def _contents(text: pa.Array) -> pa.Array:
    """The shingles of each text and the MinHash values by which pairs are pruned."""
    keys, sets, signatures = [], [], []
    for _, _, data, offsets in pieces(text):
        found, bounds = shingles(data, offsets)
        values = min_hashes(found, bounds, STEPS * STEP_VALUES)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            keys.append(int(found[a:b].sum(dtype=np.uint64).view(np.int64)))
            sets.append(found[a:b].tobytes())
            signatures.append(values[i].tobytes())
    return pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.binary()),
                                       pa.array(signatures, pa.binary())], ["key_a", "found", "signature"])


@cache
def least_agreements(values: int) -> int:
    """The fewest agreements in so many values with which a pair may still reach the threshold.

    With a uniform prior the similarity has the posterior Beta(k + 1, n - k + 1), and the probability
    that it is at least t equals that of at most k successes in n + 1 trials of chance t.
    """
    total = 0.0
    for k in range(values + 1):
        total += comb(values + 1, k) * THRESHOLD ** k * (1 - THRESHOLD) ** (values + 1 - k)
        if total >= TOLERANCE:
            return k
    return values


def _likely_pairs(signatures: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that no step of the comparison rules out.  With two blocks, only pairs across them."""
    one = np.flatnonzero(block == block.min())
    other = one if block.min() == block.max() else np.flatnonzero(block != block.min())
    agreed = np.zeros((len(one), len(other)), np.uint8)
    for i in range(STEP_VALUES):
        agreed += signatures[one, i][:, None] == signatures[other, i][None, :]
    a, b = np.nonzero(agreed >= least_agreements(STEP_VALUES))
    agreed, a, b = agreed[a, b].astype(np.int64), one[a], other[b]
    if other is one:
        upper = a < b
        agreed, a, b = agreed[upper], a[upper], b[upper]
    for step in range(1, STEPS):
        part = signatures[:, step * STEP_VALUES:(step + 1) * STEP_VALUES]
        for low in range(0, len(a), 1 << 15):
            at = slice(low, low + (1 << 15))
            agreed[at] += np.count_nonzero(part[a[at]] == part[b[at]], axis=1)
        left = agreed >= least_agreements((step + 1) * STEP_VALUES)
        agreed, a, b = agreed[left], a[left], b[left]
    return a, b


def _similar(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the exact similarity of each pair reaches the threshold."""
    used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    sizes = np.array([len(sets[i]) for i in used])
    _, column, number = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(used)), sizes)
    shared = number[column] > 1  # a shingle of one text alone is in no intersection
    row, column = row[shared], (np.cumsum(number > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(used), len(used)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        x, y = np.searchsorted(column, [low, low + 2048])
        holds = np.zeros((len(used), min(2048, int(column[-1]) + 1 - low)), np.float32)
        holds[row[x:y], column[x:y] - low] = 1
        common += holds @ holds.T
    a, b = place[:len(a)], place[len(a):]
    both = common[a, b].astype(np.float64)
    return both >= THRESHOLD * (sizes[a] + sizes[b] - both) - 1e-9


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """For each text of two blocks, how many documents it is linked to, and the lowest text it is tied to here."""
    rows = rows.drop_duplicates("text_id")
    ids, copies = rows["text_id"].to_numpy(), rows["copies"].to_numpy()
    links, low = np.zeros(len(rows), np.int64), ids.copy()
    signatures = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(len(rows), -1)
    a, b = _likely_pairs(signatures, rows["block"].to_numpy())
    if len(a):
        linked = _similar([np.frombuffer(f, np.uint64) for f in rows["found"]], a, b)
        a, b = a[linked], b[linked]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        while True:
            before = low.copy()
            lowest = np.minimum(low[a], low[b])
            np.minimum.at(low, a, lowest)
            np.minimum.at(low, b, lowest)
            if (low == before).all():
                break
    return pd.DataFrame({"text_id": ids, "links": links, "low": low})


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    parts = [_links(part) for _, part in rows.groupby(["root", "one", "other"], sort=False)]
    return pd.concat(parts, ignore_index=True)


def row_id(doc_id: Column, text: Column) -> Column:
    """The id of a document; one without an id is known by a hash of its text."""
    return F.coalesce(doc_id.cast("long"), F.xxhash64(text))


def near_classes(documents: DataFrame) -> DataFrame:
    """One row for each row of ``documents``: doc_id, row_id, text_hash, class_id, links.

    ``links`` counts the other documents that are similar to this one, equal ones included.  Documents
    tied by a chain of links form a class, named for its lowest id.  Letter case and the kind of white
    space do not matter.  A null, empty or blank text has no shingles, no links and a class of its own.
    """
    text = F.lower(F.coalesce("text", F.lit("")))
    prints = materialize(documents.select(
        "doc_id", row_id(F.col("doc_id"), F.col("text")).alias("row_id"), F.xxhash64("text").alias("text_hash"),
        F.arrow_udf(_prints, "key_a long, key_b long, bands array<long>")(text).alias("print")).select("doc_id", "row_id", "text_hash", "print.*"), "shingle-prints")
    filled = prints.filter("key_a is not null")
    texts = materialize(filled.groupBy("key_a", "key_b").agg(
        F.min("row_id").alias("text_id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")), "texts")

    banded = texts.select("text_id", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high")).filter("low < high")
    groups = materialize(components(banded.join(met.drop("high"), "band").filter("text_id > low").select(
        F.col("text_id").alias("a"), F.col("low").alias("b"))), "candidate-groups")

    # Only texts in a group are read again, this time for their shingles.
    members = groups.join(texts.select(F.col("text_id").alias("node"), "copies", F.col("key_a").alias("key")), "node")
    contents = F.arrow_udf(_contents, "key_a long, found binary, signature binary")
    members = materialize(
        documents.select(row_id(F.col("doc_id"), F.col("text")).alias("node"), text.alias("text")).join(members, "node")
        .select("root", F.col("node").alias("text_id"), "copies", "key", contents("text").alias("content"))
        .filter("key = content.key_a").select("root", "text_id", "copies", "content.found", "content.signature"),
        "candidate-texts")
    sizes = members.groupBy("root").agg(F.count("*").alias("texts"), F.sum(F.length("found")).alias("bytes"))
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)).cast("int")
    sizes = materialize(sizes.select("root", blocks.alias("blocks"), "bytes"), "candidate-sizes")
    # Groups of one block share tasks, of about a block's bytes together.
    small = int((sizes.filter("blocks = 1").agg(F.sum("bytes")).first()[0] or 0) / BLOCK_BYTES * 4) + 1
    block = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    dealt = members.join(sizes.drop("bytes"), "root").withColumn("block", block).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"one": F.least("block", "with"), "other": F.greatest("block", "with")})
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(small))).otherwise(
        F.xxhash64("root", "one", "other"))
    linked = materialize(dealt.withColumn("task", task).drop("blocks", "with").groupBy("task").applyInPandas(
        _compare, "text_id long, links long, low long"), "links")

    classes = components(linked.filter("text_id > low").select(F.col("text_id").alias("a"), F.col("low").alias("b")))
    counts = linked.groupBy("text_id").agg(F.sum("links").alias("links"))
    found = texts.select("key_a", "key_b", "text_id", "copies").join(counts, "text_id", "left").join(
        classes.withColumnRenamed("node", "text_id"), "text_id", "left").select(
        "key_a", "key_b", F.coalesce("root", "text_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return prints.drop("bands").join(found, ["key_a", "key_b"], "left").select(
        "doc_id", "row_id", "text_hash", F.coalesce("class_id", "row_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, and to how many documents it is similar."""
    return near_classes(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id", F.col("links").alias("n_links"))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """The document with the lowest id of each class, with its columns as they were."""
    kept_id, kept_text = unused(documents, "kept_row_id", "kept_text_hash")
    kept = near_classes(documents).filter("row_id = class_id").select(
        F.col("row_id").alias(kept_id), F.col("text_hash").alias(kept_text))
    same = ((row_id(F.col("doc_id"), F.col("text")) == F.col(kept_id))
            & (F.xxhash64("text") == F.col(kept_text)))
    # Repeated rows of one id and text have all matched; one of them stays.
    return documents.join(kept, same).dropDuplicates([kept_id, kept_text]).select(*documents.columns)
