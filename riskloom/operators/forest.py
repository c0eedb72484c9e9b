"""Exact Shapley values of a random forest, from the leaves of its trees.

A leaf is a box: it is reached if every encoded feature lies in an interval.  So it matters only which of the six raw
features of the explained row fit the box, and which of a background row do.  Both are sets of features, written
as 6-bit numbers, and the leaf's share in each Shapley value is a fixed function of the two sets.  The background is
counted by set once per leaf; an explained row then costs one look-up a leaf instead of a run of all trees for
each of 64 coalitions and each background row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import FEATURES
from riskloom.operators.features import FeatureEncoding

SETS = 1 << len(FEATURES)
_ROWS_TOGETHER, _LEAVES_TOGETHER = 256, 2048


@dataclass(frozen=True)
class Forest:
    """Leaf i is reached if low[i] < encoded features <= high[i]; ``value`` is what it adds to the forest's score."""

    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    encoding: FeatureEncoding

    def encoded(self, rows: pd.DataFrame) -> np.ndarray:
        enc = self.encoding
        columns = [(rows[enc.categorical] == c).to_numpy(float) for c in enc.categories]
        columns += [(rows[n].to_numpy(float) - m) / s for n, m, s in zip(enc.numerical, enc.means, enc.stds)]
        return np.stack(columns, 1)

    def fitting(self, encoded: np.ndarray, leaves: slice) -> np.ndarray:
        """For each row and leaf, the set of raw features that fit the leaf's box."""
        low, high = self.low[leaves], self.high[leaves]
        types = len(self.encoding.categories)
        fits = np.ones((len(encoded), len(low)), bool)
        for j in range(types):
            fits &= (encoded[:, j, None] > low[:, j]) & (encoded[:, j, None] <= high[:, j])
        found = fits.astype(np.uint8) << FEATURES.index(self.encoding.categorical)
        for j, name in enumerate(self.encoding.numerical, types):
            fits = (encoded[:, j, None] > low[:, j]) & (encoded[:, j, None] <= high[:, j])
            found |= fits.astype(np.uint8) << FEATURES.index(name)
        return found


def read_forest(spark: SparkSession, path: str, encoding: FeatureEncoding) -> Forest:
    """The leaves of the forest saved at ``path``.  Their number is bounded by its training sample."""
    nodes = spark.read.parquet(f"{path}/pipeline/stages/*RandomForest*/data").select(
        "treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"), "nodeData.impurityStats").collect()
    known = {(n["treeID"], n["id"]): n for n in nodes}
    trees, width = {n["treeID"] for n in nodes}, len(encoding.names)
    low, high, value = [], [], []
    waiting = [(known[tree, 0], np.full(width, -np.inf), np.full(width, np.inf)) for tree in sorted(trees)]
    while waiting:
        node, above, upto = waiting.pop()
        if node["leftChild"] < 0:
            low.append(above)
            high.append(upto)
            value.append(node["impurityStats"][1] / sum(node["impurityStats"]) / len(trees))
            continue
        feature, threshold = node["featureIndex"], node["threshold"]
        left, right = upto.copy(), above.copy()
        left[feature], right[feature] = min(upto[feature], threshold), max(above[feature], threshold)
        waiting.append((known[node["treeID"], node["leftChild"]], above, left))
        waiting.append((known[node["treeID"], node["rightChild"]], right, upto))
    return Forest(np.array(low), np.array(high), np.array(value), encoding)


@cache
def _shares() -> np.ndarray:
    """Share of a leaf of value 1 in each Shapley value, by the features that fit in the background and in the explained row.

    A mix of both rows reaches the leaf if it takes from the explained row all features that fit only there, and none
    of those that fit only in the background row.
    """
    out = np.zeros((SETS, SETS, len(FEATURES)))
    for other in range(SETS):
        for own in range(SETS):
            needed, harmful = own & ~other, other & ~own
            if own | other != SETS - 1:
                continue
            a, b = needed.bit_count(), harmful.bit_count()
            for j in range(len(FEATURES)):
                if needed >> j & 1:
                    out[other, own, j] = factorial(a - 1) * factorial(b) / factorial(a + b)
                elif harmful >> j & 1:
                    out[other, own, j] = -factorial(a) * factorial(b - 1) / factorial(a + b)
    return out


def _explain(forest: Forest, rows: pd.DataFrame, background: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Shapley values and score of each row, and the mean score of the encoded ``background``."""
    encoded, everything = forest.encoded(rows), SETS - 1
    phi, score, base = np.zeros((len(rows), len(FEATURES))), np.zeros(len(rows)), 0.0
    for first in range(0, len(forest.value), _LEAVES_TOGETHER):
        leaves = slice(first, first + _LEAVES_TOGETHER)
        value = forest.value[leaves]
        number = np.arange(len(value))
        others = forest.fitting(background, leaves)
        weight = np.zeros((len(value), SETS))
        np.add.at(weight, (np.broadcast_to(number, others.shape), others), 1 / len(background))
        weight *= value[:, None]
        base += weight[:, everything].sum()
        share = (weight @ _shares().reshape(SETS, -1)).reshape(len(value) * SETS, -1).T.copy()
        for low in range(0, len(rows), _ROWS_TOGETHER):
            part = slice(low, low + _ROWS_TOGETHER)
            own = forest.fitting(encoded[part], leaves)
            place = number * SETS + own
            for j, column in enumerate(share):
                phi[part, j] += column[place].sum(1)
            score[part] += np.where(own == everything, value, 0.0).sum(1)
    return phi, score, base


def shapley_wide(rows: DataFrame, forest: Forest, background: DataFrame, key: str = "id", places: int = 12) -> DataFrame:
    """Per row of ``rows``: ``key``, ``phi`` (six values in feature order), ``base_value`` and ``prediction``.

    ``background`` is a bounded table.  All features of both tables must be complete.  ``phi`` is rounded to
    ``places`` decimals, which drops the noise of adding up leaves.
    """
    spark = rows.sparkSession
    others = background.select(*FEATURES).toPandas()
    if others.empty:
        raise ValueError("empty background")
    shared = spark.sparkContext.broadcast((forest, forest.encoded(others)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest, others = shared.value
        for batch in batches:
            phi, score, base = _explain(forest, batch, others)
            yield pd.DataFrame({key: batch[key], "phi": list(np.round(phi, places) + 0.0), "base_value": base,
                                "prediction": score})

    # Rows are small but dear to explain, so they are dealt to all tasks, whatever files they come from.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, *FEATURES).repartition(parts, key).mapInPandas(
        run, f"`{key}` {kind}, phi array<double>, base_value double, prediction double")
