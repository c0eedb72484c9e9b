"""Quality classifier: averaged subword embeddings with a softmax output, learned from labelled documents.

A document is the mean of learned vectors of its hashed words and character n-grams, with
words and each size of n-gram weighing alike.  A softmax layer turns the mean into the probability of good
quality.  Vectors and layer are trained together by stochastic gradient descent in numpy
on a bounded sample of labelled documents; every document is then scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import Substrings, pieces, row_sums, spread, words
from riskloom.llm.samples import fit_in_task, fold, labelled_rows
from riskloom.sources.tables import read_table

#: Score from which a document counts as good.
KEEP_FROM = 0.3
HELD_OUT_PARTS = 5


@dataclass(frozen=True)
class Settings:
    """``sample_rows`` bounds the labelled documents used for fitting."""

    buckets: int = 1 << 18
    dimensions: int = 8
    gram_sizes: tuple[int, ...] = (3, 5)
    sample_rows: int = 4000
    epochs: int = 6
    batch: int = 64
    rate: float = 0.5
    seed: int = 7


@dataclass(frozen=True)
class Model:
    """``weights[b]`` is the part that bucket ``b``'s vector adds to the log-odds of good quality.

    The softmax of two classes only needs the difference of their outputs, and that is
    linear in the averaged vectors, so each vector can be projected once after training.
    """

    weights: np.ndarray
    bias: float
    settings: Settings


def features(data: np.ndarray, offsets: np.ndarray, settings: Settings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket numbers of all words, then of all n-grams of each size, with the bounds of each row in them.

    A word that repeats the one before it goes to bucket 0, whichever word it is.
    """
    strings, top = Substrings(data), np.uint64(64 - int(settings.buckets).bit_length() + 1)
    starts, ends, bounds = words(data, offsets)
    named = strings.hashes(starts, ends)
    again = np.zeros(len(named), dtype=bool)
    again[1:] = named[1:] == named[:-1]
    again[bounds[:-1][bounds[:-1] < len(named)]] = False
    yield np.where(again, 0, (named >> top).astype(np.int64)), bounds
    for size in settings.gram_sizes:
        grams = strings.grams(size) ^ np.uint64(size)
        first = np.minimum(offsets[:-1], len(grams))
        last = np.clip(offsets[1:] - size + 1, first, len(grams))
        inside = np.zeros(len(grams) + 1, np.int8)
        np.add.at(inside, first, 1)
        np.add.at(inside, last, -1)
        kept = (grams >> top).astype(np.int64)[np.cumsum(inside[:-1], dtype=np.int8) > 0]
        yield kept, np.concatenate([[0], np.cumsum(last - first)])


def fit(texts: list[str], labels: np.ndarray, settings: Settings = Settings()) -> Model:
    """Train on texts with labels 0 and 1.  Without texts of both labels the score is their share of ones."""
    labels = np.asarray(labels, np.float32)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    prior = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Model(np.zeros(settings.buckets, np.float32), prior, settings)
    rows, counts = [], []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        found = [np.unique(ids, return_counts=True) for ids, _ in features(data, np.array([0, len(data)]), settings)]
        rows.append(np.concatenate([ids for ids, _ in found]).astype(np.int32))
        counts.append(np.concatenate([n / max(1, n.sum()) / len(found) for _, n in found]).astype(np.float32))
    lengths = np.array([len(x) for x in rows])
    before = np.cumsum(lengths) - lengths
    flat = np.concatenate(rows)
    rows.clear()
    share_of = np.concatenate(counts)
    counts.clear()
    rng = np.random.default_rng(settings.seed)
    # One array for each dimension: numpy adds at repeated places much faster in flat arrays.
    vectors = rng.uniform(-1, 1, (settings.dimensions, settings.buckets)).astype(np.float32) / settings.dimensions
    layer = rng.normal(0, 1, (settings.dimensions, 2)).astype(np.float32)
    bias = np.array([0, prior], np.float32)
    seen_vectors = np.full(settings.buckets, 1e-8, np.float32)
    seen_layer = np.full_like(layer, 1e-8)
    for epoch in range(settings.epochs):
        order = rng.permutation(len(lengths))
        rate = settings.rate * (1 - epoch / settings.epochs)
        for low in range(0, len(order), settings.batch):
            batch = order[low:low + settings.batch]
            at, row = spread(before[batch], lengths[batch]), np.repeat(np.arange(len(batch)), lengths[batch])
            ids, weight = flat[at], share_of[at]
            mean = np.stack([np.bincount(row, v[ids] * weight, len(batch)) for v in vectors], 1).astype(np.float32)
            out = mean @ layer + bias
            out = np.exp(out - out.max(1, keepdims=True))
            error = out / out.sum(1, keepdims=True)
            error[np.arange(len(batch)), labels[batch].astype(int)] -= 1
            to_mean, to_layer = error @ layer.T, mean.T @ error / len(batch)
            # Steps are scaled by the gradients seen so far, as rare buckets get few of them.
            np.add.at(seen_vectors, ids, (to_mean ** 2).mean(1)[row] * weight ** 2)
            scale = -rate / settings.dimensions * weight / np.sqrt(seen_vectors[ids])
            for vector, step in zip(vectors, to_mean.T):
                np.add.at(vector, ids, step[row] * scale)
            seen_layer += to_layer ** 2
            layer -= rate * to_layer / np.sqrt(seen_layer) / 4
            bias -= rate * error.mean(0) / 4
    odds = layer[:, 1] - layer[:, 0]
    return Model(odds @ vectors, float(bias[1] - bias[0]), settings)


def score(column: pa.Array, model: Model) -> np.ndarray:
    """Probability of good quality of each text; an empty or null text gets the score of no evidence."""
    out = np.zeros(len(column))
    for low, high, data, offsets in pieces(column):
        means = [row_sums(model.weights[ids], bounds) / np.maximum(np.diff(bounds), 1)
                 for ids, bounds in features(data, offsets, model.settings)]
        out[low:high] = np.mean(means, axis=0) + model.bias
    return 1 / (1 + np.exp(-np.clip(out, -40, 40)))


def with_scores(documents: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``documents`` with the score of each whole ``text`` in column ``name``, which replaces one of that name."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(text):
        return type(text)(score(pa.Array.from_pandas(text, type=pa.large_string()), shared.value))

    return documents.withColumn(name, scored(F.col("text")))


def train(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit on labelled documents outside the held-out part, in one task."""
    known = labels.filter(fold(F.col("doc_id"), HELD_OUT_PARTS) != 0)
    sample = labelled_rows(documents, known, "quality", settings.sample_rows)
    return fit_in_task(sample, lambda rows: fit(list(rows["text"]), rows["label"].to_numpy(), settings))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, and whether it was held out of training."""
    documents = read_table(spark, folder, "documents")
    model = train(documents, read_table(spark, folder, "labels"))
    scored = with_scores(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold(F.col("doc_id"), HELD_OUT_PARTS) == 0).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, model: Model) -> DataFrame:
    """The documents that score at least ``KEEP_FROM``, with their columns as they were."""
    name = "quality_score_" + "_".join(documents.columns)
    return with_scores(documents, model, name).filter(F.col(name) >= KEEP_FROM).select(*documents.columns)
