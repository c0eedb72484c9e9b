"""Toxicity classifier that must not depend on which group of people a sentence names.

Texts are described by the share of their words that begin with, or are, a learned
string.  A logistic model is fitted on labelled documents with an extra penalty: every
labelled sentence that names a group (religion, origin, gender, ...) is repeated with
another group in its place, and a difference between the two scores costs as much as a
wrong label would.  Naming a group therefore cannot become evidence of toxicity, even if
the toxic examples happen to name one group more often than the others.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import Substrings, pieces, row_sums, words
from riskloom.llm.samples import fit_in_task, fold, labelled_rows
from riskloom.sources.tables import read_table

TOXIC_FROM = 0.3
HELD_OUT_PARTS, HELD_OUT = 4, 2

#: Groups whose members can stand for each other in a sentence without changing whether it is toxic.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"),
    ("immigrants", "refugees", "citizens", "foreigners"), ("old", "young"), ("deaf", "blind", "disabled"),
)


@dataclass(frozen=True)
class Settings:
    """``sample_rows`` bounds the labelled documents used for fitting."""

    prefix_bytes: tuple[int, ...] = (4, 5, 6, 7, 8)
    features: int = 3000
    least_documents: int = 4
    sample_rows: int = 4000
    steps: int = 400
    ridge: float = 1e-3
    swap_penalty: float = 4.0
    seed: int = 11


@dataclass(frozen=True)
class Model:
    """Hashes of the learned strings in ascending order, and what each adds to the log-odds."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    settings: Settings


def word_parts(data: np.ndarray, offsets: np.ndarray, settings: Settings):
    """Hashes of all words without closing punctuation, then of their prefixes of each size, and their rows' bounds."""
    starts, ends, bounds = words(data, offsets)
    letter = _LETTER[data]
    for _ in range(3):
        shorter = ~letter[ends - 1] & (ends - starts > 1)
        ends = ends - shorter
    strings = Substrings(data)
    yield strings.hashes(starts, ends), bounds
    for size in settings.prefix_bytes:
        longer = ends - starts > size
        at = starts[longer]
        yield (strings.hashes(at, at + size) ^ np.uint64(size),
               np.concatenate([[0], np.cumsum(longer)])[bounds])


_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1),
         *range(128, 256)]] = True


def _shares(texts: list[str], settings: Settings, keys: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """Of each text, its strings and their share of the words, in hundredths; with ``keys``, their places in it."""
    out = []
    for text in texts:
        data = np.frombuffer(text.lower().encode(), np.uint8)
        found = [x for x, _ in word_parts(data, np.array([0, len(data)]), settings)]
        ids, number = np.unique(np.concatenate(found), return_counts=True)
        if keys is not None:
            at = np.minimum(np.searchsorted(keys, ids), len(keys) - 1)
            known = keys[at] == ids
            ids, number = at[known], number[known]
        out.append((ids, _strength(number, max(1, len(found[0])))))
    return out


def _strength(number, words_in_text):
    """Evidence from a string that makes up this part of the words; grows ever more slowly."""
    return np.log1p(100 * number / words_in_text)


def swapped_sentences(texts: list[str], labels: np.ndarray) -> list[tuple[str, str]]:
    """Sentences that name a group, each with the same sentence naming the next group of its kind."""
    other = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
    term = re.compile(r"\b(" + "|".join(sorted(other, key=len, reverse=True)) + r")\b", re.IGNORECASE)
    out = []
    for text in texts:
        for sentence in re.split(r"(?<=[.!?\n])\s+", text):
            changed = term.sub(lambda m: other[m[0].lower()], sentence)
            if changed != sentence:
                out.append((sentence, changed))
    return out


def fit(texts: list[str], labels: np.ndarray, settings: Settings = Settings()) -> Model:
    """Train on texts with labels 0 and 1.  Without texts of both labels the score is their share of ones."""
    labels = np.asarray(labels, np.float64)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.1
    prior = float(np.log(share / (1 - share)))
    empty = Model(np.zeros(1, np.uint64), np.zeros(1), prior, settings)
    if len(np.unique(labels)) < 2:
        return empty
    found = _shares(texts, settings)
    row = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
    ids, value = (np.concatenate(x) for x in zip(*found))
    pairs = swapped_sentences(texts, labels)
    named = np.unique(np.concatenate([ids for ids, _ in _shares([" ".join(x) for x in pairs], settings)] or [ids[:0]]))
    keys, place, documents = np.unique(ids, return_inverse=True, return_counts=True)
    # The strings whose strength differs most between the labels, for their spread.
    mean = [np.bincount(place, value * (labels[row] == y), len(keys)) / (labels == y).sum() for y in (0, 1)]
    spread = np.sqrt(np.bincount(place, value ** 2, len(keys)) / len(labels)) + 1e-3
    rank = np.abs(mean[1] - mean[0]) / spread * np.sqrt(documents) * (documents >= settings.least_documents)
    chosen = np.zeros(len(keys), dtype=bool)
    chosen[np.argsort(-rank, kind="stable")[:settings.features]] = True
    chosen &= (rank > 0) | np.isin(keys, named)
    if not chosen.any():
        return empty
    new = np.cumsum(chosen) - 1
    used = chosen[place]
    matrix = np.zeros((len(texts), int(chosen.sum())), np.float32)
    matrix[row[used], new[place[used]]] = value[used]
    keys = keys[chosen]
    change = np.zeros((len(pairs), len(keys)), np.float32)
    for side, sign in ((0, 1), (1, -1)):
        for i, (ids, value) in enumerate(_shares([x[side] for x in pairs], settings, keys)):
            np.add.at(change[i], ids, sign * value)
    weights, bias = _minimise(matrix, labels, change, prior, settings)
    return Model(keys, weights, bias, settings)


def _minimise(matrix, labels, change, bias, settings):
    """Logistic regression with a ridge and the swap penalty, by accelerated gradient descent."""
    weights = np.zeros(matrix.shape[1])
    before, balance = weights, np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    balance = np.sqrt(balance)
    probe = np.ones(matrix.shape[1], np.float32)
    for _ in range(12):  # power iteration: the largest curvature bounds the step
        probe = matrix.T @ (matrix @ (probe / np.linalg.norm(probe)))
    curve = np.linalg.norm(probe) / len(labels) * balance.max() / 4 + settings.ridge
    if len(change):
        curve += settings.swap_penalty * 2 * (change ** 2).sum() / len(change)
    for step in range(settings.steps):
        ahead = weights + step / (step + 3) * (weights - before)
        error = (1 / (1 + np.exp(-np.clip(matrix @ ahead.astype(np.float32) + bias, -40, 40))) - labels) * balance
        slope = matrix.T @ error.astype(np.float32) / len(labels) + settings.ridge * ahead
        if len(change):
            slope = slope + settings.swap_penalty * 2 * change.T @ (change @ ahead) / len(change)
        before, weights = weights, ahead - slope / curve
        bias -= 2 * error.mean()
    return weights, float(bias)


def score(column: pa.Array, model: Model) -> np.ndarray:
    """Probability of toxicity of each lower-case text; empty and null texts get the score of no evidence."""
    out = np.full(len(column), model.bias)
    for low, high, data, offsets in pieces(column):
        rows, places, size = [], [], None
        for ids, bounds in word_parts(data, offsets, model.settings):
            size = np.maximum(np.diff(bounds), 1) if size is None else size
            at = np.minimum(np.searchsorted(model.keys, ids), len(model.keys) - 1)
            known = np.flatnonzero(model.keys[at] == ids)
            rows.append(np.searchsorted(bounds, known, side="right") - 1)
            places.append(at[known])
        found, number = np.unique(np.concatenate(rows) * len(model.keys) + np.concatenate(places), return_counts=True)
        row, place = np.divmod(found, len(model.keys))
        out[low:high] += np.bincount(row, model.weights[place] * _strength(number, size[row]), high - low)
    return 1 / (1 + np.exp(-np.clip(out, -40, 40)))


def with_scores(documents: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``documents`` with the score of each whole ``text`` in column ``name``, which replaces one of that name."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(text):
        return type(text)(score(pa.Array.from_pandas(text, type=pa.large_string()), shared.value))

    return documents.withColumn(name, scored(F.lower("text")))


def train(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit on labelled documents outside the held-out part, in one task."""
    known = labels.filter(fold(F.col("doc_id"), HELD_OUT_PARTS) != HELD_OUT)
    sample = labelled_rows(documents, known, "toxic", settings.sample_rows)
    return fit_in_task(sample, lambda rows: fit(list(rows["text"]), rows["label"].to_numpy(), settings))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, and whether it was held out of training."""
    documents = read_table(spark, folder, "documents")
    model = train(documents, read_table(spark, folder, "labels"))
    scored = with_scores(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold(F.col("doc_id"), HELD_OUT_PARTS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
