"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of several widths slide over the
bytes of a window, each keeps its highest answer (max pooling), and a softmax layer turns
these into probabilities of the languages.  A document gets the language with the highest
mean log-probability over its windows.  The network is trained in numpy on windows of a
bounded sample of documents of known language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import pieces, row_sums, spread
from riskloom.llm.samples import fit_in_task, fold
from riskloom.sources.tables import read_table

UNKNOWN = "und"
HELD_OUT_PARTS, HELD_OUT = 4, 2
RANKED_PARTS = 64


@dataclass(frozen=True)
class Settings:
    """``sample_rows`` documents are used for fitting, and ``language_rows`` of each language at least, if there are
    so many.  ``sample_windows`` bounds the windows taken from them.
    """

    window: int = 256
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 8
    sample_rows: int = 4000
    language_rows: int = 100
    sample_windows: int = 16000
    epochs: int = 4
    batch: int = 128
    rate: float = 0.01
    seed: int = 5


@dataclass
class Model:
    """For each width, a table (offset, byte, filter) of what a byte at that offset adds to each filter's answer."""

    languages: list[str]
    tables: list[np.ndarray]
    layer: np.ndarray
    bias: np.ndarray
    settings: Settings


def windows(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All rows cut into windows padded with spaces, and the bounds of each row's windows; an empty row has one."""
    lengths = np.diff(offsets)
    number = np.maximum(1, -(-lengths // size))
    bounds = np.concatenate([[0], np.cumsum(number)])
    out = np.full(bounds[-1] * size, 0x20, np.uint8)
    out[spread(bounds[:-1] * size, lengths)] = data
    return out.reshape(-1, size), bounds


def _answers(cut: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Answers of the filters of one width at each place: (window, place, filter)."""
    places = cut.shape[1] - len(table) + 1
    total = np.take(table[0], cut[:, :places], axis=0, mode="clip")
    part = np.empty_like(total)
    for offset in range(1, len(table)):
        total += np.take(table[offset], cut[:, offset:offset + places], axis=0, out=part, mode="clip")
    return total


def log_probabilities(cut: np.ndarray, model: Model) -> np.ndarray:
    pooled = np.concatenate([_answers(cut, table).max(1) for table in model.tables], axis=1)
    out = np.maximum(pooled, 0) @ model.layer + model.bias
    out -= out.max(1, keepdims=True)
    return out - np.log(np.exp(out).sum(1, keepdims=True))


def fit(texts: list[str], labels: list[str], settings: Settings = Settings()) -> Model:
    """Train on texts of known language; languages weigh alike however many texts they have."""
    rng = np.random.default_rng(settings.seed)
    languages = sorted(set(labels))
    known = np.array([languages.index(x) for x in labels], np.int64)
    tables = [rng.normal(0, 0.3, (w, 256, settings.filters)).astype(np.float32) for w in settings.widths]
    layer = rng.normal(0, 0.3, (settings.filters * len(tables), len(languages))).astype(np.float32)
    model = Model(languages, tables, layer, np.zeros(len(languages), np.float32), settings)
    if len(languages) < 2:
        return model
    cut, bounds = windows(*_joined(texts), settings.window)
    truth = np.repeat(known, np.diff(bounds))
    # Short last windows and whole ones are drawn alike, with as many from each language.
    share = 1 / np.bincount(truth, minlength=len(languages))[truth]
    drawn = rng.choice(len(cut), min(settings.sample_windows, max(4 * len(cut), 4000)), p=share / share.sum())
    values = [*tables, layer, model.bias]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    steps = 0
    for _ in range(settings.epochs):
        rng.shuffle(drawn)
        for low in range(0, len(drawn), settings.batch):
            chosen = drawn[low:low + settings.batch]
            steps += 1
            slopes = _slopes(cut[chosen], truth[chosen], model)
            for value, slope, mean, square in zip(values, slopes, first, second):  # Adam
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                value -= settings.rate * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.99 ** steps)) + 1e-6)
    return model


def _slopes(cut: np.ndarray, truth: np.ndarray, model: Model) -> list[np.ndarray]:
    """Gradients of the mean log-loss; a filter learns from the place of its highest answer alone."""
    filters = model.settings.filters
    places, pooled = [], []
    for table in model.tables:
        answers = _answers(cut, table)
        places.append(answers.argmax(1))
        pooled.append(np.take_along_axis(answers, places[-1][:, None], 1)[:, 0])
    pooled = np.concatenate(pooled, axis=1)
    active = np.maximum(pooled, 0)
    out = active @ model.layer + model.bias
    out = np.exp(out - out.max(1, keepdims=True))
    error = out / out.sum(1, keepdims=True)
    error[np.arange(len(cut)), truth] -= 1
    error /= len(cut)
    back = (error @ model.layer.T) * (pooled > 0)
    slopes = []
    for k, (table, place) in enumerate(zip(model.tables, places)):
        part = back[:, k * filters:(k + 1) * filters]
        slope = np.zeros_like(table)
        for offset in range(len(table)):
            bytes_there = np.take_along_axis(cut, place + offset, 1)
            np.add.at(slope[offset], (bytes_there, np.arange(filters)[None, :]), part)
        slopes.append(slope)
    return [*slopes, active.T @ error, error.sum(0)]


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    coded = [t.encode() for t in texts]
    return np.frombuffer(b"".join(coded), np.uint8), np.concatenate([[0], np.cumsum([len(c) for c in coded])])


def identify(column: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The number of the likeliest language of each text, and its probability."""
    best, score = np.zeros(len(column), np.int64), np.zeros(len(column))
    for low, high, data, offsets in pieces(column, 1 << 18):
        cut, bounds = windows(data, offsets, model.settings.window)
        # A long text passes through in blocks, so memory does not follow its length.
        logs = np.concatenate([log_probabilities(cut[i:i + 64], model) for i in range(0, len(cut), 64)])
        mean = row_sums(logs, bounds) / np.diff(bounds)[:, None]
        best[low:high] = mean.argmax(1)
        mean = np.exp(mean - mean.max(1, keepdims=True))
        score[low:high] = 1 / mean.sum(1)
    return best, score


def with_languages(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``; a text without any letter is ``und`` with score 0.

    Columns that ``documents`` has under these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(text: pd.Series) -> pd.DataFrame:
        model = shared.value
        best, score = identify(pa.Array.from_pandas(text, type=pa.large_string()), model)
        return pd.DataFrame({"lang": np.array(model.languages, object)[best], "score": score})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    name = "language_" + "_".join(documents.columns)
    out = documents.withColumn(name, predicted("text"))
    return out.withColumns({
        "lang_pred": F.when(lettered, F.col(name)["lang"]).otherwise(F.lit(UNKNOWN)),
        "score": F.when(lettered, F.col(name)["score"]).otherwise(F.lit(0.0)),
    }).drop(name)


def train(documents: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit on documents of known language outside the held-out part, in one task; every language there is learned."""
    known = documents.select("doc_id", "text", "lang").na.drop().filter(
        (fold(F.col("doc_id"), HELD_OUT_PARTS) != HELD_OUT) & F.col("text").rlike(r"\p{L}"))
    # Ids are ranked without their texts; the few chosen ones are then fetched.
    ids, order = known.select("doc_id", "lang").distinct(), [F.xxhash64("doc_id"), F.col("doc_id")]
    # Most rows may have one language, so its ids are first ranked in parts.
    each = ids.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(RANKED_PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        each = each.withColumn("place", place).filter(F.col("place") <= settings.language_rows)
    each = each.select("doc_id")
    chosen = known.select("doc_id").distinct().orderBy(*order).limit(settings.sample_rows).union(each).distinct()
    sample = known.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    return fit_in_task(sample, lambda rows: fit(list(rows["text"]) or ["a"], list(rows["lang"]) or [UNKNOWN], settings))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out of training."""
    documents = read_table(spark, folder, "documents")
    model = train(documents)
    return with_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id"), HELD_OUT_PARTS) == HELD_OUT).alias("held_out"), "lang_pred", "score")
