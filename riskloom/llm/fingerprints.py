"""Document fingerprints by locally consistent parsing.

The bytes of a text are grouped into short phrases, the phrases into longer ones, and so
on.  Where a phrase ends depends only on the few symbols around it (deterministic coin
tossing), so two texts that share a passage parse its inside into the same phrases, at
whatever offset it stands.  A phrase's name is a hash of its parts.  The fingerprint keeps
a fixed number of these names, chosen by their value, so the share of equal places in two
fingerprints estimates the share of phrases that the texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import mix64
from riskloom.sources.tables import read_table

#: Places in a fingerprint; each holds 16 bits of a phrase name, or nothing.
PLACES = 128
#: Phrases of this level and above are counted; one of level 2 spans about eight bytes.
LEAST_LEVEL = 2
LEVELS = 24
PIECE_BYTES = 1 << 17
_BYTE_NAMES = mix64(np.arange(1, 257, dtype=np.uint64))
_NOTHING = np.uint64(0xFFFFFFFFFFFFFFFF)


def _runs_joined(names: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace each run of one repeated symbol by a single symbol named for the symbol and the run's length.

    Also returns where the runs began.
    """
    new = np.ones(len(names), dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    if len(at) == len(names):
        return names, row, at
    length = np.diff(np.append(at, len(names))).astype(np.uint64)
    names = names[at]
    long = length > 1
    names[long] = mix64(names[long] + length[long] * np.uint64(0x9E3779B97F4A7C15))
    return names, row[at], at


def _row_starts(row: np.ndarray) -> np.ndarray:
    first = np.ones(len(row), dtype=bool)
    first[1:] = row[1:] != row[:-1]
    return first


def _phrase_starts(names: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Where phrases begin: at the local maxima of labels found by coin tossing, and at each row's start.

    A label names the lowest bit in which a symbol differs from the one before it, and that
    bit's value.  Neighbours keep different labels, and two or three rounds shrink bytes or
    64-bit names to a handful of labels, so a maximum is never far away.  A row's first symbol
    is labelled by its lowest bit and its last one begins no phrase, whatever the rows beside it hold.
    """
    first = _row_starts(row)
    borders = np.flatnonzero(first)
    label = names
    for _ in range(2 if names.dtype == np.uint8 else 3):
        before = np.empty_like(label)
        before[1:] = label[:-1]
        before[borders] = ~label[borders]
        differ = label ^ before
        one = label.dtype.type(1)
        lowest = np.bitwise_count((differ & (~differ + one)) - one)
        label = (lowest << np.uint8(1)) | ((label >> lowest.astype(label.dtype)) & one).astype(np.uint8)
    start = np.zeros(len(label), dtype=bool)
    start[1:-1] = (label[1:-1] > label[:-2]) & (label[1:-1] >= label[2:])
    start[borders - 1] = False
    return np.flatnonzero(start | first)


def phrase_levels(data: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The level, names and rows of all phrases, and which of them are whole rows, from single bytes up.

    A row that has become one phrase is in no later level.
    """
    names = _BYTE_NAMES[data]
    row = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    for level in range(LEVELS):
        first = _row_starts(row)
        whole = first & np.append(first[1:], True)
        yield level, names, row, whole
        if whole.all():
            return
        if whole.any():
            names, row = names[~whole], row[~whole]
            data = data if level else data[~whole]
        names, row, at = _runs_joined(names, row)
        start = _phrase_starts(names if level else data[at], row)
        place = np.arange(len(names)) - np.repeat(start, np.diff(np.append(start, len(names))))
        named = np.add.reduceat(mix64(names + place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), start)
        names, row = mix64(named), row[start]


def sketches(texts: list[bytes]) -> np.ndarray:
    """A row of ``PLACES`` phrase names for each text, which depend on this text alone.

    Of a short text also single bytes and pairs count, and of any text the phrase that spans it.
    """
    out = np.full((len(texts), PLACES), _NOTHING)
    filled = [i for i, t in enumerate(texts) if t]
    if not filled:
        return out
    lengths = np.array([len(texts[i]) for i in filled])
    flat = np.full(len(filled) * PLACES, _NOTHING)
    for level, names, row, whole in phrase_levels(np.frombuffer(b"".join(texts), np.uint8), lengths):
        if level < LEAST_LEVEL:
            few = whole | (lengths[row] < 16)
            names, row = names[few], row[few]
        place = row.astype(np.int64) * PLACES + (names & np.uint64(PLACES - 1)).astype(np.int64)
        np.minimum.at(flat, place, names)
    out[filled] = flat.reshape(-1, PLACES)
    return out


def as_text(sketch: np.ndarray) -> list[str]:
    """Each sketch as hexadecimal text: a mask of the places in use, then 16 bits of each place."""
    used = np.packbits(sketch != _NOTHING, axis=1)
    short = np.where(sketch != _NOTHING, sketch >> np.uint64(40), np.uint64(0)).astype(">u2")
    return [a.tobytes().hex() + b.tobytes().hex() for a, b in zip(used, short)]


def likeness(one: str, other: str) -> float:
    """Estimated share of common phrases of two texts, from their fingerprints; 1 for two empty texts."""
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (one, other))
    mask = PLACES // 8
    used = [np.unpackbits(x[:mask]).astype(bool) for x in (a, b)]
    either, both = used[0] | used[1], used[0] & used[1]
    if not either.any():
        return 1.0
    return float((both & (a[mask:].view(">u2") == b[mask:].view(">u2"))).sum() / either.sum())


def fingerprint_texts(texts: list[str]) -> list[str]:
    """The fingerprint of each text, worked out in pieces of bounded size."""
    out, held, size = [], [], 0
    for text in texts:
        held.append(text.encode())
        size += len(held[-1])
        if size >= PIECE_BYTES:
            out += as_text(sketches(held))
            held, size = [], 0
    return out + as_text(sketches(held)) if held else out


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _compared(batches):
    """Rows in reading order, each finished once the text after it is known."""
    before = None
    for batch in batches:
        rows = [] if before is None else [before]
        rows += zip(batch["block"].to_pylist(), batch["borrowed"].to_pylist(), batch["doc_id"].to_pylist(),
                    batch["text"].to_pylist())
        if not rows:
            continue
        before = rows[-1]
        # A block ends with a row borrowed from the next one, which is finished there.
        pairs = [i for i in range(len(rows) - 1) if not rows[i][1]]
        for low in range(0, len(pairs), 256):
            part = pairs[low:low + 256]
            texts = {i: rows[i][3] for i in {*part, *(i + 1 for i in part)}}
            edited = []
            for i in part:
                text, half = texts[i], len(texts[i]) // 2
                edited.append(text[:len(text) - half] + texts[i + 1][:half])
            printed = dict(zip(texts, fingerprint_texts(list(texts.values()))))
            changed = fingerprint_texts(edited)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([rows[i][2] for i in part], pa.int64()),
                "n_chars": pa.array([len(texts[i]) for i in part], pa.int64()),
                "edited_sha256": [hashlib.sha256(e.encode()).hexdigest() for e in edited],
                "fingerprint": [printed[i] for i in part],
                "edited_fingerprint": changed,
                "near_edited": [likeness(printed[i], c) for i, c in zip(part, changed)],
                "near_next": [likeness(printed[i], printed[i + 1]) for i in part],
            })


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text, of the text with its second half replaced by the beginning of the next
    document, and how alike they are.

    Documents follow each other by ``doc_id`` (null first), equal ids by text; after the last comes the first.
    They are dealt into ranges of ids, and each range also gets the first row of the next one, so every row
    meets its successor inside one task.  A null text is empty.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.select(order.alias("at")).approxQuantile("at", [i / parts for i in range(1, parts)], 0.001)))
    ranges = F.lit(0)
    if cuts:
        @F.pandas_udf("int")
        def range_of(at):
            return type(at)(np.searchsorted(cuts, at.to_numpy(), side="right"))
        ranges = range_of(order)
    rows = rows.withColumn("block", ranges)
    # One row for each range: the id with which it begins.
    firsts = sorted((r["block"], r["first"]) for r in rows.groupBy("block").agg(F.min(order).alias("first")).collect())
    if not firsts:
        return spark.createDataFrame([], _RESULT)
    lender = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    lend = F.lit(None).cast("int")
    if lender:
        lend = F.create_map(*[F.lit(x) for pair in lender for x in pair])[order]
    own = F.struct("block", F.lit(False).alias("borrowed"))
    loan = F.struct(lend.alias("block"), F.lit(True).alias("borrowed"))
    dealt = rows.select("doc_id", "text", F.explode(F.when(lend.isNull(), F.array(own)).otherwise(F.array(own, loan))).alias("at"))
    dealt = dealt.select("doc_id", "text", "at.block", "at.borrowed").repartition(parts, "block")
    return dealt.sortWithinPartitions("block", "borrowed", order, "text").mapInArrow(_compared, _RESULT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return compare_with_next(read_table(spark, folder, "documents"))
