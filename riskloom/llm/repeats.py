"""Removal of passages that an earlier document holds already, with a distributed suffix sort.

A byte goes if it lies in a string of ``SPAN`` bytes that also stands in a document with a
smaller id.  Such strings are found by sorting suffixes, so that equal ones become neighbours:

1. Of the short strings inside each span, the one with the lowest hash is its anchor.  Equal
   spans have equal anchors at the same place, so only suffixes that begin at an anchor need
   sorting.  Consecutive spans share an anchor, and their suffixes travel as one.
2. An anchor that no other document has is in no repeated span.  These are ruled out first,
   by an exchange of compressed hashes (see ``exchange``).
3. Every task sorts its suffixes and sends them front-coded: of each suffix only what
   differs from the one before.  Owners combine the sorted runs with loser trees, in which two
   suffixes are compared from the first byte on that isn't known to be equal.
4. Among neighbours with the same anchor, each span is looked up by its bytes.

Of equal whole texts only the first one sends suffixes, as all others go completely.  Texts
are packed and compressed in runs of bounded size when they are first read, and these
packs are what later steps move.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import exchange
from riskloom.llm.arrays import Substrings, mix64, pieces, spread
from riskloom.llm.near import row_id
from riskloom.session import materialize
from riskloom.sources.tables import read_table

SPAN = 50
ANCHOR = 24
#: Texts of about so many bytes are sorted together.
RUN_BYTES = 8 << 20
#: Enough for the rows of a run, as each counts for eight bytes at least.
PLACE_BITS = 24
#: Enough for the runs of a task; 19 bits are left for the task's partition.
RUN_BITS = 20


def anchored(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All spans inside rows, in groups with one anchor: first and last start, place and hash of the anchor."""
    if len(data) < SPAN:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    value = Substrings(data).grams(ANCHOR) >> np.uint64(64 - exchange.HASH_BITS)
    hashes, place, width, whole = value, np.arange(len(value)), 1, SPAN - ANCHOR + 1
    while width < whole:  # the lowest hash, the leftmost of equals, among ever more places
        step = min(width, whole - width)
        later = value[step:] < value[:-step]
        value = np.where(later, value[step:], value[:-step])
        place = np.where(later, place[step:], place[:-step])
        width += step
    inside = np.ones(len(place) + 1, dtype=bool)
    tail = np.maximum(offsets[:-1], offsets[1:] - SPAN + 1)
    across = spread(tail, offsets[1:] - tail)
    inside[across[across < len(place)]] = False
    inside[-1] = False
    same = inside[1:-1] & inside[:-2] & (place[1:] == place[:-1])
    first = np.flatnonzero(inside[:-1] & ~np.append(False, same))
    last = np.flatnonzero(inside[:-1] & ~np.append(same, False))
    # Anchors have low hashes; mixed again, they spread evenly over owners.
    return first, last, place[first], mix64(hashes[place[first]]) >> np.uint64(64 - exchange.HASH_BITS)


def _shared_in_run(hashes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in ascending order, the place of each given one, and which of them several documents have."""
    distinct, place = np.unique(hashes, return_inverse=True)
    low, high = np.full(len(distinct), np.iinfo(np.int64).max), np.full(len(distinct), -1)
    np.minimum.at(low, place, document)
    np.maximum.at(high, place, document)
    return distinct, place, low < high


def _pack(texts: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(texts.combine_chunks())
    return sink.getvalue().to_pybytes()


def _unpack(pack: bytes) -> pa.Table:
    return pa.ipc.open_stream(pack).read_all().combine_chunks()


def _texts_of_run(packs: pa.Table) -> pa.Table:
    """The texts of a run, which has exactly one pack."""
    if len(packs) != 1:
        raise ValueError(f"{len(packs)} packs of texts share a run number: {packs['run'].unique().to_pylist()}")
    return _unpack(packs["pack"][0].as_py())


def _announce(owners: int):
    """Pack a task's documents into runs, list them, and announce each run's anchors to their owners."""

    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held, found, size = TaskContext.get().partitionId() << RUN_BITS, [], [], 0

        def finished():
            texts = pa.Table.from_batches(held)
            yield from _rows(_RUNS, run=[run], pack=[_pack(texts.select(["doc_id", "row_id", "text"]))])
            listed = {name: texts[name].combine_chunks() for name in ("row_id", "text_hash", "check", "bytes")}
            yield from _rows(_RUNS, run=[run] * len(texts), place=np.arange(len(texts)), **listed)
            sent = exchange.messages(np.unique(np.concatenate(found)), owners)
            yield from _rows(_RUNS, run=[run] * len(sent), owner=[o for o, _, _ in sent], message=[m for _, _, m in sent])

        for batch in batches:
            for low, high, data, offsets in pieces(batch["text"]):
                held.append(batch.slice(low, high - low))
                found.append(np.unique(anchored(data, offsets)[3]))
                size += len(data) + 8 * (high - low)
                if size >= RUN_BYTES:
                    yield from finished()
                    run, held, found, size = run + 1, [], [], 0
        if held:
            yield from finished()

    return announce


def _rows(schema: pa.Schema, **columns) -> Iterator[pa.RecordBatch]:
    """A batch with the given columns; all others are null."""
    size = len(next(iter(columns.values())))
    if size:
        yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else
                                          pa.nulls(size, f.type) for f in schema], schema=schema)


def _schema(columns: str) -> pa.Schema:
    """An Arrow schema from "name type" pairs, so that Spark and Arrow share one description."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])


#: A run has its pack of texts, a row for each text, and its messages.
_RUN_COLUMNS = ("run long, pack binary, place long, row_id long, text_hash long, check long, bytes long, "
                "owner int, message binary")
_RANGE_COLUMNS = "run long, place int, begins array<int>, ends array<int>"
_SUFFIX_COLUMNS = f"{_RANGE_COLUMNS}, owner int, message binary"
_RUNS, _RANGES, _SUFFIXES = map(_schema, (_RUN_COLUMNS, _RANGE_COLUMNS, _SUFFIX_COLUMNS))


def _ranges(gone: array) -> pa.Table:
    """Removed ranges by text, from text, begin and end of each; touching ones are joined.

    A text is known by its run, shifted by ``PLACE_BITS``, plus its place in it.
    """
    text, begin, end = np.frombuffer(gone, np.int64).reshape(-1, 3).T
    order = np.lexsort((begin, text))
    text, begin, end = text[order], begin[order], end[order]
    new = np.append(True, text[1:] != text[:-1])[:len(order)]
    # Raised by text, ends never fall below those of the text before.
    raised = (np.cumsum(new) - 1) * (int(end.max(initial=0)) + 1)
    reach = np.maximum.accumulate(end + raised)
    apart = new | np.append(True, begin[1:] + raised[1:] > reach[:-1])[:len(order)]
    first, last = np.flatnonzero(apart), np.flatnonzero(np.append(apart[1:], True)[:len(order)])
    at = np.flatnonzero(new[first])
    bounds = pa.array(np.append(at, len(first)), pa.int32())
    known = text[first[at]]
    columns = [pa.array(known >> PLACE_BITS), pa.array(known & ((1 << PLACE_BITS) - 1), pa.int32()),
               pa.ListArray.from_arrays(bounds, pa.array(begin[first], pa.int32())),
               pa.ListArray.from_arrays(bounds, pa.array((reach - raised)[last], pa.int32()))]
    return pa.Table.from_arrays(columns, schema=_RANGES)


def front_coded(suffixes: Sequence[bytes]) -> dict[str, pa.Array]:
    """Of each of the sorted strings: how many bytes it has in common with the one before, and the rest."""
    common = [0, *(equal_bytes(a, b, 0) for a, b in zip(suffixes, suffixes[1:]))]
    return {"common": pa.array(common, pa.uint8()), "rest": [s[c:] for s, c in zip(suffixes, common)]}


def equal_bytes(a: bytes, b: bytes, known: int) -> int:
    """How many first bytes two strings have in common, if the first ``known`` are."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differ.bit_length() + 7) // 8


def _sort_run(owners: int):
    """Sort the suspect suffixes of a run.  Repeats inside the run are settled, the first ones go to the owners."""

    def sort_run(packs: pa.Table, known: pa.Table) -> pa.Table:
        texts, gone, coded = _texts_of_run(packs), array("q"), []
        run, ids = packs["run"][0].as_py() << PLACE_BITS, texts["row_id"].to_numpy()
        copies = np.zeros(len(ids), dtype=bool)
        copies[known["copy"].drop_null().to_numpy()] = True
        groups, raw = [], []
        for low, high, data, offsets in pieces(texts["text"]):
            first, last, place, hashes = anchored(data, offsets)
            row = np.searchsorted(offsets, first, side="right") - 1
            groups.append(np.stack([np.full(len(first), len(raw)), row + low, first, last, place, offsets[row]]))
            raw.append((data.tobytes(), hashes))
            for i in np.flatnonzero(copies[low:high] & (np.diff(offsets) >= SPAN)):
                gone.extend((run + low + int(i), 0, int(offsets[i + 1] - offsets[i])))
        piece, row, first, last, place, start = np.concatenate(groups, axis=1)
        distinct, at, shared = _shared_in_run(np.concatenate([h for _, h in raw]), row)
        bitmaps = {o: b for o, b in zip(known["owner"].to_pylist(), known["shared"].to_pylist()) if b is not None}
        parts = exchange.parts(distinct, owners)
        for owner, low, high in parts:
            bits = np.unpackbits(np.array(bitmaps[owner], "<i8").view(np.uint8), bitorder="little")
            shared[low:high] |= bits[:high - low].astype(bool)
        owner_of = np.repeat([o for o, _, _ in parts], [high - low for _, low, high in parts])
        suspects: dict[int, list] = {}
        kept = np.flatnonzero(shared[at] & ~copies[row])
        if len(kept):
            for o, p, r, f, e, a, s in zip(*(x[kept].tolist() for x in (owner_of[at], piece, row, first, last, place, start))):
                text = raw[p][0]
                # From the anchor on, then what stands before it; the last byte tells how much that is.
                suffix = text[a:e + SPAN] + text[f:a] + bytes((a - f,))
                suspects.setdefault(o, []).append((suffix, int(ids[r]), run + r, f - s))
        while suspects:
            owner, found = suspects.popitem()
            found.sort()
            firsts, before, lowest = [], None, 0
            for entry in found:
                if entry[0] != before:
                    before, lowest = entry[0], entry[1]
                if entry[1] == lowest:
                    firsts.append(entry)
                else:
                    gone.extend((*entry[2:], entry[3] + len(before) - 1))
            suffixes, documents, in_texts, starts = zip(*firsts)
            coded.append({"owner": owner, "message": _pack(pa.table({
                **front_coded(suffixes), "document": documents, "text": in_texts, "start": pa.array(starts, pa.int32())}))})
        return pa.concat_tables([_ranges(gone), pa.Table.from_pylist(coded, schema=_SUFFIXES)],
                                promote_options="default").select(_SUFFIXES.names)

    return sort_run


def _run_entries(message: bytes) -> Iterator[tuple]:
    """The entries of one front-coded run: bytes in common with the one before, suffix, document, text, start."""
    before = b""
    for part in _unpack(message).to_batches(max_chunksize=4096):
        for common, rest, *numbers in zip(*(column.to_pylist() for column in part.columns)):
            before = before[:common] + rest
            yield common, before, *numbers


def merged(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Combine sorted runs of entries (bytes in common with the one before, suffix, ...) into one.

    A loser tree: each inner node keeps the run that lost there, and how many bytes its suffix has in
    common with the winner's.  The suffix with more in common with the last output comes first; only at
    a tie are bytes read, from there on.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    heads = [next(run, None) for run in runs] + [None] * (leaves - len(runs))
    known = [0 if head else -1 for head in heads]  # an exhausted run loses against all others

    def play(a: int, b: int) -> tuple[int, int]:
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        one, other = heads[a][1], heads[b][1]
        equal = equal_bytes(one, other, known[a])
        winner, loser = (a, b) if one <= other else (b, a)
        known[loser] = equal
        return winner, loser

    losers, winners = [0] * leaves, [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while heads[best]:
        yield known[best], *heads[best][1:]
        heads[best] = next(runs[best], None)
        known[best] = heads[best][0] if heads[best] else -1
        node = (best + leaves) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _repeated(entries: list[tuple[bytes, int, int, int]], gone: array) -> None:
    """Add to ``gone`` the spans that a smaller document has, among suffixes of one anchor.

    An entry has the suffix, its document's id, its text, and where in the text its first span starts.
    """
    lowest: dict[bytes, int] = {}
    for suffix, document, _, _ in entries:
        lowest[suffix] = min(lowest.get(suffix, document), document)
    again = dict.fromkeys(lowest, 0)  # of the lowest document's spans: a bit for each that is a repeat
    if len(lowest) > 1:
        texts = {suffix: suffix[-1 - suffix[-1]:-1] + suffix[:-1 - suffix[-1]] for suffix in lowest}
        # Equal spans have their anchor at the same place, so one such place is looked at a time.
        for before in range(SPAN - ANCHOR + 1):
            spans, found = {}, []
            for suffix, text in texts.items():
                at = suffix[-1] - before
                if 0 <= at <= len(text) - SPAN:
                    span, document = text[at:at + SPAN], lowest[suffix]
                    found.append((suffix, at, span))
                    spans[span] = min(spans.get(span, document), document)
            for suffix, at, span in found:
                if spans[span] < lowest[suffix]:
                    again[suffix] |= 1 << at
    for suffix, document, text, place in entries:
        if document > lowest[suffix]:
            gone.extend((text, place, place + len(suffix) - 1))
        elif bits := again[suffix]:
            for at in range(bits.bit_length()):
                if bits >> at & 1:
                    gone.extend((text, place + at, place + at + SPAN))


def _merge_runs(sent: pa.Table) -> pa.Table:
    """Combine the runs sent to an owner; ranges that were settled before pass through."""
    settled, gone, near = pc.is_null(sent["owner"]), array("q"), []
    for common, *entry in merged([_run_entries(m) for m in sent["message"].drop_null().to_pylist()]):
        if common < ANCHOR and near:
            _repeated(near, gone)
            near = []
        near.append(entry)
    _repeated(near, gone)
    return pa.concat_tables([_ranges(gone), sent.filter(settled).select(_RANGES.names).cast(_RANGES)])


def _cut(packs: pa.Table, ranges: pa.Table) -> pa.Table:
    """Of each text in a run: sizes before and after removing its ranges, the number of gaps, a digest of the rest."""
    texts, gone = _texts_of_run(packs), {}
    for place, *range_ in zip(*(ranges[n].to_pylist() for n in ("place", "begins", "ends"))):
        gone.setdefault(place, []).append(range_)
    out = []
    for _, _, data, offsets in pieces(texts["text"]):
        for low, high in zip(offsets[:-1], offsets[1:]):
            text, change = data[low:high], np.zeros(high - low + 1, np.int32)
            for begins, ends in gone.get(len(out), ()):
                np.add.at(change, begins, 1)
                np.add.at(change, ends, -1)
            kept = np.cumsum(change[:-1]) == 0
            gaps = np.count_nonzero(~kept & np.append(True, kept[:-1])[:len(kept)])
            out.append((len(text), len(text) - int(kept.sum()), gaps, hashlib.sha256(text[kept].tobytes()).hexdigest()))
    return pa.table({"doc_id": texts["doc_id"], **{name: [o[i] for o in out] for i, name in enumerate(
        ("n_bytes", "n_removed", "n_spans", "kept_sha256"))}})


def without_repeats(documents: DataFrame) -> DataFrame:
    """One row for each row of ``documents``: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    All is judged on the texts as given, in UTF-8; a null text is empty.  Rows of one id never count as
    repeats of each other.  A row without an id is placed by a hash of its text.
    """
    owners = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), row_id(F.col("doc_id"), F.col("text")).alias("row_id"),
        F.xxhash64(text).alias("text_hash"), F.crc32(text).alias("check"),
        F.octet_length(text).cast("long").alias("bytes"), text.alias("text"))
    runs = materialize(texts.mapInArrow(_announce(owners), _RUN_COLUMNS), "text-runs")
    packs = runs.filter("pack is not null").select("run", "pack")
    listed, same = runs.filter("row_id is not null"), ["text_hash", "check", "bytes"]
    original = listed.groupBy(*same).agg(F.min("row_id").alias("first"), F.max("row_id").alias("last")).filter("first < last")
    copies = listed.join(original, same).filter("row_id > first").select("run", F.col("place").alias("copy"))
    known = exchange.answer(runs.filter("message is not null").select("run", "owner", "message"))
    known = known.unionByName(copies, allowMissingColumns=True)
    suffixes = packs.groupBy("run").cogroup(known.groupBy("run")).applyInArrow(_sort_run(owners), _SUFFIX_COLUMNS)
    receiver = F.coalesce("owner", F.pmod("run", F.lit(owners)).cast("int"))
    gone = materialize(suffixes.groupBy(receiver).applyInArrow(_merge_runs, _RANGE_COLUMNS), "repeated-ranges")
    return packs.groupBy("run").cogroup(gone.groupBy("run")).applyInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    return without_repeats(read_table(spark, folder, "documents"))
