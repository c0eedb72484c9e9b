"""Byte-level BPE encoding and decoding of whole text columns.

Texts are first cut into slices (words with their leading space, numbers, punctuation,
white space) and each slice is encoded by merging byte pairs.  The cut follows this
pattern, but without a regex engine:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each code point gets a symbol for its class and the code points right after it.  A small
automaton reads the symbols and says where slices begin.  Its steps are functions from
state to state, which can be composed in any grouping, so whole blocks of text advance
together in numpy.  Equal slices are merged once and remembered.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from dataclasses import dataclass, field
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import Substrings, pieces, spread
from riskloom.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Remembered slices in one worker; when full, remembering starts anew.
REMEMBERED = 150_000
#: Bytes up to which slices are merged many at a time; the steps for a longer one must not grow with its square.
LONG_SLICE = 64
NO_RANK = 1 << 40
BLOCK = 128

# Symbols: what a code point is, with its successors in the same text taken into account.
LETTER, NUMBER, OTHER, SHORT_ENDING, LONG_ENDING, SPACE_BEFORE, SPACE_INSIDE, SPACE_LAST = range(8)
# States: what the slice so far consists of.  ENDING_n: n letters of a contraction are still to come.
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, AFTER_SPACE, ENDING_1, ENDING_2 = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a slice begins here", both at index 8 * symbol + state.

    Symbols 8 to 15 are those of 0 to 7 at the start of a text, where the state before is forgotten.
    """
    follow, begins = np.zeros((16, 8), np.uint8), np.ones((16, 8), dtype=bool)
    joins = {LETTER: {IN_LETTERS: IN_LETTERS, AFTER_SPACE: IN_LETTERS, ENDING_2: ENDING_1, ENDING_1: FREE},
             NUMBER: {IN_NUMBERS: IN_NUMBERS, AFTER_SPACE: IN_NUMBERS},
             SPACE_INSIDE: {IN_SPACES: IN_SPACES}}
    for symbol in (OTHER, SHORT_ENDING, LONG_ENDING):
        joins[symbol] = {IN_OTHERS: IN_OTHERS, AFTER_SPACE: IN_OTHERS}
    alone = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SHORT_ENDING: ENDING_1, LONG_ENDING: ENDING_2,
             SPACE_BEFORE: AFTER_SPACE, SPACE_INSIDE: IN_SPACES, SPACE_LAST: FREE}
    for symbol, state in alone.items():
        follow[[symbol, symbol + 8]] = state
        for before, after in joins.get(symbol, {}).items():
            follow[symbol, before], begins[symbol, before] = after, False
    return follow.ravel(), begins.ravel()


_FOLLOW, _BEGINS = _automaton()


@cache
def _classes() -> np.ndarray:
    """The class of each code point: LETTER, NUMBER, SPACE_INSIDE for any white space, or OTHER."""
    out = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE_INSIDE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            low, high = ord(found[0][0]), ord(found[0][-1])
            out[low:high + 1] = kind
    out[0xD800:0xE000] = OTHER
    return out


def _symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The automaton's symbol for each code point; ``first`` marks the first one of each text."""
    kind = _classes()[points]
    last = np.append(first[1:], True)
    after = np.append(kind[1:], np.uint8(SPACE_INSIDE))
    white = kind == SPACE_INSIDE
    final = white & ~last & (after != SPACE_INSIDE)
    out = kind
    out[final] = SPACE_LAST
    out[final & (points == 0x20)] = SPACE_BEFORE
    quote = np.flatnonzero((points == ord("'")) & ~last)
    if len(quote):
        one = points[quote + 1]
        third = np.minimum(quote + 2, len(points) - 1)
        two = np.where(last[quote + 1], 0, points[third])
        out[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_ENDING
        long = np.zeros(len(quote), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        out[quote[long]] = LONG_ENDING
    out[first] += 8
    return out


def slice_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The code points at which slices begin.

    Every block first works out its effect on each possible state.  These effects are composed by
    doubling, which gives the state at the start of each block; a last pass reads off the boundaries.
    """
    size = len(points)
    if not size:
        return np.zeros(0, np.int64)
    blocks = -(-size // BLOCK)
    symbols = np.full(blocks * BLOCK, SPACE_LAST, np.uint8)
    symbols[:size] = _symbols(points, first)
    steps = np.ascontiguousarray(symbols.reshape(blocks, BLOCK).T) << 3
    effect = np.tile(np.arange(8, dtype=np.uint8)[:, None], (1, blocks))
    for step in steps:
        effect = np.take(_FOLLOW, step | effect)
    reach = 1
    while reach < blocks:
        effect[:, reach:] = np.take_along_axis(effect[:, reach:], effect[:, :-reach], axis=0)
        reach *= 2
    state = np.append(np.uint8(FREE), effect[FREE, :-1])
    begins = np.empty((BLOCK, blocks), dtype=bool)
    for i, step in enumerate(steps):
        at = step | state
        begins[i], state = np.take(_BEGINS, at), np.take(_FOLLOW, at)
    return np.flatnonzero(begins.T.ravel()[:size])


@dataclass
class Vocabulary:
    """Ranks of byte strings.  A string's rank is its id, and lower ranks are merged first."""

    ranks: dict[bytes, int]
    known: dict[bytes, tuple[int, ...]] = field(default_factory=dict)

    def __post_init__(self):
        pieces = [b""] * (max(self.ranks.values()) + 1)
        for piece, rank in self.ranks.items():
            pieces[rank] = piece
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.lengths = np.array([len(p) for p in pieces])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)])
        rank = self.ranks.get
        pairs = sorted((left << 32 | right, joined) for piece, joined in self.ranks.items() for i in range(1, len(piece))
                       if (left := rank(piece[:i])) is not None and (right := rank(piece[i:])) is not None)
        self.pairs, self.joined = np.array(pairs, np.int64).reshape(-1, 2).T.copy()

    def encode_slices(self, slices: list[bytes]) -> list[tuple[int, ...]]:
        """The ids of different slices.  Those met before are remembered, the others are merged together."""
        new = [s for s in slices if s not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = slices
        short = [s for s in new if len(s) <= LONG_SLICE]
        self.known.update(zip(short, self._merge_together(short)))
        self.known.update((s, self._merge(s)) for s in new if len(s) > LONG_SLICE)
        return [self.known[s] for s in slices]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of two neighbouring ids joined, or NO_RANK."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.joined[at], NO_RANK)

    def _merge_together(self, slices: list[bytes]) -> list[tuple[int, ...]]:
        """Join in every slice its neighbours of lowest rank, the leftmost first, one pair a slice and round."""
        lengths = np.fromiter(map(len, slices), np.int64, len(slices))
        ids = self.single[np.frombuffer(b"".join(slices), np.uint8)]
        row = np.repeat(np.arange(len(slices)), lengths)
        done_ids, done_rows = [ids[:0]], [row[:0]]
        rank = np.full(len(ids), NO_RANK)
        same = np.flatnonzero(row[1:] == row[:-1])
        rank[same] = self._pair_ranks(ids[same], ids[same + 1])
        while len(ids):
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            size = np.diff(np.append(first, len(ids)))
            lowest = np.minimum.reduceat(rank, first)
            open_ = np.repeat(lowest < NO_RANK, size)
            done_ids.append(ids[~open_])
            done_rows.append(row[~open_])
            lowest = np.repeat(lowest, size)[open_]
            ids, row, rank = ids[open_], row[open_], rank[open_]
            at = np.flatnonzero(rank == lowest)
            at = at[np.append(True, row[at[1:]] != row[at[:-1]])[:len(at)]]
            ids[at] = rank[at]
            kept = np.ones(len(ids), dtype=bool)
            kept[at + 1] = False
            at -= np.arange(len(at))
            ids, row, rank = ids[kept], row[kept], rank[kept]
            for left in (at, at[at > 0] - 1):  # the pairs on either side of a joined one are new
                rank[left] = NO_RANK
                left = left[left + 1 < len(ids)]
                left = left[row[left] == row[left + 1]]
                rank[left] = self._pair_ranks(ids[left], ids[left + 1])
        row = np.concatenate(done_rows)
        order = np.argsort(row, kind="stable")
        flat = np.concatenate(done_ids)[order].tolist()
        ends = np.cumsum(np.bincount(row, minlength=len(slices))).tolist()
        return [tuple(flat[a:b]) for a, b in zip([0, *ends], ends)]

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        """Join the neighbours of lowest rank, the leftmost first, until no joined string has a rank."""
        ends = list(range(1, len(piece) + 1))  # where the part that begins at i ends; 0 once it is absorbed
        starts = list(range(-1, len(piece)))  # where the part before the one at i begins
        rank = self.ranks.get
        queue = [(r, i, i + 2) for i in range(len(piece) - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, left, end = heapq.heappop(queue)
            middle = ends[left]
            if not middle or middle >= len(piece) or ends[middle] != end:
                continue  # one of the two has changed since
            ends[left], ends[middle], starts[end] = end, 0, left
            if end < len(piece) and (r := rank(piece[left:ends[end]])) is not None:
                heapq.heappush(queue, (r, left, ends[end]))
            if left and (r := rank(piece[starts[left]:end])) is not None:
                heapq.heappush(queue, (r, starts[left], end))
        out, at = [], 0
        while at < len(piece):
            out.append(self.ranks[piece[at:ends[at]]])
            at = ends[at]
        return tuple(out)


@cache
def vocabulary(content: bytes) -> Vocabulary:
    """The vocabulary of a rank file: on each line a byte string in base64 and its rank."""
    return Vocabulary({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, content.splitlines())})


def encode(data: np.ndarray, offsets: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows, and the bounds of each row in them."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    first = np.zeros(len(points), dtype=bool)
    first[np.searchsorted(lead, offsets[:-1][offsets[:-1] < len(data)])] = True
    starts = lead[slice_starts(points, first)]
    ends = np.append(starts[1:], len(data))
    _, example, same = np.unique(Substrings(data).hashes(starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    found = words.encode_slices([raw[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())])
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ids = np.fromiter(chain.from_iterable(found), np.int64, int(lengths.sum()))
    before = np.cumsum(lengths) - lengths
    counts = lengths[same]
    bounds = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
    return ids[spread(before[same], counts)], bounds


def decode(ids: np.ndarray, bounds: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all rows, the bounds of each row in them, and where each id's bytes begin."""
    lengths = words.lengths[ids]
    places = np.concatenate([[0], np.cumsum(lengths)])
    return words.bytes[spread(words.starts[ids], lengths)], places[bounds], places[:-1]


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file's content; the folder defaults to the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def with_tokens(documents: DataFrame, ranks: bytes, name: str = "tokens") -> DataFrame:
    """``documents`` with the ids of each whole ``text`` in column ``name``; an empty or null text has none."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def tokens(text: pa.Array) -> pa.Array:
        words, found, ends = vocabulary(shared.value), [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, _, data, offsets in pieces(text):
            ids, bounds = encode(data, offsets, words)
            found.append(ids.astype(np.int32))
            ends.append(bounds[1:] + ends[-1][-1])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(found)))

    return documents.withColumn(name, tokens("text"))


def round_trips(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Of each document: how many ids its text has, and digests of the ids and of the text decoded from them."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(text: pa.Array) -> pa.Array:
        words, out = vocabulary(shared.value), ([], [], [])
        for _, _, data, offsets in pieces(text):
            ids, bounds = encode(data, offsets, words)
            back, ends, _ = decode(ids, bounds, words)
            out[0].append(np.diff(bounds))
            for values, limits, to in ((ids.astype("<u4"), bounds, out[1]), (back, ends, out[2])):
                to += [hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(limits[:-1], limits[1:])]
        count = np.concatenate(out[0]) if out[0] else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(count, pa.int64()), pa.array(out[1], pa.string()),
                                           pa.array(out[2], pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests("text").alias("digests")).select("doc_id", "digests.*")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    return round_trips(read_table(spark, folder, "documents"), read_ranks())
