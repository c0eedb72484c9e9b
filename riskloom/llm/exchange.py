"""Finding hashes that occur in more than one place, by exchanging compressed sorted lists.

Every task sorts its distinct hashes and cuts the list into ranges.  Each range has an
owner, to which all tasks send their part of it as one Golomb-coded message.  The owner
answers every message with a bitmap: which of its hashes others have sent, too.  A hash
costs a few bytes on the way, and a hash that a third of all rows share is sent once a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes are numbers below 2^HASH_BITS.
HASH_BITS = 56
_CODED_TOGETHER = 1 << 15


def golomb_encode(values: np.ndarray) -> bytes:
    """Ascending whole numbers as Golomb-Rice coded differences.

    A difference d with parameter k becomes d >> k in unary and the lowest k bits of d.  Both parts
    stand in streams of their own, so that numpy can read them back without a loop over the values.
    """
    out = [np.uint32(len(values)).tobytes()]
    before = np.uint64(0)
    for low in range(0, len(values), _CODED_TOGETHER):
        part = values[low:low + _CODED_TOGETHER].astype(np.uint64)
        steps = np.diff(part, prepend=before)
        before = part[-1]
        k = max(0, int(float(steps.mean()) + 1).bit_length() - 1)
        ends = np.cumsum(steps >> np.uint64(k)).astype(np.int64) + np.arange(len(part))
        unary = np.zeros(int(ends[-1]) + 1, np.uint8)
        unary[ends] = 1
        bits = np.unpackbits(steps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - k:]
        streams = np.packbits(unary).tobytes(), np.packbits(bits).tobytes()
        out += [np.array([k, len(streams[0]), len(streams[1])], np.uint32).tobytes(), *streams]
    return b"".join(out)


def golomb_decode(message: bytes) -> np.ndarray:
    left, at = int(np.frombuffer(message, np.uint32, 1)[0]), 4
    out, before = [np.zeros(0, np.uint64)], np.uint64(0)
    while left:
        k, unary, rest = map(int, np.frombuffer(message, np.uint32, 3, at))
        number, at = min(left, _CODED_TOGETHER), at + 12
        ends = np.flatnonzero(np.unpackbits(np.frombuffer(message, np.uint8, unary, at)))[:number]
        steps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(k)
        if k:
            bits = np.unpackbits(np.frombuffer(message, np.uint8, rest, at + unary))[:number * k].reshape(number, k)
            wide = np.zeros((number, 64), np.uint8)
            wide[:, 64 - k:] = bits
            steps |= np.packbits(wide, axis=1).view(">u8")[:, 0].astype(np.uint64)
        part = np.cumsum(steps) + before
        out.append(part)
        before, left, at = part[-1], left - number, at + unary + rest
    return np.concatenate(out)


def parts(hashes: np.ndarray, owners: int) -> list[tuple[int, int, int]]:
    """Cut distinct ascending hashes by owner: the owner, where its part begins and where it ends."""
    owner = (hashes >> np.uint64(HASH_BITS - 32)).astype(np.int64) * owners >> 32
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[:len(owner)])
    return [(int(owner[a]), int(a), int(b)) for a, b in zip(first, [*first[1:], len(hashes)])]


def messages(hashes: np.ndarray, owners: int) -> list[tuple[int, int, bytes]]:
    """For each owner of some of the hashes: the owner, where its part begins, the message."""
    return [(owner, a, golomb_encode(hashes[a:b])) for owner, a, b in parts(hashes, owners)]


def _answers(sent: pd.DataFrame) -> pd.DataFrame:
    """Bitmaps, as 64-bit words, of the hashes in each message that another message holds as well."""
    parts = [golomb_decode(m) for m in sent["message"]]
    _, place, number = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared, bitmaps, at = number[place] > 1, [], 0
    for part in parts:
        bits = np.zeros(-(-len(part) // 64) * 64, np.uint8)
        bits[:len(part)] = shared[at:at + len(part)]
        bitmaps.append(np.packbits(bits, bitorder="little").view("<i8"))
        at += len(part)
    return pd.DataFrame({"run": sent["run"], "owner": sent["owner"], "shared": bitmaps})


def answer(sent: DataFrame) -> DataFrame:
    """From messages (run, owner, message) to their bitmaps (run, owner, shared)."""
    return sent.groupBy("owner").applyInPandas(_answers, "run long, owner int, shared array<long>")


def is_shared(bitmap: Column, place: Column) -> Column:
    """Whether the hash at ``place`` of a message was sent by others, too."""
    return F.getbit(bitmap[F.floor(place / 64).cast("int")], (place % 64).cast("int")) == 1
