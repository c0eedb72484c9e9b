"""Exact, near and passage-level deduplication against brute force on rows made up for the tests."""

import hashlib
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from riskloom.llm import exact, exchange, groups, near, repeats
from riskloom.llm.components import components


@pytest.mark.parametrize("size", [0, 1, 7, 1000, 70000])
def test_coded_hashes_come_back(size):
    values = np.unique(np.random.default_rng(size).integers(0, 1 << exchange.HASH_BITS, size).astype(np.uint64))
    assert (exchange.golomb_decode(exchange.golomb_encode(values)) == values).all()


def test_components(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, 102), (102, 101), (200, 200)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}


def test_components_around_central_nodes(spark, monkeypatch):
    monkeypatch.setattr(groups, "SMALL_GROUP", 3)
    edges = [(50, i) for i in range(50)] + [(i, 60) for i in range(61, 90)] + [(200, 201)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(60, 90), 60), 200: 200, 201: 200}


def test_exact_groups(documents, odd_texts):
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in odd_texts]
    rows = exact.duplicate_groups(documents(odd_texts)).collect()
    assert len(rows) == len(odd_texts)
    size = Counter(normal)
    first = {}
    for (i, _), t in zip(odd_texts, normal):
        first[t] = min(x for x in (first.get(t), i) if x is not None) if (first.get(t), i) != (None, None) else None
    want = Counter((i, first[t], size[t], hashlib.sha256(t.encode()).hexdigest()) for (i, _), t in zip(odd_texts, normal))
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows) == want
    assert sum(r["kept"] for r in rows) == len(size)
    kept = exact.drop_copies(documents(odd_texts)).collect()
    assert sorted(re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "") for r in kept) == sorted(size)


def test_near_classes(documents, odd_texts):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in odd_texts]
    links = [sum(1 for j, other in enumerate(sets) if j != i and one and len(one & other) >= 0.8 * len(one | other))
             for i, one in enumerate(sets)]
    rows = near.near_classes(documents(odd_texts)).collect()
    assert Counter((r["doc_id"], r["links"]) for r in rows) == Counter((i, n) for (i, _), n in zip(odd_texts, links))
    class_of = {r["doc_id"]: r["class_id"] for r in rows if r["doc_id"]}
    assert class_of[1] == class_of[2] == class_of[3]
    assert class_of[7] == class_of[8] == 7
    assert class_of[9] == class_of[10] == 9
    assert len({class_of[i] for i in (1, 4, 5, 6, 7, 9, 11, 12, 13, 14)}) == 10
    kept = near.drop_near_copies(documents(odd_texts)).collect()
    assert len(kept) == len({r["class_id"] for r in rows})


def test_large_groups_are_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_TEXTS", 7)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[:i] + [f"changed{i}"] + words[i + 1:])) for i in range(40)]
    found = near.near_classes(documents(rows)).collect()
    assert {(r["class_id"], r["links"]) for r in found} == {(0, 39)}


def test_repeated_passages(documents, odd_texts):
    want, seen = Counter(), {}
    texts = [(i, (t or "").encode()) for i, t in odd_texts if i is not None]
    for i, data in texts:
        for p in range(len(data) - 49):
            seen[data[p:p + 50]] = min(seen.get(data[p:p + 50], i), i)
    for i, data in texts:
        gone = np.zeros(len(data) + 1, int)
        for p in range(len(data) - 49):
            if seen[data[p:p + 50]] < i:
                gone[p] += 1
                gone[p + 50] -= 1
        kept = np.cumsum(gone[:-1]) == 0
        spans = sum(1 for p in range(len(data)) if not kept[p] and (p == 0 or kept[p - 1]))
        left = hashlib.sha256(np.frombuffer(data, np.uint8)[kept].tobytes()).hexdigest()
        want[(i, len(data), int((~kept).sum()), spans, left)] += 1
    rows = repeats.without_repeats(documents([r for r in odd_texts if r[0] is not None], parts=5)).collect()
    assert Counter(map(tuple, rows)) == want


def test_runs_of_large_tasks_keep_their_own_numbers(monkeypatch):
    monkeypatch.setattr(repeats, "RUN_BYTES", 1)
    text = "a text that is long enough to hold at least one whole span"
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "row_id": [1], "text_hash": [1], "check": [1], "bytes": [len(text)],
                                        "text": [text]})
    packs = []
    for partition in (0, 1):
        task = SimpleNamespace(partitionId=lambda: partition)
        monkeypatch.setattr(repeats, "TaskContext", SimpleNamespace(get=lambda: task))
        rows = pa.Table.from_batches(repeats._announce(2)(iter([batch] * 1100)))
        packs.append(rows.filter(pc.is_valid(rows["pack"])).select(["run", "pack"]))
    packs = pa.concat_tables(packs)
    assert len(packs["run"].unique()) == len(packs) == 2200
    with pytest.raises(ValueError, match="share a run number"):
        repeats._cut(packs[:2], pa.table({"place": [], "begins": [], "ends": []}))


def test_merged_runs_stay_sorted():
    rng = np.random.default_rng(3)
    runs = [sorted(bytes(rng.integers(97, 99, rng.integers(1, 9)).tolist()) for _ in range(50)) for _ in range(5)]
    entries = [iter([(0 if i == 0 else repeats.equal_bytes(run[i - 1], s, 0), s) for i, s in enumerate(run)]) for run in runs]
    out = list(repeats.merged(entries))
    assert [s for _, s in out] == sorted(s for run in runs for s in run)
    assert all(common == repeats.equal_bytes(a[1], s, 0) for a, (common, s) in zip(out, out[1:]))


def test_empty_tables(documents, spark):
    empty = documents([(1, "x")]).limit(0)
    for job in (exact.duplicate_groups, exact.drop_copies, near.near_classes, near.drop_near_copies, repeats.without_repeats):
        assert job(empty).collect() == []
