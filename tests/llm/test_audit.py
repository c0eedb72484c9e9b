"""The filter audit against a plain count, document by document, in every order."""

from collections import Counter
from itertools import permutations

import numpy as np

from riskloom.llm import audit


def test_bit_counts():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 4, 100, 1001):
        words = rng.integers(0, 1 << 32, size, dtype=np.uint64).astype(np.uint32)
        assert audit.bit_counts(words).tolist() == [int(((words >> np.uint32(i)) & 1).sum()) for i in range(32)]


def test_long_texts_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(audit, "_COUNTED_TOGETHER", 7)
    text = b"  one two\tthree\x0bone\x0c" + b"x" * 50 + b" two\x1ctwo "
    assert audit.word_counts(text) == (len(text.split()), len(set(text.split())))


def _texts():
    plain = " ".join(f"word{i}" for i in range(250))
    return [plain, plain + " $", plain.replace("word", "WORD"), "few words", "same " * 300, "same " * 300 + "A" * 99,
            None, "", "é" * 99 + "AA", "é" * 98 + "AA", " ".join(["w"] * 100 + [f"v{i}" for i in range(99)] + ["v"])]


def _brute_force(rows, labels):
    good, toxic = ({i for i, *x in labels if x[k] == 1} for k in (0, 1))
    failed, seen = [], set()
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        words = [w for w in (text or "").replace("\t", " ").split(" ") if w]
        capitals = sum("A" <= c <= "Z" for c in text or "")
        failed.append({letter for letter, x in zip("ABCDE", (
            len(words) < 200, len(set(words)) < 0.5 * len(words), capitals > 0.02 * len(text or ""),
            any(c in "#$%&*|" for c in text or ""), (text or "") in seen)) if x})
        seen.add(text or "")
    parts = [source or "" for _, _, source in sorted(rows, key=lambda r: r[0])]
    ids = sorted(r[0] for r in rows)
    out, shapley = {}, Counter()
    for part in set(parts):
        mine = [(i, f) for i, f, p in zip(ids, failed, parts) if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                shapley[part, letter] += len(gone)
                out[part, order, step] = (
                    len(left), len(gone), sum(letter in f for _, f in mine) - len(gone), sum(f == {letter} for _, f in mine),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def test_all_orders(documents, spark):
    rows = [(i, text, ("a", "b", None)[i % 3]) for i, text in enumerate(_texts() * 5)]
    labels = [(i, *((1, 0), (0, 1), (None, 1), (1, None))[i % 4]) for i in range(0, 50, 2)]
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = audit.interactions(documents(rows), known).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == _brute_force(rows, labels)
    assert len(found) == 3 * 120 * 5


def test_odd_tables(documents, spark):
    labels = spark.createDataFrame([(1, 1, 1), (1, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert audit.interactions(documents([(1, "x")]).limit(0), labels).collect() == []
    # A row without id is the copy of one with an id, and a repeated row is a copy of itself.
    odd = audit.interactions(documents([(None, "x"), (1, "x"), (1, "x")]), labels)
    first = odd.filter("filter_order = 'EABCD' and step = 1").first()
    assert (first["kept"], first["removed"], first["good_lost"]) == (1, 2, 1)
