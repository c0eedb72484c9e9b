"""Tokens, fingerprints, pseudonyms and the mix, against round trips and brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from riskloom.llm import fingerprints, mixing, pseudonyms, tokens
from riskloom.llm.arrays import utf8

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    ranks = tokens.vocabulary(tokens.read_ranks()).ranks
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_the_library(library):
    draw = random.Random(4)
    parts = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "\t", "a", "B", "9", "é", "ß", "!", "..", "中", "🙂", "'ve", "''", "²"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(3000)] + ["", None, "a" * 3000, "xy" * 200]
    words = tokens.vocabulary(tokens.read_ranks())
    data, offsets = utf8(pa.array(texts))
    ids, bounds = tokens.encode(data, offsets, words)
    back, ends, _ = tokens.decode(ids, bounds, words)
    for i, text in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == library.encode_ordinary(text or "")
        assert back[ends[i]:ends[i + 1]].tobytes().decode() == (text or "")


def test_token_columns(documents, odd_texts, library):
    table, ranks = documents(odd_texts), tokens.read_ranks()
    for r in tokens.with_tokens(table, ranks).collect():
        assert r["tokens"] == library.encode_ordinary(r["text"] or "")
    want = sorted((i or 0, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in odd_texts)
    assert sorted((r["doc_id"] or 0, r["decoded_sha256"]) for r in tokens.round_trips(table, ranks).collect()) == want


def test_fingerprints(documents, odd_texts):
    texts = [(i, t) for i, t in odd_texts if i is not None]
    order = sorted(texts, key=lambda r: (r[0], r[1] or ""))
    want = []
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, half = text or "", len(text or "") // 2
        want.append((i, len(text), hashlib.sha256((text[:len(text) - half] + (after or "")[:half]).encode()).hexdigest()))
    rows = fingerprints.compare_with_next(documents(texts)).collect()
    assert sorted((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in rows) == want
    by_text = defaultdict(set)
    for r in rows:
        by_text[dict(texts)[r["doc_id"]] or ""].add(r["fingerprint"])
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
    assert all(len(found) == 1 for found in by_text.values())


def test_fingerprints_survive_shifts():
    draw = random.Random(1)
    text = " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(400))
    other = " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(400))
    one, moved, half, none = fingerprints.fingerprint_texts([text, "xyz " + text, text[:1400] + other[:1400], other])
    assert fingerprints.likeness(one, moved) > 0.9
    assert 0.15 < fingerprints.likeness(one, half) < 0.55
    assert fingerprints.likeness(one, none) < 0.1


def test_fingerprints_depend_on_their_text_alone(odd_texts):
    texts = [t for _, t in odd_texts if t] + ["a", "ab", "b" * 160, "b" * 20 + "c", "item59", "w1 item5"]
    alone = {t: fingerprints.fingerprint_texts([t])[0] for t in texts}
    assert fingerprints.likeness(alone["b" * 160], alone["aaaa" * 40]) == 0
    draw = random.Random(6)
    for _ in range(20):
        draw.shuffle(texts)
        assert fingerprints.fingerprint_texts(texts) == [alone[t] for t in texts]


def with_pseudonyms_by_id(table):
    return pseudonyms.with_pseudonyms(table, "secret").orderBy("doc_id").collect()


def test_pseudonyms_keep_formats(documents):
    # Numbers and addresses made up for the test.
    rows = [(1, "card 4539 1488 0343 6467 and 4539148803436467, not 4539148803436468"), (2, "+1 (017) 555-7713!"),
            (3, "ip 97.51.17.173, not 300.1.1.1"), (4, "on 1980-02-29, never 1981-02-29, or 24.12.1999"),
            (5, "mail a.b@mail7.example.com now"), (6, ""), (7, None), (8, "plain 12 text"), (9, "x 4539148803436467")]
    found = {r["doc_id"]: r for r in pseudonyms.with_pseudonyms(documents(rows), "secret").collect()}
    spaced, plain = re.fullmatch(r"card ((?:\d{4} ){3}\d{4}) and (\d{16}), not 4539148803436468", found[1]["text"]).groups()
    assert spaced.replace(" ", "") == plain == found[9]["text"][2:] != "4539148803436467"
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(plain))) % 10 == 0
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}!", found[2]["text"]) and found[2]["text"] != rows[1][1]
    quads = re.fullmatch(r"ip (\d+\.\d+\.\d+\.\d+), not 300.1.1.1", found[3]["text"])[1].split(".")
    assert all(int(q) < 256 for q in quads)
    assert re.fullmatch(r"on \d{4}-\d\d-\d\d, never 1981-02-29, or \d\d\.\d\d\.\d{4}", found[4]["text"])
    assert "a.b@" not in found[5]["text"]
    assert [found[i]["text"] for i in (6, 7, 8)] == ["", None, "plain 12 text"]
    assert [found[i]["replaced"] for i in range(1, 9)] == [2, 1, 1, 2, 1, 0, 0, 0]


@pytest.mark.parametrize("values", [
    # Numbers made up for the test; those of one list are the same number.
    ["(212) 555-0123", "212-555-0123", "212.555.0123", "1-212-555-0123", "+1 212 555 0123", "+12125550123"],
    ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958", "020 7946 0958", "(020) 7946 0958"],
    ["+33 1 23 45 67 89", "01 23 45 67 89", "+33123456789"], ["+49 30 1234567", "030/1234567"], ["+47 22 12 34 56"],
    ["3782 822463 10005", "3782-822463-10005", "378282246310005"]])
def test_pseudonyms_of_grouped_numbers(documents, values):
    found = with_pseudonyms_by_id(documents([(i, f"x {v}, 12 y") for i, v in enumerate(values)]))
    new = [re.fullmatch("x (.*), 12 y", r["text"])[1] for r in found]
    assert [re.sub(r"\d", "9", n) for n in new] == [re.sub(r"\d", "9", v) for v in values]
    assert not set(new) & set(values) and len({re.sub(r"\D", "", n)[-8:] for n in new}) == 1


@pytest.mark.parametrize("values", [["12/31/1999", "31/12/1999", "1999/12/31", "1999-12-31", "31.12.1999"],
                                    ["1/2/1999", "01/02/1999", "1999-01-02"]])
def test_pseudonyms_of_dates(documents, values):
    new = [r["text"] for r in with_pseudonyms_by_id(documents(list(enumerate(values))))]
    assert not set(new) & set(values) and len({tuple(sorted(map(int, re.split(r"\D", n)))) for n in new}) == 1


def test_other_numbers_stay(documents):
    # Numbers made up for the test.
    texts = ["13/32/1999", "3782 822463 10006", "1 234 567 people", "454724135 12345678", "112-555-0123", "+1 23 45 67",
             "0.123 456 789", "3.14159 2.71828", "2020-13-41", "id 99-212-555-0123-7"]
    assert [r["text"] for r in with_pseudonyms_by_id(documents(list(enumerate(texts))))] == texts


def test_addresses_of_single_digits_get_pseudonyms(documents):
    rows = [(1, "ask 8.8.8.8"), (2, "ask 8.8.8.8 or call 12")]
    one, other = (r["text"] for r in with_pseudonyms_by_id(documents(rows)))
    assert one != rows[0][1] and other == one + " or call 12"


def test_pseudonyms_are_a_permutation(spark):
    digits = spark.range(1000).selectExpr("lpad(id, 3, '0') AS d")
    found = digits.select(pseudonyms.permuted_digits(digits["d"], "test", pseudonyms.F.lit("k")).alias("p")).collect()
    assert sorted(r["p"] for r in found) == [f"{i:03}" for i in range(1000)]


def test_mix_meets_its_targets(documents):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randrange(1, 90), draw.choice(["a", "b", "c", "d", None])) for i in range(3000)]
    rows += [(5000 + i, "same words here", "hot") for i in range(2000)] + [(9000, None, "none"), (9001, "", "a")]
    found = mixing.mix(documents(rows)).collect()
    assert len(found) == len(rows) and {r["copies"] for r in found} <= {0, 1, 2}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert r["size"] == len((dict((i, t) for i, t, _ in rows)[r["doc_id"]] or "").split())
    # Targets by brute force: share by weight, cap, and share the excess again.
    order = sorted((s for s in size if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    level_low, level_high = 0.0, 1e9
    for _ in range(200):
        level = (level_low + level_high) / 2
        total = sum(min(2 * size[s], weight[s] * level) for s in order)
        level_low, level_high = (level, level_high) if total < 1.5 * sum(size.values()) else (level_low, level)
    for s in order:
        assert target[s] == pytest.approx(min(2 * size[s], weight[s] * level_low), rel=1e-6)
        assert abs(taken[s] - target[s]) <= 0.002 * target[s] + 3
    again = mixing.mix(documents(rows, parts=7)).collect()
    assert {(r["doc_id"], r["copies"]) for r in again} == {(r["doc_id"], r["copies"]) for r in found}
    repeated = mixing.take_mix(documents(rows))
    assert repeated.columns == ["doc_id", "text", "source"] and repeated.count() == sum(r["copies"] for r in found)


def test_tilted_rates():
    size, number = np.array([1.0, 10.0, 500.0]), np.array([100.0, 50.0, 1.0])
    for target in (0.0, 10.0, 700.0, 1100.0, 2190.0, 2200.0):
        rate = mixing.tilted_rates(size, number, target)
        assert (rate * size * number).sum() == pytest.approx(target, rel=1e-6, abs=1e-6)
        assert (0 <= rate).all() and (rate <= 2).all()


def test_empty_tables(documents):
    empty = documents([(1, "x")]).limit(0)
    ranks = tokens.read_ranks()
    for out in (fingerprints.compare_with_next(empty), mixing.mix(empty), mixing.take_mix(empty),
                pseudonyms.with_pseudonyms(empty, "k"), tokens.with_tokens(empty, ranks), tokens.round_trips(empty, ranks)):
        assert out.collect() == []
