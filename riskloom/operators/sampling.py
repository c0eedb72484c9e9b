"""Seeded, exact and partition-independent sampling and splitting.

Each row gets a key: a 64-bit hash of the seed and the row's identity (for a
stored table, its file and position; for keyed tables, the key).  Rows are
taken in key order, with the identity as tie-break, so the choice does not
depend on how the data is split into partitions or on the cluster.  Repeated
rows are distinct draws.

The cut point — the key of the last row taken — is found without sorting the
table: a histogram over the top 16 bits of the key locates the bucket holding
the cut, the next 16 bits refine it, and the few rows left are ordered
directly.  Only bucket counts (at most 65,536 per class and level) reach the
driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "_key"
_LEVELS = (48, 32, 16, 0)
_DIRECT_LIMIT = 200_000


def seeded_key(seed: int, identity: list[str], salt: str = "") -> Column:
    """Uniform 64-bit sampling key of a row from the seed and its identity."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) for c in identity])


def _bucket(level: int) -> Column:
    shifted = F.shiftright(F.col(KEY), level)
    return shifted if level == _LEVELS[0] else shifted.bitwiseAND(F.lit(0xFFFF))


def _order_struct(identity: list[str]) -> Column:
    return F.struct(F.col(KEY), *[F.col(c) for c in identity])


def _group_filter(group: str | None, value) -> Column:
    if group is None:
        return F.lit(True)
    return F.col(group).isNull() if value is None else (F.col(group) == F.lit(value))


def histogram(keyed: DataFrame, group: str | None = None) -> dict:
    """Row counts per group value and top-16-bit key bucket, in one pass: {group: [(bucket, count)]}."""
    g = F.col(group) if group else F.lit(None).cast("int")
    rows = keyed.groupBy(g.alias("_g"), _bucket(_LEVELS[0]).alias("_b")).count().collect()
    out: dict = {}
    for r in rows:
        out.setdefault(r["_g"], []).append((r["_b"], r["count"]))
    return {k: sorted(v) for k, v in out.items()}


def class_counts(hist: dict) -> dict:
    return {g: sum(c for _, c in buckets) for g, buckets in hist.items()}


def _locate(buckets, need):
    before = 0
    for b, c in buckets:
        if before + c >= need:
            return b, c, need - before
        before += c
    raise ValueError("quota above the group size")


def cut_points(keyed: DataFrame, identity: list[str], quotas: dict, group: str | None = None,
               hist: dict | None = None) -> dict:
    """Per group, the ordering struct of the last row among the ``quota`` smallest keys.

    Groups whose quota covers all their rows map to ``"all"``; a zero quota maps
    to ``None``.
    """
    hist = hist if hist is not None else histogram(keyed, group)
    counts = class_counts(hist)
    out = {}
    for g, q in quotas.items():
        c = counts.get(g, 0)
        if q <= 0 or c == 0:
            out[g] = None
            continue
        if q >= c:
            out[g] = "all"
            continue
        b, size, need = _locate(hist[g], q)
        prefix = _group_filter(group, g) & (_bucket(_LEVELS[0]) == F.lit(b))
        for level in _LEVELS[1:]:
            if size <= _DIRECT_LIMIT:
                break
            part = keyed.filter(prefix).groupBy(_bucket(level).alias("b")).count()
            b, size, need = _locate(sorted((r["b"], r["count"]) for r in part.collect()), need)
            prefix = prefix & (_bucket(level) == F.lit(b))
        out[g] = (keyed.filter(prefix).orderBy(F.col(KEY), *[F.col(i) for i in identity]).limit(need)
                  .agg(F.max(_order_struct(identity)).alias("m")).first()["m"])
    return out


def take_flag(keyed: DataFrame, cuts: dict, identity: list[str], group: str | None = None) -> Column:
    """True for rows of ``keyed`` at or below their group's cut point."""
    expr = F.lit(False)
    for g, cut in cuts.items():
        if cut is None:
            continue
        in_group = _group_filter(group, g)
        if cut == "all":
            cond = in_group
        else:
            lit = F.struct(*[F.lit(v).cast(keyed.schema[n].dataType).alias(n)
                             for n, v in zip([KEY, *identity], list(cut))])
            cond = in_group & (_order_struct(identity) <= lit)
        expr = expr | cond
    return expr


def _keyed(df: DataFrame, seed: int, identity: list[str], salt: str) -> DataFrame:
    return df.withColumn(KEY, seeded_key(seed, identity, salt))


def sample_exact(df: DataFrame, n: int, seed: int, identity: list[str], salt: str = "sample") -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each row equally likely."""
    keyed = _keyed(df, seed, identity, salt)
    cuts = cut_points(keyed, identity, {None: n})
    return keyed.filter(take_flag(keyed, cuts, identity)).drop(KEY)


def test_size(rows: int, share: float) -> int:
    """ceil(share * rows), computed exactly from the decimal text of ``share``."""
    return math.ceil(Fraction(str(share)) * rows)


def random_split(df: DataFrame, share: float, seed: int, identity: list[str], salt: str = "split") -> DataFrame:
    """Add ``split`` = 'test' for exactly ceil(share * rows) rows, else 'train'."""
    keyed = _keyed(df, seed, identity, salt)
    hist = histogram(keyed)
    n = sum(class_counts(hist).values())
    cuts = cut_points(keyed, identity, {None: test_size(n, share)}, hist=hist)
    return keyed.withColumn("split", F.when(take_flag(keyed, cuts, identity), "test").otherwise("train")).drop(KEY)


def stratified_quotas(counts: dict, total_test: int) -> dict:
    """Largest-remainder test quotas per class; remainder ties go to the larger class."""
    n = sum(counts.values())
    exact = {g: Fraction(c * total_test, n) for g, c in counts.items()}
    quotas = {g: math.floor(v) for g, v in exact.items()}
    left = total_test - sum(quotas.values())
    order = sorted(counts, key=lambda g: (-(exact[g] - quotas[g]), -counts[g], str(g)))
    for g in order[:left]:
        quotas[g] += 1
    return quotas


def stratified_split(df: DataFrame, label: str, share: float, seed: int, identity: list[str],
                     salt: str = "split") -> DataFrame:
    """Add ``split`` keeping each class's share equal on both sides, with exact sizes."""
    keyed = _keyed(df, seed, identity, salt)
    hist = histogram(keyed, label)
    counts = class_counts(hist)
    n = sum(counts.values())
    quotas = stratified_quotas(counts, test_size(n, share))
    cuts = cut_points(keyed, identity, quotas, group=label, hist=hist)
    return keyed.withColumn("split", F.when(take_flag(keyed, cuts, identity, label), "test").otherwise("train")).drop(KEY)


def undersample(train: DataFrame, label: str, ratio: float, seed: int, identity: list[str],
                minority=1, salt: str = "undersample") -> DataFrame:
    """Keep every minority row and min(floor(minority / ratio), majority) majority rows."""
    keyed = _keyed(train, seed, identity, salt)
    hist = histogram(keyed, label)
    counts = class_counts(hist)
    m = counts.get(minority, 0)
    majority = {g: c for g, c in counts.items() if g != minority}
    keep = math.floor(Fraction(m) / Fraction(str(ratio)))
    quotas = {minority: m}
    for g, c in majority.items():
        quotas[g] = min(keep, c)
    cuts = cut_points(keyed, identity, quotas, group=label, hist=hist)
    return keyed.filter(take_flag(keyed, cuts, identity, label)).drop(KEY)
