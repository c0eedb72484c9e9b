"""A search index over transaction ids: from each piece of three characters to the alerts that hold it."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import read_stored

PIECE = 3
SCHEMA = "piece string, id bigint, transaction_id string"


def _lower(text: Column) -> Column:
    """Lower case for the letters A to Z alone."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def index_rows(alerts: DataFrame) -> DataFrame:
    """One row for each alert and different piece of its id, and one with the empty piece, for searches that have none."""
    text = _lower(F.col("transaction_id"))
    pieces = F.transform(F.sequence(F.lit(1), F.length(text) - PIECE + 1), lambda at: F.substr(text, at, F.lit(PIECE)))
    pieces = F.when(F.length(text) >= PIECE, F.array_distinct(pieces)).otherwise(F.array().cast("array<string>"))
    return alerts.filter(F.col("transaction_id").isNotNull()).select(
        F.explode(F.array_append(pieces, F.lit(""))).alias("piece"), F.col("id").cast("bigint").alias("id"), "transaction_id")


def add_to_index(alerts: DataFrame, path: str) -> None:
    """Index those ``alerts`` that the index at ``path`` lacks; a second run adds nothing."""
    known = read_stored(alerts.sparkSession, path, SCHEMA).filter("piece = ''").select("id")
    new = alerts.select("id", "transaction_id").join(known, "id", "left_anti")
    # In order of pieces, so that a search reads the few row groups that hold its piece.  A frequent piece is
    # divided by id.
    rows = index_rows(new).repartitionByRange("piece", "id").sortWithinPartitions("piece", "id")
    rows.write.mode("append").parquet(path)


def search(index: DataFrame, searches: Sequence[str]) -> DataFrame:
    """All alerts whose id holds one of ``searches`` as plain text, whatever the case of A to Z.

    Each search reads the alerts of its rarest piece and compares those.  One of under three characters
    has no piece and compares all alerts.
    """
    spark = index.sparkSession
    lower = {s: s.translate(str.maketrans(ascii_uppercase, ascii_lowercase)) for s in dict.fromkeys(searches)}
    pieces = {s: [text[i:i + PIECE] for i in range(len(text) - PIECE + 1)] or [""] for s, text in lower.items()}
    wanted = sorted({p for found in pieces.values() for p in found if p})
    number = {r["piece"]: r["count"] for r in index.filter(F.col("piece").isin(wanted)).groupBy("piece").count().collect()}
    rarest = {s: min(found, key=lambda p: number.get(p, 0)) for s, found in pieces.items()}
    asked = spark.createDataFrame([(s, lower[s], rarest[s]) for s in lower], "search string, lower string, piece string")
    near = index.filter(F.col("piece").isin(sorted(set(rarest.values()))))
    # The searches are the caller's list.
    return near.join(F.broadcast(asked), "piece").filter(F.contains(_lower(F.col("transaction_id")), F.col("lower"))).select(
        "search", "id", "transaction_id")
