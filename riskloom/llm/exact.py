"""Exact deduplication of texts that differ in white space at most.

Hashes of all texts are exchanged in compressed form (see ``exchange``).  Most texts turn
out to have a hash of their own and are settled without moving.  Only the suspects, whose
hash occurs again, are shuffled and compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm import exchange
from riskloom.llm.columns import unused
from riskloom.llm.groups import with_group
from riskloom.session import materialize
from riskloom.sources.tables import read_table


def normal_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _runs(owners: int):
    """The rows of a task with their place in its sorted list of hashes, and its messages to the owners."""

    def run(batches):
        rows = pd.concat([b for b in batches] or [pd.DataFrame({"doc_id": [], "digest": []})], ignore_index=True)
        if not len(rows):
            return
        number = TaskContext.get().partitionId()
        digest = np.frombuffer(b"".join(rows["digest"]), ">u8").reshape(-1, 4)[:, 0].astype(np.uint64)
        hashes, place, count = np.unique(digest >> np.uint64(64 - exchange.HASH_BITS), return_inverse=True,
                                         return_counts=True)
        sent = exchange.messages(hashes, owners)
        first = np.array([at for _, at, _ in sent])
        part = np.searchsorted(first, place, side="right") - 1
        yield rows.assign(run=number, owner=np.array([o for o, _, _ in sent])[part], place=place - first[part],
                          repeated=count[place] > 1, message=None)
        yield pd.DataFrame({"doc_id": None, "digest": None, "run": number, "owner": [o for o, _, _ in sent],
                            "place": None, "repeated": None, "message": [m for _, _, m in sent]})

    return run


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row for each row of ``documents``: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest ``doc_id`` with an equal text.  Of repeated rows with that id one is kept.
    Rows without an id are kept only if no equal text has one.
    """
    spark = documents.sparkSession
    text = documents.select("doc_id", normal_text(F.col("text")).alias("text"))
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prints = materialize(
        text.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2("text", 256)).alias("digest")).mapInPandas(
            _runs(owners), "doc_id long, digest binary, run long, owner int, place long, repeated boolean, message binary"),
        "text-hashes")
    answers = exchange.answer(prints.filter("message is not null").select("run", "owner", "message"))
    marked = prints.filter("message is null").drop("message").join(answers, ["run", "owner"]).select(
        "doc_id", "digest", (F.col("repeated") | exchange.is_shared(F.col("shared"), F.col("place"))).alias("suspect"))
    marked = materialize(marked, "text-suspects")
    suspects = marked.filter("suspect").select(F.col("doc_id").alias("suspect_id")).distinct()
    compared = text.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect_id")), "left_semi")
    # Equal texts meet here as bytes.  They are counted before they are sent, so a text that fills a
    # third of the corpus arrives as one row a task.
    groups = compared.groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.filter("group_size > 1").select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
    repeat = F.row_number().over(Window.partitionBy("doc_id", "digest").orderBy("doc_id"))
    groups = materialize(groups, "equal-texts")
    found = with_group(marked.filter("suspect").drop("suspect"), groups, ["digest"], "group_size", marked.count())
    found = found.withColumn("repeat", repeat)
    alone = marked.filter("not suspect").drop("suspect").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"), "repeat": F.lit(1)})
    out = found.withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
    return out.unionByName(alone).select(
        "doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_groups(read_table(spark, folder, "documents"))


def drop_copies(documents: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with its columns as they were."""
    kept_id, kept_text = unused(documents, "kept_doc_id", "kept_sha256")
    kept = duplicate_groups(documents).filter("kept").select(
        F.coalesce("doc_id", F.lit(-1)).alias(kept_id), F.col("text_sha256").alias(kept_text))
    same = ((F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)) == F.col(kept_id))
            & (F.sha2(normal_text(F.col("text")), 256) == F.col(kept_text)))
    # Repeated rows of one id and text have all matched.  One of them stays, and as they are together
    # after the join, texts move only once.
    return documents.join(kept, same).dropDuplicates([kept_id, kept_text]).select(*documents.columns)
