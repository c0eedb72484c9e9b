"""Bounded samples of labelled documents on which the classifiers are fitted."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, parts: int) -> Column:
    """The part from 0 to ``parts - 1`` that a document belongs to, by its id alone."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(parts))


def labelled_rows(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents, chosen by a hash of their ids.

    Rows without an id, a text or a label are left out.  Only the ids are ranked; the
    texts of the chosen ones are then fetched with a join against that bounded list.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).na.drop()
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return (documents.select("doc_id", "text").na.drop().join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id"]))


def fit_in_task(sample: DataFrame, fit: Callable[[pd.DataFrame], object]) -> object:
    """What ``fit`` makes of the bounded ``sample``, with its rows by ascending ``doc_id``.

    ``fit`` runs in one task, so the driver receives the model alone.  An empty sample is
    fitted here, as no task would see it.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"model": [pickle.dumps(fit(rows.sort_values("doc_id", ignore_index=True)))]})

    found = sample.groupBy().applyInPandas(run, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else fit(pd.DataFrame({name: [] for name in sample.columns}))
