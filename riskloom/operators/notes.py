"""The analyst-note cache: attaching notes, finding alerts without one, merging new notes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.ordering import number_rows

NOTE_COLUMNS = ("transaction_id", "id", "explanation", "shap_values", "generated_at")


def has_text(col: str = "explanation"):
    """True for a note with anything but white space in it."""
    return F.coalesce(F.col(col).rlike(r"\S"), F.lit(False))


def attach_explanations(alerts: DataFrame, cache: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Every alert with its cached note, or NULLs; one note may serve several alerts."""
    notes = cache.select(key, "explanation", "shap_values", "generated_at")
    return alerts.select("id", key).join(notes, key, "left").select("id", key, "explanation", "shap_values",
                                                                    "generated_at")


def pending_explanations(alerts: DataFrame, cache: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Alert keys without a usable note, with their alert count and newest insert time.

    Alerts are reduced to one row per key before the anti-join, so a key that
    recurs in many alerts moves as one row.
    """
    per_key = alerts.groupBy(key).agg(F.count(F.lit(1)).alias("alerts"), F.max("created_at").alias("latest"))
    usable = cache.filter(has_text()).select(key)
    return per_key.join(usable, key, "left_anti")


def upsert_notes(cache: DataFrame, updates: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Merge ``updates`` into the cache: failed or blank generations are ignored.

    A kept update replaces text, attribution and time and keeps the cached id;
    new keys get fresh ids above the cache's largest.  The result is a new
    version of the cache and is meant to be written beside, not over, the input.
    """
    kept = updates.filter(has_text()).dropDuplicates([key])
    new_vals = kept.select(key, F.col("explanation").alias("_e"), F.col("shap_values").alias("_s"),
                           F.col("generated_at").alias("_g"))
    merged = cache.join(new_vals, key, "full_outer")
    hit = F.col("_e").isNotNull()
    merged = merged.select(
        key, "id",
        F.when(hit, F.col("_e")).otherwise(F.col("explanation")).alias("explanation"),
        F.when(hit, F.col("_s")).otherwise(F.col("shap_values")).alias("shap_values"),
        F.when(hit, F.col("_g")).otherwise(F.col("generated_at")).alias("generated_at"),
    )
    old = merged.filter(F.col("id").isNotNull())
    fresh = merged.filter(F.col("id").isNull()).drop("id")
    top = cache.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    fresh = number_rows(fresh, [F.col(key)], "id", start=int(top) + 1)
    return old.unionByName(fresh.select(*old.columns)).select(*NOTE_COLUMNS)


Generator = Callable[[str], str]


def generate_notes(prompts: DataFrame, generate: Generator, key: str = "transaction_id") -> DataFrame:
    """Call ``generate`` on each prompt inside the tasks; failures become an ``error``.

    Returns key, explanation (NULL on failure), error and generated_at.  The
    caller should write the result once before using it: a task retry would
    otherwise call the generator again.
    """
    schema = T.StructType([
        T.StructField(key, T.StringType()), T.StructField("explanation", T.StringType()),
        T.StructField("error", T.StringType()),
    ])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, errors = [], []
            for prompt in batch["prompt"]:
                try:
                    texts.append(generate(prompt))
                    errors.append(None)
                except Exception as exc:
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({key: batch[key], "explanation": texts, "error": errors})

    out = prompts.select(key, "prompt").mapInPandas(run, schema)
    return out.withColumn("generated_at", F.current_timestamp())
