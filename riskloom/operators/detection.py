"""Scoring and grading of transactions, shared by the batch and streaming detectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Tuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riskloom.config import STREAM_SETTINGS, DetectionSettings
from riskloom.functions.numeric import complete_features
from riskloom.functions.rules import apply_rules, stand_in_score

Scorer = Callable[[DataFrame], DataFrame]


def stand_in_scorer(df: DataFrame) -> DataFrame:
    """Scorer adding the deterministic stand-in probability as ``ml_score``."""
    return df.withColumn("ml_score", stand_in_score())


def grade(df: DataFrame, scorer: Scorer = stand_in_scorer,
          settings: DetectionSettings = STREAM_SETTINGS) -> DataFrame:
    """Score, apply both rules, decide and grade severity."""
    return apply_rules(scorer(df), settings)


def grade_complete(df: DataFrame, scorer: Scorer = stand_in_scorer,
                   settings: DetectionSettings = STREAM_SETTINGS) -> DataFrame:
    """Grade only rows whose six features are present and real numbers."""
    return grade(df.filter(complete_features()), scorer, settings)


def alerts_only(graded: DataFrame) -> DataFrame:
    """Rows the detector alerts on."""
    return graded.filter(F.col("is_fraud_final") == 1)


def external_scorer(model, features=None) -> Scorer:
    """A scorer backed by any object with ``predict_proba(pandas.DataFrame)``.

    The object is broadcast once and called on Arrow batches of the feature
    columns; the second probability column is ``ml_score``.  The function is
    marked non-deterministic so a filter on its result does not evaluate it twice.
    """
    from riskloom.config import FEATURES

    names = list(features or FEATURES)
    state = {}

    def scorer(df: DataFrame) -> DataFrame:
        if "udf" not in state:
            shared = df.sparkSession.sparkContext.broadcast(model)

            @pandas_udf("double")
            def proba(batches: Iterator[Tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
                fitted = shared.value
                for cols in batches:
                    frame = pd.DataFrame(dict(zip(names, cols)))
                    yield pd.Series(fitted.predict_proba(frame)[:, 1], dtype="float64")

            state["udf"] = proba.asNondeterministic()
        return df.withColumn("ml_score", state["udf"](*[F.col(c) for c in names]))

    return scorer
