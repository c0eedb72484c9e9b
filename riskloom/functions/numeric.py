"""Numeric helpers: half-up rounding, guarded ratios and complete-feature tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.config import FEATURES, MONEY_COLUMNS


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def f1(precision: Column, recall: Column) -> Column:
    """Harmonic mean of precision and recall; 0 when both are 0."""
    return ratio_or_zero(F.lit(2.0) * precision * recall, precision + recall)


def usable_number(name: str) -> Column:
    """True when the column holds a real number: not NULL and not NaN."""
    return F.col(name).isNotNull() & ~F.isnan(F.col(name))


def complete_features(features=FEATURES) -> Column:
    """All model features present: type non-NULL and money columns real numbers."""
    cond = F.lit(True)
    for name in features:
        cond = cond & (usable_number(name) if name in MONEY_COLUMNS else F.col(name).isNotNull())
    return cond
