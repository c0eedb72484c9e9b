"""Scoring rules of the detector as column expressions.

The same expressions serve batch tables and streams.  Flags follow SQL
three-valued logic: a comparison with NULL gives a NULL flag, and an OR is true
as soon as either side is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import DRAIN_TYPES, RISK_FLOOR_LABEL, RISK_LEVELS, DetectionSettings


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def stand_in_score(type_col="type", amount="amount", old_org="oldbalanceOrg", new_org="newbalanceOrig",
                   old_dest="oldbalanceDest") -> Column:
    """Deterministic stand-in for a trained model's fraud probability.

    Points: 40 for a TRANSFER or CASH_OUT, 90 when the sender's whole balance
    leaves the account, one per 5,000 of amount up to 50, and 20 when the
    receiver starts at zero; the total over 200.  It moves in steps of 1/200.
    """
    t, a = _c(type_col), _c(amount)
    points = (
        F.when(t.isin(*DRAIN_TYPES), 40).otherwise(0)
        + F.when((_c(old_org) == a) & (_c(new_org) == 0), 90).otherwise(0)
        + F.least(F.floor(a / 5000), F.lit(50))
        + F.when(_c(old_dest) == 0, 20).otherwise(0)
    )
    return points.cast("double") / 200


def _flag(cond: Column) -> Column:
    return cond.cast("int")


def emptied_sender() -> Column:
    """Money leaves by TRANSFER or CASH_OUT although the sender's balance is 0 before and after."""
    return (F.col("type").isin(*DRAIN_TYPES) & (F.col("oldbalanceOrg") == 0.0) & (F.col("newbalanceOrig") == 0.0))


def apply_rules(df: DataFrame, settings: DetectionSettings, score: str = "ml_score") -> DataFrame:
    """Add the model flag, both rules, the anomaly score, the decision and severity."""
    s = F.col(score)
    is_ml = _flag(s >= settings.ml_threshold)
    high = _flag(F.col("amount") > settings.high_amount)
    zero = _flag(emptied_sender() & (F.col("amount") > settings.zero_balance_min_amount))
    out = df.withColumns({"is_fraud_ml": is_ml, "high_amount_flag": high, "zero_balance_mismatch": zero})
    rule = _flag((F.col("high_amount_flag") == 1) | (F.col("zero_balance_mismatch") == 1))
    out = out.withColumn("rule_flag", rule)
    anomaly = (s + F.lit(settings.high_amount_weight) * F.col("high_amount_flag")
               + F.lit(settings.zero_balance_weight) * F.col("zero_balance_mismatch"))
    final = _flag((F.col("is_fraud_ml") == 1) | (F.col("rule_flag") == 1))
    out = out.withColumns({"anomaly_score": anomaly, "is_fraud_final": final})
    return out.withColumn("severity", severity_expr(settings, score))


def severity_expr(settings: DetectionSettings, score: str = "ml_score") -> Column:
    """Severity ladder: the first step whose whole condition holds, else 'none'."""
    s = F.col(score)
    alert = F.col("is_fraud_final") == 1
    return (
        F.when(alert & ((s >= settings.critical_score) | (F.col("high_amount_flag") == 1)), "critical")
        .when(alert & ((s >= settings.high_score) | (F.col("rule_flag") == 1)), "high")
        .when(alert & (s >= settings.medium_score), "medium")
        .when(alert, "low")
        .otherwise("none")
    )


def risk_level(score: Column | str) -> Column:
    """Five-step risk label of a probability; rule flags play no part."""
    p = F.col(score) if isinstance(score, str) else score
    expr = None
    for label, bound in RISK_LEVELS:
        expr = F.when(p >= bound, label) if expr is None else expr.when(p >= bound, label)
    return expr.otherwise(RISK_FLOOR_LABEL)


def weak_label(amount="amount", device="device_type", amount_limit: float = 3000.0) -> Column:
    """Rule-based training label for card events: large amount or a desktop device."""
    cond = (F.col(amount) > amount_limit) | (F.col(device) == "Desktop")
    return F.when(cond, 1).otherwise(0)
