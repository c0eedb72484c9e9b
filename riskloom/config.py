"""Fixed vocabularies and default settings of the detector and the models."""

from __future__ import annotations

from dataclasses import dataclass

# Model input columns, in the order the models expect them.
FEATURES = ("type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
CATEGORICAL = ("type",)
MONEY_COLUMNS = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
LABEL = "isFraud"

DRAIN_TYPES = ("TRANSFER", "CASH_OUT")

# Severity vocabulary of stored alerts.
SEVERITIES = ("critical", "high", "medium", "low", "none", "unknown")

# The 17 columns of an alert as the detector emits it.
ALERT_COLUMNS = (
    "transaction_id", "timestamp", "type", "amount", "oldbalanceOrg", "newbalanceOrig",
    "oldbalanceDest", "newbalanceDest", "ml_score", "is_fraud_ml", "high_amount_flag",
    "zero_balance_mismatch", "rule_flag", "anomaly_score", "severity", "is_fraud_final",
    "is_fraud_true",
)
ALERT_INT_COLUMNS = ("is_fraud_ml", "high_amount_flag", "zero_balance_mismatch", "rule_flag",
                     "is_fraud_final", "is_fraud_true")
ALERT_DOUBLE_COLUMNS = MONEY_COLUMNS + ("ml_score", "anomaly_score")

# Base instant of ledger step 1 (2026-03-01T00:00:00Z); each step is one hour.
LEDGER_EPOCH_BASE = 1772323200


@dataclass(frozen=True)
class DetectionSettings:
    """Decision parameters of the detector.

    ``ml_threshold`` is inclusive; both rule limits are exclusive.  The anomaly
    weights only feed ``anomaly_score`` and never a decision.  The severity cuts
    are fixed grades of the score and do not move with ``ml_threshold``.
    """

    ml_threshold: float = 0.6
    high_amount: float = 400000.0
    zero_balance_min_amount: float = 50000.0
    high_amount_weight: float = 0.3
    zero_balance_weight: float = 0.2
    critical_score: float = 0.9
    high_score: float = 0.6
    medium_score: float = 0.4


STREAM_SETTINGS = DetectionSettings()

# Decision threshold of the request service and of offline evaluation.
SERVICE_THRESHOLD = 0.9

# Risk ladder of the request service: label and inclusive lower bound, highest first.
RISK_LEVELS = (("CRITICAL", 0.9), ("HIGH", 0.7), ("MEDIUM", 0.5), ("LOW", 0.3))
RISK_FLOOR_LABEL = "MINIMAL"


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling and model settings of the training job."""

    sample_rows: int = 200000
    test_share: float = 0.2
    seed: int = 42
    minority_ratio: float = 0.2
    trees: int = 200
    max_depth: int = 30
    max_bins: int = 256
    tree_memory_mb: int = 1024
    # Share of the training side held out to choose the threshold; 0 chooses it
    # on the test side, as the original notebook did.
    validation_share: float = 0.0
    threshold_grid: tuple = tuple(k / 10 for k in range(1, 10))
