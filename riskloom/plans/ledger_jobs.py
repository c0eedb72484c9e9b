"""Jobs over the labelled ledger: ingestion, profiling, grading and evaluation of the stand-in score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import SERVICE_THRESHOLD, STREAM_SETTINGS
from riskloom.functions.numeric import complete_features
from riskloom.operators import accounts, daily, drift, events, trails
from riskloom.operators import evaluation as ev
from riskloom.operators.backtest import backtest
from riskloom.operators.detection import grade_complete
from riskloom.session import lasting_folder, run_folder, use_utc
from riskloom.sources import history, topic
from riskloom.sources.tables import preview, read_parquet_parts, read_table, union_parts

GRADE_COLUMNS = ("step", "type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
                 "isFraud", "ml_score", "is_fraud_ml", "high_amount_flag", "zero_balance_mismatch", "rule_flag",
                 "anomaly_score", "severity", "is_fraud_final")
SWEEP_GRID = ev.grid(10, 95, 5)
COARSE_GRID = ev.grid(10, 90, 10)


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "txn_history")


def read_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """The six features and integer label of every ledger row."""
    return history.history_features(_ledger(spark, folder))


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, type and non-NULL count of each ledger column."""
    return history.profile(_ledger(spark, folder))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each fraud label."""
    return history.class_balance(_ledger(spark, folder))


def grade_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete ledger row scored by the stand-in, with rules, decision and severity."""
    return grade_complete(_ledger(spark, folder), settings=STREAM_SETTINGS).select(*GRADE_COLUMNS)


def scored_history(spark: SparkSession, folder: str) -> DataFrame:
    """Graded rows with a label: ``y`` the label, ``s`` the stand-in score."""
    graded = grade_complete(_ledger(spark, folder), settings=STREAM_SETTINGS)
    return graded.filter(F.col("isFraud").isNotNull()).select(
        F.col("isFraud").alias("y"), F.col("ml_score").alias("s"), "rule_flag")


def _cumulative(spark, folder):
    return ev.cumulative(scored_history(spark, folder))


def cumulative_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Positives and negatives at or above each distinct stand-in score."""
    return ev.cumulative_counts(_cumulative(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and class shares at threshold 0.9."""
    return ev.confusion_matrix(scored_history(spark, folder), SERVICE_THRESHOLD)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support at threshold 0.9."""
    scored = scored_history(spark, folder)
    return ev.classification_report(ev.confusion_counts(scored, F.col("s") >= SERVICE_THRESHOLD))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of the stand-in score."""
    return ev.roc_curve(_cumulative(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of the stand-in score."""
    return ev.roc_auc(_cumulative(spark, folder))


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall points of the stand-in score."""
    return ev.pr_curve(_cumulative(spark, folder))


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Average precision of the stand-in score."""
    return ev.average_precision(_cumulative(spark, folder))


def operating_point(spark: SparkSession, folder: str) -> DataFrame:
    """ROC and PR points nearest to threshold 0.9."""
    cum = _cumulative(spark, folder)
    return ev.operating_point(ev.roc_curve(cum), ev.pr_curve(cum), SERVICE_THRESHOLD)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 over thresholds 0.10 to 0.95 by 0.05."""
    return ev.threshold_sweep(scored_history(spark, folder), SWEEP_GRID)


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The coarse-grid threshold with the highest F1."""
    return ev.best_threshold(ev.threshold_sweep(scored_history(spark, folder), COARSE_GRID))


def score_density(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class score density in 50 bins over each class's own range."""
    return ev.score_density(scored_history(spark, folder))


def compare_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """Model-only, rules-only and hybrid flagging compared."""
    return ev.compare_strategies(scored_history(spark, folder), SERVICE_THRESHOLD)


def evaluation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven-line summary at threshold 0.9, also saved as CSV in the run folder."""
    summary = ev.evaluation_summary(_cumulative(spark, folder), SERVICE_THRESHOLD)
    ev.write_summary_csv(summary, run_folder(spark, "evaluation-summary") + "/summary_csv")
    return summary


def pass_through_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that cash out within a day of receiving a transfer."""
    return accounts.pass_through_accounts(read_table(spark, folder, "txn_history"))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the topic's transactions are from the ledger that models learn from."""
    use_utc(spark)
    ledger = history.history_features(read_table(spark, folder, "txn_history")).filter(complete_features())
    live = events.validate_events(topic.decode_events(read_table(spark, folder, "txn_stream")))
    return drift.feature_drift(ledger, live.filter(F.col("reject_reason").isNull()))


def features_telling_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """How far fraud is from legitimate transactions in each feature, from 0 to 1."""
    rows = history.history_features(_ledger(spark, folder)).filter(complete_features())
    fraud, legitimate = history.split_by_label(rows)
    return drift.feature_drift(legitimate, fraud).select(
        "feature", F.col("history_rows").alias("legitimate_rows"), F.col("live_rows").alias("fraud_rows"),
        F.col("drift").alias("distance"))


def merge_exports(spark: SparkSession, csv_path: str, parquet_pattern: str) -> DataFrame:
    """Features and label of a ledger that came partly as CSV files and partly as Parquet ones."""
    exports = [history.read_history_csv(spark, csv_path), read_parquet_parts(spark, parquet_pattern)]
    return union_parts([history.history_features(rows) for rows in exports])


def preview_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Five rows of the ledger, for a look at what it holds."""
    return preview(_ledger(spark, folder))


def backtest_detector_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts, fraud caught and money missed under 27 combinations of the detector's settings."""
    rows = _ledger(spark, folder).filter(complete_features() & F.col("isFraud").isin(0, 1))
    return backtest(rows, (0.3, 0.6, 0.9), (200000, 400000, 800000), (25000, 50000, 100000))


def trace_stolen_money(spark: SparkSession, folder: str) -> DataFrame:
    """Every account that money of known fraud may have reached."""
    return trails.trace_stolen_money(_ledger(spark, folder))


def _summaries(spark: SparkSession, folder: str) -> DataFrame:
    return daily.stored_summaries(_ledger(spark, folder), lasting_folder(spark, folder, "daily-summaries"))


def account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Active senders and typical amounts over the last day, week and month, for each day."""
    return daily.account_activity(_summaries(spark, folder))


def busiest_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts that received the most transactions in the last seven days, for each day."""
    return daily.busiest_recipients(_summaries(spark, folder))
