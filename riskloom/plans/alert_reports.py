"""Reports over the stored alert history, as the analyst dashboards show them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import alerts as ops
from riskloom.operators import id_search
from riskloom.session import lasting_folder, read_stored, use_utc
from riskloom.sources.tables import read_table

SEARCH_PATTERN = "txn_1[0-9]*7"
SEARCH_MIN_SCORE = 0.7
SEARCH_TYPES = ("TRANSFER", "CASH_OUT")


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "alert_store")


def _clean(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    return ops.clean_alerts(_alerts(spark, folder), columns)


_SEARCH_COLUMNS = ("type", "amount", "ml_score", "severity", "is_fraud_ml", "is_fraud_true")
_TIMELINE_COLUMNS = ("is_fraud_true", "is_fraud_ml")


def alert_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the clean alert history."""
    return ops.alert_kpis(_clean(spark, folder, ("ml_score", "amount", "rule_flag")))


def alerts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Which alerts fire, by type and severity, and for how much money."""
    return ops.alerts_by_type(_clean(spark, folder, ("type", "amount")))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Alert scores in twenty bins of width 0.05, by severity."""
    return ops.score_histogram(_clean(spark, folder, ("ml_score",)))


def detection_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts, confirmed fraud and model flags per minute with alerts."""
    return ops.detection_timeline(_clean(spark, folder, _TIMELINE_COLUMNS))


def timeline_long(spark: SparkSession, folder: str) -> DataFrame:
    """The detection timeline as (minute, metric, count) rows."""
    return ops.timeline_long(ops.detection_timeline(_clean(spark, folder, _TIMELINE_COLUMNS)))


def distinct_types(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction types present among stored alerts."""
    return ops.distinct_types(_alerts(spark, folder))


def search_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Analyst search over id pattern, minimum score and types; newest 200 matches."""
    return ops.search_alerts(_clean(spark, folder, _SEARCH_COLUMNS), SEARCH_PATTERN, SEARCH_MIN_SCORE, SEARCH_TYPES)


def search_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Money figures of every match of the analyst search."""
    return ops.search_stats(_clean(spark, folder, _SEARCH_COLUMNS), SEARCH_PATTERN, SEARCH_MIN_SCORE, SEARCH_TYPES)


def review_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The next 100 alerts to review: model-flagged or critical/high, newest first."""
    out = ops.review_candidates(_clean(spark, folder, ("type", "amount", "ml_score", "is_fraud_ml")))
    return out.select("rank", "id", "transaction_id", "ts", "type", "amount", "ml_score", "severity")


def latest_alert_per_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Newest stored alert per transaction id, with copy counts."""
    return ops.latest_alert_per_transaction(_alerts(spark, folder))


def recent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 100 stored alerts by event time."""
    return ops.recent_alerts(_alerts(spark, folder))


def score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 300 clean alerts with an event time."""
    return ops.score_trend(_clean(spark, folder, ("type", "amount", "ml_score")))


def format_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Readable report rows for every stored alert."""
    return ops.format_alerts(_alerts(spark, folder))


def normalize_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Stored severities reduced to the vocabulary, strict and lenient."""
    return ops.normalize_severity(_alerts(spark, folder)).select("id", "severity", "severity_lenient")


def dedupe_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """First stored copy per (transaction id, event time) and its copy count."""
    out = ops.dedupe_alerts(_alerts(spark, folder))
    return out.select("id", "transaction_id", "timestamp", "severity", "ml_score", "copies")


def recheck_stored_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored alerts whose flags or severity disagree with the detector's rules."""
    return ops.recheck_alerts(_alerts(spark, folder))


def risk_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts and mean score per service risk level."""
    return ops.risk_level_counts(_alerts(spark, folder))


def alert_severity_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each severity per day of stored alerts, which shows a change of detector or threshold."""
    return ops.severity_drift(_clean(spark, folder, ("created_at",)))


#: Searches that analysts run together: ids, parts of ids, and characters that are no patterns here.
ID_SEARCHES = ("txn_12", "TXN_7", "_3", "99", "a1", "c0de", "-4", "n_1.", "%", "")


def search_alert_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts matching each of the analysts' id searches, from the lasting search index."""
    path = lasting_folder(spark, folder, "alert-id-index")
    id_search.add_to_index(read_table(spark, folder, "alert_store"), path)
    return id_search.search(read_stored(spark, path, id_search.SCHEMA), ID_SEARCHES)
