"""Explanation and request-serving jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import FEATURES
from riskloom.operators import alerts as alert_ops
from riskloom.operators import explain, forest, models, requests, sampling
from riskloom.operators.features import FeatureEncoding
from riskloom.plans.model_jobs import latest_forest
from riskloom.session import use_utc
from riskloom.sources.tables import read_table

BACKGROUND_ROWS = 100
BACKGROUND_SEED = 42
CATALOG_MODEL = "rf-v1"


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "alert_store")


def background_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 complete stored alerts with the smallest ids."""
    return explain.smallest_ids(_alerts(spark, folder), BACKGROUND_ROWS)


def background(spark: SparkSession, folder: str):
    """The :func:`background_rows` as a literal."""
    return explain.background_literal(background_rows(spark, folder), BACKGROUND_ROWS)


def review_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Review candidates with complete features: the rows to explain."""
    cands = alert_ops.review_candidates(alert_ops.clean_alerts(_alerts(spark, folder)))
    return explain.complete(cands)


def weighted_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Top six importance-weighted contributions per complete alert under a saved model's encoding."""
    model = read_table(spark, folder, "model_catalog").filter(F.col("model_id") == CATALOG_MODEL).first()
    if model is None:
        raise ValueError(f"model {CATALOG_MODEL} not in the catalog")
    return explain.weighted_contributions(_alerts(spark, folder), model["encoded_names"], model["importances"],
                                          model["numerical"], model["scaler_mean"], model["scaler_std"])


def background_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 100 complete alerts drawn with a seed, as a Shapley background."""
    cands = explain.complete(_alerts(spark, folder))
    return sampling.sample_exact(cands, BACKGROUND_ROWS, BACKGROUND_SEED, ["id"]).select("id", *FEATURES)


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    return explain.shapley_wide(review_rows(spark, folder), background(spark, folder))


def shapley_values(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Shapley values of the six features for each review candidate."""
    return explain.shapley_long(_wide(spark, folder))


def explain_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Explanation records of the review candidates."""
    return explain.explanation_records(_wide(spark, folder))


def analyst_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """A text-generator prompt per review candidate, with its top contributions."""
    rows = alert_ops.review_candidates(alert_ops.clean_alerts(_alerts(spark, folder)))
    wide = explain.shapley_wide(explain.complete(rows), background(spark, folder))
    contribs = explain.explanation_records(wide) \
        .select("id", "contributions")
    return explain.analyst_prompts(rows, contribs)


def explained_by_forest(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Exact Shapley values of the saved forest's score for complete ``rows``, one row per id."""
    path = latest_forest(spark, folder).path
    trees = forest.read_forest(spark, path, FeatureEncoding.from_json(models.read_config(spark, path)["encoding"]))
    return forest.shapley_wide(rows, trees, background_rows(spark, folder))


def explain_alerts_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Shapley values of the saved forest's score for the alerts to review next."""
    return explain.shapley_long(explained_by_forest(spark, folder, review_rows(spark, folder)))


def explain_every_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Shapley values of the saved forest's score for all complete stored alerts, repeated ones included."""
    return explain.shapley_long(explained_by_forest(spark, folder, explain.complete(_alerts(spark, folder))))


def score_requests_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Requests answered by the saved forest, each with its top contributing features."""
    model, config = models.load_model(spark, latest_forest(spark, folder).path)
    encoding = FeatureEncoding.from_json(config["encoding"])
    importances = model.stages[-1].featureImportances.toArray().tolist()
    top = explain.top_features(encoding.names, importances, encoding.numerical, encoding.means, encoding.stds)
    reqs = _requests(spark, folder).filter(F.col("endpoint").isin("/predict", "/predict/batch"))
    return requests.score_items(reqs, scorer=models.model_scorer(model), details={"top_features": top})


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "score_requests")


def score_request_items(spark: SparkSession, folder: str) -> DataFrame:
    """Validated and scored items of every /predict and /predict/batch request."""
    reqs = _requests(spark, folder).filter(F.col("endpoint").isin("/predict", "/predict/batch"))
    return requests.score_items(reqs)


def request_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Items scored and flagged per fully scored batch request."""
    return requests.batch_summary(_requests(spark, folder))


def request_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Load and rejects of the scoring service per endpoint and hour; no response times are recorded."""
    return requests.request_load(_requests(spark, folder))


def explain_request_items(spark: SparkSession, folder: str) -> DataFrame:
    """Validated /explain requests with probability, decision, risk level and Shapley sentences."""
    items = requests.explain_items(_requests(spark, folder))
    valid = items.filter(F.col("reject_reason").isNull())
    wide = explain.shapley_wide(valid, background(spark, folder), key="request_id")
    records = explain.explanation_records(wide, key="request_id")
    out = items.select("request_id", "transaction_id", "reject_reason").join(records, "request_id", "left")
    return out.select("request_id", "transaction_id", "reject_reason", "fraud_probability", "is_fraud",
                      "risk_level", "contributions", "explanation")
