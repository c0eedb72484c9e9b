"""Training, evaluation and scoring jobs for the fraud models."""

from __future__ import annotations

import time
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import FEATURES, LABEL, SERVICE_THRESHOLD, STREAM_SETTINGS, TrainingSettings
from riskloom.functions.numeric import complete_features
from riskloom.functions.rules import apply_rules
from riskloom.operators import evaluation as ev
from riskloom.operators import models, sampling
from riskloom.operators.cards import weak_label_cards
from riskloom.operators.events import validate_events, with_event_time
from riskloom.operators.features import balanced_class_weights as class_weights
from riskloom.operators.features import encode, fit_encoding
from riskloom.operators.models import read_configs
from riskloom.operators.retraining import flag_quality, labelled_traffic, mark_latest
from riskloom.session import lasting_folder, materialize, run_folder, use_utc
from riskloom.sources.history import history_features
from riskloom.sources.tables import IDENTITY_COLUMNS, name_rows, read_table
from riskloom.sources.topic import decode_events

SETTINGS = TrainingSettings()
IDENTITY = list(IDENTITY_COLUMNS)


def labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Complete ledger features with a label, and columns that name each row."""
    use_utc(spark)
    rows = history_features(read_table(spark, folder, "txn_history"))
    return name_rows(rows.filter(complete_features() & F.col(LABEL).isNotNull()))


@dataclass
class TrainedForest:
    """What a saved forest's configuration tells about it; the model itself is at ``path``."""

    model_id: str
    path: str
    threshold: float
    sampled_rows: int
    train_rows: int
    test_rows: int
    test_path: str
    test_auc: float | None
    test_f1: float


def _scored_pairs(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = models.score(model, rows)
    return scored.select(F.col(LABEL).alias("y"), F.col("ml_score").alias("s"), "*")


def train_forest(spark: SparkSession, folder: str, settings: TrainingSettings = SETTINGS,
                 keep: bool = False) -> TrainedForest:
    """Sample, split, rebalance, encode, fit, pick the threshold by F1 and save.

    With ``keep`` the forest is saved where :func:`latest_forest` finds it.
    """
    model_id = f"rf-{time.time_ns():020d}"
    base = lasting_folder(spark, folder, f"deployed/{model_id}") if keep else run_folder(spark, "forest")
    rows = labelled_features(spark, folder)
    if rows.filter(F.col(LABEL) == 1).isEmpty():
        raise ValueError("no fraud rows to train on")
    sampled = sampling.sample_exact(rows, settings.sample_rows, settings.seed, IDENTITY)
    split = sampling.stratified_split(sampled, LABEL, settings.test_share, settings.seed, IDENTITY)
    split.write.partitionBy("split").parquet(f"{base}/split")
    sizes = {r["split"]: r["count"] for r in spark.read.parquet(f"{base}/split").groupBy("split").count().collect()}
    test = spark.read.parquet(f"{base}/split/split=test")
    train_side = spark.read.parquet(f"{base}/split/split=train")
    tuning = None
    if settings.validation_share > 0:
        parts = sampling.stratified_split(train_side, LABEL, settings.validation_share, settings.seed, IDENTITY,
                                          salt="validation")
        parts = materialize(parts, "validation-split")
        tuning = parts.filter(F.col("split") == "test").drop("split")
        train_side = parts.filter(F.col("split") == "train").drop("split")
    train = materialize(sampling.undersample(train_side, LABEL, settings.minority_ratio, settings.seed, IDENTITY),
                        "undersampled")
    encoding = fit_encoding(train)
    model = models.fit_forest(train, encoding, settings)
    pairs = materialize(_scored_pairs(model, test).select("y", "s"), "scored-test")
    tune_pairs = pairs if tuning is None else _scored_pairs(model, tuning).select("y", "s")
    best = ev.best_threshold(ev.threshold_sweep(tune_pairs, list(settings.threshold_grid))).first()
    test_f1 = ev.threshold_sweep(pairs, [float(best["threshold"])]).first()["f1"]
    auc = ev.roc_auc(ev.cumulative(pairs)).first()["auc"]
    test_rows = sizes.get("test", 0)
    trained = TrainedForest(model_id, f"{base}/model", float(best["threshold"]), test_rows + sizes.get("train", 0),
                            train.count(), test_rows, f"{base}/split/split=test", auc, float(test_f1))
    models.save_model(spark, model, trained.path, trained.threshold, "RandomForestClassifier", encoding,
                      {"training": asdict(trained)})
    return trained


def latest_forest(spark: SparkSession, folder: str) -> TrainedForest:
    """The newest forest saved for the tables in ``folder``, by any application; trains one if there is none."""
    configs = read_configs(spark, lasting_folder(spark, folder, "deployed/*/model"))
    saved = [TrainedForest(**c["training"]) for c in configs]
    return max(saved, key=lambda t: t.model_id) if saved else train_forest(spark, folder, keep=True)


def train_forest_model(spark: SparkSession, folder: str) -> DataFrame:
    """The training job: one row describing the trained and saved forest."""
    t = train_forest(spark, folder, keep=True)
    return spark.createDataFrame(
        [(t.model_id, t.sampled_rows, t.train_rows, t.test_rows, t.threshold, t.test_auc, t.test_f1)],
        "model_id string, sampled_rows bigint, train_rows bigint, test_rows bigint, threshold double, "
        "test_auc double, test_f1 double")


def retrain_on_live_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a new forest on the ledger and labelled live traffic; deploy it if it beats the current one.

    Both are judged by the flag that the detector would set on the latest fifth of the
    traffic.  A forest that wins is saved where the detector's next start finds it, and
    one that loses is kept apart from those.
    """
    current = latest_forest(spark, folder)
    checked = with_event_time(validate_events(decode_events(read_table(spark, folder, "txn_stream"))))
    traffic = materialize(labelled_traffic(checked), "labelled-traffic")
    traffic = materialize(mark_latest(traffic, SETTINGS.test_share).select(*FEATURES, LABEL, "latest"), "dated-traffic")
    latest, earlier = traffic.filter("latest").drop("latest"), traffic.filter("not latest").drop("latest")
    ledger = history_features(read_table(spark, folder, "txn_history")).filter(
        complete_features() & F.col(LABEL).isNotNull())
    known = name_rows(ledger.unionByName(earlier))
    train = materialize(sampling.undersample(known, LABEL, SETTINGS.minority_ratio, SETTINGS.seed, IDENTITY),
                        "retraining-rows")
    encoding = fit_encoding(train)
    candidates = {"current": models.load_model(spark, current.path)[0],
                  "new": models.fit_forest(train, encoding, SETTINGS)}
    scored = {name: materialize(models.score(model, latest).select(LABEL, "ml_score"), f"latest-by-{name}")
              for name, model in candidates.items()}
    quality = {name: flag_quality(rows, STREAM_SETTINGS.ml_threshold) for name, rows in scored.items()}
    better = quality["new"]["f1_score"] > quality["current"]["f1_score"]

    model_id = f"rf-{time.time_ns():020d}"
    base = lasting_folder(spark, folder, f"{'deployed' if better else 'not-deployed'}/{model_id}")
    latest.write.parquet(f"{base}/latest")
    auc = ev.roc_auc(ev.cumulative(scored["new"].select(F.col(LABEL).alias("y"), F.col("ml_score").alias("s")))).first()
    test_rows, train_rows = latest.count(), train.count()
    trained = TrainedForest(model_id, f"{base}/model", STREAM_SETTINGS.ml_threshold, known.count() + test_rows,
                            train_rows, test_rows, f"{base}/latest", auc["auc"] if auc else None,
                            quality["new"]["f1_score"])
    models.save_model(spark, candidates["new"], trained.path, trained.threshold, "RandomForestClassifier", encoding,
                      {"training": asdict(trained)})
    fraud = latest.filter(F.col(LABEL) == 1).count()
    rows = [(name, train_rows if name == "new" else None, test_rows, fraud, q["precision"], q["recall"], q["f1_score"],
             (name == "new") == better) for name, q in quality.items()]
    return spark.createDataFrame(rows, "model string, train_rows bigint, test_rows bigint, test_fraud bigint, "
                                       "precision double, recall double, f1_score double, deployed boolean")


def evaluate_forest_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven-line summary of the saved forest on its held-out rows at 0.9.

    The curve, sweep, density and strategy tables are written beside the summary.
    """
    t = latest_forest(spark, folder)
    model, _ = models.load_model(spark, t.path)
    test = spark.read.parquet(t.test_path)
    scored = models.score(model, test)
    graded = apply_rules(scored, STREAM_SETTINGS)
    pairs = materialize(graded.select(F.col(LABEL).alias("y"), F.col("ml_score").alias("s"), "rule_flag"), "scored-holdout")
    cum = ev.cumulative(pairs)
    summary = ev.evaluation_summary(cum, SERVICE_THRESHOLD)
    out = run_folder(spark, "forest-evaluation")
    ev.write_summary_csv(summary, f"{out}/summary_csv")
    ev.roc_curve(cum).write.parquet(f"{out}/roc_curve")
    ev.pr_curve(cum).write.parquet(f"{out}/pr_curve")
    ev.threshold_sweep(pairs, ev.grid(10, 95, 5)).write.parquet(f"{out}/threshold_sweep")
    ev.score_density(pairs).write.parquet(f"{out}/score_density")
    ev.compare_strategies(pairs, SERVICE_THRESHOLD).write.parquet(f"{out}/compare_strategies")
    return spark.read.csv(f"{out}/summary_csv", header=True, schema="metric string, value double")


def score_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete ledger row scored by the saved forest."""
    t = latest_forest(spark, folder)
    model, _ = models.load_model(spark, t.path)
    rows = read_table(spark, folder, "txn_history").filter(complete_features())
    return models.score(model, rows).select("type", "amount", F.col("isFraud").cast("int"), "ml_score")


def save_and_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved forest back from its folder and describe what was loaded."""
    t = latest_forest(spark, folder)
    model, config = models.load_model(spark, t.path)
    kind = type(model.stages[-1]).__name__.replace("ClassificationModel", "Classifier")
    return spark.createDataFrame(
        [(kind, float(config["threshold"]), config["features"], config["categorical"], config["numerical"])],
        "class_name string, threshold double, features array<string>, categorical array<string>, "
        "numerical array<string>")


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Complete ledger rows encoded as model input, with the encoding fitted on them."""
    use_utc(spark)
    rows = history_features(read_table(spark, folder, "txn_history")).filter(complete_features())
    enc = fit_encoding(rows)
    return encode(rows, enc).select("type", "amount", "isFraud", "features")


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Training weights that balance fraud against legitimate rows."""
    return class_weights(labelled_features(spark, folder))


def sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly 200,000 ledger rows (or all), seeded and partition-independent."""
    use_utc(spark)
    rows = name_rows(history_features(read_table(spark, folder, "txn_history")))
    return sampling.sample_exact(rows, SETTINGS.sample_rows, SETTINGS.seed, IDENTITY).drop(*IDENTITY)


_SPLIT_COLUMNS = ("split", "type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
                  LABEL)


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Unstratified 80/20 split with an exact test size."""
    rows = labelled_features(spark, folder)
    return sampling.random_split(rows, SETTINGS.test_share, SETTINGS.seed, IDENTITY).select(*_SPLIT_COLUMNS)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """80/20 split keeping the fraud share, with exact per-class sizes."""
    rows = labelled_features(spark, folder)
    return sampling.stratified_split(rows, LABEL, SETTINGS.test_share, SETTINGS.seed, IDENTITY) \
        .select(*_SPLIT_COLUMNS)


def undersample_majority(spark: SparkSession, folder: str) -> DataFrame:
    """The rebalanced training side: all fraud rows and a seeded subset of legitimate ones."""
    rows = labelled_features(spark, folder)
    split = sampling.stratified_split(rows, LABEL, SETTINGS.test_share, SETTINGS.seed, IDENTITY)
    train = split.filter(F.col("split") == "train").drop("split")
    kept = sampling.undersample(train, LABEL, SETTINGS.minority_ratio, SETTINGS.seed, IDENTITY)
    return kept.select(*_SPLIT_COLUMNS[1:])


def _report(pairs: DataFrame, t: float) -> DataFrame:
    return ev.classification_report(ev.confusion_counts(pairs, F.col("s") >= t))


def train_weak_label_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression on card events against weak labels; held-out report at 0.5."""
    use_utc(spark)
    labelled = weak_label_cards(read_table(spark, folder, "card_events"))
    rows = labelled.filter(F.col("amount").isNotNull() & F.col("device_type").isNotNull()
                           & F.col("merchant").isNotNull())
    split = sampling.random_split(rows, SETTINGS.test_share, SETTINGS.seed, ["transaction_id"])
    split = materialize(split, "card-split")
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    model = models.fit_indexed_logistic(train, ["device_type", "merchant"], ["amount"], "weak_label", 1000)
    pairs = models.score(model, test).select(F.col("weak_label").alias("y"), F.col("ml_score").alias("s"))
    return _report(pairs, 0.5).filter(F.col("label").isin("0", "1", "accuracy"))


def fit_balanced_logistic(train: DataFrame) -> PipelineModel:
    weights = class_weights(train).select(LABEL, F.col("weight").alias("_w"))
    # One row per class, so the weights table is tiny.
    weighted = train.join(F.broadcast(weights), LABEL)
    return models.fit_logistic(weighted, fit_encoding(train), 200, weight="_w")


def train_balanced_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Class-weighted logistic regression on the six encoded features, with a stratified hold-out."""
    rows = labelled_features(spark, folder)
    split = sampling.stratified_split(rows, LABEL, SETTINGS.test_share, SETTINGS.seed, IDENTITY)
    split = materialize(split, "ledger-split")
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    model = fit_balanced_logistic(train)
    pairs = models.score(model, test).select(F.col(LABEL).alias("y"), F.col("ml_score").alias("s"))
    pairs = materialize(pairs, "scored-logistic")
    auc = ev.roc_auc(ev.cumulative(pairs)).select(
        F.lit("roc_auc").alias("label"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"), F.col("auc").alias("f1"),
        (F.col("positives") + F.col("negatives")).alias("support"))
    return _report(pairs, 0.5).unionByName(auc)


def compare_models_on_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """ROC curves of the forest and the logistic baseline, fitted on one split, on the held-out rows."""
    rows = labelled_features(spark, folder)
    split = materialize(sampling.stratified_split(rows, LABEL, SETTINGS.test_share, SETTINGS.seed, IDENTITY),
                        "comparison-split")
    train, test = (split.filter(F.col("split") == side).drop("split") for side in ("train", "test"))
    balanced = materialize(sampling.undersample(train, LABEL, SETTINGS.minority_ratio, SETTINGS.seed, IDENTITY),
                           "comparison-undersampled")
    fitted = {"forest": models.fit_forest(balanced, fit_encoding(balanced), SETTINGS),
              "logistic": fit_balanced_logistic(train)}
    curves = []
    for name, model in fitted.items():
        cum = ev.cumulative(_scored_pairs(model, test).select("y", "s"))
        auc = ev.roc_auc(cum).first()["auc"]
        curves.append(ev.thin_roc_curve(cum).withColumns({"model": F.lit(name), "auc": F.lit(auc).cast("double")}))
    return curves[0].unionByName(curves[1]).select("model", "point", "threshold", "fpr", "tpr", "auc")
