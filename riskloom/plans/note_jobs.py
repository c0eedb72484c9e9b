"""Jobs over the analyst-note cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import alerts as alert_ops
from riskloom.operators import explain, notes
from riskloom.plans.explain_jobs import background, explained_by_forest
from riskloom.session import lasting_folder, materialize, read_stored, run_folder, use_utc
from riskloom.sources.tables import read_table


def attach_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored alert with its cached analyst note, if any."""
    use_utc(spark)
    return notes.attach_explanations(read_table(spark, folder, "alert_store"), read_table(spark, folder, "note_cache"))


def open_case(spark: SparkSession, folder: str, transaction_id: str | None = None) -> DataFrame:
    """The newest alert of one transaction with its notes; by default, of the first one in the review list."""
    use_utc(spark)
    clean = alert_ops.clean_alerts(read_table(spark, folder, "alert_store"))
    if transaction_id is None:
        first = alert_ops.review_candidates(clean).filter(F.col("transaction_id").isNotNull()).orderBy("rank").first()
        transaction_id = first["transaction_id"] if first else ""
    alert = alert_ops.lookup_alert(clean, transaction_id)
    found = notes.attach_explanations(alert, read_table(spark, folder, "note_cache")).drop("id")
    return alert.join(found, "transaction_id").select(
        "transaction_id", "id", "ts", "type", "amount", "ml_score", "severity", "explanation", "generated_at")


def pending_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Alert transaction ids that still need an analyst note."""
    use_utc(spark)
    return notes.pending_explanations(read_table(spark, folder, "alert_store"),
                                      read_table(spark, folder, "note_cache"))


def merge_note_updates(spark: SparkSession, folder: str, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the note cache and write the result as a new cache version."""
    merged = notes.upsert_notes(read_table(spark, folder, "note_cache"), updates)
    path = run_folder(spark, "note-cache") + "/notes"
    merged.write.parquet(path)
    return spark.read.parquet(path)


def generate_missing_notes(spark: SparkSession, folder: str, generate) -> DataFrame:
    """Generate a note for every id without a usable cached one, and cache the successes.

    An id's prompt describes its newest alert, the caller's ``generate`` runs inside the tasks, its results are written once, and only
    non-blank successes are merged into a new version of the cache.  Returns the
    generation results (key, explanation, error, generated_at).
    """
    use_utc(spark)
    stored = read_table(spark, folder, "alert_store")
    cache = read_table(spark, folder, "note_cache")
    rows = alert_ops.clean_alerts(stored)
    todo = notes.pending_explanations(stored, cache).select("transaction_id")
    newest = F.max_by(F.struct(*rows.columns), F.struct("created_at", "id")).alias("alert")
    rows = rows.join(todo, "transaction_id", "left_semi").groupBy("transaction_id").agg(newest).select("alert.*")
    reasons = explain.shapley_wide(explain.complete(rows), background(spark, folder))
    prompts = explain.analyst_prompts(rows, explain.explanation_records(reasons).select("id", "contributions"))
    base = run_folder(spark, "notes")
    notes.generate_notes(prompts, generate).write.parquet(f"{base}/generated")
    generated = spark.read.parquet(f"{base}/generated")
    ok = generated.filter(F.col("error").isNull()).select(
        "transaction_id", "explanation", F.lit(None).cast("string").alias("shap_values"), "generated_at")
    notes.upsert_notes(cache, ok).write.parquet(f"{base}/cache")
    return generated


NOTES_WITH_REASONS = "transaction_id string, explanation string, shap_values string, generated_at timestamp"


def write_notes_with_reasons(spark: SparkSession, folder: str, generate) -> DataFrame:
    """Write the missing notes with the saved forest's reasons in the prompt, and keep both together.

    Returns a row for each id without a usable note: its newest alert, the model's score and reasons, and the note,
    which is NULL if ``generate`` failed or returned only white space.  Alerts with incomplete features have no reasons.
    Good notes go to a lasting part of the cache, so a second run only tries again what failed.
    """
    use_utc(spark)
    stored = read_table(spark, folder, "alert_store")
    added = lasting_folder(spark, folder, "notes-with-reasons")
    usable = [read_table(spark, folder, "note_cache"), read_stored(spark, added, NOTES_WITH_REASONS)]
    usable = usable[0].select("transaction_id", "explanation").unionByName(usable[1].select("transaction_id", "explanation"))
    todo = notes.pending_explanations(stored, usable).select("transaction_id").na.drop()
    time = F.struct(F.col("timestamp").isNotNull(), "timestamp", "id")
    rows = stored.join(todo, "transaction_id", "left_semi").groupBy("transaction_id").agg(
        F.max_by(F.struct(*stored.columns), time).alias("alert")).select("alert.*")
    rows = materialize(rows, "alerts-without-note")
    found = materialize(explained_by_forest(spark, folder, explain.complete(rows)).select(
        "id", "prediction", explain.reasons(F.col("phi")).alias("reasons")), "reasons")
    prompts = explain.analyst_prompts(rows, found.select("id", F.transform("reasons", lambda r: F.struct(
        r["feature"].alias("feature"), r["phi"].alias("value"))).alias("contributions")))
    texts = notes.generate_notes(prompts, generate).withColumn("explanation", F.when(notes.has_text(), F.col("explanation")))
    # Written once, as the generator may be dear and need not repeat itself.
    texts = materialize(texts, "generated-notes")
    out = rows.select("transaction_id", "id").join(found, "id", "left").join(texts, "transaction_id")
    shown = F.to_json(F.map_from_entries("reasons"))
    good = out.filter(F.col("explanation").isNotNull())
    out = materialize(out.select("transaction_id", "id", "prediction", "reasons", "explanation"), "notes-with-reasons")
    good.select("transaction_id", "explanation", shown.alias("shap_values"), "generated_at").write.mode("append").parquet(added)
    return out
