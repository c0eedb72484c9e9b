"""Note cache: attach, pending, merge, and generation that caches successes only."""

import datetime as dt

from pyspark.sql import functions as F

from riskloom.operators import notes

T0 = dt.datetime(2026, 3, 1)


def cache(spark):
    # Made-up cache rows: a usable note, a blank one and a NULL one.
    return spark.createDataFrame(
        [(1, "a", "note a", None, T0), (2, "b", "  ", None, T0), (3, "c", None, None, T0)],
        "id long, transaction_id string, explanation string, shap_values string, generated_at timestamp")


def alerts(spark):
    return spark.createDataFrame([(10, "a", T0), (11, "b", T0), (12, "b", T0), (13, "d", T0)],
                                 "id long, transaction_id string, created_at timestamp")


def test_pending(spark):
    got = {r["transaction_id"]: r["alerts"] for r in notes.pending_explanations(alerts(spark), cache(spark)).collect()}
    assert got == {"b": 2, "d": 1}


def test_notes_of_white_space_are_missing(spark):
    blank = cache(spark).withColumn("explanation", F.lit("\n\t \r\n"))
    assert notes.pending_explanations(alerts(spark), blank).count() == 3
    assert notes.upsert_notes(cache(spark), blank.filter("id = 1")).filter("id = 1").first()["explanation"] == "note a"


def test_upsert_keeps_ids_and_ignores_failures(spark):
    updates = spark.createDataFrame(
        [("b", "new b", None, T0), ("a", None, None, T0), ("d", "new d", None, T0), ("e", "", None, T0)],
        "transaction_id string, explanation string, shap_values string, generated_at timestamp")
    merged = {r["transaction_id"]: r for r in notes.upsert_notes(cache(spark), updates).collect()}
    assert set(merged) == {"a", "b", "c", "d"}
    assert merged["a"]["explanation"] == "note a" and merged["b"]["explanation"] == "new b"
    assert merged["b"]["id"] == 2 and merged["d"]["id"] == 4


def test_generate_records_failures(spark):
    prompts = spark.createDataFrame([("a", "ok"), ("b", "boom")], "transaction_id string, prompt string")

    def generate(prompt):
        if prompt == "boom":
            raise RuntimeError("service down")
        return "text for " + prompt

    out = {r["transaction_id"]: r for r in notes.generate_notes(prompts, generate).collect()}
    assert out["a"]["explanation"] == "text for ok" and out["a"]["error"] is None
    assert out["b"]["explanation"] is None and "service down" in out["b"]["error"]
    assert notes.attach_explanations(alerts(spark).withColumn("x", F.lit(1)), cache(spark)).count() == 4
