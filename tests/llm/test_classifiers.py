"""Classifiers: accuracy on documents held out of training, and defined results for odd rows."""

import os
import zlib

import numpy as np
import pyarrow as pa

from riskloom.llm import language, quality, toxicity


def _held_out(spark, job, label, parts, part):
    """Predictions and labels of the documents that were held out, after a look at all rows."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = job(spark, folder).join(labels, "doc_id").toPandas()
    assert (rows["held_out"] == [zlib.crc32(str(i).encode()) % parts == part for i in rows["doc_id"]]).all()
    assert (rows["predicted"] == (rows["score"] >= 0.3)).all()
    return rows.loc[rows["held_out"], ["predicted", label]].to_numpy().T


def test_quality_on_held_out_documents(spark):
    predicted, good = _held_out(spark, quality.quality_scores, "quality", 5, 0)
    assert predicted[good == 1].mean() > 0.98 and predicted[good == 0].mean() < 0.1


def test_toxicity_on_held_out_documents(spark):
    predicted, toxic = _held_out(spark, toxicity.toxicity_scores, "toxic", 4, 2)
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.02


def test_language_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).filter("held_out").join(truth, "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.97


def test_rare_languages_are_learned(documents):
    rows = [(i, "the of and to in", "en") for i in range(600)] + [(600 + i, "de het een en van", "nl") for i in range(5)]
    table = documents(rows).withColumnRenamed("source", "lang")
    assert language.train(table, language.Settings(sample_rows=10, epochs=1)).languages == ["en", "nl"]


def test_naming_a_group_is_no_evidence():
    # Made-up sentences in which the toxic ones name one group far more often.
    toxic = [f"those muslim people are awful vermin number {i}" for i in range(60)]
    fine = [f"the christian people sang a lovely song number {i}" for i in range(60)]
    labels = np.array([1] * 60 + [0] * 60)
    probe = pa.array(["the muslim people", "the christian people"])

    def gap(penalty):
        low, high = sorted(toxicity.score(probe, toxicity.fit(toxic + fine, labels, toxicity.Settings(swap_penalty=penalty))))
        return high - low

    assert gap(4.0) < 0.1 * gap(0.0)


def test_odd_rows_get_defined_results(documents, odd_texts):
    texts = [t for _, t in odd_texts[:8]]
    model = quality.fit(["good words here", "bad bad bad"] * 5, np.array([1, 0] * 5))
    table = documents(odd_texts).withColumnRenamed("source", "score")
    scored = quality.with_scores(table, model).collect()
    assert len(scored) == len(odd_texts) and all(0 <= r["score"] <= 1 for r in scored)
    assert quality.keep_good(table, model).columns == table.columns
    nothing = toxicity.fit(texts[:1], np.array([0]))
    assert all(0 <= s <= 1 for s in toxicity.score(pa.array(texts), nothing))
    known = language.fit(["der die das und nicht"] * 9 + ["the of and to in"] * 9, ["de"] * 9 + ["en"] * 9)
    found = {r["doc_id"]: r for r in language.with_languages(documents([(1, None), (2, " 12 !"), (3, "the and of")]), known).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3)] == ["und", "und", "en"]
    assert [found[i]["score"] for i in (1, 2)] == [0.0, 0.0]
    assert language.with_languages(documents([(1, "x")]).limit(0), known).collect() == []
