"""The corpus pipeline on a small folder of tables, and its stages on tables with unfortunate column names."""

import base64

import pytest

import corpus_pipeline
from riskloom.llm import exact, groups, mixing, near, tokens


def test_pipeline_from_documents_to_tokens(spark, tmp_path):
    good = [" ".join(f"{word}{i}" for word in ("river", "stone", "garden", "music") for i in range(k, k + 20)) for k in range(30)]
    bad = [f"click here now {i} !!! $$$ " * 5 for i in range(30)]
    copies = [good[0], good[0].replace(" ", "\n"), good[0].replace("river7", "river99")]
    texts = [*good, *bad, *copies, None, ""]
    rows = [(i, text, "en", "ab"[i % 2], len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 30), 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in found}
    assert kept <= {*range(30), 60, 61, 62, 63, 64} and not kept & {60, 61, 62} and len(kept & {*range(30)}) >= 20
    pieces = {int(number): base64.b64decode(piece) for piece, number in map(bytes.split, tokens.read_ranks().splitlines())}
    assert all(b"".join(pieces[t] for t in r["tokens"]).decode() == (texts[r["doc_id"]] or "") for r in found)


@pytest.mark.parametrize("stage, names", [
    (exact.drop_copies, ["kept_doc_id", "KEPT_SHA256", "digest"]), (near.drop_near_copies, ["kept_row_id", "kept_text_hash"]),
    (mixing.take_mix, ["mix_copies", "mix_copy", "mix_doc_id", "copies"])])
def test_clashing_columns(documents, odd_texts, stage, names):
    table = documents(odd_texts)
    for name in names:
        table = table.withColumn(name, table["doc_id"] + 1)
    found = stage(table)
    assert found.columns == table.columns and found.count() == stage(documents(odd_texts)).count()


def test_rows_of_large_groups_stay_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(groups, "SMALL_GROUP", 2)
    monkeypatch.setattr(groups, "HOT_GROUPS", 20)
    rows = spark.createDataFrame([(i, min(i // 2, 10)) for i in range(60)], "id long, key long")
    sizes = rows.groupBy("key").count().filter("key > 0")
    found = groups.with_group(rows, sizes, ["key"], "count", 60).collect()
    assert sorted((r["id"], r["count"]) for r in found) == [(i, None if i < 2 else 2 if i < 20 else 40) for i in range(60)]
