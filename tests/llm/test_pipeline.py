"""The corpus stages one after another, on made-up documents."""

import os

import corpus_pipeline
from tests.llm.test_corpus import sentence


def stored_tables(spark, folder, docs):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))


def test_documents_become_sequences(spark, workdir):
    texts = [*(sentence(k, 60) for k in range(20)), sentence(3, 60), None, ""]
    stored_tables(spark, workdir, [(100 + k, t, "en", f"s{k % 2}", 0) for k, t in enumerate(texts)])
    sequences = corpus_pipeline.run(spark, workdir).collect()
    assert sequences and all(0 < r["length"] <= 1024 and len(r["ids"]) == 4 * r["length"] for r in sequences)


def test_no_documents_give_no_sequences(spark, workdir):
    stored_tables(spark, workdir, [])
    assert corpus_pipeline.run(spark, workdir).count() == 0
