"""The stages from raw documents to packed sequences. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from brute_force import sentence

SCHEMA = "doc_id long, text string, source string, kept string, row int, key string, n_chars long"


def made_up_documents() -> list[tuple]:
    rng = random.Random(9)
    shared = sentence(rng, 12)
    docs = []
    for i in range(80):
        text = "\n".join([*(sentence(rng, 15) for _ in range(4)), *[shared] * (i % 4 == 0)])
        docs.append((i, text, "ab"[i % 2], "own", i, "k", len(text)))
    copies = [(100 + i, *docs[i][1:]) for i in range(10)]
    odd = [(None, docs[3][1], None, None, None, None, None), (200, None, "a", None, 1, None, 0), (201, "", "b", "x", 1, "k", 0),
           (202, "home | news | sport | login\n" * 9, "a", "x", 1, "k", 9), docs[1], docs[1]]
    return docs + copies + odd


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    results = {}
    for name, stage in pipeline.STAGES[:-1]:
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{name}")
        docs = results[name] = spark.read.parquet(f"{tmp_path}/{name}")
        assert [(f.name, f.dataType) for f in docs.schema] == [
            (f.name, f.dataType) for f in spark.createDataFrame([], SCHEMA).schema]
        assert docs.where("n_chars != char_length(text)").isEmpty()
        assert docs.where("doc_id is not null and kept != 'own'").isEmpty()
    ids = {name: sorted(r.doc_id for r in df.where("doc_id is not null").collect()) for name, df in results.items()}
    everything = sorted([*range(80), *range(100, 110), 1, 1])
    assert ids["quality_rules"] == ids["line_dedup"] == everything
    assert results["line_dedup"].agg(F.sum(F.size(F.split("text", "\n")))).first()[0] == 93 * 4 + 1
    assert ids["near_dedup"] == list(range(80))
    assert results["near_dedup"].where("doc_id is null").count() == 1
    words = {r.source: r.n for r in results["source_mix"].groupBy("source").agg(
        F.sum(F.size(F.split("text", r"\s+"))).alias("n")).collect()}
    assert 1.8 < words["b"] / words["a"] < 2.2


def test_whole_run_and_empty_table(spark, tmp_path):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    packed = pipeline.run(spark, f"{tmp_path}/full")
    filled = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.count() > 80 and filled.where("n != end or n > 2048").isEmpty()
    assert pipeline.run(spark, f"{tmp_path}/none").isEmpty()
