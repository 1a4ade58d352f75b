"""The way from raw documents to encoded text, over given documents and some made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_of_many_equal_documents_survives(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    given = spark.read.parquet(f"{folder}/documents.parquet")
    # Made up for the test: twelve equal documents of a source of their own.
    text = "The river rises in the northern hills.\nIt reaches the sea after two hundred miles."
    copies = given.limit(1).select(
        *[c for c in given.columns if c not in ("doc_id", "text", "source")],
        F.explode(F.sequence(F.lit(10**6).cast("long"), F.lit(10**6 + 11).cast("long"))).alias("doc_id"),
        F.lit(text).alias("text"),
        F.lit("rivers").alias("source"),
    )
    given.unionByName(copies).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")
    left = corpus_pipeline.run(spark, scratch).where(f"doc_id >= {10**6}")
    assert {r.doc_id for r in left.collect()} == {10**6}


def test_near_copies_from_80_percent_go(spark):
    words = [f"word{i}" for i in range(60)]
    # The first text shares 84 % of its shingles with the second and 79 % with the third.
    texts = [words, words[:55] + ["new"] * 5, ["old"] * 8 + words[8:]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2}
