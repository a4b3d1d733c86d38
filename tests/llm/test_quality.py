"""The quality classifier on held-out documents, and what it does without text or labels."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.llm.quality import document_quality, fit_quality, quality_scores


@pytest.mark.parametrize("scale,bar", [("sf0.01", 0.93), ("sf0.1", 0.97)])
def test_held_out_accuracy(spark, data_dir, scale, bar):
    root = os.path.join(data_dir, scale)
    scored = document_quality(spark, root)
    assert scored.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    judged = scored.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    right, good = judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")),
                             F.avg(F.when(F.col("quality") == 1, F.col("predicted")))).first()
    assert right >= bar and good >= 0.98


def test_null_empty_and_long_texts_get_scores(spark):
    rows = [(i, f"Plain words number {i} here.", 1) for i in range(20)] + [(100 + i, f"BAD!! {i}!! STUFF!!", 0) for i in range(20)]
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (500, None), (501, ""), (502, "Plain words. " * 50_000), (None, "x")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([*((i, q) for i, _, q in rows), (0, 1), (1, None), (None, 0), (999, 1)], "doc_id long, quality int")
    scored = quality_scores(docs, fit_quality(docs, labels))
    found = {r.doc_id: r.score for r in scored.collect()}
    assert len(found) == 44 and all(0 <= s <= 1 for s in found.values())
    assert found[3] > 0.5 > found[103] and found[502] > 0.5
    assert quality_scores(docs.limit(0), fit_quality(docs, labels)).count() == 0
    assert quality_scores(docs, fit_quality(docs, labels.limit(0))).first().score == 0.5
