"""Nearest neighbours against a full comparison."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.nearest import nearest_neighbours


def plain(vectors: dict[int, np.ndarray], queries: list[int], k: int) -> dict[int, list[int]]:
    ids = np.array(sorted(vectors))
    points = np.stack([vectors[i] for i in ids])
    return {q: [int(i) for i in ids[np.lexsort((ids, -np.round(np.einsum("j,ij->i", vectors[q], points), 12)))] if i != q][:k]
            for q in queries}


@pytest.mark.parametrize("factor,recall", [(1.0, 1.0), (1.3, 0.9)])
def test_finds_what_a_full_comparison_finds(spark, factor, recall):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8)) * 3
    vectors = {i: (centres[i % 6] + rng.normal(size=8)).astype(np.float32).astype(float) for i in range(3000)}
    for i in range(1500, 2100):
        vectors[i] = vectors[1500]  # equal vectors tie
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=20, factor=factor, shard_rows=1000, query_rows=60).collect()
    expected = plain(vectors, [i for i in vectors if i % 20 == 0], 20)
    got: dict[int, list[int]] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.id)
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.id]), rel=1e-12)
    assert set(got) == set(expected) and all(len(v) == 20 for v in got.values())
    share = np.mean([len(set(got[q]) & set(expected[q])) / 20 for q in expected])
    assert share >= recall
    if factor == 1:
        assert got == expected


def test_unusable_vectors_and_few_candidates(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]),
            (6, [2.0, 0.0]), (7, [2.0, 0.0]), (7, [2.0, 0.0]), (None, [1.0, 1.0]), (8, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.id, r.score) for r in found] == [(0, 1, 6, 2.0), (0, 2, 7, 2.0)]
    assert nearest_neighbours(frame.limit(0), F.col("vec_id") == 0).count() == 0
