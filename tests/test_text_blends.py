"""Blended text models: their quality on held-out rows, and their files."""

from __future__ import annotations

import pytest
from quarry.operators.metrics import quadratic_kappa
from quarry.plans import search


def test_relevance_blend(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.1"
    out = search.relevance_blend_kappa(spark, root, folder=scratch)
    rule = search.judged_with_rule(spark, root).join(out.where("median_relevance is not null").select("id"), "id")
    bar = quadratic_kappa(rule, "actual", "predicted").first()["kappa"]
    kappa = {r["rating"]: float(r["kappa"]) for r in spark.read.option("header", True).csv(f"{scratch}/report").collect()}
    print(kappa, bar)
    assert kappa["blend"] >= bar
    assert out.where("prediction not between 1 and 4 or prediction <> floor(blend + 0.5)").isEmpty()


@pytest.mark.parametrize("job", [search.relevance_blend_kappa])
def test_odd_tables(spark, data_dir, job):
    rows = job(spark, f"{data_dir}/odd").collect()
    assert rows and all(r[c] is not None for r in rows for c in r.asDict() if c not in ("sentiment", "median_relevance"))
