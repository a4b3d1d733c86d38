"""Terms of reviews: counted where the review is, and turned into features once for all candidate models."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import ngrams
from quarry.plans import reviews
from quarry.sources.tables import SCHEMAS


def exchanged(df) -> list[str]:
    """What decides the task that a row is sent to, for each exchange of the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("hashpartitioning(")[1].split("#")[0] for line in plan.splitlines() if "hashpartitioning(" in line]


def test_terms_are_counted_without_moving(spark):
    docs = spark.createDataFrame([("a", ["x", "y", "x", "y"]), ("a", ["y"]), ("b", []), ("c", ["z"])], "id string, tokens array<string>")
    counts = reviews.term_counts(docs, lambda tokens: F.concat(tokens, ngrams(tokens, 2)))
    assert {(r["id"], r["term"]): r["tf"] for r in counts.collect()} == {
        ("a", "x"): 2, ("a", "y"): 3, ("a", "x y"): 2, ("a", "y x"): 1, ("c", "z"): 1}
    assert set(exchanged(counts)) == {"id"}


def small_reviews(spark, folder: str) -> str:
    # made-up reviews
    rows = [(f"{i}_1", "train" if i < 40 else "test", f"{'good fine' if i % 2 else 'bad poor'} film number {'abcdefg'[i % 7] * 3}",
             i % 2 if i < 40 else None) for i in range(60)]
    spark.createDataFrame(rows, SCHEMAS["reviews"]).write.parquet(f"{folder}/reviews.parquet")
    return folder


def test_features_are_fitted_once_for_each_kind_of_model(spark, scratch, monkeypatch):
    fitted = []
    fit = reviews.sentiment_features
    monkeypatch.setattr(reviews, "sentiment_features", lambda texts, kind: fitted.append(kind) or fit(texts, kind))
    out = {r["id"]: r["p_positive"] for r in reviews.review_sentiment_classifier(spark, small_reviews(spark, scratch)).collect()}
    assert len(out) == 20 and all((p > 0.5) == (int(i.split("_")[0]) % 2 == 1) for i, p in out.items())
    assert sorted(fitted[:-1]) == ["bayes", "logistic"]  # the last fit is the chosen model's


def test_similarity_to_classes(spark, scratch):
    root = small_reviews(spark, scratch)
    found = reviews.review_class_cosine(spark, root)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [id" not in plan  # reviews are never gathered in one place
    vectors: dict[str, dict[str, float]] = {}
    for r in reviews.review_tfidf(spark, root).collect():
        vectors.setdefault(r["id"], {})[r["term"]] = r["weight"]
    assert all(math.isclose(sum(w * w for w in v.values()), 1.0) for v in vectors.values())
    for r in found.where("id in ('3_1', '50_1')").collect():
        others = [vectors[f"{i}_1"] for i in range(40) if i % 2 == r["sentiment"]]
        mean = sum(w * o.get(t, 0.0) for o in others for t, w in vectors[r["id"]].items()) / len(others)
        assert r["mean_cos"] == pytest.approx(mean)


def test_weights_of_terms_are_counted_in_place(spark, scratch):
    plan = reviews.review_tfidf(spark, small_reviews(spark, scratch))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(id#\d+, term#", plan)
