"""Models, resumable jobs and writers: quality bars on held-out data, exact round trips, and
restarts that neither repeat nor skip work."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.codes import seeded_hash
from quarry.operators.metrics import average_precision_at_k, quadratic_kappa, roc_auc
from quarry.plans import documents, incidents, panel, reviews, sales, search
from tests.compare import assert_same, duck


def _sums_to_one(df, n=3, tol=1e-6):
    total = sum(F.col(f"predict_{i}") for i in range(n))
    bad = df.where((F.abs(total - 1.0) > tol) | (F.least(*[F.col(f"predict_{i}") for i in range(n)]) < 0)).count()
    assert bad == 0


def test_relevance_classifier_beats_rule(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    pairs = search.relevance_features(search.read_table(spark, root, "search_pairs")).cache()
    judged = pairs.where(F.col("median_relevance").isNotNull()).withColumn("_h", seeded_hash("id", 99) % 5)
    train, valid = judged.where(F.col("_h") != 0), judged.where(F.col("_h") == 0)
    model = search.fit_relevance(train, search.choose_regularisation(train))
    pred = search.predict_relevance(model, valid).join(valid.select("id", "median_relevance", "rule_rating"), "id")
    ours = quadratic_kappa(pred, "median_relevance", "prediction").first()["kappa"]
    rule = quadratic_kappa(pred.withColumn("r", F.col("rule_rating").cast("int")), "median_relevance", "r").first()["kappa"]
    assert ours >= rule
    out = search.relevance_classifier(spark, f"{data_dir}/sf0.01")
    assert out.where((F.col("prediction") < 1) | (F.col("prediction") > 4)).count() == 0


def test_sales_forecast_backtest_and_round_trip(spark, data_dir):
    result = sales.forecast_backtest(spark, f"{data_dir}/sf0.1").first()
    assert result["model_rmspe"] <= 1.05 * result["baseline_rmspe"]
    root = f"{data_dir}/sf0.01"
    folder = tempfile.mkdtemp(prefix="forecast-")
    out = sales.sales_forecast(spark, root, folder).cache()
    rows = sales.forecast_rows(spark, root)
    test_rows = rows.where(F.col("row_id").isNotNull() & F.col("sales").isNull())
    assert out.count() == test_rows.count()
    assert out.where(F.col("sales") < 0).count() == 0
    closed = test_rows.where(F.col("open") == 0).select("row_id").join(out, "row_id")
    assert closed.where(F.col("sales") != 0).count() == 0
    written = spark.read.option("header", True).schema("row_id bigint, sales double").csv(f"{folder}/submission")
    assert_same(written, out.toPandas())


def test_sentiment_classifier_auc(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    data = reviews.labelled_reviews(spark, root)
    train = data.where((F.col("subset") == "train") & F.col("sentiment").isin(0, 1)).withColumn(
        "_h", seeded_hash("id", 5) % 5)
    fit_part = train.where(F.col("_h") != 0)
    model = reviews.fit_sentiment(data, fit_part, *reviews.choose_sentiment_model(data, fit_part))
    scored = reviews.positive_probability(model, train.where(F.col("_h") == 0)).join(
        train.select("id", "sentiment"), "id")
    auc = roc_auc(scored, "sentiment", "p_positive").first()["auc"]
    if train.count() >= 1000:
        assert auc >= 0.75
    out = reviews.review_sentiment_classifier(spark, f"{data_dir}/sf0.01")
    assert out.where((F.col("p_positive") < 0) | (F.col("p_positive") > 1)).count() == 0


def test_holding_clusters_quality(spark, data_dir):
    from pyspark.ml.functions import vector_to_array

    root = f"{data_dir}/sf0.01"
    clusters = panel.holding_clusters(spark, root)
    vectors = panel.holding_vectors(spark, root)
    pdf = vectors.join(clusters, "ncodpers").select("cluster", vector_to_array("features").alias("x")).toPandas()
    x, c = np.stack(pdf.x.values), pdf.cluster.values
    within = sum(((x[c == k] - x[c == k].mean(0)) ** 2).sum() for k in set(c))
    assert within <= 0.7 * ((x - x.mean(0)) ** 2).sum()
    assert set(c) <= set(range(15))


def test_recommender_at_least_popularity(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    recs = panel.next_product_recommender(spark, root)
    _, _, _, scored = panel.popularity_setup(spark, root)
    names = F.array(*[F.lit(x) for x in panel.PRODUCT_FLAGS])
    mine = recs.select("ncodpers", F.transform(F.split("added_products", " "),
                                               lambda n: F.array_position(names, n).cast("int") - 1).alias("mine"))
    j = scored.join(mine, "ncodpers")
    row = j.agg(F.avg(average_precision_at_k(F.col("actual"), F.col("recs"), 7)).alias("pop"),
                F.avg(average_precision_at_k(F.col("actual"), F.col("mine"), 7)).alias("ours")).first()
    assert row["ours"] >= row["pop"] - 1e-12
    assert recs.where(F.size(F.split("added_products", " ")) > 7).count() == 0


def test_snapshot_resumes_without_repeats(spark, data_dir):
    root = f"{data_dir}/odd"
    base = tempfile.mkdtemp(prefix="snapshot-")
    panel.snapshot_upsert(spark, root, base, stop_after=4)
    assert len(os.listdir(f"{base}/progress")) == 4
    final = panel.snapshot_upsert(spark, root, base)
    months = duck(root, "SELECT count(DISTINCT fecha_dato) AS n FROM panel_months").n[0]
    assert len([p for p in os.listdir(f"{base}/progress") if p.startswith("v=")]) == months
    from quarry.plans import reference_sql

    assert_same(final, duck(root, reference_sql("panel", "panel_snapshot_upsert")))


def test_feature_store_rerun_and_pruning(spark, data_dir):
    root = f"{data_dir}/odd"
    folder = tempfile.mkdtemp(prefix="store-")
    first = panel.panel_feature_store(spark, root, folder=folder).count()
    again = panel.panel_feature_store(spark, root, folder=folder)
    assert again.count() == first
    files = [r[0] for r in again.select(F.input_file_name()).distinct().collect()]
    assert files and all(any(m in f for m in ("2015-05-28", "2015-06-28", "2015-07-28", "2015-08-28"))
                         for f in files)
    one = panel.panel_feature_store(spark, root, "2015-06-28", "2015-06-28", folder=folder)
    assert one.select("fecha_dato").distinct().count() == 1


def test_document_writers_round_trip(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    files = documents.read_table(spark, root, "doc_files")
    inv = documents.inventory(files)
    folder = tempfile.mkdtemp(prefix="docs-")
    documents.write_inventory(inv, f"{folder}/inventory")
    back = spark.read.option("header", True).option("multiLine", True).csv(f"{folder}/inventory")
    assert back.columns == ["name", "path", "type", "refs", "err", "text"]
    assert back.count() == inv.count()
    summary = documents.inventory_summary(inv)
    assert summary.agg(F.sum("files")).first()[0] == inv.count()
    report = documents.term_report(files)
    documents.write_term_report(report, f"{folder}/report", f"{folder}/report_csv")
    assert_same(spark.read.parquet(f"{folder}/report"), report.toPandas())


def test_validation_quarantine(spark, data_dir):
    root = f"{data_dir}/odd"
    folder = tempfile.mkdtemp(prefix="quarantine-")
    report = incidents.validation_report(spark, root, quarantine=folder).toPandas()
    for table in incidents.CODED_COLUMNS:
        bad = report[(report.table_name == table) & report.rule.isin(["bad_code", "orphan"])].violations.sum()
        kept = spark.read.parquet(f"{folder}/{table}").count()
        assert kept <= bad
        assert kept > 0 or bad == 0
