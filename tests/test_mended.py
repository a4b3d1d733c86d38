"""Cases that once went wrong: rows that vanished, reversed rules, and tables stored as folders."""

from __future__ import annotations

import math

import pytest

from quarry.operators import  vectors
from quarry.plans import documents
from quarry.sources.files import read_libsvm
from quarry.sources.tables import read_table
from quarry.streaming.store_months import store_month_stream


def test_class_without_member_in_a_fold_is_compared(spark):
    rows = spark.createDataFrame([(i, "t", 1.0) for i in range(6)], "id long, term string, weight double")
    labels = spark.createDataFrame([(i, int(i == 5)) for i in range(6)], "id long, label int")
    found = {(r.id, r.label) for r in vectors.class_cosine_oof(rows, "id", "term", "weight", labels, "label", folds=4).collect()}
    assert found == {(i, c) for i in range(6) for c in (0, 1)}


def test_zero_based_sparse_lines(spark, tmp_path):
    (tmp_path / "rows.txt").write_text("1 0:2.5 3:1\n0\n")
    found = {r.label: r.features.toArray().tolist() for r in read_libsvm(spark, str(tmp_path / "rows.txt"), 4, zero_based=True).collect()}
    assert found == {1.0: [2.5, 0, 0, 1], 0.0: [0, 0, 0, 0]}


def test_stream_reads_a_table_of_many_files(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    read_table(spark, root, "store_days").repartition(3).write.parquet(str(tmp_path / "store_days.parquet"))
    expected = store_month_stream(spark, root)
    found = store_month_stream(spark, str(tmp_path))
    assert expected.count() > 0 and found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0


def test_document_jobs_write_their_files(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    inventory = documents.document_inventory(spark, root, str(tmp_path / "i"))
    written = spark.read.option("header", True).option("multiLine", True).csv(str(tmp_path / "i" / "inventory"))
    assert written.columns == ["name", "path", "type", "refs", "err", "text"]
    assert {r.path: r.type for r in written.collect()} == {r.path: r.status for r in inventory.collect()}
    assert spark.read.option("header", True).csv(str(tmp_path / "i" / "summary")).count() > 0
    report = documents.document_term_report(spark, root, str(tmp_path / "r"))
    assert spark.read.option("header", True).csv(str(tmp_path / "r" / "csv")).count() == report.count()
