"""Tables that grow with the input are never gathered in one place to be joined, however small they look."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

from quarry.operators.neighbors import BLOCK, neighbor_label_stats, neighbor_labels
from quarry.plans import incidents, panel
from quarry.sources.tables import PRODUCT_FLAGS, SCHEMAS


def broadcast_keys(df) -> set[str]:
    """The join keys, without their numbers, of all joins in the plan that send one side to every task."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"BroadcastHashJoin (\[[^\]]*\])", plan)}


def small_panel(spark, folder: str) -> str:
    rows = [{"fecha_dato": datetime.date(2015, month, 28), "ncodpers": customer, "segmento": "02", "age": "30",
             **{f: int((customer + i) % 5 < month - 5) for i, f in enumerate(PRODUCT_FLAGS)}}
            for month in (6, 7, 8, 9) for customer in range(20)]
    spark.createDataFrame(rows, SCHEMAS["panel_months"]).write.parquet(f"{folder}/panel_months.parquet")
    return folder


def test_training_rows_of_next_products(spark, scratch):
    found = panel.next_product_training_set(spark, small_panel(spark, scratch))
    assert broadcast_keys(found) == {"[fecha_dato]"}  # the few months
    assert found.count() == 20 * 24 * 3 // 5


def test_months_the_recommender_learns_from(spark, scratch):
    rows = panel.indexed_rows(spark, small_panel(spark, scratch), ["segmento", *PRODUCT_FLAGS])
    adds = panel.added_items(rows, "ncodpers", "fecha_dato", "month_index", PRODUCT_FLAGS)
    months = panel.addition_training(rows, adds, 1, 4)
    assert broadcast_keys(months) == {"[fecha_dato]"}
    assert months.count() == 3 * 20


def test_customers_with_their_next_products(spark, scratch):
    found = panel.next_product_probabilities(spark, small_panel(spark, scratch))
    assert not broadcast_keys(found)
    assert found.count() == 20


def test_neighbours_are_found_in_one_move(spark):
    """Rows meet their neighbours in windows over blocks of a group, so that none is copied for each neighbour."""
    rows = spark.range(10000).select("id", F.lit("a").alias("place"), F.col("id").alias("position"),
                                     F.when(F.col("id") % 3 > 0, F.col("id") % 3).cast("int").alias("label"))
    for found in (neighbor_labels(rows, "id", "place", "label"), neighbor_label_stats(rows, "id", "place", "label")):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1
    # also across the end of a block
    labels = neighbor_labels(rows, "id", "place", "label").where(F.col("id").isin(0, BLOCK - 1, BLOCK)).collect()
    assert len(labels) == 60
    for r in labels:
        at = r["id"] + r["offset"]
        assert r["label"] == (-9999 if at < 0 else at % 3 or -1)


def test_log_statistics_move_each_row_once(spark, scratch):
    rows = [(i, f"feature {f}", f if f else None) for i in range(5) for f in (0, 1, 1, 3)]
    spark.createDataFrame(rows, SCHEMAS["incident_logs"]).write.parquet(f"{scratch}/incident_logs.parquet")
    found = incidents.log_volume_stats(spark.read.parquet(f"{scratch}/incident_logs.parquet"))
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r["n_rows"], r["n_features"], r["volume_sum"], r["volume_median"]) for r in found.collect()} == {(4, 3, 5, 1.0)}


def test_item_features_use_more_tasks_for_more_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(incidents, "ROWS_PER_TASK", 10)
    rows = {"incidents": [(i, f"location {i}", 0) for i in range(50)], "incident_events": [(i, "event_type 1") for i in range(50)],
            "incident_logs": [(i, f"feature {f}", 2) for i in range(50) for f in (1, 2, 6)]}
    for name, table in rows.items():
        spark.createDataFrame(table, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    found = incidents.incident_item_features(spark, scratch)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id#" in plan and re.search(r"hashpartitioning\(id#\d+L, 15\), REPARTITION_BY_NUM", plan)
    assert not re.search(r"hashpartitioning\(id#\d+L, (block|item|log_feature)", plan)
    assert {(r["block"], r["item"], r["value"]) for r in found.where("id = 7").collect()} == {
        ("event", "event_type 1", 1), ("log", "feature 1", 2), ("log", "feature 2", 2), ("log", "feature 6", 2), ("log_bucket", "0", 4),
        ("log_bucket", "1", 2), ("location_bucket", "1", 1), ("location_bucket_shifted", "2", 1)}
