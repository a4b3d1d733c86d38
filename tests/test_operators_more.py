"""More generic operators on small tables built here, each against a direct computation."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import encoders, relational, vectors


def test_more_relational(spark):
    child = spark.createDataFrame(
        [(1, 5, 10), (1, 7, 20), (1, 5, 30), (2, 7, 40), (3, 9, 50)], "id int, item int, w int")
    ext = {r.id: r for r in relational.value_at_extreme(child, "id", "item", "w").collect()}
    assert ext[1].lowest.item == 5 and ext[1].lowest.w == 10
    assert ext[1].highest.item == 7
    # items 5 and 7 both occur twice overall, so both extremes fall to the lower item
    assert ext[1].rarest.item == 5 and ext[1].commonest.item == 5 and ext[3].rarest.item == 9
    wide = {r.id: r for r in relational.pivot_weighted(child, "id", "item", "w", [5, 7]).collect()}
    assert (wide[1]["5"], wide[1]["7"], wide[2]["5"]) == (40, 20, 0) and (wide[3]["5"], wide[3]["7"]) == (0, 0)
    freq = {r.id: r for r in relational.pivot_frequent(child, "id", "item", "w", min_freq=1).collect()}
    assert freq[1]["5"] == 40 and freq[3].has_rare == 1 and freq[1].has_rare == 0
    entity = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id int, loc string")
    prof = {r.id: r for r in relational.context_profile(entity, child, "id", "loc", "item").collect()}
    assert prof[1].group_rows == 4 and prof[1].group_items == 2 and prof[3].group_rows == 1
    pres = relational.group_item_presence(entity, child, "id", "loc", "item").where("id = 2").collect()
    assert {(r.item, r.group_rows, r.own) for r in pres} == {(5, 2, 0), (7, 2, 1)}
    firsts = {r.id: (r.item_1, r.item_2, r.item_3) for r in relational.first_n_items(child, "id", ["w"], "item", 3).collect()}
    assert firsts[1] == (5, 7, 5) and firsts[2] == (7, -1, -1)
    stacked = relational.stack_tables([(entity, "train"), (child.select("id"), "test")])
    assert stacked.count() == 8 and set(stacked.columns) == {"id", "loc", "part"}
    assert relational.value_domain([entity.select("id"), child.select("id")], "id").count() == 3
    assert [r.id for r in relational.sort_rows(child, [("w", False)]).collect()][0] == 3
    assert relational.top_k(child, "w", 2).count() == 2
    labels = relational.threshold_labels(spark.createDataFrame([(0,), (1,), (2,)], "y int"), "y", [0, 1]).collect()
    assert [(r.y_gt_0, r.y_gt_1) for r in labels] == [(0, 0), (1, 0), (1, 1)]
    months = spark.createDataFrame([(1,), (2,), (3,)], "m int")
    assert relational.period_slice(months, "m", 2, 2).count() == 1 and relational.period_slice(months, "m", 1, 2).count() == 2
    dim = spark.createDataFrame([("a", 1.5)], "loc string, x double")
    assert relational.enrich_inner(entity, dim, ["loc"]).count() == 2
    assembled = relational.assemble_features(entity, [(dim, ["loc"], 0.0)]).collect()
    assert sorted(r.x for r in assembled) == [0.0, 1.5, 1.5]
    scores = spark.createDataFrame([("a", 2)], "loc string, score int")
    catalog = spark.createDataFrame([("a",), ("c",)], "loc string")
    assert {r.loc: r.score for r in relational.complete_catalog(scores, catalog, "loc").collect()} == {"a": 2, "c": 0}
    dist = {(r.loc, r.y): r.share for r in relational.label_distribution(
        spark.createDataFrame([("a", 0), ("a", 1), ("a", 1)], "loc string, y int"), "loc", "y").collect()}
    assert math.isclose(dist[("a", 1)], 2 / 3)
    lists = {r.id: r.item_list for r in relational.collect_labels(entity, child, ["id"], "item").collect()}
    assert lists[1] == [5, 5, 7] and lists[3] == [9]


def test_more_encoders(spark):
    df = spark.createDataFrame([(1, "x", 10), (2, "y", 20), (3, "x", 30), (3, "x", 40)], "e int, c string, t int")
    oh = relational.select_features(encoders.one_hot(df, "c"), prefixes=["c_"]).collect()
    assert [(r.c_x, r.c_y) for r in oh] == [(1, 0), (0, 1), (1, 0), (1, 0)]
    fr = {r.t: r.frequency for r in encoders.frequency_encode(df, "c").collect()}
    assert fr[10] == 3 and fr[20] == 1
    latest = {r.e: (r.c, r.frequency) for r in encoders.frequency_encode(df, "c", entity="e", order="t").collect()}
    assert latest[3] == ("x", 2) and latest[2] == ("y", 1)
    codes = {r.c: r.code for r in encoders.factorize(df, "c", ["t"]).collect()}
    assert codes == {"x": 0, "y": 1}
    applied = encoders.apply_codes(df, encoders.label_encode(df, "c"), "c").collect()
    assert {r.c: r.code for r in applied} == {"x": 0, "y": 1}
    catalog = spark.createDataFrame([(10, 0), (30, 1)], "t int, cls int")
    assert encoders.remap_classes(df, "t", catalog, ignored=[40], name="cls").count() == 2


def test_more_vectors(spark):
    rows = spark.createDataFrame([(1, "a", 1.0), (2, "a", 0.6), (2, "b", 0.8), (3, "b", 1.0), (4, "a", 1.0)],
                                 "id long, term string, weight double")
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1)], "id long, label int")
    oof = {(r.id, r.label): r.mean_cos for r in vectors.class_cosine_oof(rows, "id", "term", "weight", labels, "label",
                                                                         folds=2).collect()}
    assert all(v is None or -1.0 <= v <= 1.0 for v in oof.values())
    pts = spark.createDataFrame([(0.0, 0.0), (0.1, 0.0), (5.0, 5.0), (5.1, 5.0)], "x double, y double")
    cents, counts = vectors.kmeans_steps(pts, [(0.0, 1.0), (4.0, 4.0)], 3)
    assert np.allclose(cents, [(0.05, 0.0), (5.05, 5.0)]) and counts == {0: 2, 1: 2}
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=["x", "y"], outputCol="v").transform(pts)
    assert vectors.kmeans(vec, "v", k=2).transform(vec).select("cluster").distinct().count() == 2


def test_out_of_fold_rate_ignores_own_label(spark):
    rows = [(i, "abc"[i % 3], i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, c string, y int")
    before = {r.id: r.rate for r in encoders.target_rate_encode_oof(df, "c", "y", "id", folds=5).collect()}
    flipped = df.withColumn("y", F.when(F.col("id") == 7, 1 - F.col("y")).otherwise(F.col("y")))
    after = {r.id: r.rate for r in encoders.target_rate_encode_oof(flipped, "c", "y", "id", folds=5).collect()}
    assert after[7] == before[7]
    assert any(after[i] != before[i] for i in before if i != 7)
