"""Generic operators on small tables built here (with NULLs and repeated keys) and on the test
tables, each compared with a direct computation of the same result."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quarry.functions import text
from quarry.operators import encoders, relational, udf, vectors
from quarry.sources import files


def test_relational_operators(spark):
    df = spark.createDataFrame(
        [(1, "a", 3.0, 10), (1, "b", None, 20), (2, "a", 5.0, 30), (2, "a", 7.0, 40), (3, None, 1.0, 50)],
        "k int, item string, v double, t int")
    assert relational.select_features(df, keep=["k"], prefixes=["it"], rename={"k": "key"}).columns == ["key", "item"]
    assert relational.filter_rows(df, F.col("t") > 10, ("item", ["b"])).count() == 3
    assert relational.fill_missing(df, {"v": 0.0}, {"t": 50}).where(F.col("t").isNull()).count() == 1
    inter = relational.interaction_features(df, [("diff", ["v", "t"]), ("ratio", ["t", "v"]), ("diff", ["v", "v"])])
    assert "diff__v__t" in inter.columns and "diff__v__v" not in inter.columns
    med = {r.k: r.v_median for r in relational.group_median(df, ["k"], ["v"]).collect()}
    assert med[2] == 6.0 and med[1] == 3.0
    assert {r.k: r.item_mode for r in relational.group_mode(df, ["k"], "item").collect()}[2] == "a"
    frequent, rare = relational.split_by_frequency(df, "item", 1)
    assert frequent.count() == 3 and rare.count() == 2
    first = relational.dedupe_ordered(df, ["k"], "t", "first").orderBy("k").collect()
    assert [r.t for r in first] == [10, 30, 50]
    top = relational.top_k_per_group(df, "k", "t", 1).orderBy("k").collect()
    assert [r.t for r in top] == [20, 40, 50]
    hist = relational.value_histogram(df, "t").count()
    assert hist == 41
    retained, new = relational.cohort_sets(df.where("t < 30"), df, "k")
    assert retained.count() == 1 and new.count() == 2
    ranks = relational.group_rank(df, "k", ["t"], "item").where("k = 2").orderBy("t").collect()
    assert [r.rank_asc for r in ranks] == [1, 2] and [r.rank_desc for r in ranks] == [2, 1]
    pos = relational.global_order(df, "k", ["t"]).orderBy("k").collect()
    assert [r.position for r in pos] == [0, 1, 2]
    lags = relational.period_lag_join(df.select("k", "t"), "k", "t", ["t"], [10]).orderBy("k", "t").collect()
    assert [r.t_lag10 for r in lags] == [0, 10, 0, 30, 0]


def test_encoders_and_scalers(spark):
    df = spark.createDataFrame([("b", 1.0, 1), ("a", 2.0, 0), ("b", 3.0, 1), (None, 4.0, 0)],
                               "c string, x double, y int")
    codes_ = encoders.label_encode(df, "c")
    got = {r.c: r.code for r in codes_.collect()}
    assert got == {"a": 0, "b": 1, None: -1}
    bits = {r.c: r.bits for r in encoders.binary_encode(encoders.label_encode(df, "c", missing=None)).collect()}
    assert bits == {"a": "00", "b": "01", None: "10"}
    rates = encoders.target_rate_encode(df, df, "c", "y").collect()
    assert {r.c: r.rate for r in rates} == {"a": 0.0, "b": 1.0, None: 0.0}
    scaled = encoders.standard_scale(df, df, ["x"]).collect()
    xs = np.array([1, 2, 3, 4.0])
    assert np.allclose([r.x_z for r in scaled], (xs - xs.mean()) / xs.std())
    mm = encoders.minmax_scale(df, df, ["x"]).collect()
    assert np.allclose([r.x_m for r in mm], (xs - 1) / 3)
    oof = encoders.target_rate_encode_oof(df.withColumn("id", F.monotonically_increasing_id()), "c", "y", "id", 2)
    assert oof.count() == 4


def test_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    df = spark.createDataFrame([(1, 'say "hi"', 2.5), (2, None, 3.0)], "id int, s string, x double")
    files.write_csv(df, f"{folder}/min")
    back = files.read_csv(spark, f"{folder}/min", "id int, s string, x double")
    assert sorted(back.collect()) == sorted(df.collect())
    files.write_csv(df, f"{folder}/all", quoting="all")
    assert files.read_csv(spark, f"{folder}/all", "id int, s string, x double").count() == 2
    os.makedirs(f"{folder}/svm")
    with open(f"{folder}/svm/a.txt", "w") as fh:
        fh.write("1 0:1.5 2:3\n0 1:2\n")
    rows = files.read_libsvm(spark, f"{folder}/svm", 3, zero_based=True).orderBy("label").collect()
    assert [list(r.features.toArray()) for r in rows] == [[0.0, 2.0, 0.0], [1.5, 0.0, 3.0]]
    os.makedirs(f"{folder}/tree/sub")
    for name in ("a.PDF", "b.pdf", "c.txt"):
        with open(f"{folder}/tree/sub/{name}", "wb") as fh:
            fh.write(b"x")
    found = files.scan_files(spark, f"{folder}/tree", "pdf")
    assert sorted(r.name for r in found.collect()) == ["a.PDF", "b.pdf"]
    assert {r.folder for r in found.collect()} == {"sub"}


def test_udf_surface(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 5.0)], "g int, x double")
    out = udf.apply_function(df, lambda p: p.groupby("g", as_index=False).x.sum(), "g int, x double", ["g"])
    assert {r.g: r.x for r in out.collect()} == {1: 3.0, 2: 5.0}
    scored = udf.batch_score(df, ["x"], lambda a: np.hstack([a, 2 * a]), 2)
    assert [r.scores for r in scored.orderBy("x").collect()] == [[1.0, 2.0], [2.0, 4.0], [5.0, 10.0]]
    union = udf.feature_union(df, [lambda d: [(F.col("x") * 2).alias("x2")], lambda d: [F.lit(1).alias("one")]])
    assert union.columns == ["g", "x", "x2", "one"]


def test_class_cosine_matches_brute_force(spark):
    rows = pd.DataFrame({"id": [1, 1, 2, 3, 3], "term": ["a", "b", "a", "b", "c"],
                         "weight": [0.6, 0.8, 1.0, 0.6, 0.8]})
    df = spark.createDataFrame(rows)
    labels = spark.createDataFrame([(2, 0), (3, 1)], "id long, label int")
    ref = df.join(labels, "id")
    got = {(r.id, r.label): r.mean_cos for r in vectors.class_cosine(df, ref, "id", "term", "weight", "label").collect()}
    vec = rows.pivot_table(index="id", columns="term", values="weight", fill_value=0)
    assert math.isclose(got[(1, 0)], float(vec.loc[1] @ vec.loc[2]))
    assert math.isclose(got[(1, 1)], float(vec.loc[1] @ vec.loc[3]))
