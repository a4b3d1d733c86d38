"""Diverse product sets and network scores against plain numpy, and lags over a month that the whole panel lacks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import panel, vectors
from quarry.plans.panel.product_sets import diverse_product_sets
from quarry.sources.tables import PRODUCT_FLAGS, read_table


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_diverse_product_sets(spark, data_dir, scratch, size):
    root = f"{data_dir}/{size}"
    found = diverse_product_sets(spark, root, f"{scratch}/run").toPandas()
    rows = read_table(spark, root, "panel_months").dropDuplicates(["fecha_dato", "ncodpers"]).toPandas()
    rows = rows[rows.fecha_dato == rows.fecha_dato.max()]
    held = rows[PRODUCT_FLAGS].fillna(0).astype(int)
    names = held.apply(lambda r: " ".join(f for f in PRODUCT_FLAGS if r[f] == 1), axis=1)
    assert dict(zip(found.products, found.customers)) == names[names != ""].value_counts().to_dict()
    member = np.array([[f in p.split() for f in PRODUCT_FLAGS] for p in found.products], float)
    shared = member @ member.T
    np.fill_diagonal(shared, 0)
    if len(found) > 1:
        assert np.allclose(found.mean_shared.astype(float), shared.sum(1) / (len(found) - 1))
    assert found.cluster.between(0, 14).all()
    within = sum(((shared[found.cluster == c] - shared[found.cluster == c].mean(0)) ** 2).sum() for c in found.cluster.unique())
    assert within <= 0.6 * ((shared - shared.mean(0)) ** 2).sum()
    best = found[found.best]
    assert sorted(best.cluster) == sorted(found.cluster.unique())
    assert dict(zip(best.cluster, best.customers)) == found.groupby("cluster").customers.max().to_dict()
    written = spark.read.csv(f"{scratch}/run/best", header=True, inferSchema=True).toPandas()
    assert set(written.products) == set(best.products) and written.customers.is_monotonic_decreasing


def test_network_scores(spark, data_dir):
    out = vectors.vector_network_scores(spark, f"{data_dir}/sf0.01")
    x = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").toPandas().set_index("vec_id").embedding
    (a, a0), (b, b0) = vectors.patterned_network()
    assert (a[3, 5], a0[2], b[4, 7], b0[3]) == (((21 + 55 + 15) % 13 - 6) / 4, 0.1, ((20 + 21 + 28) % 11 - 5) / 4, 0.3)
    rows = out.collect()
    assert len(rows) == len(x)
    for r in rows:
        v = x[r.vec_id]
        if v is None or len(v) != 64 or not np.isfinite(np.array(v, float)).all():
            assert r.probabilities is None and r.prediction is None
            continue
        z = np.exp(np.tanh(np.array(v, float) @ a + a0) @ b + b0)
        assert np.allclose(r.probabilities, z / z.sum(), atol=1e-12) and r.prediction == int(np.argmax(r.probabilities))


def test_unusable_and_equal_vectors(spark):
    nan, same = float("nan"), [0.1 * i for i in range(64)]
    rows = [(1, None), (2, []), (3, [1.0] * 63), (4, [nan] * 64), (5, [None] * 64), (6, [float("inf")] * 64)] + [(i, same) for i in range(10, 2511)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    out = vectors.network_scores(frame, vectors.patterned_network(), "embedding")
    assert out.where("probabilities is null and prediction is null").count() == 6
    assert out.where("vec_id >= 10").select("probabilities").distinct().count() == 1


def test_lags_do_not_bridge_a_month_without_any_row(spark, data_dir, scratch):
    rows = read_table(spark, f"{data_dir}/sf0.001", "panel_months")
    rows.where("fecha_dato <> '2015-08-28'").write.parquet(f"{scratch}/panel_months.parquet")
    kept = panel.panel_period_lags(spark, scratch)
    assert kept.where("fecha_dato = '2015-09-28' and prod_lag1 <> 0").isEmpty()
    whole = panel.panel_period_lags(spark, f"{data_dir}/sf0.001").where("fecha_dato = '2015-09-28'").select("ncodpers", "prod_lag2")
    assert whole.exceptAll(kept.where("fecha_dato = '2015-09-28'").select("ncodpers", "prod_lag2")).isEmpty()
    later = panel.next_product_training_set(spark, scratch).where("fecha_dato = '2015-09-28'")
    assert later.where(F.exists("lag_1", lambda x: x != 0)).isEmpty()
