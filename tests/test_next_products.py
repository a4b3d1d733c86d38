"""Next-product probabilities against plain shares, and similarity of holdings against all pairs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.codes import seeded_hash
from quarry.plans import panel


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_probabilities_beat_shares(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    found = panel.next_product_probabilities(spark, root).cache()
    adds = panel.added_products(spark, root).cache()
    last = panel.last_month(spark, root)
    earlier = {r[0]: r[1] for r in adds.where(F.col("fecha_dato") < F.lit(last)).groupBy("product_index").count().collect()}
    total = sum(earlier.values())
    rows = {r[0]: r[1] for r in found.collect()}
    assert len(rows) == found.count() == panel.panel_rows(spark, root, []).where(F.col("fecha_dato") == F.lit(last)).count()
    for p in rows.values():
        assert len(p) == 24 and min(p) >= 0 and abs(sum(p) - 1) < 1e-6
        assert all(p[i] == 0 for i in range(24) if i not in earlier)
    actual = [(r["ncodpers"], r["product_index"]) for r in adds.where(F.col("fecha_dato") == F.lit(last)).collect()
              if r["product_index"] in earlier]
    if len(actual) >= 100:
        own = -sum(math.log(max(rows[c][p], 1e-15)) for c, p in actual)
        assert own < -sum(math.log(earlier[p] / total) for _, p in actual)


def test_similarity_equals_all_pairs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = panel.next_product_training_set(spark, root).select(
        "ncodpers", "fecha_dato", "product_index", "lag_1", (seeded_hash("ncodpers", 42) % 10).alias("fold")).collect()
    got = {tuple(r)[:4]: tuple(r)[4:] for r in panel.added_product_similarity(spark, root, block=7, tile=11).collect()}
    assert len(got) == 24 * len(rows) > 0

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(max(sum(a) * sum(b), 1))

    for r in rows:
        for c in range(24):
            all_pairs = [cosine(r["lag_1"], o["lag_1"]) for o in rows if o["fold"] != r["fold"] and o["product_index"] == c]
            mean, least = got[r["ncodpers"], r["fecha_dato"], r["product_index"], c]
            if all_pairs:
                assert mean == pytest.approx(sum(all_pairs) / len(all_pairs)) and least == pytest.approx(min(all_pairs))
            else:
                assert mean is None and least is None
