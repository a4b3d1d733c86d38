"""The next-product recommender against popularity on the last month, and its list of customers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.metrics import average_precision_at_k
from quarry.plans import panel
from quarry.sources.tables import PRODUCT_FLAGS, read_table


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_at_least_as_good_as_popularity(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    found = panel.next_product_recommender(spark, root)
    last = read_table(spark, root, "panel_months").where(F.col("fecha_dato") == F.lit(panel.last_month(spark, root)))
    assert found.count() == last.select("ncodpers").distinct().count()
    names = F.array(*[F.lit(flag) for flag in PRODUCT_FLAGS])
    listed = F.filter(F.split(F.coalesce("added_products", F.lit("")), " "), lambda x: x != "")
    own = found.select("ncodpers", F.transform(listed, lambda x: (F.array_position(names, x) - 1).cast("int")).alias("own"))
    *_, popular = panel.popularity_setup(spark, root)
    score, bar = popular.join(own, "ncodpers").agg(*[
        F.avg(average_precision_at_k(F.col("actual"), F.col(c), 7)) for c in ("own", "recs")]).first()
    assert score >= bar
