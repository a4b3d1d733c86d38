"""Sales jobs whose result is approximate: checked against exact ranks computed in pandas."""

from __future__ import annotations

import math

import pytest

from quarry.plans import sales
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = sales.store_sales_quantiles(spark, root).toPandas().set_index("store")
    days = duck(root, "SELECT DISTINCT store, sale_date, sales FROM store_days "
                      "WHERE open = 1 AND sales IS NOT NULL")
    assert sorted(got.index) == sorted(days["store"].unique())
    for store, group in days.groupby("store"):
        values = sorted(group["sales"].tolist())
        n = len(values)
        assert got.loc[store, "n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = max(1, math.ceil(q * n))
            v = got.loc[store, col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{col} of store {store} is not one of its values"
            assert min(abs(r - target) for r in ranks) <= slack


def test_seed_average(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    out = sales.sales_seed_average(spark, root, folder=scratch)
    error = {r["model"]: float(r["rmspe"]) for r in spark.read.option("header", True).csv(f"{scratch}/report").collect()}
    mean = error.pop("mean")
    assert len(error) == 5 and mean <= sum(error.values()) / 5 + 1e-9
    assert mean <= 1.05 * sales.sales_rmspe_baseline(spark, root).first()["rmspe"]
    tests = sales.store_days(spark, root).where("sales is null and row_id is not null").count()
    assert out.where("sales is null").count() == tests == spark.read.option("header", True).csv(f"{scratch}/submission").count()
    assert out.where("exists(forecasts, f -> f is null or f < 0)").isEmpty()
