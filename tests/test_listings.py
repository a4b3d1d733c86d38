"""The price model against simpler forecasts, and its behaviour on odd listings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import listings

SCHEMA = "id long, category string, brand string, condition int, description string, price double"


def test_model_beats_constant_and_category_means(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    report = {r["fold"]: r for r in listings.listing_price_rmsle(spark, root).collect()}
    assert sorted(report, key=str) == [0, 1, 2, 3, 4, None]
    assert report[None]["n"] == sum(r["n"] for f, r in report.items() if f is not None) >= 1000
    assert report[None]["rmsle"] <= 0.8 * report[None]["constant_rmsle"]

    priced = listings.read_table(spark, root, "listings").where("price is not null")
    held = listings.price_fold() == 0
    means = priced.where(~held).groupBy("category").agg(F.avg(F.log1p("price")).alias("m"))
    overall = priced.where(~held).agg(F.avg(F.log1p("price"))).first()[0]
    scored = listings.forecast_price(listings.fit_price(priced.where(~held)), priced.where(held)).join(means, "category", "left")
    model, simple = scored.agg(*[F.avg(F.pow(c - F.log1p("price"), 2)) for c in (
        F.log1p("forecast"), F.coalesce("m", F.lit(overall)))]).first()
    assert model < simple


def test_residuals_are_relative_and_signed(spark, data_dir):
    rows = listings.listing_price_residuals(spark, f"{data_dir}/sf0.01").collect()
    for r in rows:
        if not r["held_out"]:
            assert (r["forecast"], r["delta"], r["abs_delta"]) == (0, 0, 0)
        elif r["price"] == 0:
            assert r["delta"] is None and r["abs_delta"] is None
        else:
            assert r["delta"] == pytest.approx((r["forecast"] - r["price"]) / r["price"]) and r["abs_delta"] == abs(r["delta"])
    assert {r["held_out"] for r in rows} == {True, False}


def test_unpriced_listings_with_missing_fields(spark, tmp_path):
    # made-up listings
    rows = [(i, "Tools/Saws/Blades", "Kerf", 1 + i % 5, "sharp blade", 10.0 + i % 5) for i in range(40)]
    rows += [(100, None, None, 1, None, None), (101, "New/Kind/Here", "KERF", 2, "", None), (102, "New/Kind/Here", "kerf", 2, "", None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/listings.parquet")
    out = {r["id"]: r["price"] for r in listings.listing_price_model(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert set(out) == {100, 101, 102} and all(p >= 0 for p in out.values()) and out[101] == out[102]
    assert spark.read.option("header", True).csv(f"{tmp_path}/out/prices").columns == ["id", "price"]


def test_nothing_to_learn_from(spark, tmp_path):
    spark.createDataFrame([(1, "A/B/C", None, 1, "x", None)], SCHEMA).write.parquet(f"{tmp_path}/listings.parquet")
    assert [tuple(r) for r in listings.listing_price_model(spark, str(tmp_path)).collect()] == [(1, 0.0)]
    assert [tuple(r) for r in listings.listing_price_rmsle(spark, str(tmp_path)).collect()] == [(None, 0, None, None)]
