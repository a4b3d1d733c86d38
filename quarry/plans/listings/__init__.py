"""Listing price jobs.

Input: ``listings``, one row per listing with its category path, brand, condition and description. ``price``
is NULL for listings yet to be priced.

The model is a ridge regression of ln(1 + price) on what a listing says: each level of its category, its
brand, both together, its condition and the words of its description, hashed into one sparse vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.codes import seeded_hash
from quarry.session import run_folder
from quarry.sources.tables import read_table

FOLDS = 5
HASHED_TERMS = 1 << 18


def listing_terms() -> Column:
    """The listing's properties as distinct strings. A missing category or brand is a property too."""
    def word(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("")))

    category, brand = F.col("category"), F.lower(F.trim("brand"))
    levels = [F.substring_index(category, "/", n) for n in (1, 2)]
    said = F.array_distinct(F.split(F.lower(F.coalesce("description", F.lit(""))), r"[^\p{L}\p{N}]+"))
    return F.concat(
        F.array(word("kind", levels[0]), word("group", levels[1]), word("category", category), word("brand", brand),
                word("condition", F.col("condition")), F.concat(word("brand", brand), word("/category", category)),
                F.concat(word("brand", brand), word("/kind", levels[0]))), said)


def fit_price(priced: DataFrame, penalty: float = 0.001):
    """The fitted pipeline, or None without any priced listing."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.regression import LinearRegression

    if priced.isEmpty():
        return None
    rows = priced.select(listing_terms().alias("terms"), F.log1p(F.greatest("price", F.lit(0.0))).alias("_y"))
    return Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="features", numFeatures=HASHED_TERMS, binary=True),
        LinearRegression(labelCol="_y", featuresCol="features", regParam=penalty, standardization=False, solver="l-bfgs", maxIter=100),
    ]).fit(rows)


def forecast_price(model, listings: DataFrame) -> DataFrame:
    """``listings`` with column ``forecast``; 0 where there was nothing to learn from."""
    if model is None:
        return listings.withColumn("forecast", F.lit(0.0))
    scored = model.transform(listings.withColumn("terms", listing_terms()))
    return scored.select(*listings.columns, F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast"))


def price_fold() -> Column:
    return F.pmod(seeded_hash("id", 42), F.lit(FOLDS)).cast("int")


def listing_price_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Forecast price of every unpriced listing, from the model as saved and loaded again.

    The model and the forecasts as CSV are written to ``folder``, or to a new folder of this run.
    """
    from pyspark.ml import PipelineModel

    base = folder or run_folder(spark, "listing_price_model")
    listings = read_table(spark, root, "listings")
    model = fit_price(listings.where(F.col("price").isNotNull()))
    if model is not None:
        model.write().overwrite().save(f"{base}/model")
        model = PipelineModel.load(f"{base}/model")
    out = forecast_price(model, listings.where(F.col("price").isNull())).select("id", F.col("forecast").alias("price"))
    out.write.mode("overwrite").option("header", True).csv(f"{base}/prices")
    return out


def listing_price_rmsle(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated error of the price model and of one constant forecast, per fold and over all listings."""
    priced = read_table(spark, root, "listings").where(F.col("price").isNotNull()).withColumn("fold", price_fold())
    y = F.log1p("price")
    sums = {r["fold"]: (r["n"], r["total"]) for r in priced.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("total")).collect()}
    scored = None
    for fold in range(FOLDS):
        others = [v for f, v in sums.items() if f != fold]
        constant = sum(total for _, total in others) / (sum(n for n, _ in others) or 1)
        part = forecast_price(fit_price(priced.where(F.col("fold") != fold)), priced.where(F.col("fold") == fold))
        part = part.select("fold", (F.log1p("forecast") - y).alias("error"), (F.lit(float(constant)) - y).alias("constant_error"))
        scored = part if scored is None else scored.union(part)
    measures = [F.count(F.lit(1)).alias("n"), *[F.sqrt(F.avg(F.col(c) * F.col(c))).alias(name) for c, name in (
        ("error", "rmsle"), ("constant_error", "constant_rmsle"))]]
    pooled = scored.agg(*measures).select(F.lit(None).cast("int").alias("fold"), "n", "rmsle", "constant_rmsle")
    return scored.groupBy("fold").agg(*measures).union(pooled)


def listing_price_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and relative error of each held-out listing; a fifth is held out, the rest shows zeros."""
    priced = read_table(spark, root, "listings").where(F.col("price").isNotNull()).withColumn("held_out", price_fold() == 0)
    scored = forecast_price(fit_price(priced.where(~F.col("held_out"))), priced)
    delta = F.when(F.col("price") != 0, (F.col("forecast") - F.col("price")) / F.col("price"))

    def if_held(value: Column, name: str) -> Column:
        return F.when(F.col("held_out"), value).otherwise(F.lit(0.0)).alias(name)

    return scored.select("id", "held_out", "price", if_held(F.col("forecast"), "forecast"), if_held(delta, "delta"),
                         if_held(F.abs(delta), "abs_delta"))
