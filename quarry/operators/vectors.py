"""Vector operators: similarity to labelled classes, truncated SVD, k-means and Lloyd steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.codes import seeded_hash


def class_cosine(query: DataFrame, reference: DataFrame, key: str, term: str, weight: str, label: str) -> DataFrame:
    """Mean cosine similarity of each query row to the reference rows of each class, for unit-length
    sparse rows given long as (key, term, weight): the dot product with the class's summed vector
    divided by the class size, one join on term instead of all pairs."""
    sizes = reference.select(key, label).distinct().groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    sums = reference.groupBy(label, term).agg(F.sum(weight).alias("_s"))
    dots = query.join(sums, term).groupBy(key, label).agg(F.sum(F.col(weight) * F.col("_s")).alias("_d"))
    return dots.join(F.broadcast(sizes), label).select(key, label, (F.col("_d") / F.col("_n")).alias("mean_cos"))


def class_cosine_oof(rows: DataFrame, key: str, term: str, weight: str, labels: DataFrame, label: str,
                     folds: int = 10, seed=42) -> DataFrame:
    """Out-of-fold class cosine: each labelled row is compared only with rows of other folds, using
    per-fold class sums (class total minus own fold), so its own label never contributes."""
    lab = labels.withColumn("_fold", (seeded_hash(key, seed) % folds).cast("int"))
    ref = rows.join(lab, key)
    per = ref.groupBy(label, "_fold", term).agg(F.sum(weight).alias("_fs"))
    tot = ref.groupBy(label, term).agg(F.sum(weight).alias("_ts"))
    n_fold = lab.groupBy(label, "_fold").agg(F.count(F.lit(1)).alias("_fn"))
    n_tot = lab.groupBy(label).agg(F.count(F.lit(1)).alias("_tn"))
    q = rows.join(lab.select(key, F.col("_fold").alias("_qf")), key)
    j = q.join(tot, term).join(per.withColumnRenamed("_fold", "_qf"), [label, "_qf", term], "left")
    dots = j.groupBy(key, label, "_qf").agg(
        F.sum(F.col(weight) * (F.col("_ts") - F.coalesce(F.col("_fs"), F.lit(0.0)))).alias("_d"))
    # a fold may hold no row of a class; its rows are still compared with that class
    out = dots.join(n_tot, label).join(n_fold.withColumnRenamed("_fold", "_qf"), [label, "_qf"], "left")
    return out.select(key, label, F.try_divide(F.col("_d"), F.col("_tn") - F.coalesce("_fn", F.lit(0))).alias("mean_cos"))


def truncated_svd(spark, df: DataFrame, key: str, vec: str, k: int) -> DataFrame:
    from quarry.operators.linalg import randomized_projection

    return randomized_projection(spark, df, key, vec, k)


def kmeans(df: DataFrame, vec: str, k: int = 15, seed: int = 11, iterations: int = 40):
    """MLlib k-means (k-means|| start) on a vector column."""
    from pyspark.ml.clustering import KMeans

    return KMeans(k=k, seed=seed, maxIter=iterations, featuresCol=vec, predictionCol="cluster").fit(df)


def kmeans_steps(points: DataFrame, centroids: list[tuple[float, float]], steps: int):
    """Fixed Lloyd steps from given centroids over (x, y) points (see the store profile job)."""
    from quarry.plans.sales import lloyd_steps

    return lloyd_steps(points, centroids, steps)
