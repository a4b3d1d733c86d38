"""Sets compared by the members they share, without a list of their pairs.

With a 0/1 column for each possible member, what a set shares with each of n sets is a vector of n numbers. Two such
vectors are as far apart as two short ones, which have a number per member only: the distance depends on how often
members occur together, a small square table. So sets are clustered by their overlap in as many dimensions as there
are members, and mean overlaps follow from the members' totals.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _total(values: Sequence[Column]) -> Column:
    return sum(values[1:], values[0])


def subset_overlap(sets: DataFrame, members: Sequence[str], name: str = "mean_shared") -> DataFrame:
    """``sets``, one row each with 0/1 columns ``members``, and the mean number of members shared with another set.
    Null if there is no other."""
    totals = sets.agg(F.count(F.lit(1)).alias("_n"), *[F.sum(m).alias(f"_total_{i}") for i, m in enumerate(members)])
    shared = _total([F.col(m) * (F.col(f"_total_{i}") - 1) for i, m in enumerate(members)])
    return sets.crossJoin(F.broadcast(totals)).select("*", F.try_divide(shared.cast("double"), F.col("_n") - 1).alias(name)).drop(*totals.columns)


def overlap_clusters(sets: DataFrame, members: Sequence[str], k: int = 15, seed: int = 11, name: str = "cluster") -> DataFrame:
    """``sets`` with the cluster, from 0, of sets that overlap alike with all sets."""
    together = sets.agg(*[F.sum(F.col(a) * F.col(b)) for a in members for b in members]).first()
    together = np.array([x or 0 for x in together], float).reshape(len(members), -1)
    # its root turns a set's members into a vector with the same distances
    value, axis = np.linalg.eigh(together)
    root = axis * np.sqrt(np.maximum(value, 0.0)) @ axis.T
    numbers = F.array(*[_total([F.col(m) * F.lit(float(x)) for m, x in zip(members, row)]) for row in root])
    points = sets.withColumn("_point", array_to_vector(numbers))
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="_point", predictionCol=name).fit(points)
    return model.transform(points).drop("_point")


def diverse_subsets(sets: DataFrame, members: Sequence[str], weight: str, k: int = 15, seed: int = 11) -> DataFrame:
    """``sets`` with their ``cluster`` and ``best``, true for the set with the highest ``weight`` in each cluster; of
    equals the one with the earlier members."""
    clustered = overlap_clusters(sets, members, k, seed)
    order = F.struct(F.col(weight), F.array(*members))
    return clustered.join(clustered.groupBy("cluster").agg(F.max(order).alias("_best")), "cluster").withColumn(
        "best", order == F.col("_best")).drop("_best")
