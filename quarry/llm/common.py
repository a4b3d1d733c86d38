"""Helpers shared by the corpus operators: stored tables, grouped streaming and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_folder


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new table in the shared checkpoint folder, and read back.

    Used where a result feeds several later steps: it is computed once, its lineage ends here, and
    every executor can read it again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[list[pd.DataFrame]]:
    """Re-cut a partition's batches, sorted by ``keys``, into frames that never split a group.

    Memory holds one batch and the group that is still open.
    """
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        k = batch[keys].to_numpy()
        if rest and not (rest[-1][keys].to_numpy()[-1] == k[0]).all():
            yield pd.concat(rest, ignore_index=True)
            rest = []
        change = np.flatnonzero((k[1:] != k[:-1]).any(axis=1))
        if len(change):
            cut = change[-1] + 1
            yield pd.concat([*rest, batch.iloc[:cut]], ignore_index=True)
            rest = [batch.iloc[cut:]]
        else:
            rest.append(batch)
    if rest:
        yield pd.concat(rest, ignore_index=True)


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
    return tuple(row)


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Connected components of an undirected graph: ``(node, component)``, the component being its
    smallest node. ``edges`` has two integer columns ``a`` and ``b``; nodes without an edge are absent.

    Alternates large-star and small-star steps: each links a node's neighbours to the smallest node
    around it, until every component is a star. Only edges move; nothing is gathered on the driver.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, name)
    before = _signature(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        # large star: every larger neighbour of a node links to the smallest node around it
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # small star: a node and its smaller neighbours link to the smallest of them
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").union(
            least.select("a", F.col("m").alias("b")))
        edges = stored(small.distinct(), name)
        after = _signature(edges)
        if after == before:
            break
        before = after
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
