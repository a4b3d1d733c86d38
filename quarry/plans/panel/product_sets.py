"""The many product combinations that customers hold, reduced to a short, diverse list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.overlaps import diverse_subsets, subset_overlap
from quarry.plans.panel import panel_rows
from quarry.session import run_folder
from quarry.sources.tables import PRODUCT_FLAGS


def diverse_product_sets(spark: SparkSession, root: str, folder: str | None = None, k: int = 15) -> DataFrame:
    """Every distinct set of products held in the last month, with its customers, its mean overlap with the others, its
    cluster, and whether it is the commonest of the cluster.

    The commonest sets are written as CSV with a header under ``best`` in ``folder`` or a new folder of this run.
    """
    rows = panel_rows(spark, root, PRODUCT_FLAGS)
    last = rows.agg(F.max("fecha_dato").alias("fecha_dato"))
    held = rows.join(F.broadcast(last), "fecha_dato").select(*[(F.coalesce(F.col(f), F.lit(0)) == 1).cast("int").alias(f) for f in PRODUCT_FLAGS])
    names = F.concat_ws(" ", *[F.when(F.col(f) == 1, f) for f in PRODUCT_FLAGS])
    sets = held.groupBy(*PRODUCT_FLAGS).agg(F.count(F.lit(1)).alias("customers")).withColumn("products", names).where("products <> ''")
    base = folder or run_folder(spark, "diverse_product_sets")
    sets.write.parquet(f"{base}/sets")
    sets = spark.read.parquet(f"{base}/sets")
    found = diverse_subsets(subset_overlap(sets, PRODUCT_FLAGS), PRODUCT_FLAGS, "customers", k).select(
        "products", "customers", "mean_shared", "cluster", "best")
    found.write.parquet(f"{base}/clustered")
    found = spark.read.parquet(f"{base}/clustered")
    found.where("best").orderBy(F.desc("customers"), "products").coalesce(1).write.option("header", True).csv(f"{base}/best")
    return found
