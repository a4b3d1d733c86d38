"""Newly added products detected while monthly panel rows arrive as a stream.

State is kept per customer by a streaming aggregate: the customer's flags by month, as two bit sets
each, so it never grows with other customers' data. Whenever rows of a customer arrive, in any order
and however late, its additions are recomputed from the full state and emitted as a new version; a
version replaces everything emitted earlier for that customer, so additions invalidated by a late row
are withdrawn.

The month before ``m`` is the calendar month before it, which is the previous panel month for a
panel with a row set for every month. The panel's first month yields no additions; it is the
earliest month seen over all customers, resolved when the versions are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_folder
from quarry.sources.streams import read_table_stream
from quarry.sources.tables import PRODUCT_FLAGS


def products_with(value: int) -> Column:
    """The products whose flag has ``value``, as a bit set by product index."""
    return sum((F.when(F.col(f) == value, F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(PRODUCT_FLAGS)), F.lit(0))


def additions_stream(rows: DataFrame) -> DataFrame:
    """Streaming versions of each customer's additions (update mode): its first month, and the products
    added in each later or first month as a bit set. The row that arrived last stands for its month."""
    row = F.struct((F.year("fecha_dato") * 12 + F.month("fecha_dato")).alias("month"), F.current_timestamp().alias("arrived"),
                   "fecha_dato", products_with(1).alias("held"), products_with(0).alias("free"))
    known = rows.select("ncodpers", row.alias("row")).groupBy("ncodpers").agg(F.array_sort(F.collect_set("row")).alias("rows"))
    followed = F.arrays_zip(F.col("rows").alias("row"), F.slice("rows", F.lit(2), F.size("rows")).alias("next"))
    months = known.select("ncodpers", F.transform(
        F.filter(followed, lambda e: ~e["next"]["month"].eqNullSafe(e["row"]["month"])), lambda e: e["row"]).alias("months"))
    before = F.slice(F.concat(F.array(F.lit(None)), F.col("months")), F.lit(1), F.size("months"))
    added = F.transform(F.arrays_zip(F.col("months").alias("now"), before.alias("before")), lambda e: F.struct(
        e["now"]["fecha_dato"].alias("fecha_dato"),
        F.when(e["before"]["month"] == e["now"]["month"] - 1, e["now"]["held"].bitwiseAND(e["before"]["free"]))
        .otherwise(e["now"]["held"]).alias("products")))
    return months.select("ncodpers", F.get("months", F.lit(0))["fecha_dato"].alias("first_month"),
                         F.filter(added, lambda e: e["products"] != 0).alias("additions"))


def run_additions_stream(rows: DataFrame, out: str, checkpoint: str) -> None:
    """Run until the available input is consumed, each batch's versions into ``out/batch_id=N``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (additions_stream(rows).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_additions(spark: SparkSession, out: str) -> DataFrame:
    """Current additions: each customer's latest version, without the panel's first month."""
    versions = spark.read.parquet(out).groupBy("ncodpers")
    first = versions.agg(F.max_by("first_month", "batch_id").alias("first_month")).agg(F.min("first_month")).first()[0]
    current = versions.agg(F.max_by("additions", "batch_id").alias("additions")).select("ncodpers", F.inline("additions"))
    products = F.array(*[F.struct(F.lit(f).alias("product"), F.lit(i).alias("product_index")) for i, f in enumerate(PRODUCT_FLAGS)])
    added = F.filter(products, lambda p: F.getbit(F.col("products"), p["product_index"]) == 1)
    return current.where(F.col("fecha_dato") > F.lit(first)).select("ncodpers", "fecha_dato", F.inline(added))


def panel_stream_added_products(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream ``panel_months`` from ``root`` and return the final additions."""
    base = folder or run_folder(spark, "panel_stream_added_products")
    run_additions_stream(read_table_stream(spark, root, "panel_months"), f"{base}/versions", f"{base}/checkpoint")
    return latest_additions(spark, f"{base}/versions")
