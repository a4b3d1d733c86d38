"""Monthly store totals maintained from a stream of daily sales rows.

Repeated rows are dropped by Spark's streaming deduplication on (store, sale_date), then a
streaming aggregation keeps one running total per (store, month). Late rows of any age are
included, so no watermark bounds the state; the state store (RocksDB where configured) keeps it on
disk. In update mode each batch emits only the totals that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_folder
from quarry.sources.streams import read_table_stream

KEY = ["store", "month"]


def monthly_totals_stream(days: DataFrame) -> DataFrame:
    """Streaming (store, month) totals of deduplicated daily rows having sales set."""
    unique = days.dropDuplicates(["store", "sale_date"]).where(F.col("sales").isNotNull())
    month = F.trunc("sale_date", "month").cast("date").alias("month")
    return unique.groupBy("store", month).agg(
        F.count(F.when(F.col("open") == 1, 1)).cast("long").alias("open_days"),
        F.sum("sales").cast("long").alias("sales_sum"),
        F.coalesce(F.sum("customers"), F.lit(0)).cast("long").alias("customers_sum"))


def write_versions(out: str):
    """foreachBatch sink writing each batch's changed rows into ``out/batch_id=N``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return sink


def run_store_month_stream(days: DataFrame, out: str, checkpoint: str) -> None:
    """Run the stream until the available input is consumed."""
    query = (monthly_totals_stream(days).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint).foreachBatch(write_versions(out))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current totals: for each (store, month) the row written by the latest batch."""
    versions = spark.read.parquet(out)
    cols = ["open_days", "sales_sum", "customers_sum"]
    latest = versions.groupBy(*KEY).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("v"))
    return latest.select(*KEY, *[F.col(f"v.{c}").alias(c) for c in cols])


def store_month_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream ``store_days`` from ``root`` into monthly totals and return the final totals."""
    base = folder or run_folder(spark, "store_month_stream")
    run_store_month_stream(read_table_stream(spark, root, "store_days"), f"{base}/totals", f"{base}/checkpoint")
    return latest_totals(spark, f"{base}/totals")
