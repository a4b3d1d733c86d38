"""Feature store: feature blocks written as Parquet partitioned by period, read back by range.

A rerun of a period replaces that period's folder (dynamic partition overwrite), so a job stopped
half-way and started again never duplicates rows. Reading a range filters on the partition column,
so only the folders of the chosen periods are listed and scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_periods(df: DataFrame, path: str, period: str) -> None:
    """Write ``df`` under ``path`` with one folder per value of ``period``, replacing only the
    periods present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(period).parquet(path))


def read_periods(spark: SparkSession, path: str, period: str, start, end=None, schema=None) -> DataFrame:
    """Rows of the periods from ``start`` to ``end``, both included (one period if ``end`` is
    None or equal to ``start``)."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    stop = start if end is None else end
    p = F.col(period)
    return df.where((p >= F.lit(start).cast("date")) & (p <= F.lit(stop).cast("date")))
