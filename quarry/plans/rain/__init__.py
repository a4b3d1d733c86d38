"""Rain gauge jobs.

Input: ``rain_readings``, one row per radar scan; an ``id`` is one hour at one gauge. Exactly repeated
scans count once. ``expected`` is the gauge's total in mm, NULL for hours yet to be forecast; totals of
70 mm and more are gauge faults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.codes import rain_rate, seeded_hash
from quarry.session import run_folder
from quarry.sources.tables import read_table

FAULT = 70.0
HOUR_FEATURES = ["rate", "scan_rate", "ref_min", "ref_mean", "ref_max", "ref_10th", "ref_50th", "ref_90th", "distance",
                 "scans", "echoes"]


def gauge_hours(readings: DataFrame) -> DataFrame:
    """One row per hour: reflectivity statistics, the rain rate of the mean reflectivity, and the total."""
    hours = readings.distinct().groupBy("id").agg(
        F.min("ref").alias("ref_min"), F.avg("ref").alias("ref_mean"), F.max("ref").alias("ref_max"),
        F.avg(F.coalesce(rain_rate("ref"), F.lit(0.0))).alias("scan_rate"),
        *[F.avg(c).alias(c) for c in ("ref_10th", "ref_50th", "ref_90th")],
        F.min("radar_distance").alias("distance"), F.count(F.lit(1)).alias("scans"), F.count("ref").alias("echoes"),
        F.max("expected").alias("expected"))
    return hours.withColumn("rate", F.coalesce(rain_rate("ref_mean"), F.lit(0.0)))


def rain_rate_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Rain rate of each hour from its mean reflectivity, beside the measured total."""
    error = F.when(F.col("expected") < FAULT, F.abs(F.col("rate") - F.col("expected")))
    return gauge_hours(read_table(spark, root, "rain_readings")).select(
        "id", "ref_min", "ref_mean", "ref_max", "rate", "expected", error.alias("abs_error"))


def rain_baseline_error(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error of the baseline; every measured hour weighs the same."""
    return rain_rate_baseline(spark, root).agg(F.count("abs_error").alias("n_hours"), F.avg("abs_error").alias("mae"))
