"""Grouped statistics, pivots and histograms, each a single ``groupBy().agg()`` where possible.

All aggregates here are partial (map-side) aggregations, so a hot key is pre-combined on every
executor before the shuffle. The exact median uses Spark's percentile aggregate, whose buffer is a
value-to-count map: its size is the number of distinct values in a group, not its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stat_columns(col: str, stats: Sequence[str], prefix: str | None = None) -> list[Column]:
    """Aggregate expressions for ``col``: count, sum, mean, min, max, range, std (sample), median."""
    p = prefix or col
    c = F.col(col)
    out = []
    for s in stats:
        if s == "count":
            out.append(F.count(c).alias(f"{p}_count"))
        elif s == "sum":
            out.append(F.sum(c).alias(f"{p}_sum"))
        elif s == "mean":
            out.append(F.avg(c).alias(f"{p}_mean"))
        elif s == "min":
            out.append(F.min(c).alias(f"{p}_min"))
        elif s == "max":
            out.append(F.max(c).alias(f"{p}_max"))
        elif s == "range":
            out.append((F.max(c) - F.min(c)).alias(f"{p}_range"))
        elif s == "std":
            out.append(F.stddev_samp(c).alias(f"{p}_std"))
        elif s == "median":
            out.append(F.median(c).alias(f"{p}_median"))
        elif s == "distinct":
            out.append(F.count_distinct(c).alias(f"{p}_distinct"))
        else:
            raise ValueError(f"unknown statistic {s}")
    return out


def group_stats(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                stats: Sequence[str] = ("count", "sum", "mean", "min", "max", "range", "std", "median")) -> DataFrame:
    """Per-key statistics of each column in one aggregate."""
    exprs = [e for c in cols for e in stat_columns(c, stats)]
    return df.groupBy(*keys).agg(*exprs)


def pivot_counts(df: DataFrame, key: str, item: str, vocab: Sequence[str], names: Sequence[str] | None = None,
                 other: str | None = None, weight: str | None = None) -> DataFrame:
    """One column per vocabulary item holding its row count (or summed ``weight``); absent is 0.

    The vocabulary is passed in, so the output schema does not depend on the data; ``other``
    collects rows of items outside it.
    """
    names = list(names or vocab)
    it = F.col(item)
    exprs = []
    for v, n in zip(vocab, names):
        if weight is None:
            exprs.append(F.count(F.when(it == F.lit(v), 1)).alias(n))
        else:
            exprs.append(F.coalesce(F.sum(F.when(it == F.lit(v), F.col(weight))), F.lit(0)).alias(n))
    if other:
        outside = ~it.isin(*vocab) if vocab else F.lit(True)
        exprs.append(F.count(F.when(outside, 1)).alias(other))
    return df.groupBy(key).agg(*exprs)


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NULL by 0 in ``cols`` (after a left join of counts)."""
    return df.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in set(cols) else F.col(c) for c in df.columns])


def capped_histogram(df: DataFrame, key: str, col: str, cap: int = 50) -> DataFrame:
    """Per key, the number of rows with each integer value, values above ``cap`` folded into it."""
    binned = df.where(F.col(col).isNotNull()).select(key, F.least(F.col(col), F.lit(cap)).cast("int").alias("bin"))
    return binned.groupBy(key, "bin").agg(F.count(F.lit(1)).alias("n_rows"))


def share_within(df: DataFrame, group: Sequence[str], count: str, name: str = "share") -> DataFrame:
    """``count`` divided by its total within ``group`` (on an already aggregated, small table)."""
    return df.withColumn(name, F.col(count) / F.sum(count).over(Window.partitionBy(*group)))


def equal_width_histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between the minimum and maximum; the maximum falls in the last bin.

    Bin i holds lo + i*w <= x < lo + (i+1)*w, decided by comparing with the edges themselves. If
    all values are equal they go to bin 0. Every bin is returned, empty ones with count 0.
    """
    x = F.col(col).cast("double")
    values = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    row = values.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")).first()
    spark = df.sparkSession
    if row is None or row["lo"] is None:
        return spark.createDataFrame([], "bin INT, lower DOUBLE, upper DOUBLE, count BIGINT")
    lo, hi = float(row["lo"]), float(row["hi"])
    w = (hi - lo) / bins
    if w == 0:
        index = F.lit(0)
    else:
        guess = F.least(F.greatest(F.floor((F.col("_x") - F.lit(lo)) / F.lit(w)), F.lit(0)), F.lit(bins - 1))
        lower_edge = F.lit(lo) + guess * F.lit(w)
        upper_edge = F.lit(lo) + (guess + 1) * F.lit(w)
        index = (
            F.when(F.col("_x") < lower_edge, guess - 1)
            .when((F.col("_x") >= upper_edge) & (guess < bins - 1), guess + 1)
            .otherwise(guess)
        )
        index = F.least(F.greatest(index, F.lit(0)), F.lit(bins - 1))
    counts = values.groupBy(index.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(w)).alias("upper"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )
