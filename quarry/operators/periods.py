"""Operators on entity-by-period panels: period numbering, exact period lags, added items,
change flags over trailing windows and cohort movement.

A period lag is an equi-join on ``(entity, period_index - n)``, never a row lag, so a missing
period is not bridged. Every operator shuffles on the entity key, whose groups hold one row per
period and so never grow with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import growing


def period_index(df: DataFrame, period: str, name: str = "period_index") -> DataFrame:
    """Add the zero-based rank of ``period`` among the distinct periods present.

    The distinct periods form a table of one row per period (months of a panel), so it is
    numbered in one task and broadcast back.
    """
    periods = df.select(period).distinct()
    numbered = periods.withColumn(name, (F.row_number().over(Window.orderBy(period)) - 1).cast("int"))
    return df.join(F.broadcast(numbered), period)


def period_table(df: DataFrame, period: str, name: str = "period_index") -> DataFrame:
    """Distinct periods with their zero-based index (one row per period)."""
    periods = df.select(period).distinct()
    return periods.withColumn(name, (F.row_number().over(Window.orderBy(period)) - 1).cast("int"))


def exact_lags(df: DataFrame, entity: str, index: str, value: str, lags: Sequence[int], fill=0,
               prefix: str | None = None) -> DataFrame:
    """Add ``value`` from exactly ``k`` periods earlier for each ``k`` in ``lags``, else ``fill``.

    One window partitioned by entity, ordered by period: the row exactly ``k`` periods back, if it
    exists, is among the ``k`` previous rows, so each lag checks those rows' period index.
    """
    w = Window.partitionBy(entity).orderBy(index)
    p = prefix or f"{value}_lag"
    cols = []
    for k in lags:
        candidates = [F.when(F.lag(index, j).over(w) == F.col(index) - F.lit(k), F.lag(value, j).over(w))
                      for j in range(1, k + 1)]
        cols.append(F.coalesce(*candidates, F.lit(fill)).alias(f"{p}{k}"))
    return df.select("*", *cols)


def added_items(rows: DataFrame, entity: str, period: str, index: str, flags: Sequence[str]) -> DataFrame:
    """Items held now (flag 1) and not in the previous period (flag 0, or no row then).

    ``rows`` holds one row per (entity, period) with a zero-based period ``index``. A NULL flag in
    the previous period is not 0, so it gives no addition; the first period gives no rows. Each
    current row is joined once to its previous-period row, and only additions are exploded.
    """
    prev = rows.select(entity, (F.col(index) + 1).alias(index), F.lit(1).alias("_seen"),
                       *[F.col(f).alias(f"_p{i}") for i, f in enumerate(flags)])
    cur = rows.where(F.col(index) > 0).select(entity, period, index, *flags)
    joined = cur.join(growing(prev), [entity, index], "left")
    entries = [
        F.when((F.col(f) == 1) & (F.col("_seen").isNull() | (F.col(f"_p{i}") == 0)),
               F.struct(F.lit(f).alias("product"), F.lit(i).alias("product_index")))
        for i, f in enumerate(flags)
    ]
    adds = joined.select(entity, period, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("a"))
    return adds.select(entity, period, "a.product", F.col("a.product_index").cast("int").alias("product_index"))


def change_flags(rows: DataFrame, entity: str, index: str, cols: Sequence[str], length: int,
                 last_index: int | Column, names: Sequence[str]) -> DataFrame:
    """Per (period, entity seen in the trailing ``length`` periods): 1 if a column's non-NULL values
    in those periods are not all equal, else 0.

    Each row is copied to the periods whose window covers it (at most ``length``), then one
    aggregate per (entity, period) compares minimum and maximum.
    """
    last = last_index if isinstance(last_index, Column) else F.lit(last_index)
    spread = rows.select(entity, *cols, F.explode(F.sequence(F.col(index), F.least(F.col(index) + F.lit(length - 1),
                                                                                    last))).alias(index))
    aggs = [(F.min(c) != F.max(c)).alias(f"_d{i}") for i, c in enumerate(cols)]
    out = spread.groupBy(entity, index).agg(*aggs)
    return out.select(entity, index, *[F.coalesce(F.col(f"_d{i}").cast("int"), F.lit(0)).alias(n)
                                       for i, n in enumerate(names)])


def cohort_counts(presence: DataFrame, entity: str, index: str) -> DataFrame:
    """Per period after the first: distinct entities, retained (also in the previous period), new
    and lost. ``presence`` holds distinct (entity, index) pairs."""
    now = presence.select(entity, index, F.lit(1).alias("_now"), F.lit(0).alias("_was"))
    was = presence.select(entity, (F.col(index) + 1).alias(index), F.lit(0).alias("_now"), F.lit(1).alias("_was"))
    per = now.unionByName(was).groupBy(entity, index).agg(F.max("_now").alias("n"), F.max("_was").alias("w"))
    last = presence.agg(F.max(index).alias("_last"))
    per = per.join(F.broadcast(last), F.col(index) <= F.col("_last")).where(F.col(index) > 0)
    return per.groupBy(index).agg(
        F.sum("n").cast("long").alias("customers"),
        F.sum(F.col("n") * F.col("w")).cast("long").alias("retained"),
        F.sum(F.col("n") * (1 - F.col("w"))).cast("long").alias("new_customers"),
        F.sum((1 - F.col("n")) * F.col("w")).cast("long").alias("lost"),
    )
