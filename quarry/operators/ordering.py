"""Distributed ordering: positions, ranks and running counts without a single-task window.

``Window.orderBy`` with no partition moves the whole table into one task, and partitioning by a
hot group is little better. Here rows are first split into range buckets of the leading order key
(bounds come from ``approxQuantile``, so buckets are balanced), numbered inside each bucket, and
shifted by the row counts of earlier buckets, which form a table of at most groups x buckets rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import default_buckets


def _bounds(df: DataFrame, key: Column, n_buckets: int) -> list[float]:
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    values = df.select(key.cast("double").alias("_k")).approxQuantile("_k", probs, 0.001)
    return sorted(set(v for v in values if v is not None))


def range_bucket(df: DataFrame, key: Column, n_buckets: int | None = None) -> Column:
    """Bucket index of ``key``: monotone in the key, so bucket order is key order."""
    n = n_buckets or default_buckets(df.sparkSession)
    bounds = _bounds(df, key, n)
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    k = key.cast("double")
    return F.size(F.filter(arr, lambda b: b < k))


def ordered_position(df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = (),
                     bucket_key: Column | None = None, n_buckets: int | None = None,
                     name: str = "position", size_name: str | None = None) -> DataFrame:
    """Add the zero-based position of each row within its ``by`` group in ``order``.

    ``order`` must be a total order within a group. ``bucket_key`` is a numeric column that never
    decreases along ``order`` (by default the first order column). ``size_name`` also adds the
    group's row count.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    key = bucket_key if bucket_key is not None else order_cols[0]
    by = list(by)
    bucketed = df.withColumn("_bucket", range_bucket(df, key, n_buckets))
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy(*order_cols)) - 1
    )
    counts = bucketed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if size_name:
        counts = counts.withColumn(size_name, F.sum("_cnt").over(Window.partitionBy(*by)))
    counts = counts.drop("_cnt")
    out = local.join(counts, [*by, "_bucket"]).withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
    return out.drop("_bucket", "_local", "_offset")


def run_switches(df: DataFrame, order: Sequence[Column | str], value: str, initial,
                 bucket_key: Column | None = None, n_buckets: int | None = None) -> DataFrame:
    """Over the whole table in ``order``: ``same_as_prev`` (value equals the previous row's, the
    row before the first having ``initial``) and ``switches``, the running count of changes."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    key = bucket_key if bucket_key is not None else order_cols[0]
    b = df.withColumn("_bucket", range_bucket(df, key, n_buckets))
    w = Window.partitionBy("_bucket").orderBy(*order_cols)
    b = b.withColumn("_prev", F.lag(value).over(w))
    lasts = b.groupBy("_bucket").agg(F.max_by(F.col(value), F.struct(*order_cols)).alias("_last"))
    lasts = lasts.withColumn("_carry", F.lag("_last").over(Window.orderBy("_bucket"))).drop("_last")
    b = b.join(lasts, "_bucket", "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"), F.lit(initial))
    b = b.withColumn("same_as_prev", (F.col(value) == prev).cast("int")).drop("_prev", "_carry")
    b = b.withColumn("_change", 1 - F.col("same_as_prev"))
    totals = b.groupBy("_bucket").agg(F.sum("_change").alias("_t"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_offset", F.coalesce(F.sum("_t").over(before), F.lit(0))).drop("_t")
    running = F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, 0))
    b = b.withColumn("_run", running).join(totals, "_bucket", "left")
    b = b.withColumn("switches", (F.col("_run") + F.col("_offset")).cast("long"))
    return b.drop("_bucket", "_change", "_run", "_offset")


def first_appearance_codes(df: DataFrame, value: str, order: Sequence[str], name: str = "code",
                           reverse: bool = False, n_buckets: int | None = None) -> DataFrame:
    """Code each distinct ``value`` by the zero-based rank of its first appearance in ``order``
    (numeric columns); with ``reverse`` the order is read backwards."""
    agg = F.max if reverse else F.min
    firsts = df.groupBy(value).agg(agg(F.struct(*[F.col(c) for c in order])).alias("_first"))
    firsts = firsts.select(value, *[F.col(f"_first.{c}").alias(f"_o{i}") for i, c in enumerate(order)])
    cols = [F.col(f"_o{i}") for i in range(len(order))]
    if reverse:
        ordering = [c.desc() for c in cols]
        key = -cols[0].cast("double")
    else:
        ordering, key = cols, cols[0]
    ranked = ordered_position(firsts, ordering, bucket_key=key, n_buckets=n_buckets, name=name)
    return ranked.select(value, F.col(name).cast("int").alias(name))


def running_sum_before(df: DataFrame, order: Sequence[Column | str], value: str, by: Sequence[str] = (),
                       bucket_key: Column | None = None, n_buckets: int | None = None,
                       name: str = "sum_before") -> DataFrame:
    """Add the sum of ``value`` over the rows strictly before each row in ``order`` within ``by``."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    key = bucket_key if bucket_key is not None else order_cols[0]
    by = list(by)
    b = df.withColumn("_bucket", range_bucket(df, key, n_buckets))
    w = Window.partitionBy(*by, "_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_local", F.coalesce(F.sum(value).over(w), F.lit(0)))
    totals = b.groupBy(*by, "_bucket").agg(F.sum(value).alias("_t"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_offset", F.coalesce(F.sum("_t").over(before), F.lit(0))).drop("_t")
    out = b.join(totals, [*by, "_bucket"]).withColumn(name, F.col("_local") + F.col("_offset"))
    return out.drop("_bucket", "_local", "_offset")


def string_sort_key(c: Column, n_bytes: int = 7) -> Column:
    """A number that never decreases along binary text order: the first ``n_bytes`` UTF-8 bytes
    read as an unsigned integer, short texts padded with zero bytes. Used as the bucket key when
    ordering by text."""
    digits = F.rpad(F.substring(F.hex(c), 1, 2 * n_bytes), 2 * n_bytes, "0")
    return F.conv(digits, 16, 10).cast("double")
