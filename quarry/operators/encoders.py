"""Fitted categorical encoders and numeric scalers.

Each ``fit`` step returns a small DataFrame (the code table or the statistics) that can be saved
and joined back, so training and scoring use the same encoding. Code tables have one row per
category; they are joined, and Spark broadcasts them when their size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.codes import bit_array, seeded_hash
from quarry.operators.ordering import ordered_position, string_sort_key


def label_encode(train: DataFrame, col: str, name: str = "code", missing: int | None = -1) -> DataFrame:
    """Code table: distinct non-NULL values numbered 0, 1, ... in binary text order; NULL gets ``missing``,
    or with None the next code, as an encoding into bits needs it."""
    distinct = train.select(col).distinct()
    known = distinct.where(F.col(col).isNotNull())
    key = string_sort_key(F.col(col)) if dict(train.dtypes)[col] == "string" else F.col(col).cast("double")
    coded = ordered_position(known, [col], bucket_key=key, name=name)
    code = known.count() if missing is None else missing
    absent = distinct.where(F.col(col).isNull()).select(col, F.lit(code).cast("long").alias(name))
    return coded.unionByName(absent).select(col, F.col(name).cast("int"))


def apply_codes(df: DataFrame, codes: DataFrame, col: str, name: str = "code", unseen: int = -1) -> DataFrame:
    """Attach codes (NULL-safe match); values unseen at fit time get ``unseen``."""
    c = codes.select(F.col(col).alias("_v"), F.col(name).alias("_c"))
    out = df.join(c, F.col(col).eqNullSafe(F.col("_v")), "left")
    return out.withColumn(name, F.coalesce(F.col("_c"), F.lit(unseen))).drop("_v", "_c")


def factorize(df: DataFrame, col: str, order: Sequence[str], name: str = "code", reverse: bool = False) -> DataFrame:
    """Code each value by the rank of its first appearance in ``order`` (numeric columns)."""
    from quarry.operators.ordering import first_appearance_codes

    return first_appearance_codes(df, col, order, name, reverse)


def one_hot(df: DataFrame, col: str, vocab: Sequence | None = None, prefix: str | None = None) -> DataFrame:
    """0/1 indicator per vocabulary value (fitted from the data when not given)."""
    values = list(vocab) if vocab is not None else [r[0] for r in df.select(col).distinct().where(
        F.col(col).isNotNull()).orderBy(col).collect()]
    p = prefix or col
    return df.select("*", *[(F.col(col) == F.lit(v)).cast("int").alias(f"{p}_{v}") for v in values])


def binary_encode(codes: DataFrame, name: str = "code") -> DataFrame:
    """Binary digits of each code, most significant first, padded to the largest code's width."""
    top = codes.agg(F.max(name)).first()[0]
    width = int(top).bit_length() if top is not None else 0
    digits = F.bin(F.col(name))
    return codes.withColumn("bits", F.lpad(digits, F.greatest(F.lit(width), F.length(digits)), "0")).withColumn(
        "bit_array", bit_array(name, max(width, 1)))


def frequency_encode(df: DataFrame, col: str, entity: str | None = None, order: str | None = None,
                     name: str = "frequency") -> DataFrame:
    """Number of rows (or of entities, counted at their latest ``order`` row) sharing each value."""
    if entity is None:
        counts = df.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias(name))
        return df.join(counts, F.col(col).eqNullSafe(F.col("_v")), "left").drop("_v")
    latest = df.groupBy(entity).agg(F.max_by(F.col(col), F.col(order)).alias(col))
    counts = latest.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    return latest.join(counts, col, "left")


def target_rate_encode(train: DataFrame, apply: DataFrame, col: str, label: str, name: str = "rate",
                       default: float = 0.0) -> DataFrame:
    """Mean label per category fitted on ``train`` (NULL a category of its own), joined to ``apply``."""
    rates = train.groupBy(F.col(col).alias("_v")).agg(F.avg(F.col(label).cast("double")).alias("_r"))
    out = apply.join(rates, F.col(col).eqNullSafe(F.col("_v")), "left")
    return out.withColumn(name, F.coalesce(F.col("_r"), F.lit(default))).drop("_v", "_r")


def target_rate_encode_oof(train: DataFrame, col: str, label: str, key: str, folds: int = 10, seed=42,
                           name: str = "rate", default: float = 0.0) -> DataFrame:
    """Out-of-fold mean label per category: the category total minus the row's own fold, so no row
    sees its own label; folds come from a seeded hash of ``key``."""
    data = train.withColumn("fold", (seeded_hash(key, seed) % folds).cast("int"))
    y = F.col(label).cast("double")
    per = data.groupBy(F.col(col).alias("_v"), F.col("fold").alias("_f")).agg(F.sum(y).alias("_s"),
                                                                              F.count(y).alias("_n"))
    w = Window.partitionBy("_v")
    per = per.select("_v", "_f", F.try_divide(F.sum("_s").over(w) - F.col("_s"),
                                              F.sum("_n").over(w) - F.col("_n")).alias("_r"))
    out = data.join(per, F.col(col).eqNullSafe(F.col("_v")) & (F.col("fold") == F.col("_f")), "left")
    return out.withColumn(name, F.coalesce(F.col("_r"), F.lit(default))).drop("_v", "_f", "_r")


def remap_classes(df: DataFrame, label: str, catalog: DataFrame, ignored: Sequence = (), name: str = "class") -> DataFrame:
    """Dense class ids from a catalog of (value, class) rows, dropping ignored values."""
    kept = df.where(~F.col(label).isin(*ignored)) if ignored else df
    return kept.join(catalog.withColumnRenamed(catalog.columns[0], label).withColumnRenamed(catalog.columns[1], name),
                     label)


def standard_scale(train: DataFrame, apply: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """(x - mean) / population deviation with statistics fitted on ``train``; constant gives 0."""
    stats = train.agg(*[e for c in cols for e in (F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s"))]).first()
    exprs = []
    for c in cols:
        m, s = stats[f"{c}__m"], stats[f"{c}__s"]
        exprs.append(((F.col(c) - F.lit(m)) / F.lit(s) if s else F.lit(0.0)).cast("double").alias(f"{c}{suffix}"))
    return apply.select("*", *exprs)


def minmax_scale(train: DataFrame, apply: DataFrame, cols: Sequence[str], suffix: str = "_m") -> DataFrame:
    """(x - min) / (max - min) fitted on ``train``, not clipped; constant gives 0."""
    stats = train.agg(*[e for c in cols for e in (F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"))]).first()
    exprs = []
    for c in cols:
        lo, hi = stats[f"{c}__lo"], stats[f"{c}__hi"]
        ok = lo is not None and hi is not None and hi != lo
        exprs.append(((F.col(c) - F.lit(lo)) / F.lit(hi - lo) if ok else F.lit(0.0)).cast("double").alias(f"{c}{suffix}"))
    return apply.select("*", *exprs)


def decide_class(probs: Column, threshold: float | None = None) -> Column:
    """Class with the highest probability, or for two classes 1 when p1 > ``threshold``."""
    if threshold is not None:
        return (F.element_at(probs, 2) > F.lit(threshold)).cast("int")
    best = F.array_max(probs)
    return (F.array_position(probs, best) - 1).cast("int")
