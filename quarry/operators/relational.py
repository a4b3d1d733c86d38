"""General table operators: projections, filters, joins, grouped statistics, pivots, ordering and
set operations, each one Spark plan with no driver-side loop over rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import ordered_position


def select_features(df: DataFrame, keep: Sequence[str] = (), prefixes: Sequence[str] = (), drop: Sequence[str] = (),
                    rename: dict[str, str] | None = None) -> DataFrame:
    """Columns named in ``keep`` or starting with a prefix, minus ``drop``, renamed in one select."""
    rename = rename or {}
    chosen = [c for c in df.columns if (c in keep or any(c.startswith(p) for p in prefixes)) and c not in drop]
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in chosen])


def filter_rows(df: DataFrame, predicate: Column | None = None, exclude: tuple[str, Sequence] | None = None) -> DataFrame:
    """Rows meeting ``predicate`` and whose key is not in a deny-list (NULL keys are kept)."""
    out = df if predicate is None else df.where(predicate)
    if exclude:
        col, values = exclude
        out = out.where(~F.coalesce(F.col(col).isin(*values), F.lit(False)))
    return out


def period_slice(df: DataFrame, period: str, start, end=None) -> DataFrame:
    """One period, or a range closed at both ends (equal bounds give one period)."""
    if end is None:
        return df.where(F.col(period) == F.lit(start))
    return df.where(F.col(period).between(F.lit(start), F.lit(end)))


def fill_missing(df: DataFrame, defaults: dict[str, object] | None = None,
                 sentinels: dict[str, object] | None = None) -> DataFrame:
    """Per-column fill of NULL (and NaN for floating columns), and sentinels turned back into NULL."""
    defaults, sentinels = defaults or {}, sentinels or {}
    types = dict(df.dtypes)
    cols = []
    for c in df.columns:
        e = F.col(c)
        if c in sentinels:
            e = F.when(e != F.lit(sentinels[c]), e)
        if c in defaults:
            if types[c] in ("double", "float"):
                e = F.nanvl(e, F.lit(None))
            e = F.coalesce(e, F.lit(defaults[c]))
        cols.append(e.alias(c))
    return df.select(*cols)


def threshold_labels(df: DataFrame, label: str, cuts: Sequence[int]) -> DataFrame:
    """Binary targets ``label > cut`` for each cut."""
    return df.select("*", *[(F.col(label) > F.lit(c)).cast("int").alias(f"{label}_gt_{c}") for c in cuts])


def interaction_features(df: DataFrame, specs: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Generated columns in one select: ``diff`` (left fold a-b-c), ``sum``, ``product``,
    ``ratio`` (a / b, NULL on zero) and ``square_product``; lists repeating a column are skipped."""
    exprs = []
    for kind, cols in specs:
        if len(set(cols)) != len(cols):
            continue
        xs = [F.col(c).cast("double") for c in cols]
        if kind == "diff":
            e = xs[0]
            for x in xs[1:]:
                e = e - x
        elif kind == "sum":
            e = sum(xs[1:], xs[0])
        elif kind == "product":
            e = xs[0]
            for x in xs[1:]:
                e = e * x
        elif kind == "ratio":
            e = F.try_divide(xs[0], xs[1])
        elif kind == "square_product":
            e = xs[0] * xs[0]
            for x in xs[1:]:
                e = e * x * x
        else:
            raise ValueError(f"unknown interaction {kind}")
        exprs.append(e.alias(f"{kind}__{'__'.join(cols)}"))
    return df.select("*", *exprs)


def enrich_inner(fact: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner equi-join to a dimension; Spark picks broadcast or sort-merge by size."""
    return fact.join(dim, list(on), "inner")


def assemble_features(base: DataFrame, blocks: Sequence[tuple[DataFrame, Sequence[str], object]]) -> DataFrame:
    """Left-join feature blocks ``(block, keys, fill)`` onto ``base``, filling each block's
    columns where the base row has no match."""
    out = base
    for block, keys, fill in blocks:
        cols = [c for c in block.columns if c not in keys]
        out = out.join(block, list(keys), "left")
        if fill is not None:
            out = out.select(*[F.coalesce(F.col(c), F.lit(fill)).alias(c) if c in cols else F.col(c)
                               for c in out.columns])
    return out


def complete_catalog(scores: DataFrame, catalog: DataFrame, on: str, score: str = "score") -> DataFrame:
    """Every catalog entry with its score, 0 when it has none (right join)."""
    out = scores.join(catalog, on, "right")
    return out.withColumn(score, F.coalesce(F.col(score), F.lit(0)))


def split_by_frequency(df: DataFrame, col: str, min_freq: int = 20) -> tuple[DataFrame, DataFrame]:
    """Rows of frequent values (row count above ``min_freq``) and of rare ones, via semi and anti
    joins against the count table."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > min_freq).select(col)
    return df.join(counts, col, "left_semi"), df.join(counts, col, "left_anti")


def period_lag_join(df: DataFrame, entity: str, index: str, cols: Sequence[str], lags: Sequence[int],
                    fill=0) -> DataFrame:
    """Values from exactly ``n`` periods earlier, ``fill`` when absent: a left equi-join on
    (entity, index - n) per lag, never bridging a gap."""
    out = df
    for n in lags:
        prev = df.select(entity, (F.col(index) + F.lit(n)).alias(index),
                         *[F.col(c).alias(f"{c}_lag{n}") for c in cols])
        out = out.join(prev, [entity, index], "left")
        out = out.select(*[F.coalesce(F.col(c), F.lit(fill)).alias(c) if c.endswith(f"_lag{n}") else F.col(c)
                           for c in out.columns])
    return out


def group_median(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Exact median per key (an even count averages the middle pair)."""
    return df.groupBy(*keys).agg(*[F.median(c).alias(f"{c}_median") for c in cols])


def group_mode(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Most common non-NULL value per key, the smallest on ties."""
    return df.groupBy(*keys).agg(F.mode(col, True).alias(f"{col}_mode"))


def group_distinct(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.count_distinct(c).alias(f"{c}_distinct") for c in cols])


def value_at_extreme(df: DataFrame, key: str, item: str, weight: str) -> DataFrame:
    """Per key: item and weight at the lowest and highest item, and at the rarest and commonest
    item by global row count (ties to the lowest item, then weight)."""
    counts = df.groupBy(item).agg(F.count(F.lit(1)).alias("_freq"))
    j = df.join(counts, item)
    return j.groupBy(key).agg(
        F.min(F.struct(item, weight)).alias("lowest"), F.max(F.struct(F.col(item), (-F.col(weight)).alias("_w"))).alias("_high"),
        F.min_by(F.struct(item, weight), F.struct("_freq", item, weight)).alias("rarest"),
        F.min_by(F.struct(item, weight), F.struct(-F.col("_freq"), item, weight)).alias("commonest")).select(
        key, "lowest", F.struct(F.col(f"_high.{item}").alias(item), (-F.col("_high._w")).alias(weight)).alias("highest"),
        "rarest", "commonest")


def context_profile(entity: DataFrame, child: DataFrame, key: str, group: str, item: str) -> DataFrame:
    """Two-hop context: per group, child rows and distinct items across its entities; per item,
    the number of groups it occurs in; rolled back to each entity."""
    located = child.join(entity.select(key, group), key)
    per_group = located.groupBy(group).agg(F.count(F.lit(1)).alias("group_rows"),
                                           F.count_distinct(item).alias("group_items"))
    spread = located.groupBy(item).agg(F.count_distinct(group).alias("item_groups"))
    own = located.select(key, item).distinct().join(spread, item).groupBy(key).agg(
        F.avg("item_groups").alias("item_groups_mean"))
    return entity.select(key, group).join(per_group, group, "left").join(own, key, "left")


def pivot_weighted(child: DataFrame, key: str, item: str, weight: str, vocab: Sequence) -> DataFrame:
    """Summed weight per vocabulary item, one column each, 0 when absent."""
    wide = child.groupBy(key).pivot(item, list(vocab)).agg(F.sum(weight))
    return wide.fillna(0, [str(v) for v in vocab])


def pivot_frequent(child: DataFrame, key: str, item: str, value: str | None = None, min_freq: int = 20) -> DataFrame:
    """Columns for frequent items (fitted vocabulary) plus a flag for having any rare item, in one
    aggregate."""
    vocab = sorted(r[0] for r in child.groupBy(item).agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > min_freq).select(item).collect())
    it = F.col(item)
    v = F.col(value) if value else F.lit(1)
    aggs = [F.coalesce(F.sum(F.when(it == F.lit(x), v)), F.lit(0)).alias(str(x)) for x in vocab]
    rare = ~it.isin(*vocab) if vocab else F.lit(True)
    aggs.append(F.max(rare.cast("int")).alias("has_rare"))
    return child.groupBy(key).agg(*aggs)


def group_item_presence(entity: DataFrame, child: DataFrame, key: str, group: str, item: str) -> DataFrame:
    """Per entity and item occurring anywhere in the entity's group: group rows with the item and
    whether the entity itself has it."""
    located = child.join(entity.select(key, group), key)
    per_group = located.groupBy(group, item).agg(F.count(F.lit(1)).alias("group_rows"))
    own = located.select(key, item).distinct().withColumn("own", F.lit(1))
    return entity.select(key, group).join(per_group, group).join(own, [key, item], "left").fillna(0, ["own"])


def value_histogram(df: DataFrame, col: str) -> DataFrame:
    """Counts for every integer from the minimum to the maximum, zeros included."""
    counts = df.groupBy(F.col(col).cast("long").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    bounds = df.agg(F.min(col).cast("long").alias("lo"), F.max(col).cast("long").alias("hi"))
    grid = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("value"))
    return grid.join(counts, "value", "left").fillna(0, ["count"])


def label_distribution(df: DataFrame, col: str, label: str, normalize: bool = True) -> DataFrame:
    counts = df.groupBy(col, label).agg(F.count(F.lit(1)).alias("count"))
    if not normalize:
        return counts
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy(col)))


def collect_labels(base: DataFrame, events: DataFrame, keys: Sequence[str], item: str) -> DataFrame:
    """Sorted list of each base row's items; NULL when it has none."""
    lists = events.groupBy(*keys).agg(F.sort_array(F.collect_list(item)).alias(f"{item}_list"))
    return base.join(lists, list(keys), "left")


def global_order(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Zero-based position of each key's first appearance in ``order`` and position / n."""
    firsts = df.groupBy(key).agg(F.min(F.struct(*order)).alias("_f")).select(key, *[F.col(f"_f.{c}").alias(c)
                                                                                   for c in order])
    pos = ordered_position(firsts, [*order, key], size_name="_n")
    return pos.select(key, "position", (F.col("position") / F.col("_n")).alias("position_frac"))


def group_rank(df: DataFrame, group: str, order: Sequence[str], key: str) -> DataFrame:
    """Ascending and descending rank within the group, group size, and rank / size."""
    pos = ordered_position(df, [*order, key], by=[group], size_name="group_size")
    rank = F.col("position") + 1
    return pos.select("*", rank.alias("rank_asc"), (F.col("group_size") + 1 - rank).alias("rank_desc"),
                      (rank / F.col("group_size")).alias("rank_frac")).drop("position")


def first_n_items(child: DataFrame, key: str, order: Sequence[str], col: str, n: int, missing=-1) -> DataFrame:
    """Each key's first ``n`` values of ``col`` in ``order`` as positional columns."""
    firsts = child.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*order, col))).alias("_l"))
    return firsts.select(key, *[F.coalesce(F.try_element_at(F.col("_l"), F.lit(i + 1))[col], F.lit(missing))
                                .alias(f"{col}_{i + 1}") for i in range(n)])


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort by (column, ascending) pairs with missing values last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in keys])


def top_k(df: DataFrame, score: str, k: int) -> DataFrame:
    return df.orderBy(F.col(score).desc_nulls_last()).limit(k)


def top_k_per_group(df: DataFrame, group: str, score: str, k: int, tie: str | None = None) -> DataFrame:
    """Best ``k`` rows per group (planned as a window group limit)."""
    order = [F.col(score).desc_nulls_last()] + ([F.col(tie)] if tie else [])
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def dedupe_ordered(df: DataFrame, keys: Sequence[str], order: str, keep: str = "first") -> DataFrame:
    """The first or last row per key by ``order`` (not an arbitrary one)."""
    others = [c for c in df.columns if c not in keys]
    pick = F.min_by if keep == "first" else F.max_by
    out = df.groupBy(*keys).agg(pick(F.struct(*others), F.col(order)).alias("_r"))
    return out.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def stack_tables(parts: Sequence[tuple[DataFrame, str]], tag: str = "part") -> DataFrame:
    """Union by column name with a tag column; missing columns are NULL."""
    out = None
    for df, name in parts:
        d = df.withColumn(tag, F.lit(name))
        out = d if out is None else out.unionByName(d, allowMissingColumns=True)
    return out


def cohort_sets(before: DataFrame, after: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Retained keys (in both) and new keys (only after)."""
    b, a = before.select(key).distinct(), after.select(key).distinct()
    return a.intersect(b), a.subtract(b)


def value_domain(tables: Sequence[DataFrame], col: str) -> DataFrame:
    out = tables[0].select(col)
    for t in tables[1:]:
        out = out.union(t.select(col))
    return out.distinct()
