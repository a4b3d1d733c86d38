"""Neighbour features inside ordered groups.

Each row gets its zero-based position in its group (see :mod:`quarry.operators.ordering`), and a
neighbour ``k`` places away is the row of the group at position + k. A group is cut into blocks of
positions, and the rows near a block's ends are also given to the block beside it. So every row finds
its neighbours in its own block, and a hot group spreads over many tasks instead of one window task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MISSING = -9999
BLOCK = 4096  # positions of a group that one window holds

# What an aggregate gives over the neighbours from one offset to another.
Nearby = Callable[[Column, int, int], Column]


def with_neighbors(positioned: DataFrame, group: str, reach: int, columns: Callable[[Nearby], Sequence[Column]],
                   position: str = "position") -> DataFrame:
    """``positioned`` with ``columns``, which are made of aggregates over the rows up to ``reach`` places away."""
    at = F.col(position).cast("long")
    blocks = F.array_distinct(F.array(*[F.floor((at + o) / BLOCK) for o in (0, -reach, reach)]))
    copies = positioned.withColumn("_at", at).withColumn("_block", F.explode(blocks))
    window = Window.partitionBy(group, "_block").orderBy("_at")

    def nearby(aggregate: Column, first: int, last: int) -> Column:
        # rows without a group have no neighbours
        return F.when(F.col(group).isNotNull(), aggregate.over(window.rangeBetween(first, last)))

    return copies.select("*", *columns(nearby)).where(F.col("_block") == F.floor(F.col("_at") / BLOCK)).drop("_at", "_block")


def label_columns(nearby: Nearby, label: str, k: int) -> dict[int, Column]:
    """By offset, the label of each of the ``k`` previous and next rows: -1 if unlabelled, -9999 for no row."""
    known = F.max(F.coalesce(F.col(label), F.lit(-1)))
    return {o: F.coalesce(nearby(known, o, o), F.lit(MISSING)).cast("int") for o in range(-k, k + 1) if o != 0}


def label_stat_columns(nearby: Nearby, label: str, sizes: Sequence[int]) -> dict[tuple[str, int], tuple[Column, Column, Column]]:
    """By direction and size, count, sum and mean of the known labels among that many previous or next rows."""
    out = {}
    for direction in ("prev", "next"):
        for k in sizes:
            ends = (-k, -1) if direction == "prev" else (1, k)
            n = F.coalesce(nearby(F.count(label), *ends), F.lit(0))
            total = F.coalesce(nearby(F.sum(label), *ends), F.lit(0))
            mean = F.when(n == 0, F.lit(float(MISSING))).otherwise(total / n)
            out[direction, k] = n.cast("int"), total.cast("int"), mean.cast("double")
    return out


def neighbor_labels(positioned: DataFrame, key: str, group: str, label: str, k: int = 10,
                    position: str = "position") -> DataFrame:
    """Labels of the ``k`` previous and next rows: -1 for an unlabelled neighbour, -9999 for none.

    Returns one row per (key, offset) for every offset in -k..-1 and 1..k.
    """
    def entries(nearby: Nearby) -> list[Column]:
        return [F.array(*[F.struct(F.lit(o).alias("offset"), value.alias("label"))
                          for o, value in label_columns(nearby, label, k).items()]).alias("_labels")]

    wide = with_neighbors(positioned.select(key, group, position, label), group, k, entries, position)
    return wide.select(key, F.inline("_labels"))


def neighbor_label_stats(positioned: DataFrame, key: str, group: str, label: str,
                         sizes: Sequence[int] = tuple(range(3, 11)), position: str = "position") -> DataFrame:
    """Count, sum and mean of known labels among the previous and next ``k`` rows, itself excluded.

    Unlabelled neighbours use up a slot; with no known label the mean is -9999. One row per
    (key, direction, k).
    """
    def entries(nearby: Nearby) -> list[Column]:
        return [F.array(*[F.struct(F.lit(d).alias("direction"), F.lit(k).alias("k"), n.alias("n_known"), total.alias("label_sum"),
                                   mean.alias("label_mean"))
                          for (d, k), (n, total, mean) in label_stat_columns(nearby, label, sizes).items()]).alias("_stats")]

    wide = with_neighbors(positioned.select(key, group, position, label), group, max(sizes), entries, position)
    return wide.select(key, F.inline("_stats"))


def neighbor_diffs(positioned: DataFrame, key: str, group: str, values: Sequence[str], shift: int = 1,
                   position: str = "position") -> DataFrame:
    """For each value: current minus the row ``shift`` places before (``diff_prev_*``) and minus the
    row ``shift`` places after (``diff_next_*``); -9999 at a group edge."""
    def differences(nearby: Nearby) -> list[Column]:
        return [F.coalesce(F.col(v) - nearby(F.max(v), o, o), F.lit(MISSING)).alias(f"diff_{way}_{v}")
                for v in values for way, o in (("prev", -shift), ("next", shift))]

    wide = with_neighbors(positioned.select(key, group, position, *values), group, shift, differences, position)
    return wide.drop(group, position)
