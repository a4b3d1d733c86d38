"""Output shards of near equal size through fixed virtual slots.

Records hash into thousands of slots that never change. The bytes of each slot are summed, and a small
table says which shard holds which slot. Rebalancing edits that table: it moves slots from shards above
the mean to shards below it and stores the result as the next version, so most records stay put.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read, stored
from quarry.session import run_folder

SLOTS = 4096


def slot_of(*columns: Column | str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from the hash of its columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def first_map(shards: int, slots: int = SLOTS) -> list[int]:
    """The first version of the map: slots dealt to the shards in turn."""
    return [slot % shards for slot in range(slots)]


def rebalanced(shard_of: list[int], slot_bytes: dict[int, int], shards: int) -> list[int]:
    """An edited copy of the map with near equal bytes in each of ``shards`` shards.

    Each shard above the mean gives up slots, smallest first, until it is not; these go, largest first,
    to the emptiest shard in turn. Small slots level the shards finely and leave the large ones in place.
    """
    new, load, own = list(shard_of), [0] * shards, [[] for _ in range(shards)]
    for slot, shard in enumerate(new):
        load[shard] += slot_bytes.get(slot, 0)
        own[shard].append(slot)
    mean, loose = sum(load) / shards, []
    for shard in range(shards):
        for slot in sorted(own[shard], key=lambda s: (slot_bytes.get(s, 0), s)):
            if load[shard] <= mean:
                break
            if slot_bytes.get(slot, 0):
                load[shard] -= slot_bytes[slot]
                loose.append(slot)
    emptiest = [(load[shard], shard) for shard in range(shards)]
    heapq.heapify(emptiest)
    for slot in sorted(loose, key=lambda s: (-slot_bytes[s], s)):
        size, shard = heapq.heappop(emptiest)
        new[slot] = shard
        heapq.heappush(emptiest, (size + slot_bytes[slot], shard))
    return new


def assign_shards(rows: DataFrame, key: list[str], size: str, shards: int, slots: int = SLOTS,
                  map_path: str | None = None) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``place``, the row's number within its shard, without gaps, in place of any
    columns of these names.

    ``key`` columns choose the slot, null or not, so rows that repeat them share one. The versions of
    the map are written to ``map_path`` (version, slot, shard), or else to the session's shared folder.
    ``rows`` must give the same rows when read twice.
    """
    spark = rows.sparkSession
    columns = rows.columns
    slotted = rows.withColumn("_slot", slot_of(*key, slots=slots))
    totals = slotted.groupBy("_slot").agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("n"))
    totals = [tuple(r) for r in totals.collect()]  # one row per slot at most
    first = first_map(shards, slots)
    second = rebalanced(first, {slot: size or 0 for slot, size, _ in totals}, shards)
    versions = [(v, slot, shard) for v, shard_of in enumerate((first, second), 1) for slot, shard in enumerate(shard_of)]
    path = map_path or run_folder(spark, "slot_map")
    spark.createDataFrame(versions, "version int, slot int, shard int").coalesce(1).write.parquet(path)

    # a shard's rows are numbered slot after slot, so no task handles more than a slot
    counts, start, begins = {slot: n for slot, _, n in totals}, [0] * shards, []
    for slot, shard in enumerate(second):
        begins.append((slot, shard, start[shard]))
        start[shard] += counts.get(slot, 0)
    begins = spark.createDataFrame(begins, "_slot int, _shard int, _begin long")
    in_slot = F.row_number().over(Window.partitionBy("_slot").orderBy(*columns)) - 1
    placed = slotted.withColumn("_in_slot", in_slot).join(F.broadcast(begins), "_slot")
    kept = [c for c in columns if c not in ("shard", "place")]
    return placed.select(*kept, F.col("_shard").alias("shard"), (F.col("_begin") + F.col("_in_slot")).alias("place"))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Every document's output shard, with near equal bytes in each."""
    text = F.col("text")
    rows = read(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    placed = assign_shards(stored(rows, "record_sizes"), ["doc_id", "text_crc32"], "size", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))
