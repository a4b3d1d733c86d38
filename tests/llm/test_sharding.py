"""Shards: balance, gapless places, and a map whose edits leave most slots alone."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from quarry.llm.sharding import assign_shards, document_shards, first_map, rebalanced


def test_rebalancing_evens_bytes_and_moves_little():
    rng = random.Random(8)
    size = {slot: rng.randrange(500, 1500) for slot in range(4096)}
    size[17] = 60_000
    before = first_map(40)
    after = rebalanced(before, size, 40)
    load = defaultdict(int)
    for slot, shard in enumerate(after):
        load[shard] += size[slot]
    assert max(load.values()) - min(load.values()) < 0.01 * sum(load.values()) / 40
    assert sum(a != b for a, b in zip(before, after)) < 0.15 * 4096
    grown = rebalanced(after, size, 41)
    assert sum(a != b for a, b in zip(after, grown)) < 0.15 * 4096


def test_documents_lie_in_even_shards_without_gaps(spark, data_dir):
    rows = document_shards(spark, os.path.join(data_dir, "sf0.1")).collect()
    places, load = defaultdict(list), defaultdict(int)
    for r in rows:
        places[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert len(rows) == 10_000 and set(places) == set(range(40))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(load.values()) < 1.01 * min(load.values())


def test_null_keys_repeats_and_no_rows(spark, tmp_path):
    frame = spark.createDataFrame([(None, None), (1, 5), (1, 5), (2, 7)], "shard long, bytes long")
    out = assign_shards(frame, ["shard"], "bytes", 3, slots=16, map_path=str(tmp_path / "map"))
    assert len({(r.shard, r.place) for r in out.collect()}) == 4
    versions = spark.read.parquet(str(tmp_path / "map")).groupBy("version").count().collect()
    assert {(r.version, r["count"]) for r in versions} == {(1, 16), (2, 16)}
    assert assign_shards(frame.limit(0), ["shard"], "bytes", 3).count() == 0
