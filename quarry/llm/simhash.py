"""Near-duplicate documents by SimHash fingerprints and Burkhard-Keller trees.

A fingerprint has a bit set where more than half of the document's word shingles have it set in
their hash. Two fingerprints link when they differ in at most ``max_bits`` bits.

Finding the links: the 64 bits are cut into ``max_bits + 2`` blocks, so two linked fingerprints agree
on at least two whole blocks. Each pair of blocks and their value names a shard; a fingerprint
goes to one shard per pair. Inside a shard a Burkhard-Keller tree, whose children are keyed by
their distance to the parent, is searched for every member, following only the edges that the
triangle inequality allows. A shard returns a spanning set of links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import components, read, stored, whole_groups
from quarry.session import ship_package

_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit fingerprint of one text; 0 without words. Letters A-Z are lower-cased, words are
    runs without ASCII white space, and a text shorter than a shingle is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts.tolist(), ends[size - 1:].tolist())], np.uint64)
    counts = np.zeros(2048, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.bincount((part + _BYTE_OFFSETS).ravel(), minlength=2048)
    ones = (counts.reshape(8, 256) @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint is the unsigned value read as signed."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), of_text(F.col(text_col)).alias("fingerprint"))


class _Links:
    """Connected groups among the members of one shard, kept as one label per member."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def join(self, member: int, others: np.ndarray) -> None:
        labels = self.label[others]
        new = labels[labels != self.label[member]]
        if len(new):
            new = np.unique(np.append(new, self.label[member]))
            self.label[np.isin(self.label, new)] = new[0]


def _search(codes: np.ndarray, tree: np.ndarray, queries: np.ndarray, radius: int, links: _Links) -> None:
    """Build the tree over members ``tree`` level by level and send ``queries`` down its edges."""
    todo = [(tree, queries)]
    while todo:
        tree, queries = todo.pop()
        root = tree[0]
        away = np.bitwise_count(codes[queries] ^ codes[root]).astype(np.int64)
        links.join(root, queries[away <= radius])
        if len(tree) == 1:
            continue
        children = np.bitwise_count(codes[tree[1:]] ^ codes[root]).astype(np.int64)
        for distance in np.unique(children):
            follow = queries[np.abs(away - distance) <= radius]
            if len(follow):
                todo.append((tree[1:][children == distance], follow))


def _shard_links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    keys = ["blocks", "value", "tile"]
    for frame in whole_groups(batches, keys):
        k = frame[keys].to_numpy()
        bounds = np.concatenate(([0], np.flatnonzero((k[1:] != k[:-1]).any(axis=1)) + 1, [len(k)]))
        codes, nodes = frame["fingerprint"].to_numpy().view(np.uint64), frame["node"].to_numpy()
        indexed = frame["indexed"].to_numpy()
        a, b = [], []
        pairs = bounds[:-1][np.diff(bounds) == 2]
        near = pairs[np.bitwise_count(codes[pairs] ^ codes[pairs + 1]) <= radius]
        a.append(nodes[near])
        b.append(nodes[near + 1])
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start < 3:
                continue
            links, members = _Links(end - start), np.arange(end - start)
            tree = members[indexed[start:end]]
            if len(tree):
                _search(codes[start:end], tree, members, radius, links)
            linked = links.label != members
            a.append(nodes[start:end][linked])
            b.append(nodes[start:end][links.label[linked]])
        yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def near_fingerprints(nodes: DataFrame, max_bits: int = 4, tile: int = 8192) -> DataFrame:
    """Links ``(a, b)`` that connect every two distinct fingerprints within ``max_bits`` bits.

    ``nodes`` has ``fingerprint`` (distinct) and ``node``. A shard of more than ``tile`` members is cut
    into trees of about that size, and all members search each of them in tasks of their own.
    """
    n = max_bits + 2
    edges = [round(64 * i / n) for i in range(n + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    shards = F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
                       for i, m in enumerate(signed)])
    members = nodes.select("fingerprint", "node", F.explode(shards).alias("s")).select("fingerprint", "node", "s.*")
    sizes = members.groupBy("blocks", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    tiles = F.ceil(F.col("size") / F.lit(float(tile))).cast("int")
    members = members.join(sizes, ["blocks", "value"]).withColumn("tiles", tiles)
    home = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    members = members.withColumn("home", home).withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    members = members.select("blocks", "value", "tile", "fingerprint", "node", (F.col("tile") == F.col("home")).alias("indexed"))
    dealt = members.repartition("blocks", "value", "tile").sortWithinPartitions("blocks", "value", "tile")
    ship_package(nodes.sparkSession)
    return dealt.mapInPandas(lambda batches: _shard_links(batches, max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row, the component being the smallest id reachable
    over links of at most ``max_bits`` differing bits, the row's own included.

    Null and empty texts have fingerprint 0 and link like any other. Rows with equal ids count as one
    node for each text; rows without an id link to nothing and get a null component. Ids are integers.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "simhash")
    nodes = stored(prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node")), "simhash")
    # an id with several fingerprints joins the groups of all of them
    several = prints.groupBy("id").agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi")).where("lo <> hi")
    repeated = prints.join(several.select("id"), "id").join(nodes, "fingerprint").select("id", "node").where("id <> node")
    found = components(near_fingerprints(nodes, max_bits).union(repeated), "simhash")
    by_print = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    joined = prints.join(by_print, "fingerprint", "left")
    return joined.select("id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id. Rows without an id stay;
    of rows that repeat a kept id, one stays."""
    kept = near_duplicates(docs, id_col, text_col, shingle, max_bits).where("id = component_id").select("id").distinct()
    known = docs.where(F.col(id_col).isNotNull()).join(kept.withColumnRenamed("id", id_col), id_col, "left_semi")
    return known.dropDuplicates([id_col]).unionByName(docs.where(F.col(id_col).isNull())).select(docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
