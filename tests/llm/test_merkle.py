"""The manifest against trees built one node at a time."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm.merkle import folded_root, read_proofs, row_digest, write_manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over ``nodes``, and for each the joined siblings on its way up."""
    proofs, at = ["" for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 16 * 16
            proofs[i] += "".join(nodes[run:place] + nodes[place + 1: run + 16])
            at[i] = place // 16
        nodes = [sha("".join(nodes[i: i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def plain(rows: list[tuple]) -> dict[tuple, tuple[str, str, str]]:
    """``(subroot, root, joined siblings)`` by (source, id)."""
    trees = {}
    for source, i, text in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1])):
        fields = (source, i, text)
        leaf = sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))
        trees.setdefault(source, []).append((i, leaf))
    built = {s: climb([leaf for _, leaf in leaves]) for s, leaves in trees.items()}
    root, above = climb([b[0] for b in built.values()])
    return {(s, i): (built[s][0], root, own + up) for (s, leaves), up in zip(trees.items(), above)
            for (i, _), own in zip(leaves, built[s][1])}


@pytest.mark.parametrize("sizes", [[1], [17], [3, 1, 16, 256, 257], [4097, 1, 40] + [2] * 18])
def test_roots_and_proofs_equal_plain_trees(spark, tmp_path, sizes):
    names = [None, "", "é", "z", "a"] + [f"host{i}" for i in range(40)]
    rows = [(names[s], i * 7 - 300, None if i % 11 == 0 else f"text {i} é") for s, n in enumerate(sizes) for i in range(n)]
    frame = spark.createDataFrame(rows, "source string, doc_id long, text string").repartition(5)
    leaves = frame.select("source", "doc_id", row_digest("source", "doc_id", "text").alias("digest"), F.lit(1).alias("proof"))
    write_manifest(leaves, f"{tmp_path}/m")
    found = read_proofs(spark, f"{tmp_path}/m").select(
        "row.*", "subroot", "root", F.array_join(F.transform("proof", lambda p: F.concat(p["before"], p["after"])), "").alias("joined"),
        folded_root(F.col("digest"), F.col("proof")).alias("folded"), folded_root(F.sha2("digest", 256), F.col("proof")).alias("changed"))
    found = found.collect()
    assert {(r.source, r.doc_id): (r.subroot, r.root, r.joined) for r in found} == plain(rows)
    assert len(found) == len(rows) and all(r.folded == r.root != r.changed for r in found)


def test_null_and_repeated_ids_and_no_rows(spark, tmp_path):
    rows = spark.createDataFrame([("a", None), ("a", 1), ("a", 1), (None, 1)], "source string, doc_id long")
    leaves = rows.withColumn("digest", row_digest("source", "doc_id"))
    write_manifest(leaves, f"{tmp_path}/m")
    found = read_proofs(spark, f"{tmp_path}/m")
    assert found.where(folded_root(F.col("digest"), F.col("proof")) == F.col("root")).count() == 4
    write_manifest(leaves.limit(0), f"{tmp_path}/none")
    assert read_proofs(spark, f"{tmp_path}/none").count() == 0
