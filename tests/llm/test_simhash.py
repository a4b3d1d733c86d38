"""SimHash near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from quarry.llm.common import components
from quarry.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_fingerprints


def plain_fingerprint(text: str, size: int = 4) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i: i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n ", "One", "a b c", "A b\tc  d e É Ü x f g h", "x " * 300, "αβγ δ ε ζ η θ"])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert fingerprint(text) == plain_fingerprint(text)


def brute_components(codes: dict[int, int], radius: int) -> dict[int, int]:
    label = {i: i for i in codes}
    for i in sorted(codes):
        for j in sorted(codes):
            if i < j and (codes[i] ^ codes[j]).bit_count() <= radius and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


@pytest.mark.parametrize("tile", [8192, 7])
def test_links_connect_what_all_pairs_connect(spark, tile):
    rng = random.Random(3)
    codes = {}
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 5])):
            for bit in rng.sample(range(64), rng.randrange(0, 7)):
                base ^= 1 << bit
            codes[len(codes)] = base
    centre = rng.getrandbits(64)
    for bit in range(40):  # a dense group, which fills its shards
        codes[len(codes)] = centre ^ (1 << bit)
    rows = [(int(np.uint64(c).astype(np.int64)), i) for i, c in codes.items()]
    nodes = spark.createDataFrame(rows, "fingerprint long, node long").dropDuplicates(["fingerprint"])
    found = {r.node: r.component for r in components(near_fingerprints(nodes, 4, tile)).collect()}
    expected = brute_components({r.node: codes[r.node] for r in nodes.collect()}, 4)
    assert {i: found.get(i, i) for i in expected} == expected


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 200 + i) for i in range(50)] + [(7, 7), (300, 299), (299, 300)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(found[i] == 1 for i in range(1, 61))
    assert all(found[200 + i] == 100 for i in range(50))
    assert found[300] == found[299] == 299


def test_rows_without_text_or_id_and_repeated_rows(spark):
    long_text = " ".join(f"word{i}" for i in range(300))
    rows = [(1, long_text, "a"), (2, long_text + " more", "b"), (3, None, "c"), (4, "", "d"), (4, "", "d"), (5, "quite another", None),
            (None, long_text, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = {(r.id, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (None, None)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 5]
    assert near_duplicates(docs.limit(0)).count() == 0
