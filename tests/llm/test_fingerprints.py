"""Fingerprints: the same in any company, and as alike as the texts are."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.fingerprints import _phrases, fingerprints, likeness, with_fingerprints


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 9))) for _ in range(words))


def test_texts_do_not_change_each_other():
    rng = random.Random(2)
    texts = ["a", "aa", "ab", "aaaaaaaaab", "", None, "\x00", "🙂🙂é", " ", "ab" * 500, "x" * 3000]
    texts += [prose(rng, rng.randrange(1, 60)) for _ in range(80)] + ["".join(rng.choice("ab") for _ in range(n)) for n in range(1, 90)]
    alone = {t: fingerprints([t])[0] for t in texts}
    for _ in range(5):
        rng.shuffle(texts)
        assert fingerprints(texts) == [alone[t] for t in texts]
    full = {t: f for t, f in alone.items() if t}
    assert len(set(full.values())) == len(full) and alone[None] == alone[""] == ""


def test_a_passage_is_cut_alike_wherever_it_stands():
    rng = random.Random(3)
    passage = prose(rng, 200)

    def cuts(text: str, start: int) -> list[set]:
        """Per level, the names of the phrases inside the passage, 100 characters from its ends."""
        names = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        starts, chars, out = np.array([0]), np.arange(len(names)), []
        for _ in range(4):
            names, starts, chars = _phrases(names, starts, chars)
            inside = (chars >= start + 100) & (chars < start + len(passage) - 100)
            out.append(list(zip((chars[inside] - start).tolist(), names[inside].tolist())))
        return out

    alone = cuts(passage, 0)
    assert all(len(level) > 10 for level in alone)
    for before in ("x", "some other text ", prose(rng, 50)):
        levels = cuts(before + passage + prose(rng, 9), len(before))
        for level, other in zip(alone, levels):
            assert len(set(level) & set(other)) > 0.9 * len(level)


def test_likeness_follows_the_shared_text():
    rng = random.Random(4)
    for share in (0.0, 0.3, 0.75, 0.95):
        found = []
        for _ in range(30):
            a, b = prose(rng, 300), prose(rng, 400)
            cut = int(share * len(a))
            found.append(likeness(*fingerprints([a, a[:cut] + b[: len(a) - cut]])))
        assert abs(sum(found) / 30 - share) < 0.06
        assert max(abs(f - share) for f in found) < 0.25
    assert likeness("", "") == 1 and likeness("", fingerprints(["a"])[0]) == 0


def test_columns(spark):
    docs = spark.createDataFrame([(1, "same", "x"), (1, "same", "y"), (None, None, None), (2, "", "z")], "doc_id long, text string, fingerprint string")
    out = with_fingerprints(docs)
    assert out.columns == docs.columns
    assert [r.fingerprint for r in out.orderBy(F.col("doc_id").desc_nulls_last()).collect()] == ["", *fingerprints(["same"] * 2), ""]
    assert with_fingerprints(docs.limit(0)).count() == 0
