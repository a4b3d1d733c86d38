"""Line deduplication against a comparison of all pairs of lines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm.line_dedup import dedupe_lines


def within_one_word(a: list[str], b: list[str]) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    if len(a) < len(b):
        a, b = b, a
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain(docs: list[tuple[int, str | None]], min_words: int = 5) -> dict[int, str | None]:
    seen: list[str] = []
    out = {}
    for i, text in sorted(docs):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split(" ")
            near = [s for s in seen if s == line or min(len(words), len(s.split(" "))) >= min_words
                    and within_one_word(words, s.split(" "))]
            if not line.strip(" ") or not near:
                kept.append(line)
            if line.strip(" "):
                seen.append(line)
        out[i] = None if text is None else "\n".join(kept)
    return out


def test_same_lines_go_as_by_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = ["red", "green", "blue", "one", "two", "three", ""]
    bases = [[rng.choice(words) for _ in range(rng.randrange(1, 12))] for _ in range(25)]

    def line() -> str:
        w = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2])):
            at = rng.randrange(len(w) + 1)
            w[at: at + rng.choice([0, 1])] = [rng.choice(words)] * rng.choice([0, 1])
        return " ".join(w)

    docs = [(i, "\n".join(line() for _ in range(rng.randrange(1, 8)))) for i in range(60)] + [(100, ""), (101, None), (102, "\n\n")]
    found = {r.doc_id: r.text for r in dedupe_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == plain(docs)


def distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("words_per_edit", [20, 5])
def test_long_lines_may_differ_in_more_words(spark, words_per_edit):
    rng = random.Random(11)
    words = [f"word{i}" * (1 + i % 3 // 2) for i in range(30)]
    bases = [[rng.choice(words[: rng.choice([2, 30])]) for _ in range(2 * words_per_edit + rng.randrange(-1, 60))] for _ in range(8)]
    lines = []
    for _ in range(120):
        line = list(rng.choice(bases))
        for _ in range(rng.randrange(2 * len(line) // words_per_edit)):
            at = rng.randrange(len(line))
            line[at: at + rng.choice([0, 1, 1])] = [rng.choice(words)] * rng.choice([0, 1, 1])
        lines.append(line)
    expected = {i for i, a in enumerate(lines) if not any(
        distance(a, b) <= max(1, min(len(a), len(b)) // words_per_edit) for b in lines[:i])}
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    kept = {r.doc_id for r in dedupe_lines(docs, words_per_edit=words_per_edit).where("lines_kept = 1").collect()}
    assert 8 < len(expected) < 110
    assert kept == expected


def test_other_columns_null_ids_repeats_and_long_lines(spark):
    long_line = " ".join(f"w{i}" for i in range(5000))
    changed = long_line.replace("w2500 ", "other ")
    rows = [("k", None, "first of all\nshared", 1), ("l", 1, f"shared\n{long_line}", 2), ("m", 2, f"{changed}\nown", 3),
            ("n", 3, "twice", 4), ("n", 3, "twice", 4)]
    docs = spark.createDataFrame(rows, "key string, doc_id long, text string, position int")
    out = dedupe_lines(docs.withColumn("lines", F.lit("other")))
    assert out.columns == [*docs.columns, "lines", "lines_kept"]
    found = [(r.key, r.text, r.lines_kept) for r in out.orderBy("position").collect()]
    assert found == [("k", "first of all\nshared", 2), ("l", long_line, 1), ("m", "own", 1), ("n", "twice", 1), ("n", "twice", 1)]
    assert dedupe_lines(docs.limit(0)).count() == 0
