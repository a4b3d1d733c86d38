"""Benchmark overlaps against a search of every window."""

from __future__ import annotations

import random

from quarry.llm.decontamination import REPLACED, WINDOW, SeedIndex, benchmark_overlaps


def test_every_overlap_with_two_replaced_words_is_hit():
    rng = random.Random(1)
    item = [f"b{i}" for i in range(WINDOW)]
    for a in range(WINDOW):
        for b in range(a, WINDOW):
            copy = [("x" if i in (a, b) else w) for i, w in enumerate(item)]
            text = " ".join(["before"] * rng.randrange(5) + copy + ["after"] * rng.randrange(5))
            found = SeedIndex([(9, " ".join(item))]).overlaps(text)
            assert [f[0] for f in found] == [9], (a, b)
            assert found[0][3] == WINDOW - len({a, b})


def test_same_documents_as_by_comparing_all_windows(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(40)]
    items = [(i, [rng.choice(vocabulary) for _ in range(rng.randrange(8, 40))]) for i in range(8)]
    docs = []
    for i in range(120):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(0, 60))]
        if rng.random() < 0.6:
            part = list(rng.choice(items)[1])
            start = rng.randrange(0, max(1, len(part) - WINDOW))
            part = part[start: start + rng.randrange(WINDOW - 2, 25)]
            for _ in range(rng.randrange(0, 5)):
                part[rng.randrange(len(part))] = "changed"
            words[len(words) // 2: len(words) // 2] = part
        docs.append((i, words))

    def overlap(doc: list[str], item: list[str]) -> bool:
        size = min(WINDOW, len(item))
        allowed = REPLACED if size == WINDOW else 0
        return any(sum(x != y for x, y in zip(doc[a: a + size], item[b: b + size])) <= allowed
                   for a in range(len(doc) - size + 1) for b in range(len(item) - size + 1))

    expected = {(d, i) for d, words in docs for i, item in items if overlap(words, item)}
    frame = spark.createDataFrame([(d, " ".join(w).title()) for d, w in docs] + [(500, None), (501, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(i, ", ".join(w)) for i, w in items] + [(90, None), (91, "w1 w2")], "item_id long, text string")
    assert {(r.id, r.item) for r in benchmark_overlaps(frame, bench).collect()} == expected
    assert len(expected) > 20
    assert benchmark_overlaps(frame, bench.limit(0)).count() == 0


def test_the_longest_stretch_is_reported():
    rng = random.Random(6)
    item = [f"b{i}" for i in range(60)]
    for case in range(200):
        # parts of the text in their places, with other words between
        copy = [f"x{i}" for i in range(60)]
        for _ in range(1 if case % 3 == 0 else 3):
            a = rng.randrange(45)
            b = a + rng.randrange(10, 30)
            copy[a:b] = item[a:b]
        copy = copy[:60]
        same = [x == y for x, y in zip(copy, item)]
        covered = [any(sum(same[w: w + WINDOW]) >= WINDOW - REPLACED for w in range(max(0, i - WINDOW + 1), min(i, 60 - WINDOW) + 1)) for i in range(60)]
        stretches, start = [], None
        for i, c in enumerate([*covered, False]):
            if c and start is None:
                start = i
            elif not c and start is not None:
                stretches.append((start - i, start))
                start = None
        found = SeedIndex([(9, " ".join(item))]).overlaps(" ".join(["y"] * 5 + copy))
        if not stretches:
            assert not found
            continue
        size, start = min(stretches)
        assert found == [(9, 5 + start, -size, sum(same[start: start - size]))]


def test_documents_without_an_id_go_only_if_they_hold_a_passage(spark, scratch):
    from corpus_pipeline import clean_of_benchmarks

    passage = " ".join(f"word{i}" for i in range(30))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"Before. {passage} After."), (None, "Nothing of it."), (3, passage), (4, "Nor here.")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.text for r in clean_of_benchmarks(spark, docs, scratch).collect()} == {"Nothing of it.", "Nor here."}
