"""Keyword spotting against a direct re-statement of its rules over every box pair."""

from __future__ import annotations

import math

from quarry.plans import boxes as jobs


def _share(letters, letter):
    return sum(1 for g in letters if g == letter) / len(letters) if letters else None


def brute_force(rows, keywords):
    found = {}
    for kw in [jobs.fold_text(k) for k in keywords]:
        for a in rows:
            h = a["y2"] - a["y1"]
            if not (20 <= h <= 200) or not a["letters"]:
                continue
            offset = next((i for i, ch in enumerate(kw) if (_share(a["letters"], ch) or 0) >= 0.4), None)
            if offset is None:
                continue
            w = a["x2"] - a["x1"]
            wx1 = math.trunc(a["x1"] - offset * 1.4 * w)
            wx2 = max(wx1 + math.trunc(6 * w), a["x2"])
            cly = (a["y1"] + a["y2"]) // 2
            members = [b for b in rows if b["image_id"] == a["image_id"] and b["y1"] < cly < b["y2"] and (
                (b["x1"] >= wx1 and b["x2"] <= wx2) or (b["x1"] < wx1 < b["x2"] < wx2)
                or (wx1 < b["x1"] < wx2 < b["x2"]))]
            members.sort(key=lambda b: (b["x1"], b["box_id"]))
            if len(members) < 2:
                continue
            ex1, ey1 = min(b["x1"] for b in members), min(b["y1"] for b in members)
            ex2, ey2 = max(b["x2"] for b in members), max(b["y2"] for b in members)
            ratio = (ex2 - ex1) / (ey2 - ey1)
            if ey2 - ey1 > 200 or ratio > 7 or ratio < 2.5:
                continue
            score = 0
            for i in range(min(len(members), len(kw))):
                s = _share(members[i]["letters"], kw[i])
                if s is not None:
                    score += 1 if s > 0.5 else (-1 if s < 0.35 else 0)
            if len(members) - len(kw) >= 2 or len(members) - len(kw) < 0:
                score -= 2
            if score >= 0:
                key = (kw, a["image_id"], tuple(b["box_id"] for b in members))
                found[key] = (ex1, ey1, ex2, ey2, score)
    return found


def _page():
    # Made-up page: the word TOTAL with imperfect guesses, a second line of other letters, specks,
    # a page frame and an inner contour.
    rows = []
    box_id = 0

    def add(x1, y1, x2, y2, guesses, parent=None, image=1):
        nonlocal box_id
        box_id += 1
        rows.append((image, box_id, parent, x1, y1, x2, y2, guesses))

    for i, g in enumerate([["T", "T", "I"], ["0", "O", "D"], ["T", "7", "T"], ["A", "4", "A"], ["L", "l", "1"]]):
        add(100 + 40 * i, 100, 130 + 40 * i, 140, g)
    for i, g in enumerate([["X", "K"], ["T"], ["O", "Q"], ["B"], ["2", "Z"], ["N"]]):
        add(90 + 38 * i, 300, 120 + 38 * i, 338, g)
    add(50, 50, 55, 55, [])
    add(0, 0, 1000, 1400, [])
    add(105, 105, 110, 110, [], parent=1)
    for i, g in enumerate([["t"], ["o"], ["t"], ["a"], ["l"]]):
        add(100 + 35 * i, 500, 128 + 35 * i, 530, g, image=2)
    return rows


def test_keyword_runs_match_brute_force(spark):
    schema = jobs.read_table.__globals__["SCHEMAS"]["char_boxes"]
    df = spark.createDataFrame(_page(), schema)
    prepared = jobs.prepared_boxes(df)
    rows = [r.asDict() for r in prepared.collect()]
    expected = brute_force(rows, jobs.KEYWORDS)
    got = {(r["keyword"], r["image_id"], tuple(r["box_ids"])): (r["x1"], r["y1"], r["x2"], r["y2"], r["score"])
           for r in jobs.keyword_runs(prepared).collect()}
    assert expected, "the made-up page should contain a keyword run"
    assert got == expected


def test_keyword_runs_on_tables(spark, data_dir):
    boxes = jobs.read_table(spark, f"{data_dir}/sf0.01", "char_boxes")
    prepared = jobs.prepared_boxes(boxes)
    rows = [r.asDict() for r in prepared.collect()]
    expected = brute_force(rows, jobs.KEYWORDS)
    got = {(r["keyword"], r["image_id"], tuple(r["box_ids"])): (r["x1"], r["y1"], r["x2"], r["y2"], r["score"])
           for r in jobs.keyword_runs(prepared).collect()}
    assert got == expected
