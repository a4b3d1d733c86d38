"""Character box jobs over ``char_boxes`` (contour boxes found on scanned pages, with up to three
character guesses each): box preparation, containment of inner contours, and keyword spotting by
voting over the guesses of boxes in a horizontal window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.geometry import CELL, cell_of, points_in_boxes
from quarry.sources.tables import read_table

MAX_SIDE = 200
MIN_LETTER_HEIGHT = 20
# Digits a recogniser confuses with letters, and the letters they stand for.
CONFUSED_DIGITS, DIGIT_LETTERS = "1025", "IOZS"
KEYWORDS = ["INVOICE", "TOTAL"]
ANCHOR_SHARE = 0.4
WINDOW_WIDTHS = 6
OFFSET_STEP = 1.4
MIN_RATIO, MAX_RATIO = 2.5, 7.0
HIT_SHARE, MISS_SHARE = 0.5, 0.35


def fold(c: Column) -> Column:
    """Upper-case and replace confused digits by their letters."""
    return F.translate(F.upper(c), CONFUSED_DIGITS, DIGIT_LETTERS)


def fold_text(text: str) -> str:
    return text.upper().translate(str.maketrans(CONFUSED_DIGITS, DIGIT_LETTERS))


def prepared_boxes(boxes: DataFrame) -> DataFrame:
    """Top-level boxes under 200 wide and high, with folded guesses when at least 20 high."""
    top = boxes.where(F.col("parent_id").isNull() & ((F.col("x2") - F.col("x1")) < MAX_SIDE)
                      & ((F.col("y2") - F.col("y1")) < MAX_SIDE))
    letters = F.when((F.col("y2") - F.col("y1")) >= MIN_LETTER_HEIGHT,
                     F.transform(F.coalesce("guesses", F.array().cast("array<string>")), fold)) \
        .otherwise(F.array().cast("array<string>"))
    return top.select("image_id", "box_id", "x1", "y1", "x2", "y2", letters.alias("letters"))


def box_preparation(spark: SparkSession, root: str) -> DataFrame:
    """Character-sized top-level boxes with normalised character guesses."""
    return prepared_boxes(read_table(spark, root, "char_boxes"))


def box_containment(spark: SparkSession, root: str) -> DataFrame:
    """Each inner contour box with every top-level box on its image containing its centre."""
    boxes = read_table(spark, root, "char_boxes")
    inner = boxes.where(F.col("parent_id").isNotNull()).select(
        "image_id", F.col("box_id").alias("inner_id"), F.col("x1").alias("ix1"), F.col("x2").alias("ix2"),
        F.col("y1").alias("iy1"), F.col("y2").alias("iy2"))
    top = boxes.where(F.col("parent_id").isNull()).select("image_id", "box_id", "x1", "y1", "x2", "y2")
    pairs = points_in_boxes(inner, top, "image_id", F.col("ix1") + F.col("ix2"), F.col("iy1") + F.col("iy2"))
    return pairs.select("inner_id", "box_id", "image_id").distinct()


def share_of(letters: Column, letter: Column) -> Column:
    """Fraction of a box's guesses equal to ``letter`` (NULL without guesses)."""
    n = F.size(letters)
    return F.when(n > 0, F.size(F.filter(letters, lambda g: g == letter)) / n)


def anchors(boxes: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Boxes 20 to 200 high whose guesses give some keyword letter a share of at least 0.4, with
    the window that the keyword would occupy if the box held that letter."""
    kw = F.explode(F.array(*[F.lit(fold_text(k)) for k in keywords])).alias("keyword")
    h = F.col("y2") - F.col("y1")
    cand = boxes.where((h >= MIN_LETTER_HEIGHT) & (h <= MAX_SIDE) & (F.size("letters") > 0)).select("*", kw)
    chars = F.split(F.col("keyword"), "", -1)
    chars = F.filter(chars, lambda ch: ch != "")
    hits = F.transform(chars, lambda ch: F.coalesce(share_of(F.col("letters"), ch) >= ANCHOR_SHARE, F.lit(False)))
    cand = cand.withColumn("_pos", F.array_position(hits, True))
    found = cand.where(F.col("_pos") > 0)
    w = (F.col("x2") - F.col("x1")).cast("double")
    offset = (F.col("_pos") - 1).cast("double")
    wx1 = (F.col("x1") - offset * F.lit(OFFSET_STEP) * w).cast("long")
    wx2 = F.greatest(wx1 + (F.lit(float(WINDOW_WIDTHS)) * w).cast("long"), F.col("x2").cast("long"))
    centre = F.floor((F.col("y1") + F.col("y2")) / 2).cast("long")
    return found.select("keyword", "image_id", F.col("box_id").alias("anchor_id"), wx1.alias("wx1"),
                        wx2.alias("wx2"), centre.alias("cly"))


def window_members(windows: DataFrame, boxes: DataFrame, cell: int = CELL) -> DataFrame:
    """Boxes strictly spanning a window's centre line that lie inside it in x or straddle exactly
    one of its edges. Joined on (image, row cell of the centre line), so a window meets only the
    boxes of its own text line region."""
    rows = boxes.withColumn("cy", F.explode(F.sequence(cell_of(F.col("y1"), cell), cell_of(F.col("y2"), cell))))
    probes = windows.withColumn("cy", cell_of(F.col("cly"), cell))
    j = probes.join(rows, ["image_id", "cy"]).drop("cy")
    x1, x2, l, r = F.col("x1"), F.col("x2"), F.col("wx1"), F.col("wx2")
    spans = (F.col("y1") < F.col("cly")) & (F.col("y2") > F.col("cly"))
    inside = (x1 >= l) & (x2 <= r)
    left = (x1 < l) & (x2 > l) & (x2 < r)
    right = (x1 > l) & (x1 < r) & (x2 > r)
    return j.where(spans & (inside | left | right))


def keyword_runs(boxes: DataFrame, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Runs of boxes spelling a keyword: the members of each anchor's window, ordered by x, scored
    letter by letter (+1 for a share above 0.5, -1 below 0.35, -2 for a count mismatch) and kept
    when the extent is line-shaped and the score is not negative. Each member list once."""
    members = window_members(anchors(boxes, keywords), boxes)
    groups = members.groupBy("keyword", "image_id", "anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("x1", "box_id", "y1", "x2", "y2", "letters"))).alias("m"),
        F.min("x1").alias("ex1"), F.min("y1").alias("ey1"), F.max("x2").alias("ex2"), F.max("y2").alias("ey2"))
    n = F.size("m")
    chars = F.filter(F.split(F.col("keyword"), "", -1), lambda ch: ch != "")
    k = F.size(chars)
    upto = F.least(n, k)
    votes = F.transform(F.sequence(F.lit(1), F.greatest(upto, F.lit(1))), lambda i: F.when(
        i <= upto,
        F.coalesce(
            F.when(share_of(F.element_at("m", i)["letters"], F.element_at(chars, i)) > HIT_SHARE, 1)
            .when(share_of(F.element_at("m", i)["letters"], F.element_at(chars, i)) < MISS_SHARE, -1), F.lit(0)))
        .otherwise(F.lit(0)))
    mismatch = F.when(((n - k) >= 2) | ((n - k) < 0), F.lit(-2)).otherwise(F.lit(0))
    score = F.aggregate(votes, F.lit(0), lambda acc, v: acc + v) + mismatch
    height = (F.col("ey2") - F.col("ey1")).cast("double")
    ratio = (F.col("ex2") - F.col("ex1")).cast("double") / height
    shaped = (n >= 2) & (height <= MAX_SIDE) & (ratio >= MIN_RATIO) & (ratio <= MAX_RATIO)
    scored = groups.where(shaped).select(
        "keyword", "image_id", F.transform("m", lambda e: e["box_id"]).alias("box_ids"),
        F.col("ex1").alias("x1"), F.col("ey1").alias("y1"), F.col("ex2").alias("x2"), F.col("ey2").alias("y2"),
        score.cast("int").alias("score"))
    return scored.where(F.col("score") >= 0).dropDuplicates(["keyword", "image_id", "box_ids"])


def keyword_spotting(spark: SparkSession, root: str) -> DataFrame:
    """Keyword runs found on every page, with the members' bounding box and vote score."""
    return keyword_runs(prepared_boxes(read_table(spark, root, "char_boxes")))
