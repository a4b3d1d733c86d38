"""Range joins between rectangles and points on the same image, planned as equi-joins.

Comparing every pair of boxes on a page is quadratic in the page's box count. Instead each
rectangle is copied to the grid cells it covers and each probe goes to its own cell, so the join
key is (image, cell) and only nearby pairs meet; the exact range test runs after the equi-join.
A rectangle is found once per probe because a probe lies in exactly one cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = 128


def cell_of(c: Column, cell: int = CELL) -> Column:
    return F.floor(c / F.lit(cell)).cast("long")


def covered_cells(df: DataFrame, x1: str, y1: str, x2: str, y2: str, cell: int = CELL) -> DataFrame:
    """``df`` with one row per grid cell (cx, cy) that the rectangle touches, edges included."""
    return df.withColumn("cx", F.explode(F.sequence(cell_of(F.col(x1), cell), cell_of(F.col(x2), cell)))) \
             .withColumn("cy", F.explode(F.sequence(cell_of(F.col(y1), cell), cell_of(F.col(y2), cell))))


def points_in_boxes(points: DataFrame, boxes: DataFrame, image: str, px2: Column, py2: Column,
                    cell: int = CELL) -> DataFrame:
    """Pairs of point rows and box rows on the same image where the box contains the point.

    Points are given at twice their coordinates (``px2``, ``py2``) so half-pixel centres compare
    exactly with integer corners; ``boxes`` carries x1, y1, x2, y2. Edges count as inside.
    """
    cells = covered_cells(boxes, "x1", "y1", "x2", "y2", cell)
    probes = points.withColumn("_px2", px2).withColumn("_py2", py2) \
        .withColumn("cx", F.floor(F.col("_px2") / F.lit(2 * cell)).cast("long")) \
        .withColumn("cy", F.floor(F.col("_py2") / F.lit(2 * cell)).cast("long"))
    joined = probes.join(cells, [image, "cx", "cy"])
    inside = ((F.col("_px2") >= 2 * F.col("x1")) & (F.col("_px2") <= 2 * F.col("x2"))
              & (F.col("_py2") >= 2 * F.col("y1")) & (F.col("_py2") <= 2 * F.col("y2")))
    return joined.where(inside).drop("cx", "cy", "_px2", "_py2")
