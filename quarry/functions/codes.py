"""Scalar column expressions for coded values, bins, scaling and repeatable randomness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_code(c, prefix: str | None = None) -> Column:
    """The integer at the end of a coded value such as ``location 118`` (NULL if there is none).

    With ``prefix`` the value must be exactly ``prefix``, one space and digits.
    """
    pattern = r"(\d+)$" if prefix is None else rf"^{prefix} (\d+)$"
    return F.regexp_extract(_col(c), pattern, 1).try_cast("int")


def underscore_name(c) -> Column:
    """Rewrites spaces as underscores, for turning coded values into column names."""
    return F.translate(_col(c), " ", "_")


def bucket_floor(c, width: int, offset: int = 0) -> Column:
    """``floor((x + offset) / width)``; unlike integer division it rounds negatives down."""
    return F.floor((_col(c) + F.lit(offset)) / F.lit(width)).cast("int")


def bucket_edges(c, edges: Sequence[float]) -> Column:
    """Right-closed bin index: the number of edges strictly below x, so edges[i-1] < x <= edges[i]."""
    arr = F.array(*[F.lit(e) for e in edges])
    x = _col(c)
    return F.size(F.filter(arr, lambda e: e < x)).cast("int")


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even on the scaled value, as NumPy's ``round`` does."""
    scale = 10.0 ** digits
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clip_scale(c, low: float, high: float, fill: float, digits: int) -> Column:
    """Fill a missing value, clip to [low, high], scale to [0, 1] and round half-even."""
    x = F.coalesce(_col(c).cast("double"), F.lit(float(fill)))
    clipped = F.least(F.greatest(x, F.lit(float(low))), F.lit(float(high)))
    return round_half_even((clipped - F.lit(float(low))) / F.lit(float(high - low)), digits)


def seeded_hash(c, seed) -> Column:
    """Integer of the first 15 hex digits of md5(seed ':' value): a repeatable uniform draw.

    The same value and seed always give the same number on every engine that has md5, so fold and
    split assignments survive repartitioning and re-execution.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(c).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def power_transform(c, kind: str, inverse: bool = False) -> Column:
    """Target transforms: ``log1p``, ``root16`` (16th root) or ``anscombe`` (sqrt(x + 3/8))."""
    x = _col(c)
    if kind == "log1p":
        return F.expm1(x) if inverse else F.log1p(x)
    if kind == "root16":
        return F.pow(x, 16.0) if inverse else F.pow(x, 1.0 / 16.0)
    if kind == "anscombe":
        return F.pow(x, 2.0) - F.lit(3.0 / 8.0) if inverse else F.sqrt(x + F.lit(3.0 / 8.0))
    raise ValueError(f"unknown transform {kind}")


def rain_rate(dbz) -> Column:
    """Marshall-Palmer rain rate from reflectivity: (10^(dbz/10) / 200)^0.625."""
    return F.pow(F.pow(F.lit(10.0), _col(dbz) / 10.0) / 200.0, 0.625)


def row_sum(cols: Sequence[str]) -> Column:
    """Sum across columns, missing values counting 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total


def bit_array(c, width: int) -> Column:
    """The ``width`` lowest bits of an integer, most significant first, as an array of ints."""
    x = _col(c)
    return F.array(*[F.shiftright(x, width - 1 - i).bitwiseAND(F.lit(1)).cast("int") for i in range(width)])


def concat_fields(cols: Sequence[str], sep: str = " ") -> Column:
    """Text fields joined by ``sep``; a missing field is empty but keeps its separator."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def date_parts(c) -> list[Column]:
    """Year, month and day of a date, timestamp or ISO date text."""
    d = F.to_date(_col(c))
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]


def format_recommendations(ranked, names: Sequence[str], sep: str = " ") -> Column:
    """Ranked item indices written as their names joined by ``sep``."""
    lookup = F.array(*[F.lit(n) for n in names])
    return F.array_join(F.transform(_col(ranked), lambda i: F.element_at(lookup, i + 1)), sep)
