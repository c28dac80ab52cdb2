"""Numeric column helpers: finiteness, safe ratios and half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(c: Column) -> Column:
    """The value if it is a finite number; NaN and ±infinity give null."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def zero_if_missing(c: Column) -> Column:
    """Null or NaN → 0."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def round_half_even(c: Column, decimals: int) -> Column:
    """Round to ``decimals`` places as ``rint(x · 10^d) / 10^d`` (halves to even).

    This is the binary-double rounding of array libraries: 0.25 → 0.2 and
    1.015 → 1.01, unlike Spark's decimal ``round``/``bround``.
    """
    scale = float(10**decimals)
    return F.rint(c * scale) / scale


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``; null when the denominator is null or 0."""
    return F.try_divide(num, den)
