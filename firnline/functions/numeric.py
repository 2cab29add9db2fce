"""Exact decimal means, rounding and numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firnline.functions.text import strip_ws


def round_half_away(col: Column, scale: int) -> Column:
    """Round to ``scale`` places, ties away from zero.

    Spark's ``round`` uses HALF_UP on the decimal value, which for decimals
    is exactly "half away from zero" (unlike ``bround``).
    """
    return F.round(col, scale)


def exact_mean(col: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """Aggregate: exact mean of a decimal column, rounded half away from zero.

    Spark's ``avg`` on DECIMAL(5,2) keeps only six fractional digits before
    any later rounding, so a tie can round the wrong way.  Dividing the exact
    decimal sum by the count keeps far more digits, so rounding to ``scale``
    is exact for any realistic group size.  NULLs are skipped; an all-NULL
    group gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return round_half_away(F.sum(c) / F.count(c), scale).cast(f"decimal({precision},{scale})")


def as_double_mean(col: Column | str) -> Column:
    """Aggregate: unrounded mean as DOUBLE, from the exact decimal sum.

    Summing decimals is exact and order-independent, so the result does not
    depend on how rows were partitioned.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (F.sum(c) / F.count(c)).cast("double")


def strict_decimal(text: Column, precision: int = 5, scale: int = 2) -> Column:
    """Parse trimmed text as DECIMAL(precision, scale); NULL if not a number or too wide.

    Values with more fractional digits are rounded half away from zero.
    """
    return strip_ws(text).try_cast(f"decimal({precision},{scale})")


def decade_label(year: Column) -> Column:
    """1987 -> '1980s'."""
    return F.concat((F.floor(year / 10) * 10).cast("int").cast("string"), F.lit("s"))
